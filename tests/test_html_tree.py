"""Pages with unclosed tags: made-up markup of the kind that crawled pages hold."""

from __future__ import annotations

from reelstat.sources.html_tree import parse


def test_thousands_of_unclosed_tags():
    doc = parse("<div>" + "<p>a" * 10_000 + "<span>" * 10_000 + "b")
    assert len(list(doc.find_all("p"))) == 10_000
    assert doc.text() == "a" * 10_000 + "b"


def test_unclosed_rows_and_cells_stay_apart():
    doc = parse("<table><tr><td>1<td>2<table><tr><td>x</table><tr><td>3</table>")
    rows = list(doc.find("table").find_all("tr"))
    assert [r.text() for r in rows] == ["12x", "x", "3"]
    assert [c.text() for c in rows[0].children] == ["1", "2x"]
