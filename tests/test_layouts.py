"""Dated selectors: what they match, and pages of an old and a new layout in one table. All pages are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from reelstat.plans import extract
from reelstat.schemas import CRAWL_PAGES
from reelstat.sources.html_tree import parse
from reelstat.sources.layouts import DEFAULT_LAYOUTS, EVER, Layout, Selector, in_force

HTML = '<DIV class="a b"><p><span class="x">1 &amp; <i>2</i></span></p><span class="X" data-k="v">3</span></DIV><span class="x"> 4</span>'


@pytest.mark.parametrize(
    "selector, values",
    [
        ("span.x", ["1 & 2", " 4"]), ("SPAN", ["1 & 2", "3", " 4"]), (".a .x", ["1 & 2"]), ("div.b.a span", ["1 & 2", "3"]), ("div p i", ["2"]),
        ("p.a span", []), ("span@data-k", [None, "v", None]), (".X @DATA-K", ["v"]), ("div div", []),
    ],
)
def test_selectors(selector, values):
    selector = Selector(selector)
    assert [selector.value(node) for node in selector.select(parse(HTML))] == values


@pytest.mark.parametrize("text", ["", "@href", "a > b", "#id", "a["])
def test_what_is_no_selector_is_refused(text):
    with pytest.raises(ValueError):
        Selector(text)


def test_the_latest_layout_not_after_the_day_applies():
    layouts = (Layout("k", "f", dt.date(2020, 1, 1), "b"), Layout("k", "f", EVER, "a"), Layout("k", "g", dt.date(2021, 1, 1), "c"))
    picked = [{f: s.steps[0][0] for f, (_, s) in in_force(layouts, "k", dt.date(y, m, d)).items()} for y, m, d in ((2019, 12, 31), (2020, 1, 1), (2022, 1, 1))]
    assert picked == [{"f": "a"}, {"f": "b"}, {"f": "b", "g": "c"}]


def _film(title_id, day, cls, rating):
    html = f'<html><h1>T</h1><span class="{cls}">{rating}</span><div class="cast-item"><a href="/name/nm1/">Made Up</a></div></html>'
    return (int(title_id), f"https://films.example.net/title/tt{title_id}/", dt.datetime(*day), 200, html)


def test_old_and_new_pages_are_read_together(spark):
    df = spark.createDataFrame([_film(1, (2019, 12, 31, 23), "rating-score", "5.5"), _film(2, (2020, 1, 1, 0), "points", "7.5"), _film(3, (2020, 5, 1), "rating-score", "9.9")], CRAWL_PAGES)
    layouts = (*DEFAULT_LAYOUTS, Layout("title", "rating", dt.date(2020, 1, 1), ".points"))
    facts = {r.title_id: r.rating for r in extract.extract_title_facts(df, layouts).collect()}
    assert facts == {"tt1": "5.5", "tt2": "7.5", "tt3": None}
    rows = extract.extract_by_layout(df, [x for x in layouts if x.field in ("rating", "actor")]).collect()
    found = sorted((r.url[-2], r.field, r.position, r.value, r.from_date) for r in rows)
    assert found == [
        ("1", "actor", 1, "Made Up", EVER), ("1", "rating", 1, "5.5", EVER), ("2", "actor", 1, "Made Up", EVER),
        ("2", "rating", 1, "7.5", dt.date(2020, 1, 1)), ("3", "actor", 1, "Made Up", EVER),
    ]
