"""Layout checks on small pages made up for the test."""

from __future__ import annotations

import datetime as dt

from reelstat.plans.layout import elements_of, layout_drift_report


def test_elements_outside_comments_and_scripts():
    html = '<!-- <td class="a"> --><script>"<td class=b>"</script><TD CLASS="c\td">x<br class=e /><p class="f&amp;g"><td class>'
    assert elements_of(html) == {("td", "c"), ("td", "d"), ("br", "e"), ("p", "f&g")}


def test_share_per_month(spark):
    day, later = dt.datetime(2022, 3, 31, 12), dt.datetime(2022, 4, 1, 12)
    weekend = "https://charts.example.net/weekend/2022W05/?area=FR"
    rows = [
        (1, weekend, day, 200, '<td class="x chart-cell"></html>'),
        (2, weekend, day, 200, '<td class="chart-cells"></html>'),
        (3, weekend, day, 503, '<td class="chart-cell"></html>'),
        (4, weekend, later, 200, "<td></html>"),
        (5, weekend, later, 200, None),
        (6, None, later, 200, "</html>"),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp, status int, html string")
    found = {r.month: (r.pages, r.pages_found, r.share) for r in layout_drift_report(pages, [("weekend", "td", "chart-cell"), ("title", "li", "x")]).collect()}
    assert found == {dt.date(2022, 3, 1): (2, 1, 0.5), dt.date(2022, 4, 1): (1, 0, 0.0)}
    assert layout_drift_report(pages.limit(0)).count() == 0
