"""How often crawled pages still hold the elements that the extractors look for.

A share that drops from one month to the next means that the site changed its layout.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.sources import pages

# (page kind, element, class) of what is read from each kind of page.
SELECTORS = (
    (pages.YEAR_INDEX, "td", "date-interval"),
    (pages.WEEKEND, "td", "chart-cell"),
    (pages.RELEASE, "div", "summary-item"),
    (pages.RELEASE, "span", "money"),
    (pages.TITLE, "span", "rating-score"),
    (pages.TITLE, "div", "cast-item"),
    (pages.TITLE, "li", "money-item"),
    (pages.CREDITS, "table", "cast-list"),
)
_CLASS = re.compile(r"[^ \t\r\n\f]+")


class _Elements(HTMLParser):
    """Collects ``(element, class)`` of every start tag outside comments and scripts."""

    def __init__(self):
        super().__init__()
        self.found: set[tuple[str, str]] = set()

    def handle_starttag(self, tag, attrs):
        classes = next((value for name, value in attrs if name == "class"), None)
        self.found.update((tag, c) for c in _CLASS.findall(classes or ""))


def elements_of(html: str) -> set[tuple[str, str]]:
    parser = _Elements()
    parser.feed(html)
    parser.close()
    return parser.found


def layout_drift_report(crawl_pages: DataFrame, selectors: Sequence[tuple[str, str, str]] = SELECTORS) -> DataFrame:
    """Per selector and month: complete pages of its kind, and how many hold the element.

    Every complete fetch counts, repeated ones too; months are UTC. Element names ignore case,
    classes do not. Months without a page of the selector's kind have no row.
    """
    selectors = [(kind, element.lower(), cls) for kind, element, cls in dict.fromkeys(selectors)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [elements_of(html) for html in batch.column("html").to_pylist()]
            found = [[i for i, (_, *wanted) in enumerate(selectors) if tuple(wanted) in own] for own in held]
            yield pa.RecordBatch.from_arrays(
                [batch.column("kind"), batch.column("month"), pa.array(found, pa.list_(pa.int32()))], ["kind", "month", "found"]
            )

    in_utc = F.to_utc_timestamp("fetched_at", F.current_timezone())
    fetched = crawl_pages.where(pages.is_good()).select(pages.page_kind("url").alias("kind"), F.trunc(in_utc, "month").alias("month"), "html")
    fetched = fetched.where(F.col("kind").isin([kind for kind, _, _ in selectors]))
    counts = fetched.mapInArrow(run, "kind string, month date, found array<int>").groupBy("kind", "month").agg(
        F.count(F.lit(1)).alias("pages"),
        F.array(*[
            F.struct(
                F.lit(kind).alias("of"), F.lit(element).alias("element"), F.lit(cls).alias("class"),
                F.count_if(F.array_contains("found", i)).alias("pages_found"),
            )
            for i, (kind, element, cls) in enumerate(selectors)
        ]).alias("_found"),
    )
    rows = counts.select("kind", "month", "pages", F.explode(F.filter("_found", lambda f: f["of"] == F.col("kind"))).alias("_f"))
    return rows.select("kind", "_f.element", "_f.class", "month", "pages", "_f.pages_found", (F.col("_f.pages_found") / F.col("pages")).alias("share"))
