"""Tables extracted from stored pages: weekend links, chart rows, release summaries,
title facts, synopses, headline casts and credits, and the assembled details record.

Spark picks each URL's usable page (``sources.pages``), filters it to one page kind
before any Python runs, and hands batches of bodies to the parsers in
``sources.page_parsers`` through ``mapInArrow``. Where fields stand on a page is configured in
``sources.layouts``; every extractor takes other ``layouts``. Everything after parsing (JSON access,
joins between page kinds) is Spark again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelstat import functions as fx
from reelstat.sources import page_parsers as pp
from reelstat.sources import pages
from reelstat.sources.layouts import DEFAULT_LAYOUTS, Layout


# Parser and layout of the three kinds of page that a details record is made of.
DETAIL_PAGES = {
    pages.RELEASE: (pp.release_summary_batches, pp.RELEASE_SUMMARY_SCHEMA),
    pages.TITLE: (pp.title_page_batches, pp.TITLE_PAGE_SCHEMA),
    pages.CREDITS: (pp.credits_batches, pp.CREDITS_SCHEMA),
}


def _parsed(
    crawl_pages: DataFrame, kind: str, fn, ddl: str, only_ids: DataFrame | None = None, seen: DataFrame | None = None,
    layouts: Sequence[Layout] = DEFAULT_LAYOUTS,
) -> DataFrame:
    """Parse the usable pages of one kind; ``only_ids`` (one column ``id``) keeps only
    pages whose URL carries one of those IDs in segment 4, and ``seen`` (``page_url``,
    ``fetched_at``) leaves out fetches read before, both before any parsing."""
    schema = StructType.fromDDL(ddl)
    arrow = to_arrow_schema(schema)
    if only_ids is not None:
        keyed = crawl_pages.withColumn("id", fx.id_from_url("url", 4))
        crawl_pages = keyed.join(only_ids.select("id").distinct(), "id", "left_semi").drop("id")
    bodies = pages.usable_pages(crawl_pages, kind, seen).select("url", "fetched_at", _utc_day().alias("fetched_on"), "html")
    return bodies.mapInArrow(partial(fn, schema=arrow, layouts=tuple(layouts)), schema)


def _utc_day() -> F.Column:
    return F.to_date(F.to_utc_timestamp("fetched_at", F.current_timezone()))


def extract_by_layout(crawl_pages: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """One row per element that a selector finds: url, field, position (from 1 in page order), value, from_date.

    Each usable page is read by the selectors that were in force on its UTC fetch date. Kinds
    of pages without a selector are not parsed.
    """
    schema = StructType.fromDDL("url string, field string, position int, value string, from_date date")
    kinds = sorted({layout.kind for layout in layouts})
    wanted = crawl_pages.where(pages.page_kind("url").isin(kinds))
    bodies = pages.usable_pages(wanted).select("url", "fetched_at", _utc_day().alias("fetched_on"), "kind", "html")
    return bodies.mapInArrow(partial(pp.field_batches, schema=to_arrow_schema(schema), layouts=tuple(layouts)), schema)


def extract_weekend_links(crawl_pages: DataFrame, layouts: Sequence[Layout] = DEFAULT_LAYOUTS) -> DataFrame:
    """One row per linked date cell of each usable year index page."""
    return _parsed(crawl_pages, pages.YEAR_INDEX, pp.weekend_link_batches, pp.WEEKEND_LINK_SCHEMA, layouts=layouts)


def extract_chart_rows(crawl_pages: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Raw chart rows, as text in the ``chart_rows`` layout, from usable weekend pages."""
    return _parsed(crawl_pages, pages.WEEKEND, pp.chart_row_batches, pp.RAW_CHART_SCHEMA, seen=seen)


def extract_release_summary(crawl_pages: DataFrame, layouts: Sequence[Layout] = DEFAULT_LAYOUTS) -> DataFrame:
    """Film link, labelled values and lifetime totals of each usable release page."""
    return _parsed(crawl_pages, pages.RELEASE, pp.release_summary_batches, pp.RELEASE_SUMMARY_SCHEMA, layouts=layouts)


def title_pages(crawl_pages: DataFrame, only_ids: DataFrame | None = None, layouts: Sequence[Layout] = DEFAULT_LAYOUTS) -> DataFrame:
    """Every field read from usable title pages, parsed once."""
    return _parsed(crawl_pages, pages.TITLE, pp.title_page_batches, pp.TITLE_PAGE_SCHEMA, only_ids, layouts=layouts)


def extract_title_facts(crawl_pages: DataFrame, layouts: Sequence[Layout] = DEFAULT_LAYOUTS) -> DataFrame:
    return title_pages(crawl_pages, layouts=layouts).select(
        "title_id", "title", "rating", "poster_url", "country", "budget_text", "fetched_at"
    )


def synopsis_column() -> F.Column:
    """The JSON-LD ``description`` when that key exists, else the meta description."""
    ld = F.col("ld_json")
    has_key = F.coalesce(F.array_contains(F.json_object_keys(ld), "description"), F.lit(False))
    return F.when(has_key, F.get_json_object(ld, "$.description")).otherwise(F.col("meta_description"))


def extract_synopsis(crawl_pages: DataFrame, layouts: Sequence[Layout] = DEFAULT_LAYOUTS) -> DataFrame:
    return title_pages(crawl_pages, layouts=layouts).select("title_id", synopsis_column().alias("synopsis"))


def extract_main_cast(crawl_pages: DataFrame, layouts: Sequence[Layout] = DEFAULT_LAYOUTS) -> DataFrame:
    return title_pages(crawl_pages, layouts=layouts).select("title_id", "main_cast")


def extract_credits(crawl_pages: DataFrame, layouts: Sequence[Layout] = DEFAULT_LAYOUTS) -> DataFrame:
    """First director and every cast-table row (spacer rows as all-NULL entries)."""
    return credit_pages(crawl_pages, layouts=layouts).select("title_id", "director", "full_cast")


def credit_pages(crawl_pages: DataFrame, only_ids: DataFrame | None = None, layouts: Sequence[Layout] = DEFAULT_LAYOUTS) -> DataFrame:
    return _parsed(crawl_pages, pages.CREDITS, pp.credits_batches, pp.CREDITS_SCHEMA, only_ids, layouts=layouts)


def detail_page_records(
    crawl_pages: DataFrame, kind: str, only_ids: DataFrame | None = None, seen: DataFrame | None = None
) -> DataFrame:
    """One record per usable release, title or credits page, with the page's URL."""
    fn, ddl = DETAIL_PAGES[kind]
    return _parsed(crawl_pages, kind, fn, f"{ddl}, page_url string", only_ids, seen)


def assemble_release_details(crawl_pages: DataFrame, release_ids: DataFrame | None = None) -> DataFrame:
    """One raw details record per release whose release, title and credits pages were
    all fetched; releases sharing a film each get a record.

    ``release_ids`` (column ``release_id``) limits the work to those releases: only their
    release pages, and then only their films' title and credits pages, are parsed.
    """
    wanted = None if release_ids is None else release_ids.select(F.col("release_id").alias("id"))
    summary = _parsed(crawl_pages, pages.RELEASE, pp.release_summary_batches, pp.RELEASE_SUMMARY_SCHEMA, wanted)
    films = None if wanted is None else summary.select(F.col("title_id").alias("id"))
    return combine_details(summary, title_pages(crawl_pages, films), credit_pages(crawl_pages, films))


def combine_details(summary: DataFrame, titles: DataFrame, credits: DataFrame) -> DataFrame:
    """Details records from what was read on release, title and credits pages."""
    summary = summary.withColumnRenamed("fetched_at", "_release_at")
    title = titles.select(
        "title_id", "title", "rating", "poster_url", "country", "budget_text", "main_cast",
        synopsis_column().alias("synopsis"), F.col("fetched_at").alias("_title_at"),
    )
    credits = credits.select("title_id", "director", "full_cast", F.col("fetched_at").alias("_credits_at"))
    joined = summary.join(title, "title_id").join(credits, "title_id")
    return joined.select(
        "release_id", "title_id", "title", "rating", "runtime_min", "release_date", "genres", "domestic_total",
        "world_total", "budget_text", "country", "synopsis", "poster_url", "director", "main_cast", "full_cast",
        F.greatest("_release_at", "_title_at", "_credits_at").alias("fetched_at"),
    )
