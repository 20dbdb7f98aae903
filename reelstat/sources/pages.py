"""Choosing which stored fetch of each URL to read, and which to fetch again.

A fetch is *good* when it returned status 200 and a complete body (one holding
``</html>``). The latest good fetch of a URL is its usable page; a URL whose latest
fetch is not good goes on the refetch queue. Both are per-URL aggregates computed
partially before the shuffle (a URL fetched very often is never one big group); the page
bodies are attached afterwards by a join on the unique ``page_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YEAR_INDEX, WEEKEND, CREDITS, RELEASE, TITLE, OTHER = "year_index", "weekend", "credits", "release", "title", "other"


def page_kind(url: Column | str = "url") -> Column:
    """Kind of page from its URL (case-sensitive).

    Release pages live under ``/release/<id>/weekend/``, so ``/release/`` is checked
    before the weekend-chart test.
    """
    u = F.col(url) if isinstance(url, str) else url
    return (
        F.when(u.contains("/weekend/by-year/"), F.lit(YEAR_INDEX))
        .when(u.contains("/release/"), F.lit(RELEASE))
        .when(u.contains("/weekend/"), F.lit(WEEKEND))
        .when(u.contains("/fullcredits"), F.lit(CREDITS))
        .when(u.contains("/title/"), F.lit(TITLE))
        .otherwise(F.lit(OTHER))
    )


def is_good() -> Column:
    return (F.col("status") == 200) & F.coalesce(F.col("html").contains("</html>"), F.lit(False))


def latest_page_fetches(crawl_pages: DataFrame) -> DataFrame:
    """Per URL with a good fetch: the latest good fetch, the number of fetches, the kind."""
    meta = crawl_pages.select("url", "page_id", "fetched_at", is_good().alias("good"))
    newest = F.struct("fetched_at", "page_id")
    per_url = meta.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.max(F.when(F.col("good"), newest)).alias("_latest_good"),
    )
    return per_url.filter(F.col("_latest_good").isNotNull()).select(
        "url",
        F.col("_latest_good.page_id").alias("page_id"),
        F.col("_latest_good.fetched_at").alias("fetched_at"),
        "fetches",
        page_kind("url").alias("kind"),
    )


def refetch_queue(crawl_pages: DataFrame) -> DataFrame:
    """URLs whose latest fetch failed or was cut short, for an outside fetcher."""
    meta = crawl_pages.select("url", "page_id", "fetched_at", "status", is_good().alias("good"))
    per_url = meta.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("fetched_at", "page_id", "status", "good")).alias("_last"),
        F.max(F.col("good").cast("int")).alias("_any_good"),
    )
    return per_url.filter(~F.col("_last.good")).select(
        "url",
        page_kind("url").alias("kind"),
        F.col("_last.status").alias("last_status"),
        F.col("_last.fetched_at").alias("last_fetched_at"),
        "attempts",
        (F.col("_any_good") == 1).alias("had_good"),
    )


def unread(chosen: DataFrame, seen: DataFrame | None) -> DataFrame:
    """The fetches whose URL and time are not in ``seen`` (``page_url``, ``fetched_at``)."""
    if seen is None:
        return chosen
    return chosen.join(seen.select(F.col("page_url").alias("url"), "fetched_at"), ["url", "fetched_at"], "left_anti")


def usable_pages(crawl_pages: DataFrame, kind: str | None = None, seen: DataFrame | None = None) -> DataFrame:
    """``(url, page_id, fetched_at, kind, html)`` of each URL's usable page, optionally of one
    kind only and without the fetches in ``seen`` (both are settled before the body join).

    Parsing a page takes far longer than its few bytes suggest, so the pages are spread over a
    fixed number of partitions, which adaptive execution does not merge by size."""
    if kind is not None:
        crawl_pages = crawl_pages.filter(page_kind("url") == kind)
    chosen = unread(latest_page_fetches(crawl_pages), seen)
    bodies = crawl_pages.filter(F.col("status") == 200).select("page_id", "html")
    partitions = int(crawl_pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return chosen.select("url", "page_id", "fetched_at", "kind").join(bodies, "page_id").repartition(partitions, "url")
