"""The refresh job: bring the store up to date from newly stored pages.

1. Wait behind the load gate: nothing is refreshed until the chart holds the expected rows.
2. Extract chart rows from the usable weekend pages not read before and append the new keys.
3. List releases whose details are missing or older than their latest chart week.
4. Read those releases' release, title and credits pages, again only the ones not read before,
   and keep what they say; details records are joined from what is kept.
5. Upsert them into the releases table.

A page is parsed once however often the refresh runs, and every step is idempotent, so running
it again with the same pages parses and changes nothing. ``refresh_from_pages`` is the batch
form over a table of pages; ``pages_stream_refresh`` does the same per micro-batch of a page
stream and reads each page as it arrives, so a release whose three pages arrive in different
batches is assembled once all of them have been read.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat import functions as fx
from reelstat.plans import extract, incremental
from reelstat.schemas import CRAWL_PAGES, PERIOD
from reelstat.sources import pages
from reelstat.sources.store import Store, exists
from reelstat.streaming.jobs import read_stream, upsert_details


class PageRecords:
    """What the refresh has read so far: one record per release, title and credits page, and
    the URL and fetch time of every weekend page whose rows were ingested."""

    def __init__(self, store: Store):
        self.spark = store.spark
        self.root = os.path.join(store.root, "page_records")

    def read(self, kind: str) -> DataFrame:
        path = os.path.join(self.root, kind)
        ddl = "page_url string, fetched_at timestamp"
        if kind in extract.DETAIL_PAGES:
            ddl = f"{extract.DETAIL_PAGES[kind][1]}, page_url string"
        return self.spark.read.schema(ddl).parquet(path) if exists(self.spark, path) else self.spark.createDataFrame([], ddl)

    def latest(self, kind: str) -> DataFrame:
        """The record of each URL's latest fetch."""
        found = self.read(kind)
        newest = found.groupBy("page_url").agg(F.max_by(F.struct(*found.columns), "fetched_at").alias("r"))
        return newest.select("r.*").drop("page_url")

    def _append(self, kind: str, rows: DataFrame) -> None:
        # Pages are parsed in many tasks; what they yield is small and goes into few files.
        rows.hint("rebalance").write.mode("append").parquet(os.path.join(self.root, kind))

    def ingest_weekends(self, store: Store, crawl_pages: DataFrame, later_than: tuple[int, int] | None = None) -> None:
        """Store the chart rows of weekend pages not read before, or only those later than a
        (year, week). The pages are marked as read last: a run stopped in between reads them
        again, which adds no row twice."""
        seen = self.read(pages.WEEKEND)
        found = pages.latest_page_fetches(crawl_pages.filter(pages.page_kind("url") == pages.WEEKEND))
        fresh = pages.unread(found, seen).select(F.col("url").alias("page_url"), "fetched_at")
        fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not fresh.isEmpty():
                rows = extract.extract_chart_rows(crawl_pages, seen).persist(StorageLevel.MEMORY_AND_DISK)
                try:
                    store.ingest_raw(rows if later_than is None else rows.where(_is_later(later_than)))
                finally:
                    rows.unpersist()
                self._append(pages.WEEKEND, fresh)
        finally:
            fresh.unpersist()

    def read_details(self, kind: str, crawl_pages: DataFrame, only_ids: DataFrame | None = None) -> None:
        """Read the usable pages of one kind that were not read before and keep the records."""
        self._append(kind, extract.detail_page_records(crawl_pages, kind, only_ids, self.read(kind)))


def _is_later(marker: tuple[int, int]) -> F.Column:
    """Whether a raw chart row is later than ``marker``; rows without a readable period stay, to be rejected."""
    period = F.struct(fx.parse_int("year").alias("year"), fx.parse_int("week").alias("week"))
    known = period["year"].isNotNull() & period["week"].isNotNull()
    return ~known | (period > F.struct(*[F.lit(x).cast("int") for x in marker]))


def _missing_details(store: Store) -> DataFrame:
    releases = store.releases()
    if releases is None:
        releases = store.spark.createDataFrame([], f"release_id string, enriched_through {PERIOD.simpleString()}")
    return incremental.releases_missing_details(store.chart(), releases).select("release_id")


def _enrich(store: Store, records: PageRecords, missing: DataFrame) -> None:
    """Upsert the details of ``missing`` releases from the pages read so far."""
    summary = records.latest(pages.RELEASE).join(missing, "release_id", "left_semi")
    upsert_details(store, extract.combine_details(summary, records.latest(pages.TITLE), records.latest(pages.CREDITS)))


def is_loaded(store: Store, expected: int) -> bool:
    """The load gate: whether the stored chart holds at least ``expected`` rows."""
    return incremental.load_is_complete(store.chart(), expected).first().complete


def _counts(store: Store) -> tuple[int, int]:
    releases = store.releases()
    return store.chart().count(), 0 if releases is None else releases.count()


def apply_pages(store: Store, crawl_pages: DataFrame, later_than: tuple[int, int] | None = None) -> None:
    """Steps 2 to 5 of a refresh; ``later_than`` leaves out chart rows of weeks up to that one."""
    records = PageRecords(store)
    records.ingest_weekends(store, crawl_pages, later_than)
    missing = _missing_details(store)
    records.read_details(pages.RELEASE, crawl_pages, missing.select(F.col("release_id").alias("id")))
    films = records.latest(pages.RELEASE).join(missing, "release_id", "left_semi").select(F.col("title_id").alias("id"))
    for kind in (pages.TITLE, pages.CREDITS):
        records.read_details(kind, crawl_pages, films)
    _enrich(store, records, missing)


def refresh_from_pages(spark: SparkSession, store: Store, crawl_pages: DataFrame, expected: int = 0) -> DataFrame:
    """Run one refresh, unless the chart holds fewer than ``expected`` rows; returns
    ``(table_name, rows_before, rows_after, added)`` per table."""
    before = after = _counts(store)
    if is_loaded(store, expected):
        apply_pages(store, crawl_pages)
        after = _counts(store)
    return spark.createDataFrame(
        [("chart", before[0], after[0]), ("releases", before[1], after[1])],
        "table_name string, rows_before bigint, rows_after bigint",
    ).select("table_name", "rows_before", "rows_after", (F.col("rows_after") - F.col("rows_before")).alias("added"))


class PageStore:
    """Every fetched page kept once (append-only, unique ``page_id``)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], CRAWL_PAGES)
        return self.spark.read.schema(CRAWL_PAGES).parquet(self.path)

    def append(self, fetched: DataFrame) -> None:
        fresh = fetched.dropDuplicates(["page_id"])
        if exists(self.spark, self.path):
            fresh = fresh.join(self.read().select("page_id"), "page_id", "left_anti")
        fresh.write.mode("append").parquet(self.path)


def refresh_batch(spark: SparkSession, store: Store, page_store: PageStore, fetched: DataFrame) -> None:
    """One micro-batch of fetched pages: keep them, read each once, ingest the chart rows of
    weekend pages (keys already stored are kept), then enrich the releases that need details
    from all pages read so far. Stored pages are not read again; replaying a batch changes
    nothing."""
    records = PageRecords(store)
    fetched = fetched.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        page_store.append(fetched)
        records.ingest_weekends(store, fetched)
        for kind in extract.DETAIL_PAGES:
            records.read_details(kind, fetched)
    finally:
        fetched.unpersist()
    _enrich(store, records, _missing_details(store))


def pages_stream_refresh(
    spark: SparkSession,
    tables_dir: str,
    store: Store,
    page_store: PageStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    expected: int = 0,
) -> DataFrame:
    """Refresh as a stream over ``crawl_pages``; returns the refreshed chart. While the chart
    holds fewer than ``expected`` rows no page is taken from the stream."""
    if not is_loaded(store, expected):
        return store.chart()
    stream = read_stream(spark, tables_dir, "crawl_pages", CRAWL_PAGES, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda batch, _id: refresh_batch(spark, store, page_store, batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.chart()
