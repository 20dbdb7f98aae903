"""The start-up job: restore the published snapshot, wait behind the load gate, then catch up
from crawled pages.

Finished steps go into a journal beside the tables. Each step may be repeated without harm, and
what a later step needs to know of an earlier one (how far the chart reached when it was restored,
and when the unfinished refresh began) is read from the journal, not from the tables, which the stopped step
may have changed already. So a run that stops anywhere is simply started again.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.plans import incremental
from reelstat.schemas import RELEASES
from reelstat.sources.store import Store, exists, restore_snapshot, snapshot_rows
from reelstat.streaming.refresh import apply_pages, is_loaded

RESTORED, BEGUN, DONE = "restored", "refresh_begun", "refresh_done"
SNAPSHOT, PAGES = "snapshot", "pages"
_ENTRY = "step string, year int, week int, at timestamp"


class Journal:
    """Append-only list of steps, each with the latest chart week stored at the time."""

    def __init__(self, store: Store):
        self.store = store
        self.path = os.path.join(store.root, "_startup_journal")

    def last(self, *steps: str) -> tuple[str, tuple[int, int]] | None:
        """The newest entry of these steps: its step and chart week."""
        if not exists(self.store.spark, self.path):
            return None
        entries = self.store.spark.read.schema(_ENTRY).parquet(self.path).where(F.col("step").isin(*steps))
        row = entries.agg(F.max_by(F.struct("step", "year", "week"), "at").alias("e")).first()
        return None if row.e is None else (row.e.step, (row.e.year, row.e.week))

    def add(self, step: str) -> tuple[int, int]:
        marker = tuple(incremental.latest_period(self.store.chart()).first())
        entry = self.store.spark.createDataFrame([(step, *marker, datetime.now(timezone.utc))], _ENTRY)
        entry.coalesce(1).write.mode("append").parquet(self.path)
        return marker


def _restore_releases(store: Store, published: DataFrame) -> None:
    """Take over published releases that the store lacks or has older details of."""
    stored = store.releases_with_times()
    if stored is not None:
        known = stored.select("release_id", F.col("details_fetched_at").alias("_known_at"))
        newer = F.col("_known_at").isNull() | (F.col("details_fetched_at") > F.col("_known_at"))
        published = published.join(known, "release_id", "left").where(newer).drop("_known_at")
    if not published.isEmpty():
        store.upsert_releases(published)


def startup_refresh(spark: SparkSession, store: Store, snapshot: str, crawl_pages: DataFrame, expected: int | None = None) -> DataFrame:
    """Bring ``store`` up to date from ``snapshot`` (a folder with ``chart`` and ``releases``, the latter with the
    time of their details) and ``crawl_pages``; returns what each stored release has and where it comes from.

    While the chart holds fewer than ``expected`` rows (by default those of the snapshot) no page is read. Only chart rows
    later than the latest stored week are added; rejected ones go to the quarantine. Details from pages replace
    older ones only. Running it again without news changes nothing.
    """
    journal, published = Journal(store), spark.read.schema(RELEASES).parquet(os.path.join(snapshot, "releases"))
    restored = restore_snapshot(spark, store, snapshot)
    _restore_releases(store, published)
    if restored or journal.last(RESTORED) is None:
        journal.add(RESTORED)
    if is_loaded(store, snapshot_rows(spark, snapshot) if expected is None else expected):
        last = journal.last(BEGUN, DONE)
        later_than = last[1] if last is not None and last[0] == BEGUN else journal.add(BEGUN)
        apply_pages(store, crawl_pages, later_than)
        journal.add(DONE)
    return release_origins(store, published, journal.last(RESTORED)[1])


def release_origins(store: Store, published: DataFrame, restored_through: tuple[int, int]) -> DataFrame:
    """Per stored release: its chart weeks, how many came after ``restored_through``, the latest one, the film, and whether its
    details are those of ``published`` or newer ones from pages."""
    period = F.struct("year", "week")
    weeks = store.chart().groupBy("release_id").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.count_if(period > F.struct(*[F.lit(x).cast("int") for x in restored_through])).alias("weeks_added"),
        F.max(period).alias("last"),
    )
    stored = store.releases_with_times()
    stored = store.spark.createDataFrame([], RELEASES) if stored is None else stored
    details = stored.select("release_id", "title_id", "details_fetched_at").join(
        published.select("release_id", F.col("details_fetched_at").alias("_published_at")), "release_id", "left"
    )
    origin = F.when(F.col("details_fetched_at") == F.col("_published_at"), SNAPSHOT).otherwise(PAGES)
    return weeks.join(details.select("release_id", "title_id", origin.alias("details_from")), "release_id", "left").select(
        "release_id", "weeks", "weeks_added", F.col("last.year").alias("last_year"), F.col("last.week").alias("last_week"), "title_id", "details_from"
    )
