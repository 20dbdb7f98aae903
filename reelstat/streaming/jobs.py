"""Structured Streaming jobs over raw chart rows and details records.

Each job reads its raw table as a file stream and hands every micro-batch to
``foreachBatch``, where the batch logic of the store runs: type, validate, deduplicate
against what is stored, and write. Progress is kept in a checkpoint folder, and every
batch write is idempotent (keys already stored are skipped, quarantine rows are keyed by
fingerprint, releases and totals are recomputed rather than incremented), so a batch
replayed after a crash or restart changes nothing. ``trigger(availableNow=True)``
processes what has arrived and stops; a long-running deployment uses a processing-time
trigger with the same code.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.operators import cleaning
from reelstat.schemas import RAW_CHART, RAW_DETAILS
from reelstat.sources.store import FEW_RELEASES, Manifest, Store, exists

WEEKLY_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("gross", T.LongType()),
        T.StructField("releases", T.LongType()),
    ]
)


def read_stream(spark: SparkSession, tables_dir: str, name: str, schema, max_files_per_trigger: int | None = None):
    """File stream over ``<tables_dir>/<name>.parquet``: a folder of part files, or a
    single file picked out of ``tables_dir`` by name."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def chart_stream_ingest(
    spark: SparkSession, tables_dir: str, store: Store, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw chart rows, as a stream, into the chart table (and quarantine)."""
    stream = read_stream(spark, tables_dir, "chart_rows", RAW_CHART, max_files_per_trigger)
    _run(stream, lambda batch, _id: store.ingest_raw(batch), checkpoint)
    return store.chart()


def upsert_details(store: Store, records: DataFrame) -> None:
    """Upsert typed details records into the releases table: per release the latest
    record wins, replacing the stored row only when strictly later. Only the buckets of
    those releases are rewritten; nothing is when no record is later than what is stored."""
    chart, typed = store.chart(), cleaning.clean_release_details(records)
    stored = store.releases_with_times()
    if stored is None:
        store.write_releases(cleaning.latest_details(typed, chart, keep_fetched_at=True))
        return
    previous = stored.select("release_id", F.col("details_fetched_at").alias("_old_at"))
    ids = records.select("release_id").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if ids.count() <= FEW_RELEASES:
            # Few releases are looked up where the tables lie, instead of moving both tables to them.
            chart, previous = (table.join(F.broadcast(ids), "release_id", "left_semi") for table in (chart, previous))
        candidates = cleaning.latest_details(typed, chart, keep_fetched_at=True)
        winners = candidates.join(previous, "release_id", "left").filter(
            F.col("_old_at").isNull() | (F.col("details_fetched_at") > F.col("_old_at"))
        ).drop("_old_at")
        winners = winners.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not winners.isEmpty():
                store.upsert_releases(winners)
        finally:
            winners.unpersist()
    finally:
        ids.unpersist()


def details_stream_enrich(
    spark: SparkSession, tables_dir: str, store: Store, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Details records, as a stream, upserted into the releases table."""
    stream = read_stream(spark, tables_dir, "detail_records", RAW_DETAILS, max_files_per_trigger)
    _run(stream, lambda batch, _id: upsert_details(store, batch), checkpoint)
    return store.releases()


class WeeklyTotals:
    """Per (year, week) takings and rows of the chart, kept as versioned snapshots."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.manifest = Manifest(spark, os.path.join(root, "_manifest"))

    def read(self) -> DataFrame:
        folder = self.manifest.folder("weekly_totals")
        if folder is None:
            return self.spark.createDataFrame([], WEEKLY_TOTALS_SCHEMA)
        return self.spark.read.parquet(os.path.join(self.root, folder))

    def refresh_weeks(self, store: Store, weeks: DataFrame) -> None:
        """Recompute the totals of ``weeks`` from the stored chart and swap them in.

        Totals are recomputed, never incremented, so replaying a batch cannot count a
        row twice. Only the touched years' chart partitions are read.
        """
        weeks = weeks.distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            years = [r.year for r in weeks.select("year").distinct().collect()]
            chart = store.chart().filter(F.col("year").isin(years))
            fresh = (
                chart.join(weeks, ["year", "week"], "left_semi")
                .groupBy("year", "week")
                .agg(F.sum("gross").alias("gross"), F.count(F.lit(1)).alias("releases"))
            )
            version, folder = self.manifest.next_version("weekly_totals")
            merged = self.read().join(weeks, ["year", "week"], "left_anti").unionByName(fresh)
            path = os.path.join(self.root, folder)
            merged.write.mode("errorifexists").parquet(path)
            self.manifest.commit("weekly_totals", version, self.spark.read.parquet(path).count(), folder)
        finally:
            weeks.unpersist()


def weekly_gross_stream(
    spark: SparkSession,
    tables_dir: str,
    store: Store,
    totals: WeeklyTotals,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Weekend takings per chart week, kept current as raw rows arrive (late rows update
    their own week; a key counts only at its first accepted arrival)."""

    def handle(batch: DataFrame, _id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            store.ingest_raw(batch)
            touched = cleaning.accepted(cleaning.clean_chart_rows(batch)).select("year", "week")
            totals.refresh_weeks(store, touched)
        finally:
            batch.unpersist()

    stream = read_stream(spark, tables_dir, "chart_rows", RAW_CHART, max_files_per_trigger)
    _run(stream, handle, checkpoint)
    return totals.read()


def store_has_chart(spark: SparkSession, store: Store) -> bool:
    return exists(spark, store.chart_path)
