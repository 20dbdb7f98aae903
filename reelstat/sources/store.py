"""The stored tables: chart (append-only, partitioned by year), its quarantine, and
versioned releases, plus snapshots.

Plain Parquet has no in-place update, so:

* ``chart`` only ever grows: a write appends the accepted rows whose key is not stored
  yet, which makes every write idempotent (replays and reruns add nothing).
* rejected rows go to a quarantine, keyed by a fingerprint of the raw row so a replay
  does not add them twice.
* ``releases`` is kept in hash buckets. An update rewrites only the buckets it touches, into
  a new folder; they become current when the manifest names them, in one append after the
  data is committed. Readers take each bucket's latest folder named in the manifest, so a
  half-written version is never read.
* what each release earned in each year is stored too, and brought up to date by every append
  (see ``reelstat.sources.takings``).
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.operators import cleaning, revenue
from reelstat.schemas import CHART, CHART_COLUMNS, RAW_CHART_COLUMNS, RELEASE_COLUMNS, RELEASES
from reelstat.session import checkpointed
from reelstat.sources.takings import YearlyTakings

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("folder", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)

# Fixed for the life of a store: a release's bucket follows from its ID and this number.
RELEASE_BUCKETS = 64
# Updates of up to so many releases leave the others of their buckets in files of their own; every
# so many versions the files of a bucket are merged, so that their number stays bounded.
FEW_RELEASES = 1_000_000
MERGED_EVERY = 16


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet dataset has been committed at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        # Any other failure, say of the storage, must not pass for an empty store.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def raw_fingerprint(prefix: str = "") -> F.Column:
    """Identity of a raw chart row: a digest of every raw column and the fetch time, in which a
    missing value differs from any other value."""
    row = F.struct(*[F.col(prefix + c).alias(c) for c in [*RAW_CHART_COLUMNS, "fetched_at"]])
    return F.sha2(F.to_json(row, {"ignoreNullFields": "false"}), 256)


class Manifest:
    """Append-only log of committed table versions and their row counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.path)

    def latest(self, table_name: str) -> tuple[int, int] | None:
        """``(version, row_count)`` of the newest committed version (one row)."""
        row = (
            self.read()
            .filter(F.col("table_name") == table_name)
            .agg(F.max(F.struct("version", "row_count")).alias("v"))
            .first()
        )
        return None if row is None or row.v is None else (row.v.version, row.v.row_count)

    def folder(self, table_name: str) -> str | None:
        """Name of the folder that holds the newest committed version."""
        newest = F.max(F.struct("version", F.coalesce("folder", F.concat(F.lit("version="), F.col("version").cast("string")))))
        row = self.read().filter(F.col("table_name") == table_name).agg(newest.alias("v")).first()
        return None if row is None or row.v is None else row.v[1]

    def next_version(self, table_name: str) -> tuple[int, str]:
        """The next version and a folder name of its own for this attempt: a run that stopped
        between its data and its manifest row leaves a folder that nothing reads or trips over."""
        latest = self.latest(table_name)
        version = 1 if latest is None else latest[0] + 1
        return version, self.attempt_folder(version)

    @staticmethod
    def attempt_folder(version: int) -> str:
        return f"version={version}-{uuid.uuid4().hex[:12]}"

    def folders(self, table_name: str) -> dict[int, str | None]:
        """The folder of each bucket's newest committed version (none for an emptied bucket)."""
        newest = F.max(F.struct("version", "folder"))
        rows = self.read().filter(F.col("table_name") == table_name).groupBy("bucket").agg(newest.alias("v")).collect()
        return {r.bucket: r.v.folder for r in rows}

    def commit(self, table_name: str, version: int, row_count: int | None, folder: str | None) -> None:
        self._append([(table_name, version, row_count, folder, None)])

    def commit_buckets(self, table_name: str, version: int, buckets: dict[int, tuple[int | None, str | None]]) -> None:
        """Switch all ``buckets`` (row count, if known, and folder of each) at once."""
        self._append([(table_name, version, count, folder, bucket) for bucket, (count, folder) in sorted(buckets.items())])

    def _append(self, entries: list[tuple]) -> None:
        now = datetime.now(timezone.utc)
        rows = [(name, version, count, now, folder, bucket) for name, version, count, folder, bucket in entries]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


class Store:
    """Chart, quarantine and releases under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.chart_path = os.path.join(root, "chart")
        self.quarantine_path = os.path.join(root, "chart_quarantine")
        self.releases_root = os.path.join(root, "releases")
        self.manifest = Manifest(spark, os.path.join(root, "_manifest"))
        self.takings = YearlyTakings(spark, os.path.join(root, "yearly_takings"), self.manifest)

    # chart

    def chart(self) -> DataFrame:
        if not exists(self.spark, self.chart_path):
            return self.spark.createDataFrame([], CHART)
        return self.spark.read.parquet(self.chart_path).select(*CHART_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path)

    def ingest_raw(self, raw: DataFrame) -> None:
        """Type and validate raw rows, quarantine the rejected ones and store new keys
        (first arrival wins). Repeating it with the same input changes nothing.

        ``raw`` is read twice, which takes less than keeping every typed row: finding the rejected
        rows needs few columns. Callers persist rows that are costly to compute."""
        rejected = cleaning.rejected(cleaning.clean_chart_rows(raw, keep=(F.struct(*RAW_CHART_COLUMNS, "fetched_at").alias("raw"),)))
        self.quarantine_rows(
            rejected.select(raw_fingerprint("raw.").alias("fingerprint"), "reject_reason", F.col("raw").dropFields("fetched_at").alias("raw"), "fetched_at")
        )
        self.append_rows(cleaning.accepted(cleaning.clean_chart_rows(raw)))

    def quarantine_rows(self, rejected: DataFrame) -> None:
        fresh = rejected.dropDuplicates(["fingerprint"])
        if exists(self.spark, self.quarantine_path):
            fresh = fresh.join(self.quarantine().select("fingerprint"), "fingerprint", "left_anti")
        fresh.write.mode("append").parquet(self.quarantine_path)

    def append_rows(self, accepted_rows: DataFrame, repeats: bool = True) -> None:
        """Append typed, valid rows whose key is not stored; one row per new key. Rows known to
        have no ``repeats`` of a key are not compared with each other.

        Only the stored years that the new rows touch are read for the key check (the
        chart is partitioned by year, and a year list is bounded by the calendar), so a
        small batch never scans or shuffles the whole table's keys.
        """
        deduped = cleaning.first_arrival_per_key(accepted_rows) if repeats else accepted_rows
        if not exists(self.spark, self.chart_path):
            self.takings.announce()
            self._append_chart(deduped)
            self.takings.rebuild(self.chart())
            return
        deduped = deduped.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            years = [r.year for r in deduped.select("year").distinct().collect()]
            stored = self.chart().filter(F.col("year").isin(years)).select(*cleaning.CHART_KEY)
            new = deduped.join(stored, cleaning.CHART_KEY, "left_anti")
            summaries = checkpointed(revenue.year_summaries(new))
            current = self.takings.is_current()
            if not summaries.isEmpty():
                self.takings.announce()
                self._append_chart(new)
            if not current:
                self.takings.rebuild(self.chart())
            elif not summaries.isEmpty():
                self.takings.settle(summaries)
        finally:
            deduped.unpersist()

    def _append_chart(self, rows: DataFrame) -> None:
        # Balanced by year: few files for a small append, several for a year with many rows.
        rows.hint("rebalance", "year").write.mode("append").partitionBy("year").parquet(self.chart_path)

    # releases

    def releases_with_times(self, buckets: list[int] | None = None) -> DataFrame | None:
        """Stored releases with the time of their details, of all or some buckets; none before the first write."""
        folders = self.manifest.folders("releases")
        if not folders:
            return None
        paths = [os.path.join(self.releases_root, f) for b, f in sorted(folders.items()) if f and (buckets is None or b in buckets)]
        return self.spark.read.schema(RELEASES).parquet(*paths) if paths else self.spark.createDataFrame([], RELEASES)

    def releases(self) -> DataFrame | None:
        stored = self.releases_with_times()
        return None if stored is None else stored.select(*RELEASE_COLUMNS)

    def upsert_releases(self, rows: DataFrame) -> int:
        """Store ``rows`` (one per release) in place of the stored ones, rewriting only their buckets."""
        touched = [r.bucket for r in rows.select(_release_bucket().alias("bucket")).distinct().collect()]
        stored = self.releases_with_times(touched)
        if stored is None:
            return self.write_releases(rows)
        ids = rows.select("release_id")
        if ids.count() > FEW_RELEASES or (self.manifest.latest("releases")[0] + 1) % MERGED_EVERY == 0:
            return self._write_buckets(stored.join(ids, "release_id", "left_anti").unionByName(rows), touched)
        return self._write_buckets(rows, touched, kept=stored.join(F.broadcast(ids), "release_id", "left_anti"))

    def write_releases(self, rows: DataFrame) -> int:
        """Store ``rows`` in place of the whole table."""
        return self._write_buckets(rows, list(range(RELEASE_BUCKETS)))

    def _write_buckets(self, rows: DataFrame, buckets: list[int], kept: DataFrame | None = None) -> int:
        """Write ``buckets`` anew. ``kept`` rows come from files of single buckets and are copied without a shuffle."""
        version, folder = self.manifest.next_version("releases")
        path = os.path.join(self.releases_root, folder)
        placed = rows.withColumn("bucket", _release_bucket()).repartition("bucket")
        if kept is not None:
            placed = placed.unionByName(kept.withColumn("bucket", _release_bucket()))
        placed.write.mode("errorifexists").partitionBy("bucket").parquet(path)
        found = {}
        if exists(self.spark, path):
            found = {r.bucket: r["count"] for r in self.spark.read.parquet(path).groupBy("bucket").count().collect()}
        self.manifest.commit_buckets("releases", version, {b: (found.get(b, 0), f"{folder}/bucket={b}" if b in found else None) for b in buckets})
        return version


def _release_bucket() -> F.Column:
    return F.pmod(F.xxhash64("release_id"), F.lit(RELEASE_BUCKETS)).cast("int")


def export_snapshot(
    spark: SparkSession, tables: dict[str, DataFrame], folder: str, fmt: str = "parquet"
) -> DataFrame:
    """Write every row of each table to ``folder/<name>`` (Parquet, or ``json`` for JSON
    Lines), then a manifest of the row counts read back from what was written. Returns
    the manifest; it is written last, so a snapshot with a manifest is complete."""
    counts = []
    for name, df in tables.items():
        path = os.path.join(folder, name)
        df.write.mode("errorifexists").format(fmt).save(path)
        counts.append((name, spark.read.schema(df.schema).format(fmt).load(path).count()))
    manifest = spark.createDataFrame(counts, "table_name string, row_count bigint")
    manifest.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, "_manifest"))
    return spark.read.parquet(os.path.join(folder, "_manifest"))


RESTORE_STATE_SCHEMA = T.StructType([T.StructField("last_seen", T.LongType()), T.StructField("restored_at", T.TimestampType())])


def snapshot_rows(spark: SparkSession, snapshot: str, table_name: str = "chart") -> int:
    """Rows of a table by the snapshot's manifest."""
    rows = spark.read.parquet(os.path.join(snapshot, "_manifest")).filter(F.col("table_name") == table_name).select("row_count").first()
    return 0 if rows is None else rows.row_count


def restore_snapshot(spark: SparkSession, store: Store, snapshot: str, fmt: str = "parquet") -> bool:
    """Load a published snapshot into ``store`` when the store is empty or the
    snapshot's chart count exceeds the last count seen. Stored rows are never dropped:
    only keys not yet stored are appended. Returns whether anything was loaded."""
    state_path = os.path.join(store.root, "_restore_state")
    published_count = snapshot_rows(spark, snapshot)
    last_seen = None
    if exists(spark, state_path):
        last_row = spark.read.parquet(state_path).agg(F.max_by("last_seen", "restored_at").alias("v")).first()
        last_seen = last_row.v if last_row else None
    empty = not exists(spark, store.chart_path) or store.chart().isEmpty()
    if not empty and last_seen is not None and published_count <= last_seen:
        return False
    published = spark.read.schema(CHART).format(fmt).load(os.path.join(snapshot, "chart")).select(*CHART_COLUMNS)
    # A snapshot of a store repeats no key; seeing that takes less than carrying every row to its key.
    store.append_rows(published, repeats=cleaning.has_repeated_keys(published))
    state = spark.createDataFrame([(published_count, datetime.now(timezone.utc))], RESTORE_STATE_SCHEMA)
    state.coalesce(1).write.mode("append").parquet(state_path)
    return True


def record_last_seen(spark: SparkSession, store: Store, count: int) -> None:
    """Record the chart count the store is known to hold (for example after a load)."""
    state_path = os.path.join(store.root, "_restore_state")
    state = spark.createDataFrame([(count, datetime.now(timezone.utc))], RESTORE_STATE_SCHEMA)
    state.coalesce(1).write.mode("append").parquet(state_path)
