"""Laws of the stored tables and streaming jobs: reruns and replays change nothing,
restarts lose nothing, and streamed results equal the batch results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelstat.operators import cleaning
from reelstat.schemas import RAW_CHART, RAW_CHART_COLUMNS, RELEASES
from reelstat.sources.store import Store, _release_bucket, export_snapshot, raw_fingerprint, record_last_seen, restore_snapshot
from reelstat.sources.tables import Tables
from reelstat.streaming import jobs as streams
from tests.compare import made_up, normalize


def _rows(df):
    return sorted(normalize(r) for r in df.collect())


def _split_by_time(spark, source_dir, name, target_dir, parts):
    """Copy a raw table as ``parts`` files written one after another in fetch order."""
    df = spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))
    bounds = df.select(F.percentile_approx(F.col("fetched_at").cast("long"), [i / parts for i in range(1, parts)]))
    cuts = bounds.first()[0]
    ts = F.col("fetched_at").cast("long")
    out = os.path.join(target_dir, f"{name}.parquet")
    lows = [None, *cuts]
    highs = [*cuts, None]
    for lo, hi in zip(lows, highs):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (ts > lo)
        if hi is not None:
            cond = cond & (ts <= hi)
        df.filter(cond).coalesce(1).write.mode("append").parquet(out)
    return out


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def test_ingest_is_idempotent(spark, odd_dir, scratch):
    t = Tables(spark, odd_dir)
    store = Store(spark, scratch)
    store.ingest_raw(t.raw_chart())
    first = _rows(store.chart())
    quarantined = store.quarantine().count()
    store.ingest_raw(t.raw_chart().unionByName(t.raw_chart()))
    assert _rows(store.chart()) == first
    assert store.quarantine().count() == quarantined
    assert first == _rows(t.chart)
    keys = store.chart().groupBy("release_id", "year", "week").count()
    assert keys.filter("count > 1").count() == 0
    distinct_rejected = cleaning.rejected(cleaning.clean_chart_rows(t.raw_chart().dropDuplicates())).count()
    assert quarantined == distinct_rejected > 0


def test_appends_in_time_order_equal_one_load(spark, odd_dir, scratch):
    t = Tables(spark, odd_dir)
    store = Store(spark, scratch)
    raw = t.raw_chart()
    cuts = raw.select(F.percentile_approx(F.col("fetched_at").cast("long"), [0.25, 0.5, 0.75])).first()[0]
    ts = F.col("fetched_at").cast("long")
    lows, highs = [None, *cuts], [*cuts, None]
    for lo, hi in zip(lows, highs):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (ts > lo)
        if hi is not None:
            cond = cond & (ts <= hi)
        store.ingest_raw(raw.filter(cond))
    assert _rows(store.chart()) == _rows(t.chart)


def test_chart_stream_restart_equals_batch(spark, odd_dir, scratch):
    inputs = os.path.join(scratch, "in")
    _split_by_time(spark, odd_dir, "chart_rows", inputs, 4)
    store = Store(spark, os.path.join(scratch, "store"))
    checkpoint = os.path.join(scratch, "ckpt")
    streams.chart_stream_ingest(spark, inputs, store, checkpoint, max_files_per_trigger=1)
    first = _rows(store.chart())
    # A restart with the same checkpoint and no new files changes nothing.
    streams.chart_stream_ingest(spark, inputs, store, checkpoint, max_files_per_trigger=2)
    assert _rows(store.chart()) == first
    assert first == _rows(Tables(spark, odd_dir).chart)


def test_chart_stream_resumes_after_stop(spark, odd_dir, scratch):
    inputs = os.path.join(scratch, "in")
    table = os.path.join(inputs, "chart_rows.parquet")
    staged = os.path.join(scratch, "staged")
    _split_by_time(spark, odd_dir, "chart_rows", staged, 3)
    parts = sorted(p for p in os.listdir(os.path.join(staged, "chart_rows.parquet")) if p.endswith(".parquet"))
    os.makedirs(table)
    store = Store(spark, os.path.join(scratch, "store"))
    checkpoint = os.path.join(scratch, "ckpt")
    src = os.path.join(staged, "chart_rows.parquet")
    by_time = sorted(parts, key=lambda p: os.path.getmtime(os.path.join(src, p)))
    for part in by_time:
        os.link(os.path.join(src, part), os.path.join(table, part))
        streams.chart_stream_ingest(spark, inputs, store, checkpoint, max_files_per_trigger=1)
    assert _rows(store.chart()) == _rows(Tables(spark, odd_dir).chart)


def test_details_stream_equals_batch(spark, odd_dir, scratch):
    t = Tables(spark, odd_dir)
    inputs = os.path.join(scratch, "in")
    _split_by_time(spark, odd_dir, "detail_records", inputs, 3)
    store = Store(spark, os.path.join(scratch, "store"))
    store.ingest_raw(t.raw_chart())
    checkpoint = os.path.join(scratch, "ckpt")
    streams.details_stream_enrich(spark, inputs, store, checkpoint, max_files_per_trigger=1)
    assert _rows(store.releases()) == _rows(t.releases)
    # Replaying every record as a plain upsert changes nothing.
    streams.upsert_details(store, t.raw_details())
    assert _rows(store.releases()) == _rows(t.releases)


def test_weekly_stream_equals_batch(spark, odd_dir, scratch):
    t = Tables(spark, odd_dir)
    inputs = os.path.join(scratch, "in")
    _split_by_time(spark, odd_dir, "chart_rows", inputs, 3)
    store = Store(spark, os.path.join(scratch, "store"))
    totals = streams.WeeklyTotals(spark, os.path.join(scratch, "totals"))
    got = streams.weekly_gross_stream(spark, inputs, store, totals, os.path.join(scratch, "ckpt"), 1)
    batch = t.chart.groupBy("year", "week").agg(F.sum("gross").alias("gross"), F.count(F.lit(1)).alias("releases"))
    assert _rows(got) == _rows(batch)


def test_snapshot_round_trip_and_restore(spark, odd_dir, scratch):
    t = Tables(spark, odd_dir)
    snapshot = os.path.join(scratch, "snap")
    manifest = {r.table_name: r.row_count for r in export_snapshot(spark, {"chart": t.chart, "releases": t.releases}, snapshot).collect()}
    assert manifest == {"chart": t.chart.count(), "releases": t.releases.count()}
    assert _rows(spark.read.parquet(os.path.join(snapshot, "chart"))) == _rows(t.chart)

    store = Store(spark, os.path.join(scratch, "store"))
    store.append_rows(t.chart.filter("year <= 2014"))
    before = store.chart().count()
    record_last_seen(spark, store, before)
    assert restore_snapshot(spark, store, snapshot)
    after = _rows(store.chart())
    assert after == _rows(t.chart)
    # The same snapshot again: its count no longer exceeds the last seen one.
    assert not restore_snapshot(spark, store, snapshot)
    assert _rows(store.chart()) == after


def test_releases_versions_switch_after_commit(spark, odd_dir, scratch):
    t = Tables(spark, odd_dir)
    store = Store(spark, scratch)
    assert store.releases() is None
    store.ingest_raw(t.raw_chart())
    streams.upsert_details(store, t.raw_details())
    v1 = _rows(store.releases())
    streams.upsert_details(store, t.raw_details())
    assert _rows(store.releases()) == v1
    assert store.manifest.latest("releases")[0] == 1
    # One record fetched later makes a new version of one bucket; all others stay as they are.
    before = store.manifest.folders("releases")
    newer = t.raw_details().where(F.col("release_id") == v1[0][0]).limit(1)
    streams.upsert_details(store, newer.withColumns({"title": F.lit("new title"), "fetched_at": F.lit("2035-01-01").cast("timestamp")}))
    assert store.manifest.latest("releases")[0] == 2
    after = store.manifest.folders("releases")
    assert len([b for b in after if after[b] != before[b]]) == 1
    changed = _rows(store.releases())
    assert [a[2] for a, b in zip(changed, v1) if a != b] == ["new title"] and len(changed) == len(v1)


def test_rejected_rows_that_differ_in_which_field_is_missing_are_both_kept(spark):
    names = [c for c in RAW_CHART_COLUMNS if c != "fetched_at"]
    rows = [tuple(None if c in ("release_id", missing) else "1" for c in names) for missing in ("gross", "cum_gross")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in names)).withColumn("fetched_at", F.lit("2020-01-01").cast("timestamp"))
    assert df.select(raw_fingerprint()).distinct().count() == 2


def test_folder_left_by_a_stopped_run_blocks_nothing(spark, scratch):
    store = Store(spark, scratch)
    for rows in (3, 4):
        version, folder = store.manifest.next_version("releases")
        spark.range(9).write.parquet(os.path.join(store.releases_root, folder))  # never committed
        assert store.write_releases(spark.createDataFrame([(f"rl{i}",) for i in range(rows)], "release_id string")) == version
        assert store.releases_with_times().count() == rows


def _weeks_fetched_twice(spark):
    """Two rows per release and week, some without a time."""
    return made_up(
        spark, RAW_CHART, 400, release_id="concat('rl', id % 40)", year="2021", week="1 + id % 50", title="concat('Film ', id)",
        gross="concat('$', id)", cum_gross="concat('$', 2 * id)", fetched_at="if(id % 7 = 0, NULL, timestamp_seconds(1600000000 - id))",
    )


def test_updates_copy_other_releases_and_merge_their_files_at_times(spark, scratch, monkeypatch):
    monkeypatch.setattr("reelstat.sources.store.MERGED_EVERY", 4)
    store = Store(spark, scratch)
    store.write_releases(made_up(spark, RELEASES, 640, release_id="concat('rl', id)", title="concat('Film ', id)"))
    want = {r.release_id: r.title for r in store.releases().select("release_id", "title").collect()}
    changed, files = sorted(want)[0], []
    bucket = {r.release_id: r.b for r in store.releases().select("release_id", _release_bucket().alias("b")).collect()}[changed]
    for version in (2, 3, 4):
        row = store.releases_with_times().where(F.col("release_id") == changed).withColumn("title", F.lit(f"Title {version}"))
        assert store.upsert_releases(row) == version
        want[changed] = f"Title {version}"
        rows = store.releases().select("release_id", "title").collect()
        assert len(rows) == len(want) and {r.release_id: r.title for r in rows} == want
        files.append(len(store.releases_with_times([bucket]).inputFiles()))
    assert files[0] == 2 and files[-1] == 1


def test_only_snapshots_with_repeated_keys_are_deduplicated(spark, scratch, monkeypatch):
    chart = cleaning.chart_from_raw(_weeks_fetched_twice(spark))
    rows = _rows(chart)
    export_snapshot(spark, {"chart": chart}, scratch + "/unique")
    export_snapshot(spark, {"chart": chart.unionByName(chart)}, scratch + "/twice")
    restore_snapshot(spark, Store(spark, scratch + "/a"), scratch + "/twice")
    assert _rows(Store(spark, scratch + "/a").chart()) == rows
    monkeypatch.setattr(cleaning, "first_arrival_per_key", None)
    restore_snapshot(spark, Store(spark, scratch + "/b"), scratch + "/unique")
    assert _rows(Store(spark, scratch + "/b").chart()) == rows


def test_first_arrivals_are_those_of_the_stored_chart(spark):
    raw = _weeks_fetched_twice(spark)
    want = cleaning.chart_from_raw(raw).select(*cleaning.CHART_KEY, "fetched_at")
    assert _rows(cleaning.first_arrivals(raw)) == _rows(want)
