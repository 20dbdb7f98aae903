"""Row filters and the JSON Lines snapshot format."""

from __future__ import annotations

import os

from reelstat.operators import filters
from reelstat.sources.store import Store, export_snapshot, restore_snapshot

SCHEMA = (
    "release_id string, year int, title string, director struct<person_id: string, name: string>, "
    "main_cast array<struct<person_id: string, name: string, image_url: string>>"
)
ROWS = [
    ("r1", 2021, "Tour", ("d1", "Ann"), [("a1", "X", None), ("a2", "Y", None)]),
    ("r2", 2006, "tour", ("d2", "Bob"), []),
    ("r3", 2020, "Route", None, None),
]


def test_filters(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert [r.release_id for r in filters.filter_regex(df, "title", "ou").orderBy("release_id").collect()] == ["r1", "r2", "r3"]
    assert [r.release_id for r in filters.filter_regex(df, "title", "^T").collect()] == ["r1"]
    assert filters.filter_regex(df, "title", "").count() == 3
    assert [r.release_id for r in filters.filter_key(df, director__person_id="d2").collect()] == ["r2"]
    assert [r.release_id for r in filters.filter_key(df, release_id="r1", year=2021).collect()] == ["r1"]
    assert [r.release_id for r in filters.filter_array_member(df, "main_cast", "a2").collect()] == ["r1"]
    exploded = filters.explode_nested(df, "main_cast")
    assert sorted((r.release_id, r.item.person_id) for r in exploded.collect()) == [("r1", "a1"), ("r1", "a2")]
    assert [r.release_id for r in filters.filter_year(df, 2020).collect()] == ["r3"]
    assert filters.filter_year(df, 2000).count() == 3


def test_json_snapshot_round_trip(spark, sf0001, scratch):
    from reelstat.sources.tables import Tables

    t = Tables(spark, sf0001)
    folder = os.path.join(scratch, "snap")
    manifest = {r.table_name: r.row_count for r in export_snapshot(spark, {"chart": t.chart}, folder, fmt="json").collect()}
    assert manifest == {"chart": t.chart.count()}
    store = Store(spark, os.path.join(scratch, "store"))
    assert restore_snapshot(spark, store, folder, fmt="json")
    got = sorted(tuple(r) for r in store.chart().collect())
    assert got == sorted(tuple(r) for r in t.chart.collect())
