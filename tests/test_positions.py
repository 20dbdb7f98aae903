"""Distributed numbering equals a brute-force sort, for any partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reelstat.operators.positions import ranked, top_k, with_position


def _rows(seed: int, n: int):
    rng = random.Random(seed)
    # Repeated measures and a hot group exercise ties and skew.
    return [
        (f"k{i:05d}", rng.choice(["hot", "hot", "hot", "a", "b", "c", None]), rng.randint(-5, 5) if i % 7 else None)
        for i in range(n)
    ]


@pytest.mark.parametrize("seed,n,parts", [(1, 1, 1), (2, 50, 3), (3, 997, 8), (4, 0, 2)])
def test_global_positions(spark, seed, n, parts):
    rows = _rows(seed, n)
    df = spark.createDataFrame(rows, "id string, grp string, v int").repartition(parts)
    got = {r.id: r.position for r in with_position(df, [F.desc_nulls_last("v"), F.asc("id")]).collect()}
    order = sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(order)}


@pytest.mark.parametrize("seed,n", [(5, 400), (6, 3)])
def test_positions_within_groups(spark, seed, n):
    rows = _rows(seed, n)
    df = spark.createDataFrame(rows, "id string, grp string, v int").repartition(5)
    out = with_position(df, [F.asc_nulls_first("v"), F.asc("id")], name="pos", partition_by=["grp"]).collect()
    got = {r.id: r.pos for r in out}
    expected = {}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2] is not None, r[2] or 0, r[0]))
        expected.update({r[0]: i + 1 for i, r in enumerate(members)})
    assert got == expected


def test_top_k(spark):
    df = spark.createDataFrame([(f"d{i}", i % 4) for i in range(20)], "d string, g int")
    got = [(r.position, r.d) for r in top_k(df, [F.desc("g"), F.asc("d")], 3).orderBy("position").collect()]
    assert got == [(1, "d11"), (2, "d15"), (3, "d19")]


def test_positions_without_exchange_reuse(spark):
    rows = _rows(7, 300)
    df = spark.createDataFrame(rows, "id string, grp string, v int").repartition(4)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {r.id: r.position for r in with_position(df, [F.asc_nulls_first("v"), F.asc("id")]).collect()}
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")
    order = sorted(rows, key=lambda r: (r[2] is not None, r[2] or 0, r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(order)}


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_every_row_is_numbered_once_over_many_partitions(spark, coalesce):
    """Columns outside the sort key must not change which partition a row is counted in."""
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        n = 120_000
        df = spark.range(n).select(F.hash("id").alias("v"), "id", F.repeat(F.lit("x"), 60).alias("other"))
        rows = with_position(df, [F.desc("v"), F.asc("id")]).select("position", "v", "id", "other").toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    rows = rows.sort_values("position")
    assert rows.position.tolist() == list(range(1, n + 1))
    assert rows.id.nunique() == n
    assert rows.v.is_monotonic_decreasing


def test_limited_ranking_is_the_head_of_the_full_one(spark):
    df = spark.range(500).selectExpr("id", "id % 7 as score")
    order = [F.desc("score"), F.asc("id")]
    assert ranked(df, order, 20).sort("position").collect() == ranked(df, order).where("position <= 20").sort("position").collect()
