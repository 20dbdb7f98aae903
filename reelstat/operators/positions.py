"""Distributed 1, 2, 3, ... numbering of sorted rows.

``row_number()`` over a window without ``partitionBy`` moves every row into one task,
and a window partitioned by a hot key does the same for that key. Here the rows are
range-partitioned on the full sort key instead (a hot group spans many partitions),
sorted within each partition, and numbered locally; each partition's offset is the
number of rows in the partitions before it. The offsets table has one row per partition,
a bound that does not grow with the data, so it is broadcast.

The sort key must be total (end with a unique tie-breaker): the numbering is then the
same on every run and after any task retry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.session import checkpointed

_PART, _ROW, _FIRST, _COUNT, _OFFSET, _GLOBAL, _START = (
    "_pos_part", "_pos_row", "_pos_first", "_pos_count", "_pos_offset", "_pos_global", "_pos_start",
)


def _global_numbering(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.withColumn(_PART, F.spark_partition_id()).withColumn(_ROW, F.monotonically_increasing_id())
    # Both branches below must see the same rows in the same partitions. Two branches of one
    # plan may each get their own range bounds, so the numbered rows are written once.
    tagged = checkpointed(tagged)
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_COUNT), F.min(_ROW).alias(_FIRST))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, _FIRST, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET))
    return tagged.join(F.broadcast(offsets), _PART).withColumn(
        _GLOBAL, F.col(_OFFSET) + F.col(_ROW) - F.col(_FIRST) + 1
    ).drop(_PART, _ROW, _FIRST, _OFFSET)


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order`` (within each ``partition_by`` group).

    Per-group numbers are global numbers minus the group's first global number; that
    per-group table is joined back by key (broadcast at run time when small, otherwise
    a skew-aware sort-merge join).
    """
    keys = [F.col(k).asc() for k in partition_by]
    numbered = _global_numbering(df, keys + list(order))
    if not partition_by:
        return numbered.withColumn(name, F.col(_GLOBAL).cast("int")).drop(_GLOBAL)
    renamed = {k: f"_pos_key_{i}" for i, k in enumerate(partition_by)}
    starts = numbered.groupBy(*partition_by).agg(F.min(_GLOBAL).alias(_START))
    starts = starts.select(*[F.col(k).alias(v) for k, v in renamed.items()], _START)
    # NULL is a group of its own, so the keys are matched null-safely.
    matched = [numbered[k].eqNullSafe(starts[v]) for k, v in renamed.items()]
    return (
        numbered.join(starts, matched)
        .withColumn(name, (F.col(_GLOBAL) - F.col(_START) + 1).cast("int"))
        .drop(_GLOBAL, _START, *renamed.values())
    )


def ranked(df: DataFrame, order: Sequence[Column], limit: int | None = None) -> DataFrame:
    """All rows numbered in ``order``, or only the first ``limit`` (then nothing else is sorted)."""
    return with_position(df, order) if limit is None else top_k(df, order, limit)


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered; planned as a take-ordered top-k."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
