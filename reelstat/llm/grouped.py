"""Groups too large for one task: regrouped Arrow batches and rankings in two steps."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SHARDS = 64


def gathered(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal keys next to each other in one partition."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables holding one or more complete groups of ``key`` (integers, no nulls).

    The batches must come from :func:`gathered`. Only the group that a batch ends in is held
    back, so memory is bounded by one batch and one group.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        changes = (keys != keys[-1]).nonzero()[0]
        cut = int(changes[-1]) + 1 if len(changes) else 0
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def best_of_each(df: DataFrame, group: str, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their ``rank`` from 1 on.

    One group may hold most rows: the best of each of its shards come first, then the best of those.
    """
    shard = F.pmod(F.xxhash64(*df.columns), F.lit(_SHARDS))
    for keys in ((group, shard), (group,)):
        df = df.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return df
