"""Mixing sources to target weights: how many times each document enters a training mix.

Every source has a weight and its words; the mix has a word budget. Budgets are shared by
weight, but a source repeats at most ``max_repeats`` times: what it can't use is shared
again among the rest. A document is taken floor(rate) times, plus once more with the
probability of the rate's fraction, drawn from a hash of its doc_id, so reruns agree and no
state is shared between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.names import free_names
from reelstat.operators.positions import with_position
from reelstat.session import checkpointed

WEIGHTS = (3.0, 1.0, 2.0)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2.0
SEED = 17

# A word is a run of characters other than ASCII white space.
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = BUDGET_SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` from rows ``(source, size)``.

    Sources in code point order (null last) take ``weights`` in turn. The budget is ``share``
    of all words. Sources whose share exceeds ``max_repeats`` times their size stop there; the
    water level of the others is raised until none exceeds it. Each pass is one aggregate with a
    single result row, and at least one more source is full after it.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = with_position(sources, [F.asc_nulls_last("source")])
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("position") - 1) % len(weights))
    weighted = checkpointed(placed.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * max_repeats).alias("most")))
    budget = share * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, F.col("weight") * F.lit(0.0) >= F.col("most")
    while True:
        used, open_weight = weighted.agg(
            F.sum(F.when(full, F.col("most")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        risen = (budget - used) / open_weight if open_weight else level
        if risen <= level:
            break
        level = risen
        full = F.col("weight") * F.lit(level) >= F.col("most")
    return weighted.select("source", "source_size", F.least(F.col("weight") * F.lit(level), "most").alias("target"))


def _copies(rate: Column, seed: int) -> Column:
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(2**53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def mix(documents: DataFrame, seed: int = SEED, **shares) -> DataFrame:
    """Per document: doc_id, source, size (words), source_size, target (words the mix wants from
    its source), copies and taken (copies times size).

    Null text has no words. A source without words has target 0, and each of its documents is
    taken once, which adds no words. Rows with one doc_id share one draw; a null source is a
    source of its own.
    """
    sizes = checkpointed(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = source_targets(sizes, **shares).withColumnRenamed("source", "_source")
    # An inner join on the source alone: a source with a third of all rows is split at run time.
    joined = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    return joined.select("doc_id", "source", "size", "source_size", "target", _copies(rate, seed).alias("copies")).withColumn(
        "taken", F.col("copies") * F.col("size")
    )


def mixed_documents(documents: DataFrame, seed: int = SEED, **shares) -> DataFrame:
    """The mix itself: every document repeated as often as :func:`mix` takes it, all columns kept,
    whatever their names."""
    columns = documents.columns
    sizes = checkpointed(documents.select("source", word_count(F.col("text")).alias("size")))
    source, rate, copy = free_names(documents, "mix_source", "mix_rate", "mix_copy")
    targets = source_targets(sizes, **shares).select(
        F.col("source").alias(source),
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0).alias(rate),
    )
    joined = documents.join(targets, F.col("source").eqNullSafe(F.col(source)))
    copies = F.array_repeat(F.lit(0), _copies(F.col(rate), seed).cast("int"))
    return joined.withColumn(copy, F.explode(copies)).select(*columns)
