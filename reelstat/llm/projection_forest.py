"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors of a label again and again at the median of a random direction,
until leaves hold at most ``LEAF_ROWS``. Vectors within ``SPILL`` of a split go to both sides, so
close vectors are seldom parted, and several trees make up for the rest. A node too dense for a
direction to halve is left whole; leaves that stay large are cut into blocks, and every pair
of blocks is compared. Inside a leaf all cosines are computed; each linked pair is counted in
the first leaf that both vectors share, so no pairs leave the task, only counts and groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.vectors import is_finite, matrix
from reelstat.operators.components import connected_components
from reelstat.session import checkpointed

COSINE = 0.93
TREES = 6
LEAF_ROWS = 1024
SPILL = 0.24  # in standard deviations of a random unit vector's place, which narrow as dimensions grow
EXTRA_LEVELS = 3


def _projections(trees: int, levels: int):
    """Each unit vector's place along the random direction of each tree and level, in units of
    one over the root of its dimensions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [None] * batch.num_rows
            sizes = np.array([len(v) for v in batch.column("vector")])
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                x = matrix(batch.column("vector").take(pa.array(own)))
                directions = np.random.default_rng(int(size)).normal(size=(size, trees * levels))
                directions /= np.linalg.norm(directions, axis=0)
                places = (x / np.linalg.norm(x, axis=1, keepdims=True)) @ directions * math.sqrt(size)
                for i, p in zip(own, places.reshape(len(own), trees, levels).tolist()):
                    out[i] = p
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("space"), pa.array(out, pa.list_(pa.list_(pa.float64())))], ["node", "space", "places"])

    return run


def _leaves(classes: DataFrame, trees: int) -> DataFrame:
    """``(node, leaf)``: every leaf that a vector is in, over all trees."""
    largest = classes.groupBy("space").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    levels = max(0, math.ceil(math.log2(max(1, largest / LEAF_ROWS)))) + EXTRA_LEVELS if largest > LEAF_ROWS else 0
    if not levels:
        return classes.select("node", F.xxhash64("space").alias("leaf"))
    placed = classes.mapInArrow(_projections(trees, levels), "node bigint, space string, places array<array<double>>")
    rows = checkpointed(placed.select("node", F.posexplode("places").alias("tree", "place")).join(classes.select("node", "space"), "node").select("node", "place", F.xxhash64("space", "tree").alias("leaf")))
    for level in range(levels):
        at = F.get("place", F.lit(level))
        cuts = rows.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(at, [0.25, 0.5, 0.75]).alias("q"))
        # Both sides keep at most three quarters, or this direction does not split the node.
        cuts = cuts.where(F.col("n") > LEAF_ROWS).where("q[1] - q[0] > {0} and q[2] - q[1] > {0}".format(SPILL)).select("leaf", F.col("q")[1].alias("cut"))
        below = F.when(at <= F.col("cut") + SPILL, F.xxhash64("leaf", F.lit(level), F.lit(0)))
        above = F.when(at >= F.col("cut") - SPILL, F.xxhash64("leaf", F.lit(level), F.lit(1)))
        sides = F.when(F.col("cut").isNull(), F.array("leaf")).otherwise(F.array_compact(F.array(below, above)))
        rows = checkpointed(rows.join(cuts, "leaf", "left").select("node", "place", F.explode(sides).alias("leaf")))
    return rows.select("node", "leaf")


def _linked(cosine: float):
    """Links inside one tile of one leaf: per vector their number, and the least id of its group."""

    def run(table: pa.Table) -> pa.Table:
        node, times, part, crossed, leaf = (table.column(c).to_numpy() for c in ("node", "times", "part", "crossed", "leaf"))
        x = matrix(table.column("vector"))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        lists = table.column("leaves").to_pylist()
        leaves = np.full((len(node), max(map(len, lists))), np.iinfo(np.int64).max)
        for i, own in enumerate(lists):
            leaves[i, : len(own)] = own
        links, group = np.zeros(len(node), np.int64), node.copy()
        pairs = []
        for i in range(0, len(node), 256):
            a, b = np.nonzero(x[i : i + 256] @ x.T >= cosine)
            a += i
            own = (a < b) & (~crossed[a] | (part[a] != part[b]))
            a, b = a[own], b[own]
            pairs.append((a, b))
            # Was the pair counted in a leaf with a smaller number?
            before = np.zeros(len(a), bool)
            for k in range(leaves.shape[1]):
                shared = leaves[a, k]
                early = shared < leaf[0]
                before[early] |= (leaves[b[early]] == shared[early, None]).any(axis=1)
            np.add.at(links, a[~before], times[b[~before]])
            np.add.at(links, b[~before], times[a[~before]])
        a, b = (np.concatenate(p) for p in zip(*pairs))
        while True:
            last = group.copy()
            np.minimum.at(group, a, last[b])
            np.minimum.at(group, b, last[a])
            if (group == last).all():
                break
        return pa.table([pa.array(c, pa.int64()) for c in (node, links, group)], ["node", "links", "group"])

    return run


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = COSINE, trees: int = TREES) -> DataFrame:
    """Per vector: vec_id, n_links, component_id (the least vec_id reachable by links) and kept.

    Only vectors of one label and one length are compared. Vectors that are null, all zero, or
    hold null or non-finite components link with nothing, and neither do those without a label.
    Equal vectors are compared once and counted each. Other columns are ignored.
    """
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    usable = is_finite(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(usable, F.when(square > 0, F.col("embedding"))).alias("vector"), F.concat_ws(":", F.size("embedding"), "label").alias("space"))
    classes = checkpointed(rows.where("vector is not null").groupBy("space", "vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("times")))
    leaves = _leaves(classes, trees).distinct()
    held = checkpointed(leaves.groupBy("node").agg(F.sort_array(F.collect_list("leaf")).alias("leaves")))
    sizes = leaves.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"))
    k = F.ceil(F.col("n") / (2 * LEAF_ROWS)).cast("int")
    tiles = (
        held.select("node", "leaves", F.explode("leaves").alias("leaf"))
        .join(sizes.where("n > 1").select("leaf", k.alias("k")), "leaf")
        .withColumn("part", F.pmod(F.xxhash64("node"), "k").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("k") - 1)))
        .select("node", "leaves", "leaf", "part", (F.col("part") != F.col("other")).alias("crossed"), F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
        .join(classes.select("node", "times", "vector"), "node")
    )
    found = checkpointed(tiles.groupBy("leaf", "i", "j").applyInArrow(_linked(cosine), "node bigint, links bigint, group bigint"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("group").alias("b")))
    named = classes.join(links, "node", "left").join(groups, "node", "left").select(
        F.col("space").alias("_space"), F.col("vector").alias("_vector"), (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("links"), F.coalesce("component", "node").alias("component")
    )
    joined = rows.join(named, (F.col("space") == F.col("_space")) & (F.col("vector") == F.col("_vector")), "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
