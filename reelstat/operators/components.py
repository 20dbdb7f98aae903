"""Connected components of a graph given as an edge table.

Each round points every node at the least neighbour of its neighbours (once over all
edges, once over edges to smaller nodes), which shortens paths geometrically: rounds grow
with the logarithm of the longest path, not with its length. Only per-node minima are
aggregated, so a node with very many edges is never gathered into one group, and both
half-steps are plain joins that adaptive execution can split. Each half-step is written to
the shared checkpoint folder, so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.session import checkpointed

EDGES_PER_PART = 100_000


def _large_star(stars: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the least node seen from it."""
    both = stars.select(F.col("high").alias("node"), F.col("low").alias("peer")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("high").alias("peer"))
    )
    least = both.groupBy("node").agg(F.min("peer").alias("_m")).select("node", F.least("node", "_m").alias("least"))
    up = both.where(F.col("peer") > F.col("node")).join(least, "node")
    return up.select(F.col("peer").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = stars.groupBy("high").agg(F.min("low").alias("least"))
    siblings = stars.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return siblings.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _packed(stars: DataFrame, edges: int) -> DataFrame:
    """Write a half-step's result in as many parts as its edges need, so that small graphs on
    large clusters don't pay for thousands of empty shuffle files in each round."""
    return checkpointed(stars.coalesce(1 + edges // EDGES_PER_PART))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for edges ``(a, b)``: component is the least node reachable.

    Nodes that are the least of their own component have no row. Loops, repeated edges and
    edges with a null end are ignored; an empty edge table gives an empty result.
    """
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    stars = checkpointed(stars)
    before = _fingerprint(stars)
    while before[0]:
        edges_left = before[0]
        stars = _packed(_small_star(_packed(_large_star(stars.coalesce(1 + edges_left // EDGES_PER_PART)), edges_left)), edges_left)
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
