"""Exact top-k search by inner product with M-trees.

Vectors get one more component that makes all of them equally long; the nearest vectors by
Euclidean distance are then those with the highest inner product, and distance is a metric.
Rows are dealt out to trees of bounded size. A tree's nodes are pages with a centre, a covering
radius and the distance to the parent's centre. A query visits the pages of each tree by their
least possible distance and stops when none can improve its k best; the stored distances
rule out pages and rows by the triangle inequality before any distance is computed. The best
of all trees are merged at the end.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.vectors import is_finite, matrix
from reelstat.session import checkpointed

SCALE = 1024
TREE_ROWS = 4096
QUERY_ROWS = 4096
PAGE_ROWS = 128
FANOUT = 12
_SLACK = 1e-3  # above rounding errors of distances, so that ties are never cut off


@dataclass
class _Page:
    """Rows (of a leaf) or child pages, each with its distance to this page's centre."""

    centre: np.ndarray
    to_centre: np.ndarray
    rows: np.ndarray | None = None
    children: list[_Page] | None = None
    centres: np.ndarray | None = None
    radii: np.ndarray | None = None


class MTree:
    """``points``: integer vectors with the evening component appended."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points = ids, points
        self._rng = np.random.default_rng(1)
        self.root = self._build(np.arange(len(ids)), points[0])

    def _distances(self, rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.points[rows] - centre) ** 2).sum(axis=1))

    def _build(self, rows: np.ndarray, centre: np.ndarray) -> _Page:
        if len(rows) <= PAGE_ROWS:
            return _Page(centre, self._distances(rows, centre), rows=rows)
        pivots = self.points[self._rng.choice(rows, FANOUT, replace=False)]
        near = np.stack([self._distances(rows, p) for p in pivots]).argmin(axis=0)
        if np.bincount(near).max() == len(rows):  # equal vectors: any even split will do
            near = np.arange(len(rows)) % FANOUT
        kept = np.unique(near)
        parts = [rows[near == i] for i in kept]
        centres = pivots[kept]
        radii = np.array([self._distances(part, c).max() for part, c in zip(parts, centres)])
        children = [self._build(part, c) for part, c in zip(parts, centres)]
        return _Page(centre, np.sqrt(((centres - centre) ** 2).sum(axis=1)), None, children, centres, radii)

    def search(self, query: np.ndarray, own_id: int, k: int) -> list[tuple[int, int]]:
        """The k best ``(-score, id)``, ties to smaller ids, without ``own_id``."""
        length = float(query @ query) + float(self.points[0] @ self.points[0])
        best: list[tuple[int, int]] = []
        reach = math.inf
        root = math.sqrt(((query - self.root.centre) ** 2).sum())
        heap = [(0.0, 0, root, self.root)]
        n = 0
        while heap and heap[0][0] <= reach:
            _, _, to_page, page = heapq.heappop(heap)
            gap = np.abs(page.to_centre - to_page)
            if page.children is None:
                rows = page.rows[gap <= reach]
                scores = np.rint(self.points[rows, :-1] @ query[:-1]).astype(np.int64)
                ids = self.ids[rows]
                best = sorted(best + [x for x in zip((-scores).tolist(), ids.tolist()) if x[1] != own_id])[:k]
                if len(best) == k:
                    reach = math.sqrt(max(0.0, length + 2 * best[-1][0])) + _SLACK
                continue
            open_ = np.flatnonzero(gap - page.radii <= reach)
            distances = np.sqrt(((page.centres[open_] - query) ** 2).sum(axis=1))
            for i, d in zip(open_.tolist(), distances.tolist()):
                if d - page.radii[i] <= reach:
                    n += 1
                    heapq.heappush(heap, (max(0.0, d - page.radii[i]), n, d, page.children[i]))
        return best


def _searched(k: int, longest: float):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and queries.num_rows:
            points = matrix(rows.column("vector"))
            evened = np.sqrt(np.maximum(longest - (points**2).sum(axis=1), 0.0))
            tree = MTree(rows.column("vec_id").to_numpy(), np.c_[points, evened])
            for own, query in zip(queries.column("vec_id").to_pylist(), matrix(queries.column("vector"))):
                found += [(own, i, -s) for s, i in tree.search(np.r_[query, 0.0], own, k)]
        columns = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return run


def top_k(embeddings: DataFrame, is_query: Column, k: int = 10, scale: int = SCALE) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k highest inner products of each query row.

    Components count as ``floor(scale * x)``, so scores are exact integers. A query's own vec_id is
    no candidate; ties go to smaller ids; fewer rows than k give fewer results. Vectors that are
    null, empty or hold null or non-finite components take no part, nor do rows without a
    vec_id; vectors meet others of their own length only. Other columns are ignored.
    """
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("double"))
    rows = embeddings.where(is_finite(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"), F.size("embedding").alias("size"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    rows = checkpointed(rows)
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    n, n_queries, longest = rows.agg(F.count(F.lit(1)), F.count_if("asks"), F.max(square)).first()
    trees, blocks = 1 + n // TREE_ROWS, 1 + n_queries // QUERY_ROWS
    # Both sides of the cogroup need keys of one type: an int and a bigint go to different partitions.
    tree, block = (F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in (trees, blocks))
    # Each tree meets each block of queries once.
    indexed = rows.select("vec_id", "vector", "size", tree.alias("tree"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = rows.where("asks").select("vec_id", "vector", "size", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), block.alias("block"))
    keys = ["size", "tree", "block"]
    pairs = indexed.groupBy(*keys).cogroup(asked.groupBy(*keys))
    found = pairs.applyInArrow(_searched(k, longest or 0.0), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

