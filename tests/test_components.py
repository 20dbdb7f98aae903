"""Connected components against a union-find written out in Python."""

from __future__ import annotations

import random

from reelstat.operators.components import connected_components


def brute_force(edges):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent if root(x) != x}


def components(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    return {r.node: r.component for r in found.collect()}


def test_random_graph_with_loops_repeats_and_nulls(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    edges += edges[:20] + [(5, 5), (None, 4), (7, None)]
    assert components(spark, edges) == brute_force(edges)


def test_long_chain_and_empty_table(spark):
    order = list(range(2000))
    random.Random(1).shuffle(order)
    chain = list(zip(order, order[1:]))
    assert components(spark, chain) == {x: 0 for x in range(1, 2000)}
    assert components(spark, []) == {}
