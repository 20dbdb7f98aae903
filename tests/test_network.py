"""Co-star network queries against brute force on small graphs, and the approximate
yearly aggregates against exact answers."""

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import functions as F

from reelstat.plans import network

RELEASES_SCHEMA = "release_id string, full_cast array<struct<person_id: string, name: string, role: string, image_url: string>>"


def _releases(spark, casts: dict[str, list[str | None]]):
    rows = [(rid, [(p, p or "spacer", None, None) for p in people]) for rid, people in casts.items()]
    df = spark.createDataFrame(rows, RELEASES_SCHEMA)
    return df.withColumn("main_cast", F.array().cast("array<struct<person_id: string, name: string, image_url: string>>")).withColumn(
        "director", F.lit(None).cast("struct<person_id: string, name: string>")
    )


def _graph(seed: int, films: int, people: int):
    rng = random.Random(seed)
    casts = {f"rl{i}": [f"nm{rng.randrange(people)}" for _ in range(rng.randint(1, 5))] for i in range(films)}
    casts["rl_hub"] = [f"nm{i}" for i in range(0, people, 3)] + ["nm0"]  # a large cast, one person twice
    casts["rl_alone"] = ["nm_solo", None]
    return casts


def _brute(casts):
    by_p = collections.defaultdict(set)
    for rid, ps in casts.items():
        for p in ps:
            if p is not None:
                by_p[p].add(rid)
    return by_p


@pytest.mark.parametrize("seed", [1, 2])
def test_degrees_components_and_distances(spark, seed):
    casts = _graph(seed, 40, 60)
    releases = _releases(spark, casts)
    by_p = _brute(casts)
    members = {rid: {p for p in ps if p} for rid, ps in casts.items()}

    degrees = {r.person_id: (r.films, r.costars) for r in network.costar_degrees(releases).collect()}
    assert degrees == {p: (len(rs), len(set().union(*(members[r] for r in rs)) - {p})) for p, rs in by_p.items()}

    parent = {p: p for p in by_p}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for ps in members.values():
        ps = sorted(ps)
        for q in ps[1:]:
            a, b = find(ps[0]), find(q)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for p in by_p:
        groups[find(p)].append(p)
    expected = {p: (min(g), len(g)) for g in groups.values() for p in g}
    got = {r.person_id: (r.component_id, r.component_size) for r in network.costar_components(releases).collect()}
    assert got == expected

    source = "nm0"
    dist, frontier, level = {source: 0}, [source], 0
    while frontier:
        level += 1
        nxt = []
        for p in frontier:
            for r in by_p[p]:
                for q in members[r]:
                    if q not in dist:
                        dist[q] = level
                        nxt.append(q)
        frontier = nxt
    got = {r.person_id: r.distance for r in network.degrees_of_separation(releases, source).collect()}
    assert got == dist
    assert network.degrees_of_separation(releases, "nm_nobody").count() == 0
