"""The co-star network: people linked when they share a cast credit on one release.

* Degrees: exact, from the distinct pairs within each film's cast. A cast has a few hundred
  people at most, so pairs stay in proportion to the credits; they are joined by release and
  deduplicated map-side, and no film or person is gathered into one group.
* Components: people and films are nodes of one graph, resolved by the alternating-star
  operator, whose rounds grow with the logarithm of the longest path.
* Degrees of separation: breadth-first search from one person, one release step and one
  person step per level, visiting each release and person once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.operators.credits import CAST, person_credits
from reelstat.operators.components import connected_components
from reelstat.session import checkpointed

DEFAULT_SOURCE = "nm0000101"


def cast_edges(releases: DataFrame) -> DataFrame:
    """Distinct (person_id, release_id) cast credits."""
    return person_credits(releases).filter(F.col("kind") == CAST).select("person_id", "release_id")


def costar_degrees(releases: DataFrame) -> DataFrame:
    """Per person: distinct films and distinct co-stars (self excluded).

    Each pair is made once, smaller id first, and counted at both ends.
    """
    edges = checkpointed(cast_edges(releases))
    others = edges.select("release_id", F.col("person_id").alias("other"))
    pairs = edges.join(others, "release_id").where("person_id < other").select("person_id", "other").distinct()
    ends = pairs.select(F.explode(F.array("person_id", "other")).alias("person_id"))
    costars = ends.groupBy("person_id").agg(F.count(F.lit(1)).alias("costars"))
    films = edges.groupBy("person_id").agg(F.count(F.lit(1)).alias("films"))
    return films.join(costars, "person_id", "left").select("person_id", "films", F.coalesce("costars", F.lit(0)).alias("costars"))


def costar_components(releases: DataFrame) -> DataFrame:
    """Per person: the least person_id of their connected component and its size."""
    edges = cast_edges(releases)
    # One leading character tells people from films and sorts every person first.
    person = F.concat(F.lit("0"), "person_id")
    film = F.concat(F.lit("1"), "release_id")
    groups = connected_components(edges.select(person.alias("a"), film.alias("b")))
    people = edges.select("person_id").distinct()
    labelled = people.join(
        groups.select(F.substring("node", 2, 2**31 - 1).alias("person_id"), F.substring("component", 2, 2**31 - 1).alias("label"))
        .where(F.col("node").startswith("0")),
        "person_id",
        "left",
    ).select("person_id", F.coalesce("label", "person_id").alias("component_id"))
    labelled = checkpointed(labelled)
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id").select("person_id", "component_id", "component_size")


def degrees_of_separation(releases: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Least number of shared-film steps from ``source`` to every reachable person."""
    spark = releases.sparkSession
    edges = checkpointed(cast_edges(releases))
    frontier = edges.filter(F.col("person_id") == source).select("person_id").distinct()
    visited = checkpointed(frontier.withColumn("distance", F.lit(0)))
    seen_films = spark.createDataFrame([], "release_id string")
    level = 0
    while True:
        frontier_films = edges.join(frontier, "person_id", "left_semi").select("release_id").distinct()
        new_films = checkpointed(frontier_films.join(seen_films, "release_id", "left_anti"))
        if new_films.isEmpty():
            break
        seen_films = checkpointed(seen_films.unionByName(new_films))
        level += 1
        reached = edges.join(new_films, "release_id", "left_semi").select("person_id").distinct()
        frontier = checkpointed(reached.join(visited, "person_id", "left_anti"))
        if frontier.isEmpty():
            break
        visited = checkpointed(visited.unionByName(frontier.withColumn("distance", F.lit(level))))
    return visited.select("person_id", F.col("distance").cast("int").alias("distance"))
