"""Films like this one: what a film page lists under "see also"."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.plans.people_sql import with_credits
from reelstat.session import checkpointed

SIMILAR_FILMS_SHOWN = 10
BUSY = 100  # people with more films than this are busy; changes the work, not the result

SIMILAR_FILMS = with_credits(
    """
film_people AS (SELECT DISTINCT title_id, person_id FROM person_credits JOIN releases USING (release_id) WHERE title_id IS NOT NULL),
film_genres AS (
    SELECT DISTINCT title_id, genre FROM (SELECT title_id, unnest(genres) AS genre FROM releases)
    WHERE title_id IS NOT NULL AND genre IS NOT NULL
),
traits AS (SELECT title_id, 'p' || person_id AS trait FROM film_people UNION ALL SELECT title_id, 'g' || genre FROM film_genres),
sizes AS (SELECT title_id, count(*) AS n FROM traits GROUP BY title_id),
shared AS (
    SELECT a.title_id, b.title_id AS similar_title_id, count(*) AS n, count(*) FILTER (a.trait LIKE 'p%') AS shared_people
    FROM traits a JOIN traits b ON a.trait = b.trait AND a.title_id <> b.title_id GROUP BY ALL
),
scored AS (
    SELECT s.title_id, similar_title_id, shared_people, s.n / CAST(a.n + b.n - s.n AS DOUBLE) AS score
    FROM shared s JOIN sizes a ON a.title_id = s.title_id JOIN sizes b ON b.title_id = similar_title_id
    WHERE shared_people > 0
)"""
) + """
SELECT title_id, CAST(row_number() OVER (PARTITION BY title_id ORDER BY score DESC, similar_title_id) AS INTEGER) AS position,
    similar_title_id, shared_people, score
FROM scored QUALIFY position <= 10"""


def similar_films(releases: DataFrame, shown: int = SIMILAR_FILMS_SHOWN) -> DataFrame:
    """For every film the ``shown`` films most like it, among those that share a person with it.

    Films are alike by the share of people and genres that they have in common; re-releases count
    as one film. The films of one person are compared pair by pair, except those of busy people, whose
    pairs would grow with the square of the data: of those only pairs that can be among the most alike are made.
    """
    films = _films(releases)
    one = films.select("title_id", "size", "busy", "genres", F.explode("others").alias("shared"))
    pairs = _pairs(one, one, 1)
    for groups, first in _groups_of_busy_people(films, shown):
        pairs = pairs.unionByName(_pairs(groups, first, 0))
    # Everything from here on happens per film, so the pairs move once.
    alike = pairs.repartition("title_id").groupBy("title_id", "similar_title_id").agg(
        (F.sum("people") + F.max("busy")).alias("shared_people"), F.max("genres").alias("genres"), F.max("sizes").alias("sizes")
    )
    common = F.col("shared_people") + F.col("genres")
    best = Window.partitionBy("title_id").orderBy(F.desc("score"), "similar_title_id")
    scored = alike.select("title_id", "similar_title_id", "shared_people", (common / (F.col("sizes") - common)).alias("score"))
    return scored.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= shown).select(
        "title_id", "position", "similar_title_id", "shared_people", "score"
    )


def _films(releases: DataFrame) -> DataFrame:
    """One row per film: its genres, its busy people, its other people, and how many all of these are."""
    none = F.array().cast("array<string>")
    credited = F.concat(F.array("director.person_id"), *[F.coalesce(F.col(f"{c}.person_id"), none) for c in ("main_cast", "full_cast")])
    narrow = releases.filter(F.col("title_id").isNotNull()).select("title_id", F.coalesce("genres", none).alias("genres"), F.array_distinct(credited).alias("people"))
    merged = [F.array_compact(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("genres", "people")]
    films = checkpointed(narrow.groupBy("title_id").agg(*merged))
    credits = films.select("title_id", F.explode("people").alias("person_id"))
    busy = credits.groupBy("person_id").agg(F.count(F.lit(1)).alias("films")).filter(F.col("films") > BUSY).select("person_id")
    busy = credits.join(busy, "person_id").groupBy("title_id").agg(F.collect_list("person_id").alias("busy"))
    films = films.join(busy, "title_id", "left").withColumn("busy", F.sort_array(F.coalesce("busy", none)))
    size = F.size("people") + F.size("genres")
    return checkpointed(films.select("title_id", size.alias("size"), "busy", F.sort_array("genres").alias("genres"), F.array_except("people", "busy").alias("others")))


def _pairs(one: DataFrame, other: DataFrame, people: int) -> DataFrame:
    """Pairs of different films with the same ``shared``, which stands for so many ``people`` who are not busy."""
    a, b = one.alias("a"), other.alias("b")
    return a.join(b, F.col("a.shared") == F.col("b.shared")).filter(F.col("a.title_id") != F.col("b.title_id")).select(
        F.col("a.title_id").alias("title_id"), F.col("b.title_id").alias("similar_title_id"), F.lit(people).alias("people"),
        *[F.size(F.array_intersect(f"a.{c}", f"b.{c}")).alias(c) for c in ("busy", "genres")], (F.col("a.size") + F.col("b.size")).alias("sizes"),
    )


def _groups_of_busy_people(films: DataFrame, shown: int) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Films in groups by what they share, each with the group's first films; ``shared`` names the group.

    A group has one busy person in common, then also a second one or a genre, and so on. Of the films that
    share just this with a film, those with the fewest people and genres are most like it, ties by title_id. So the
    first ``shown`` others are enough; films that share more with it are found in the narrower groups, which are
    made as long as a group has more films than that.
    """
    traits = F.concat(F.transform("busy", lambda x: F.concat(F.lit("p"), x)), F.transform("genres", lambda x: F.concat(F.lit("g"), x)))
    about = ["title_id", "size", "busy", "genres"]
    groups = films.filter(F.size("busy") > 0).select(*about, F.posexplode("busy").alias("last", "_person")).select(
        *about, "last", F.array(F.get(traits, F.col("last"))).alias("shared")
    )
    order = Window.partitionBy("shared").orderBy("size", "title_id")
    while not (groups := checkpointed(groups)).isEmpty():
        first = checkpointed(groups.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= shown + 1))
        yield groups, first
        large = groups.join(first.filter(F.col("place") == shown + 1).select("shared"), "shared", "left_semi")
        further = large.select(*about, "shared", F.col("last").alias("_before"), F.posexplode(traits).alias("last", "_trait"))
        groups = further.filter(F.col("last") > F.col("_before")).select(*about, "last", F.concat("shared", F.array("_trait")).alias("shared"))
