"""Actor and director rankings, filmographies, totals, genre mixes, timelines,
profiles and searches.

Every person query starts from ``credit_rows``: one row per (release, person) credit,
built inside each release row. Aggregates per person are computed partially before the
shuffle on ``person_id``, so a prolific person never becomes one oversized group.
Three credit kinds are kept apart on purpose: the headline cast (``main_cast``) feeds
rankings, totals and timelines; the full cast feeds filmographies, genre mixes and
searches; directors feed all of their own queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat import functions as fx
from reelstat.operators import revenue
from reelstat.operators.credits import CAST, DIRECTOR, HEADLINE, credit_rows, person_credits
from reelstat.operators.positions import ranked, with_position

DEFAULT_YEAR = 2021


def _ranked_people(per_person: DataFrame, measure: str, limit: int | None) -> DataFrame:
    people = ranked(per_person, [F.desc(measure), F.asc("person_id")], limit)
    return people.select("position", "person_id", "name", measure)


def ranking_all_time(releases: DataFrame, kind: str, limit: int | None = None) -> DataFrame:
    """People by summed lifetime French takings of their distinct films."""
    credits = credit_rows(releases, kind, keep=["domestic_total"])
    per_person = credits.groupBy("person_id").agg(
        F.min("name").alias("name"), F.coalesce(F.sum("domestic_total"), F.lit(0)).alias("total_gross")
    )
    return _ranked_people(per_person, "total_gross", limit)


def ranking_year(
    chart: DataFrame, releases: DataFrame, kind: str, year: int | None = DEFAULT_YEAR, limit: int | None = None, takings: DataFrame | None = None
) -> DataFrame:
    """People by the takings their films earned within ``year`` (all time before 2007). With
    stored ``takings`` of the year, the chart is not read."""
    if year is None or year < revenue.FIRST_CHART_YEAR:
        earned = revenue.peak_per_release(chart).withColumnRenamed("peak_cum_gross", "year_gross")
    else:
        earned = (revenue.yearly_gross(chart) if takings is None else takings).filter(F.col("year") == year)
    credits = credit_rows(releases, kind).join(earned.select("release_id", "year_gross"), "release_id")
    per_person = credits.groupBy("person_id").agg(F.min("name").alias("name"), F.sum("year_gross").alias("year_gross"))
    return _ranked_people(per_person, "year_gross", limit)


FILM_COLUMNS = ["title", "poster_url", "release_date", "domestic_total", "world_total", "genres"]


def filmography(releases: DataFrame, kind: str, person_id: str | None = None) -> DataFrame:
    """Every person's films (or one person's), newest first (NULL dates last, ties by
    release_id)."""
    credits = credit_rows(releases, kind, keep=FILM_COLUMNS, person_id=person_id)
    ordered = with_position(
        credits,
        [F.desc_nulls_last("release_date"), F.asc("release_id")],
        name="film_order",
        partition_by=["person_id"],
    )
    return ordered.select("person_id", "release_id", "film_order", *FILM_COLUMNS)


def totals(releases: DataFrame, kind: str, person_id: str | None = None) -> DataFrame:
    """Career French and worldwide takings and the French share, per person."""
    credits = credit_rows(releases, kind, keep=["domestic_total", "world_total"], person_id=person_id)
    sums = credits.groupBy("person_id").agg(
        F.min("name").alias("name"),
        F.coalesce(F.sum("domestic_total"), F.lit(0)).alias("domestic_sum"),
        F.coalesce(F.sum("world_total"), F.lit(0)).alias("world_sum"),
    )
    return sums.withColumn("french_share", fx.share_percent("domestic_sum", "world_sum"))


def genre_mix(releases: DataFrame, kind: str, person_id: str | None = None) -> DataFrame:
    """Number of a person's distinct films per genre."""
    credits = credit_rows(releases, kind, keep=["genres"], person_id=person_id)
    per_genre = credits.select("person_id", F.explode(F.array_distinct("genres")).alias("genre"))
    return per_genre.groupBy("person_id", "genre").agg(F.count(F.lit(1)).alias("films"))


def timeline(chart: DataFrame, releases: DataFrame, kind: str, person_id: str | None = None) -> DataFrame:
    """Takings per calendar year over a person's films; runs of any span follow
    ``yearly_gross``, so a person's rows sum to their films' last-year peaks. With
    ``person_id``, only that person's releases are read from the chart (semi join)."""
    credits = credit_rows(releases, kind, person_id=person_id)
    if person_id is not None:
        chart = chart.join(credits.select("release_id"), "release_id", "left_semi")
    earned = revenue.yearly_gross(chart).select("release_id", "year", "year_gross")
    return credits.join(earned, "release_id").groupBy("person_id", "year").agg(F.sum("year_gross").alias("year_gross"))


def _top_genre(mix: DataFrame) -> DataFrame:
    # Most films first, then the alphabetically first genre.
    return mix.groupBy("person_id").agg(
        F.min_by("genre", F.struct((-F.col("films")).alias("f"), F.col("genre").alias("g"))).alias("top_genre")
    )


def _active_years(line: DataFrame) -> DataFrame:
    return line.groupBy("person_id").agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))


def actor_profile_summary(chart: DataFrame, releases: DataFrame) -> DataFrame:
    """One row per actor: film counts per credit kind, headline totals, favourite genre
    and active years."""
    credits = person_credits(releases).filter(F.col("kind").isin(CAST, HEADLINE))
    base = credits.groupBy("person_id").agg(
        F.min("name").alias("name"),
        F.count(F.when(F.col("kind") == CAST, 1)).alias("cast_films"),
        F.count(F.when(F.col("kind") == HEADLINE, 1)).alias("headline_films"),
    )
    money = totals(releases, HEADLINE).drop("name")
    return (
        base.join(money, "person_id", "left")
        .join(_top_genre(genre_mix(releases, CAST)), "person_id", "left")
        .join(_active_years(timeline(chart, releases, HEADLINE)), "person_id", "left")
        .select(
            "person_id", "name", "cast_films", "headline_films", "domestic_sum", "world_sum", "french_share",
            "top_genre", "first_year", "last_year",
        )
    )


def director_profile_summary(chart: DataFrame, releases: DataFrame) -> DataFrame:
    """One row per director: film count, totals, favourite genre and active years."""
    money = totals(releases, DIRECTOR)
    films = credit_rows(releases, DIRECTOR).groupBy("person_id").agg(F.count(F.lit(1)).alias("films"))
    return (
        money.join(films, "person_id")
        .join(_top_genre(genre_mix(releases, DIRECTOR)), "person_id", "left")
        .join(_active_years(timeline(chart, releases, DIRECTOR)), "person_id", "left")
        .select(
            "person_id", "name", "films", "domestic_sum", "world_sum", "french_share", "top_genre", "first_year",
            "last_year",
        )
    )


def person_name_variants(details: DataFrame) -> DataFrame:
    """Person IDs credited under two or more cleaned names, over every details record."""
    d = F.col("director")
    director = details.select(d["person_id"].alias("person_id"), d["name"].alias("name"))
    headline = details.select(F.explode("main_cast").alias("e")).select("e.person_id", "e.name")
    cast = details.select(F.explode("full_cast").alias("e")).select("e.person_id", "e.name")
    names = (
        director.unionByName(headline)
        .unionByName(cast)
        .filter(F.col("person_id").isNotNull() & F.col("name").isNotNull())
        .select("person_id", fx.clean_name("name").alias("name"))
        .distinct()
    )
    grouped = names.groupBy("person_id").agg(
        F.sort_array(F.collect_list("name")).alias("names"), F.count(F.lit(1)).alias("n_names")
    )
    return grouped.filter(F.col("n_names") >= 2)


def _films_of(credits: DataFrame, matching: DataFrame) -> DataFrame:
    picked = credits.join(matching, "person_id", "left_semi")
    return picked.groupBy("person_id").agg(
        F.min("name").alias("name"),
        F.min("image_url").alias("image_url"),
        F.array_sort(F.collect_set(F.struct("release_id", "title"))).alias("films"),
    )


def search_actors(releases: DataFrame, pattern: str = "ou") -> DataFrame:
    """Full-cast members with an entry whose name matches (case-sensitive regular
    expression; empty matches all), with least name and portrait and their films."""
    entries = releases.select(
        "release_id", "title", F.explode(F.filter("full_cast", lambda e: e["person_id"].isNotNull())).alias("e")
    ).select("release_id", "title", "e.person_id", "e.name", "e.image_url")
    matching = entries if not pattern else entries.filter(F.col("name").rlike(pattern))
    found = _films_of(entries, matching.select("person_id"))
    return found.select("person_id", "name", "image_url", "films")


def search_directors(releases: DataFrame, pattern: str = "ou") -> DataFrame:
    """Directors with a release where their name matches, with all their films."""
    d = F.col("director")
    entries = releases.filter(d["person_id"].isNotNull()).select(
        "release_id", "title", d["person_id"].alias("person_id"), d["name"].alias("name"), F.lit(None).cast("string").alias("image_url")
    )
    matching = entries if not pattern else entries.filter(F.col("name").rlike(pattern))
    return _films_of(entries, matching.select("person_id")).select("person_id", "name", "films")
