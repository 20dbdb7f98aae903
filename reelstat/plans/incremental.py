"""Progress markers and work lists for incremental refresh.

Refresh state lives in the data: the latest stored chart week is the marker, and a
release needs details when it has none or they predate its latest chart week. Marker
comparisons use the (year, week) pair, so week 1 of a new year is later than week 52.
Single-value markers are scalar subqueries, computed once by Spark and never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.operators import cleaning
from reelstat.operators.revenue import FIRST_CHART_YEAR

CHARTS_SITE = "https://charts.example.net"
INDEX_URL_PREFIX = CHARTS_SITE + "/weekend/by-year/"
INDEX_URL_SUFFIX = "/?area=FR"
WEEKEND_URL_PREFIX = CHARTS_SITE + "/weekend/"
RELEASE_URL_PREFIX = CHARTS_SITE + "/release/"
DEFAULT_THROUGH_YEAR = 2022
DEFAULT_EXPECTED_ROWS = 1000


def latest_period(chart: DataFrame) -> DataFrame:
    """One row: the greatest stored (year, week), or (0, 0) for an empty chart."""
    latest = chart.agg(F.max(F.struct("year", "week")).alias("p"))
    return latest.select(
        F.coalesce(F.col("p.year"), F.lit(0)).alias("year"), F.coalesce(F.col("p.week"), F.lit(0)).alias("week")
    )


def index_page_urls(chart: DataFrame, through_year: int = DEFAULT_THROUGH_YEAR) -> DataFrame:
    """Year index pages from the marker year (at least 2007) to ``through_year``."""
    start = F.greatest(F.col("year"), F.lit(FIRST_CHART_YEAR))
    stop = F.lit(through_year)
    years = F.when(start <= stop, F.sequence(start, stop)).otherwise(F.array().cast("array<int>"))
    return latest_period(chart).select(F.explode(years).alias("year")).select(
        "year", F.concat(F.lit(INDEX_URL_PREFIX), F.col("year").cast("string"), F.lit(INDEX_URL_SUFFIX)).alias("url")
    )


def new_weekend_links(links: DataFrame, chart: DataFrame, marker: tuple[int, int] | None = None) -> DataFrame:
    """Distinct weekend links later than the marker, as absolute URLs for the fetcher."""
    pairs = links.select(F.col("link_year").alias("year"), F.col("link_week").alias("week")).distinct()
    if marker is None:
        mark = latest_period(chart).select(F.struct("year", "week")).scalar()
    else:
        mark = F.struct(F.lit(marker[0]).alias("year"), F.lit(marker[1]).alias("week"))
    later = pairs.filter(F.struct("year", "week") > mark)
    return later.select(
        "year",
        "week",
        F.concat(
            F.lit(WEEKEND_URL_PREFIX), F.col("year").cast("string"), F.lit("W"), F.lpad(F.col("week").cast("string"), 2, "0"),
            F.lit(INDEX_URL_SUFFIX),
        ).alias("url"),
    )


def releases_missing_details(chart: DataFrame, releases: DataFrame) -> DataFrame:
    """Charted releases with no details, or details older than their latest chart week."""
    last = chart.groupBy("release_id").agg(F.max(F.struct("year", "week")).alias("_last"))
    marks = releases.select("release_id", "enriched_through")
    joined = last.join(marks, "release_id", "left")
    stale = F.col("enriched_through").isNull() | (F.col("enriched_through") < F.col("_last"))
    return joined.filter(stale).select(
        "release_id",
        F.col("_last.year").alias("last_year"),
        F.col("_last.week").alias("last_week"),
        F.concat(F.lit(RELEASE_URL_PREFIX), F.col("release_id"), F.lit("/weekend/")).alias("url"),
    )


def load_is_complete(chart: DataFrame, expected: int = DEFAULT_EXPECTED_ROWS) -> DataFrame:
    """Gate before a refresh: whether the chart holds at least ``expected`` rows."""
    counted = chart.agg(F.count(F.lit(1)).alias("stored_rows"))
    return counted.select(
        "stored_rows",
        F.lit(expected).cast("long").alias("expected"),
        (F.col("stored_rows") >= F.lit(expected)).alias("complete"),
    )


def reject_summary(cleaned: DataFrame) -> DataFrame:
    """Every raw chart row accounted for: stored, rejected by reason, or a repeat."""
    rejected = cleaned.filter(F.col("reject_reason").isNotNull()).groupBy(
        F.col("reject_reason").alias("outcome")
    ).agg(F.count(F.lit(1)).alias("rows"))
    accepted = cleaning.accepted(cleaned).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(*[F.col(k) for k in cleaning.CHART_KEY]).alias("k")
    )
    outcomes = accepted.select(
        F.explode(
            F.array(
                F.struct(F.lit("stored").alias("outcome"), F.col("k").alias("rows")),
                F.struct(F.lit("repeat").alias("outcome"), (F.col("n") - F.col("k")).alias("rows")),
            )
        ).alias("o")
    ).select("o.*")
    return rejected.unionByName(outcomes).filter(F.col("rows") > 0)
