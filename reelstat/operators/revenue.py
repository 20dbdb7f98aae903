"""Revenue measures derived from the cumulative counter.

Charts carry ``cum_gross``, takings since release day. Revenue earned within a
calendar year is that year's peak minus the peak of the release's latest earlier
charted year; per-release windows are tiny (one row per charted year), so the window
is partitioned by release and never forms a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIRST_CHART_YEAR = 2007


def peak_per_release_year(chart: DataFrame) -> DataFrame:
    """Greatest ``cum_gross`` per (release_id, year)."""
    return chart.groupBy("release_id", "year").agg(F.max("cum_gross").alias("peak_cum_gross"))


def yearly_gross(chart: DataFrame) -> DataFrame:
    """Takings earned in each charted year; gap years are skipped, not counted as 0.

    The values of one release sum to the peak of its last charted year.
    """
    return _with_year_gross(peak_per_release_year(chart))


def _with_year_gross(peaks: DataFrame) -> DataFrame:
    earlier = Window.partitionBy("release_id").orderBy("year")
    return peaks.withColumn("year_gross", F.col("peak_cum_gross") - F.lag("peak_cum_gross", 1, 0).over(earlier))


def year_summaries(chart: DataFrame) -> DataFrame:
    """Per release and charted year: the peak, and the last week with its title."""
    return chart.groupBy("release_id", "year").agg(
        F.max("cum_gross").alias("peak_cum_gross"), F.max("week").alias("last_week"), F.max_by("title", "week").alias("last_title")
    )


def takings(summaries: DataFrame) -> DataFrame:
    """``year_summaries``, also several of one year, merged into one row per release and year, with
    what the year earned (as in ``yearly_gross``) and the release's latest title over all years."""
    merged = summaries.groupBy("release_id", "year").agg(
        F.max("peak_cum_gross").alias("peak_cum_gross"), F.max("last_week").alias("last_week"), F.max_by("last_title", "last_week").alias("last_title")
    )
    all_years = Window.partitionBy("release_id").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return _with_year_gross(merged).withColumn("chart_title", F.last("last_title").over(all_years))


def previous_year_gross(chart: DataFrame, year: int) -> DataFrame:
    """Takings in ``year`` by the previous-year formula: subtract the peak of exactly
    ``year - 1``, and only for years after 2008 (so 2008 keeps 2007 takings and a gap
    year subtracts nothing). Kept for comparison with figures computed that way."""
    peaks = peak_per_release_year(chart.filter(F.col("year").between(year - 1, year)))
    current = peaks.filter(F.col("year") == year)
    if year <= FIRST_CHART_YEAR + 1:
        return current.select("release_id", F.col("peak_cum_gross").alias("year_gross"))
    prior = peaks.filter(F.col("year") == year - 1).select(
        "release_id", F.col("peak_cum_gross").alias("_prior")
    )
    return current.join(prior, "release_id", "left").select(
        "release_id", (F.col("peak_cum_gross") - F.coalesce("_prior", F.lit(0))).alias("year_gross")
    )


def peak_per_release(chart: DataFrame) -> DataFrame:
    return chart.groupBy("release_id").agg(F.max("cum_gross").alias("peak_cum_gross"))


def chart_title(chart: DataFrame) -> DataFrame:
    """Per release, the chart title of its latest (year, week) row (keys are unique)."""
    return chart.groupBy("release_id").agg(F.max_by("title", F.struct("year", "week")).alias("chart_title"))


def display_titles(chart: DataFrame, releases: DataFrame) -> DataFrame:
    """Per charted release: the enriched title when present, else the latest chart title,
    plus the release date. One row per release_id of ``chart``."""
    return with_display_title(chart_title(chart), releases)


def with_display_title(rows: DataFrame, releases: DataFrame) -> DataFrame:
    """``rows`` of releases with ``title`` and ``release_date`` in place of their ``chart_title``."""
    details = releases.select("release_id", F.col("title").alias("_rel_title"), "release_date")
    titled = rows.join(details, "release_id", "left").withColumn("title", F.coalesce("_rel_title", "chart_title"))
    return titled.drop("_rel_title", "chart_title")


def in_year(df: DataFrame, year: int | None) -> DataFrame:
    """Rows of one chart year; ``None`` or a year before 2007 means every year > 0."""
    if year is None or year < FIRST_CHART_YEAR:
        return df.filter(F.col("year") > 0)
    return df.filter(F.col("year") == year)
