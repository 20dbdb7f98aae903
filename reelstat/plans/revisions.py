"""What happened to chart figures over time: corrections by later crawls, and weeks that
must have existed but are not stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.operators import cleaning
from reelstat.operators.cleaning import CHART_KEY

LAST_WEEK = 52


def chart_revision_history(cleaned: DataFrame) -> DataFrame:
    """Every version of each chart figure with the period in which it was current.

    ``cleaned`` holds all typed rows, re-crawls included. Crawls of one moment count once
    (least cum_gross, then least gross), so repeated rows add nothing. A figure that comes
    back later is a new version.
    """
    crawls = cleaning.accepted(cleaned).groupBy(*CHART_KEY, "fetched_at").agg(F.min(F.struct("cum_gross", "gross")).alias("_figures"))
    by_time = Window.partitionBy(*CHART_KEY).orderBy("fetched_at")
    changed = ~F.col("_figures").eqNullSafe(F.lag("_figures").over(by_time))
    versions = crawls.withColumn("_changed", changed).where("_changed")
    return versions.select(
        *CHART_KEY,
        F.row_number().over(by_time).alias("version"),
        F.col("_figures.gross").alias("gross"),
        F.col("_figures.cum_gross").alias("cum_gross"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(by_time).alias("valid_to"),
    )


def recover_lost_weeks(chart: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Chart weeks that the following week's row proves but the chart lacks, with their figures
    worked out from that row's changes.

    ``was_rejected`` tells weeks whose row arrived but could not be stored from weeks that never
    arrived. Weeks 53 and 1 may both follow a week 52; week 53 is then the one used.
    """
    new_year = F.col("week") == 1
    change = F.col("gross_change_pct")
    lost = chart.where(F.col("prev_rank").isNotNull()).select(
        "release_id",
        F.when(new_year, F.col("year") - 1).otherwise(F.col("year")).alias("year"),
        F.when(new_year, F.lit(LAST_WEEK)).otherwise(F.col("week") - 1).alias("week"),
        F.struct(
            F.col("year").alias("next_year"),
            F.col("prev_rank").alias("rank"),
            F.when(change != -100, F.col("gross") / (1 + change / 100)).alias("gross_estimate"),
            (F.col("theaters") - F.col("theaters_change")).alias("theaters"),
        ).alias("_figures"),
    )
    lost = lost.join(chart.select(*CHART_KEY), CHART_KEY, "left_anti").groupBy(*CHART_KEY).agg(F.min("_figures").alias("_figures"))
    refused = cleaning.rejected(cleaned).select(*CHART_KEY).distinct().withColumn("_refused", F.lit(True))
    return lost.join(refused, CHART_KEY, "left").select(
        *CHART_KEY, "_figures.rank", "_figures.gross_estimate", "_figures.theaters", F.coalesce("_refused", F.lit(False)).alias("was_rejected")
    )
