"""The published rankings: every ranking of the site in one table, with each entry's former position."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators import revenue
from reelstat.operators.credits import DIRECTOR, HEADLINE, credit_rows
from reelstat.operators.positions import with_position
from reelstat.session import checkpointed
from reelstat.sources.store import Manifest

ALL_TIME = 0
_RANKING = ["kind", "year", "id"]
_COLUMNS = ["kind", "year", "position", "id", "name", "takings", "previous_position"]


def all_rankings(chart: DataFrame, releases: DataFrame) -> DataFrame:
    """Films, headline actors and directors by takings, within each year from 2007 on and (year 0) over all time.

    All rankings are numbered in one pass: the rows are range-partitioned by ranking and takings.
    """
    # Every ranking reads these two, so each is computed once from the chart and the details.
    earnings = checkpointed(revenue.takings(revenue.year_summaries(chart)).select("release_id", "year", "peak_cum_gross", "year_gross", "chart_title"))
    releases = checkpointed(releases.select("release_id", "title", "release_date", "domestic_total", "director", "main_cast"))
    yearly = earnings.where(F.col("year") >= revenue.FIRST_CHART_YEAR).select("release_id", "year", F.col("year_gross").alias("takings"))
    per_release = earnings.groupBy("release_id").agg(F.max("peak_cum_gross").alias("takings"), F.first("chart_title").alias("chart_title"))
    ever = per_release.select("release_id", F.lit(ALL_TIME).alias("year"), "takings")
    titles = revenue.with_display_title(per_release.select("release_id", "chart_title"), releases).select("release_id", "title")
    parts = [yearly.unionByName(ever).join(titles, "release_id").select(F.lit("film").alias("kind"), "year", F.col("release_id").alias("id"), F.col("title").alias("name"), "takings")]
    for kind, credit in (("actor", HEADLINE), ("director", DIRECTOR)):
        # Careers count every film's lifetime total; years count what charted films earned in them.
        career = credit_rows(releases, credit, keep=["domestic_total"]).select("person_id", "name", F.lit(ALL_TIME).alias("year"), F.coalesce("domestic_total", F.lit(0)).alias("takings"))
        earned = credit_rows(releases, credit).join(yearly, "release_id").select("person_id", "name", "year", "takings")
        people = career.unionByName(earned).groupBy("person_id", "year").agg(F.min("name").alias("name"), F.sum("takings").alias("takings"))
        parts.append(people.select(F.lit(kind).alias("kind"), "year", F.col("person_id").alias("id"), "name", "takings"))
    rows = reduce(DataFrame.unionByName, parts)
    return with_position(rows, [F.desc("takings"), F.asc("id")], partition_by=["kind", "year"])


class Publication:
    """Versions of the published rankings. A new one is switched in when it is complete; until then readers get the
    former one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.manifest = Manifest(spark, os.path.join(root, "_manifest"))

    def read(self) -> DataFrame | None:
        folder = self.manifest.folder("rankings")
        return None if folder is None else self.spark.read.parquet(os.path.join(self.root, folder)).select(*_COLUMNS)

    def publish(self, chart: DataFrame, releases: DataFrame) -> DataFrame:
        """Publish all rankings of these tables; an entry new to its ranking has no previous position."""
        rows, former = all_rankings(chart, releases), self.read()
        if former is None:
            rows = rows.withColumn("previous_position", F.lit(None).cast("int"))
        else:
            rows = rows.join(former.select(*_RANKING, F.col("position").alias("previous_position")), _RANKING, "left")
        version, folder = self.manifest.next_version("rankings")
        path = os.path.join(self.root, folder)
        rows.select(*_COLUMNS).write.mode("errorifexists").parquet(path)
        self.manifest.commit("rankings", version, self.spark.read.parquet(path).count(), folder)
        return self.read()
