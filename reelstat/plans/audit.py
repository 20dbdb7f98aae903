"""The stored chart held against the weekend pages that it came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.operators import cleaning
from reelstat.plans import extract
from reelstat.sources import pages

NOT_STORED, FIGURES_DIFFER, NOT_ON_PAGE = "not_stored", "figures_differ", "not_on_page"


def _with_key(raw: DataFrame, keep: tuple = ()) -> DataFrame:
    """Typed chart rows whose release and week can be read."""
    no_key = F.col("reject_reason").isin(cleaning.MISSING_KEY, cleaning.BAD_PERIOD)
    return cleaning.clean_chart_rows(raw, keep).where(~F.coalesce(no_key, F.lit(False)))


def audit_stored_charts(chart: DataFrame, raw_chart: DataFrame, crawl_pages: DataFrame) -> DataFrame:
    """One row per (release_id, year, week) on which ``chart`` and the pages disagree.

    Of several page rows with one key the latest fetched counts. A stored key counts as missing from the pages only
    if every page that ``raw_chart`` names as its source can be read; otherwise it can't be checked.
    """
    latest = F.min(F.struct(-F.unix_micros("fetched_at"), F.col("cum_gross").isNull(), "cum_gross", F.col("gross").isNull(), "gross"))
    on_page = _with_key(extract.extract_chart_rows(crawl_pages)).groupBy(*cleaning.CHART_KEY).agg(latest.alias("_page"))
    stored = chart.select(*cleaning.CHART_KEY, F.struct("gross", "cum_gross").alias("_stored"))
    usable = pages.latest_page_fetches(crawl_pages).select(F.col("url").alias("source_url"), F.lit(True).alias("_usable"))
    sources = _with_key(raw_chart, keep=("source_url",)).select(*cleaning.CHART_KEY, "source_url").distinct()
    checkable = sources.join(usable, "source_url", "left").groupBy(*cleaning.CHART_KEY).agg(F.bool_and(F.coalesce("_usable", F.lit(False))).alias("_checkable"))
    both = stored.join(on_page, cleaning.CHART_KEY, "full").join(checkable.where("_checkable"), cleaning.CHART_KEY, "left")
    same = F.col("_stored.gross").eqNullSafe(F.col("_page.gross")) & F.col("_stored.cum_gross").eqNullSafe(F.col("_page.cum_gross"))
    issue = (
        F.when(F.col("_stored").isNull(), NOT_STORED)
        .when(F.col("_page").isNotNull(), F.when(~same, FIGURES_DIFFER))
        .when(F.col("_checkable"), NOT_ON_PAGE)
    )
    return both.withColumn("issue", issue).where("issue is not null").select(
        *cleaning.CHART_KEY, "issue", F.col("_stored.gross").alias("stored_gross"), F.col("_page.gross").alias("page_gross"),
        F.col("_stored.cum_gross").alias("stored_cum_gross"), F.col("_page.cum_gross").alias("page_cum_gross"),
    )
