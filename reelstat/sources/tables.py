"""Reading the raw inputs and deriving the two stored tables from them."""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelstat.operators import cleaning
from reelstat.schemas import CRAWL_PAGES, RAW_CHART, RAW_DETAILS
from reelstat.sources.store import Store, exists

CHART_ROWS = "chart_rows"
DETAIL_RECORDS = "detail_records"
CRAWL_PAGES_TABLE = "crawl_pages"


def table_path(tables_dir: str, name: str) -> str:
    """Where a table lives: ``<dir>/<name>.parquet`` (a file or a folder of parts)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def scan(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Open a table with its fixed schema (Parquet or JSON Lines); no inference."""
    return spark.read.schema(schema).format(fmt).load(path)


class Tables:
    """The raw tables under one folder and the stored tables derived from them.

    When the folder also holds a store written by the ingest and enrich jobs (a ``chart``
    folder partitioned by year, versioned ``releases``), queries read those: year filters
    then prune partitions and nothing is deduplicated again. Otherwise ``chart`` and
    ``releases`` are lazy plans over the raw rows.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, prefer_store: bool = True):
        self.spark = spark
        self.tables_dir = tables_dir
        self.store = Store(spark, tables_dir) if prefer_store else None

    def raw_chart(self) -> DataFrame:
        return scan(self.spark, table_path(self.tables_dir, CHART_ROWS), RAW_CHART)

    def raw_details(self) -> DataFrame:
        return scan(self.spark, table_path(self.tables_dir, DETAIL_RECORDS), RAW_DETAILS)

    def crawl_pages(self) -> DataFrame:
        return scan(self.spark, table_path(self.tables_dir, CRAWL_PAGES_TABLE), CRAWL_PAGES)

    @cached_property
    def stored_chart(self) -> bool:
        return self.store is not None and exists(self.spark, self.store.chart_path)

    @cached_property
    def chart(self) -> DataFrame:
        if self.stored_chart:
            return self.store.chart()
        return cleaning.chart_from_raw(self.raw_chart())

    @cached_property
    def charted_weeks(self) -> DataFrame:
        """The chart's keys and fetch times, all that the releases are derived from."""
        if self.stored_chart:
            return self.chart.select(*cleaning.CHART_KEY, "fetched_at")
        return cleaning.first_arrivals(self.raw_chart())

    def stored_takings(self, year: int | None = None) -> DataFrame | None:
        """Stored takings of one year or all, if there is a store and they are up to date."""
        return self.store.takings.read(year) if self.stored_chart else None

    @cached_property
    def details(self) -> DataFrame:
        return cleaning.clean_release_details(self.raw_details())

    @cached_property
    def releases(self) -> DataFrame:
        stored = self.store.releases() if self.stored_chart else None
        if stored is not None:
            return stored
        return cleaning.latest_details(self.details, self.charted_weeks)
