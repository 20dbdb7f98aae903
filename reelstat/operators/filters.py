"""Row filters used across the queries, written so Spark can push them down.

Year filters reach the scan as partition filters on a stored chart; key and membership
filters on nested columns run before any explode, so only matching releases are
unnested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.operators.revenue import in_year as filter_year

__all__ = ["explode_nested", "filter_array_member", "filter_key", "filter_regex", "filter_year"]


def filter_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose ``column`` matches ``pattern`` anywhere (case-sensitive, Java syntax);
    an empty pattern keeps every row."""
    return df if not pattern else df.filter(F.col(column).rlike(pattern))


def filter_key(df: DataFrame, **equals) -> DataFrame:
    """Rows equal on every given field; nested fields use ``__`` (``director__person_id``)."""
    condition: Column = F.lit(True)
    for name, value in equals.items():
        condition = condition & (F.col(name.replace("__", ".")) == F.lit(value))
    return df.filter(condition)


def filter_array_member(df: DataFrame, column: str, person_id: str) -> DataFrame:
    """Rows whose array of people holds an element with ``person_id``."""
    return df.filter(F.exists(F.col(column), lambda e: e["person_id"] == F.lit(person_id)))


def explode_nested(df: DataFrame, column: str, alias: str = "item") -> DataFrame:
    """One row per array element; NULL and empty arrays give no rows."""
    return df.select("*", F.explode(column).alias(alias)).drop(column)
