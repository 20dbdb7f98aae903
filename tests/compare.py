"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, Row

RAW_TABLES = ("chart_rows", "detail_records", "crawl_pages")


def normalize(value):
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return int(value) if value == int(value) else round(float(value), 6)
    if isinstance(value, dt.datetime):
        return value.timestamp()
    return value


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def assert_same_rows(df: DataFrame, tables_dir: str, sql: str) -> int:
    columns, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == columns, (df.columns, columns)
    got = Counter(normalize(r) for r in df.collect())
    want = Counter(normalize(r) for r in expected)
    missing = list((want - got).elements())[:3]
    extra = list((got - want).elements())[:3]
    assert not missing and not extra, f"missing={missing}\nextra={extra}"
    return sum(want.values())


def made_up(spark, schema, n, **columns):
    """``n`` rows of ``schema`` invented for a test: SQL expressions over ``id`` for some columns, NULL in the others."""
    return spark.range(n).selectExpr(*[f"CAST({columns.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema])
