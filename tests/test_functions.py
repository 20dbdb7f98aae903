"""Scalar parsing and formatting cases, run through Spark with ANSI mode on."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelstat import functions as fx


def _apply(spark, fn, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_money(spark):
    got = _apply(spark, fx.parse_money, ["$1,234", "$5,000 (estimated)", "€100", "£10", "-", None, "n/a", "€1,234"])
    assert got == [1234, 5000, 113, None, None, None, None, 1394]


def test_parse_optional_int(spark):
    assert _apply(spark, fx.parse_optional_int, ["1,024", "+12", "-3", "-", None, "x"]) == [1024, 12, -3, None, None, None]


def test_parse_percent(spark):
    got = _apply(spark, fx.parse_percent, ["+12.5%", "-40%", "+1,234.5%", "<0.1%", "-", None])
    assert got == [12.5, -40.0, 1234.5, None, None, None]


def test_rank_and_distributor_dashes(spark):
    assert _apply(spark, fx.parse_rank, ["-", "3", None]) == [0, 3, None]
    assert _apply(spark, lambda c: fx.default_for_dash(c, "Inconnu"), ["-", "North", "N/A"]) == ["Inconnu", "North", "N/A"]


def test_parse_runtime(spark):
    got = _apply(spark, fx.parse_runtime, ["2 hr 28 min", "2 hr", "45 min", None, "2h", "1 hr 5 min extra"])
    assert got == [148, 120, 45, None, None, None]


def test_split_genres(spark):
    assert _apply(spark, fx.split_genres, ["Action\n  \n Film Noir", None, "  Drama\n"]) == [
        ["Action", "FilmNoir"],
        None,
        ["Drama"],
    ]


def test_clean_name(spark):
    assert _apply(spark, fx.clean_name, ["  A B \n\n", None, "\n x", "A. Name"]) == ["A B ", None, "\n x", "A. Name"]


def test_normalize_image_url(spark):
    placeholder = "https://img.example.net/placeholder.png"
    got = _apply(spark, lambda c: fx.normalize_image_url(c, placeholder), ["p._V1_UX32.jpg", "x.jpg", None])
    assert got == ["p._V1.png", "x.jpgV1.png", placeholder]
    assert _apply(spark, fx.normalize_image_url, [None]) == [None]


def test_id_from_url(spark):
    assert _apply(spark, lambda c: fx.id_from_url(c, 2), ["/name/nm01?ref=x"]) == ["nm01"]
    assert _apply(spark, lambda c: fx.id_from_url(c, 4), ["https://example.com/release/rl7/weekend/"]) == ["rl7"]
    assert _apply(spark, lambda c: fx.id_from_url(c, 9), ["/a/b"]) == [None]


def test_parse_release_date(spark):
    assert _apply(spark, fx.parse_release_date, ["Dec 5, 2021", "Dec 15, 2021", "2021", None]) == [
        dt.date(2021, 12, 5),
        dt.date(2021, 12, 15),
        None,
        None,
    ]


def test_formats(spark):
    assert _apply(spark, fx.format_money, [1234567, None], "bigint") == ["$1,234,567.00", None]
    assert _apply(spark, fx.format_runtime, [148, 45, None], "int") == ["2 h 28 mins", "0 h 45 mins", None]
    assert _apply(spark, fx.join_genres, [["Drama", "Action"]], "array<string>") == ["Drama, Action"]


@pytest.mark.parametrize("part,whole,share", [(1, 3, 33), (29, 100, 29), (1, 0, None), (None, 5, None), (2, 3, 66)])
def test_share_percent(spark, part, whole, share):
    df = spark.createDataFrame([(part, whole)], "p bigint, w bigint")
    assert df.select(fx.share_percent("p", "w")).first()[0] == share


def test_week_label(spark):
    df = spark.createDataFrame([(5, 2021), (None, 2021)], "w int, y int")
    assert [r[0] for r in df.select(fx.week_label("w", "y")).collect()] == ["5 - 2021", None]
