"""Typing and validating raw chart rows and raw details records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat import functions as fx
from reelstat.schemas import CHART_COLUMNS, DETAIL_COLUMNS

CHART_KEY = ["release_id", "year", "week"]

# Outcomes of validation, in the order they are checked.
MISSING_KEY = "missing_key"
BAD_PERIOD = "bad_period"
BAD_GROSS = "bad_gross"


def clean_chart_rows(raw: DataFrame, keep: tuple = ()) -> DataFrame:
    """Type every raw chart row and add ``reject_reason``; no row is dropped.

    One narrow ``select``: Catalyst prunes and fuses it with the scan and the next step.
    ``keep`` lists further columns (or expressions) to carry through unchanged.
    """
    release_id = F.trim("release_id")
    year = fx.parse_int("year")
    week = fx.parse_int("week")
    gross = fx.parse_money("gross")
    cum_gross = fx.parse_money("cum_gross")
    typed = raw.select(
        release_id.alias("release_id"),
        year.alias("year"),
        week.alias("week"),
        fx.week_label(week, year).alias("week_label"),
        fx.parse_rank("rank").alias("rank"),
        fx.parse_optional_int("prev_rank").alias("prev_rank"),
        F.col("title"),
        gross.alias("gross"),
        fx.parse_percent("gross_change_pct").alias("gross_change_pct"),
        cum_gross.alias("cum_gross"),
        fx.parse_optional_int("theaters").alias("theaters"),
        fx.parse_optional_int("theaters_change").alias("theaters_change"),
        fx.parse_int("weeks_out").alias("weeks_out"),
        fx.default_for_dash("distributor", "Inconnu").alias("distributor"),
        F.col("fetched_at"),
        *keep,
    )
    return typed.withColumn("reject_reason", reject_reason())


def reject_reason() -> Column:
    """Why a typed chart row cannot be stored, or NULL when it can."""
    rid, year, week = F.col("release_id"), F.col("year"), F.col("week")
    return (
        F.when(rid.isNull() | (rid == ""), F.lit(MISSING_KEY))
        .when(year.isNull() | week.isNull() | ~week.between(1, 53), F.lit(BAD_PERIOD))
        .when(F.col("gross").isNull() | F.col("cum_gross").isNull(), F.lit(BAD_GROSS))
    )


def accepted(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(F.col("reject_reason").isNotNull())


def first_arrival_per_key(rows: DataFrame) -> DataFrame:
    """One row per (release_id, year, week): earliest fetched_at, then smallest
    cum_gross, then smallest gross (then the other values, so the choice is total).

    A ``min`` over a struct led by the tie-break columns is an ordinary aggregate, so it
    is computed partially before the shuffle: a key repeated many times (re-crawls,
    replays, a hot key) costs one row per map partition, never one oversized group. The
    whole row travels in one struct, so every value comes from the same input row.
    """
    rest = [c for c in CHART_COLUMNS if c not in CHART_KEY + ["fetched_at", "cum_gross", "gross"]]
    best = F.min(F.struct("fetched_at", "cum_gross", "gross", *rest)).alias("_best")
    return rows.groupBy(*CHART_KEY).agg(best).select(
        *[F.col(c) if c in CHART_KEY else F.col(f"_best.{c}").alias(c) for c in CHART_COLUMNS]
    )


def chart_from_raw(raw: DataFrame) -> DataFrame:
    """The stored chart table computed from raw rows: typed, valid, one row per key."""
    return first_arrival_per_key(accepted(clean_chart_rows(raw)))


def first_arrivals(raw: DataFrame) -> DataFrame:
    """Keys of the stored chart table with their ``fetched_at``, computed from raw rows without carrying the other columns."""
    # A row without a time counts as the first, as in first_arrival_per_key.
    first = F.when(F.count(F.lit(1)) == F.count("fetched_at"), F.min("fetched_at")).alias("fetched_at")
    return accepted(clean_chart_rows(raw)).groupBy(*CHART_KEY).agg(first)


def has_repeated_keys(rows: DataFrame) -> bool:
    """Whether a chart key occurs more than once; only keys are shuffled."""
    return not rows.groupBy(*CHART_KEY).count().filter(F.col("count") > 1).isEmpty()


def clean_release_details(raw: DataFrame, placeholder: str = fx.DEFAULT_PORTRAIT) -> DataFrame:
    """Type every raw details record (one output row per input row)."""
    director = F.col("director")
    return raw.select(
        "release_id",
        "title_id",
        "title",
        fx.parse_rating("rating").alias("rating"),
        fx.parse_runtime("runtime_min").alias("runtime_min"),
        fx.parse_release_date("release_date").alias("release_date"),
        fx.split_genres("genres").alias("genres"),
        fx.parse_money("domestic_total").alias("domestic_total"),
        fx.parse_money("world_total").alias("world_total"),
        "budget_text",
        "country",
        "synopsis",
        fx.normalize_image_url("poster_url").alias("poster_url"),
        F.when(
            director.isNotNull(),
            F.struct(
                director["person_id"].alias("person_id"),
                fx.clean_name(director["name"]).alias("name"),
            ),
        ).alias("director"),
        fx.clean_main_cast("main_cast", placeholder).alias("main_cast"),
        fx.clean_full_cast("full_cast", placeholder).alias("full_cast"),
        "fetched_at",
    )


# Scalar detail fields, in the order they break ties between records fetched at the
# same moment (after the number of them that are filled).
TIE_BREAK_FIELDS = [
    "title", "rating", "runtime_min", "release_date", "domestic_total", "world_total", "budget_text", "country",
    "synopsis", "poster_url",
]


def record_preference() -> Column:
    """Ordering of details records of one release: latest fetch first; records fetched
    at the same moment prefer the most complete, then the greatest field values, so the
    pick never depends on the order rows arrive in."""
    filled = sum(F.col(c).isNotNull().cast("int") for c in TIE_BREAK_FIELDS)
    return F.struct(
        F.col("fetched_at"),
        filled.alias("filled"),
        *[F.col(c) for c in TIE_BREAK_FIELDS],
        F.array_join("genres", ",").alias("genres"),
        F.col("director.person_id").alias("director_id"),
        F.size("main_cast").alias("main_cast"),
        F.size("full_cast").alias("full_cast"),
    )


def latest_details(typed: DataFrame, chart: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """The releases table: per charted release the latest details record, plus
    ``enriched_through``, the latest chart week stored when that record was fetched.

    Records for releases absent from ``chart`` are left out (semi join). ``max_by`` is
    partial-aggregated, so a release with many re-enrichments is never one large group.
    ``keep_fetched_at`` adds the kept record's time as ``details_fetched_at`` (the
    stored table keeps it to decide later upserts).
    """
    charted = chart.select("release_id", "year", "week", "fetched_at")
    keys = charted.select("release_id").distinct()
    payload = [c for c in DETAIL_COLUMNS if c not in ("release_id",)]
    latest = (
        typed.join(keys, "release_id", "left_semi")
        .groupBy("release_id")
        .agg(F.max_by(F.struct(*payload), record_preference()).alias("_rec"))
        .select("release_id", "_rec.*")
    )
    # The latest record's time needs none of the record's other values.
    through = (
        typed.groupBy("release_id").agg(F.max("fetched_at").alias("_rec_at"))
        .join(charted, "release_id")
        .filter(F.col("fetched_at") <= F.col("_rec_at"))
        .groupBy("release_id")
        .agg(F.max(F.struct("year", "week")).alias("enriched_through"))
    )
    extra = [F.col("fetched_at").alias("details_fetched_at")] if keep_fetched_at else []
    return latest.join(through, "release_id", "left").select(
        *[c for c in DETAIL_COLUMNS if c != "fetched_at"], "enriched_through", *extra
    )
