"""Column expressions for scraped text and for display.

Every function maps Columns to a Column built from Spark's own expressions, so they run
inside whole-stage code generation. They are safe under ANSI mode: unparseable text
gives NULL (``try_cast``), never an error.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Euro amounts are converted to dollars at this fixed rate, then truncated.
EURO_TO_DOLLAR = Decimal("1.13")
# Portrait shown for cast members without a picture.
DEFAULT_PORTRAIT = "https://img.example.net/placeholder.png"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(c: Column | str, eur_rate: Decimal = EURO_TO_DOLLAR) -> Column:
    """``$1,234`` -> 1234; ``€100`` -> 113 (exact decimal rate, truncated); else NULL.

    Only the text before the first space counts (``$5,000 (estimated)`` -> 5000).
    """
    token = F.substring_index(_c(c), " ", 1)
    amount = F.translate(token, "$€,", "").try_cast("bigint")
    in_euros = (amount.cast("decimal(20,0)") * F.lit(Decimal(eur_rate))).cast("bigint")
    return F.when(token.startswith("€"), in_euros).otherwise(amount)


def parse_optional_int(c: Column | str) -> Column:
    """``1,024`` -> 1024, ``+12`` -> 12, ``-3`` -> -3; ``-``, NULL or junk -> NULL."""
    return F.translate(_c(c), ",", "").try_cast("int")


def parse_percent(c: Column | str) -> Column:
    """``+1,234.5%`` -> 1234.5, ``-40%`` -> -40.0; ``-``, ``<0.1%``, NULL -> NULL."""
    return F.translate(_c(c), "%+,", "").try_cast("double")


def parse_int(c: Column | str) -> Column:
    """A plain integer (surrounding spaces allowed), else NULL."""
    return F.trim(_c(c)).try_cast("int")


def default_for_dash(c: Column | str, default) -> Column:
    """The scraped placeholder ``-`` replaced by ``default``; other values unchanged."""
    col = _c(c)
    return F.when(col == "-", F.lit(default)).otherwise(col)


def parse_rank(c: Column | str) -> Column:
    """Chart position: ``-`` (unranked) is 0."""
    col = _c(c)
    return F.when(col == "-", F.lit(0)).otherwise(parse_int(col))


def week_label(week: Column | str, year: Column | str) -> Column:
    """``5 - 2021``, built from the integer week and year."""
    return F.concat(_c(week).cast("string"), F.lit(" - "), _c(year).cast("string"))


def parse_rating(c: Column | str) -> Column:
    return _c(c).try_cast("double")


def parse_runtime(c: Column | str) -> Column:
    """``2 hr 28 min`` -> 148, ``2 hr`` -> 120, ``45 min`` -> 45; anything else NULL."""
    col = _c(c)
    hours = F.regexp_extract(col, r"^(\d+) hr", 1).try_cast("int")
    minutes = F.regexp_extract(col, r"(\d+) min$", 1).try_cast("int")
    return (
        F.when(col.rlike(r"^\d+ hr \d+ min$"), hours * 60 + minutes)
        .when(col.rlike(r"^\d+ hr$"), hours * 60)
        .when(col.rlike(r"^\d+ min$"), minutes)
    )


def parse_release_date(c: Column | str) -> Column:
    """``Dec 5, 2021`` -> 2021-12-05; other shapes (``2021``) -> NULL."""
    return F.try_to_date(_c(c), "MMM d, yyyy")


def split_genres(c: Column | str) -> Column:
    """Spaces removed, split on newlines, empty items dropped; NULL stays NULL."""
    return F.array_remove(F.split(F.regexp_replace(_c(c), " ", ""), "\n"), "")


def clean_name(c: Column | str) -> Column:
    """Leading spaces and trailing newlines removed, nothing else."""
    return F.regexp_replace(F.regexp_replace(_c(c), r"^ +", ""), r"\n+$", "")


def normalize_image_url(c: Column | str, placeholder: str | None = None) -> Column:
    """Text up to the first ``V1`` plus ``V1.png``; NULL gives ``placeholder``."""
    col = _c(c)
    url = F.concat(F.substring_index(col, "V1", 1), F.lit("V1.png"))
    return url if placeholder is None else F.coalesce(url, F.lit(placeholder))


def clean_full_cast(c: Column | str, placeholder: str = DEFAULT_PORTRAIT) -> Column:
    """Spacer entries (NULL name) dropped, order kept, names cleaned, portraits normalised."""
    kept = F.filter(_c(c), lambda e: e["name"].isNotNull())
    return F.transform(
        kept,
        lambda e: F.struct(
            e["person_id"].alias("person_id"),
            clean_name(e["name"]).alias("name"),
            e["role"].alias("role"),
            normalize_image_url(e["image_url"], placeholder).alias("image_url"),
        ),
    )


def clean_main_cast(c: Column | str, placeholder: str = DEFAULT_PORTRAIT) -> Column:
    """Headline cast: portraits normalised, names left as scraped."""
    return F.transform(
        _c(c),
        lambda e: F.struct(
            e["person_id"].alias("person_id"),
            e["name"].alias("name"),
            normalize_image_url(e["image_url"], placeholder).alias("image_url"),
        ),
    )


def id_from_url(c: Column | str, index: int) -> Column:
    """Path segment ``index`` of a '/'-split link, without any ``?query``."""
    return F.substring_index(F.get(F.split(_c(c), "/"), index), "?", 1)


def format_money(c: Column | str) -> Column:
    """1234567 -> ``$1,234,567.00``; NULL stays NULL."""
    return F.concat(F.lit("$"), F.format_number(_c(c), 2))


def format_runtime(c: Column | str) -> Column:
    """148 -> ``2 h 28 mins``; NULL stays NULL."""
    col = _c(c)
    return F.concat((col / 60).cast("int").cast("string"), F.lit(" h "), (col % 60).cast("string"), F.lit(" mins"))


def share_percent(part: Column | str, whole: Column | str) -> Column:
    """``part * 100 / whole`` truncated exactly (29 of 100 is 29); NULL when whole is 0."""
    scaled, w = _c(part).cast("long") * 100, _c(whole).cast("long")
    # Integer division truncating toward zero: subtract the remainder first, so the
    # quotient is exact.
    return F.when(w != 0, ((scaled - scaled % w) / w).cast("long").cast("int"))


def join_genres(c: Column | str) -> Column:
    return F.array_join(_c(c), ", ")
