"""Column expressions: parsing scraped text and formatting for display."""

from reelstat.functions.scalar import (
    DEFAULT_PORTRAIT,
    EURO_TO_DOLLAR,
    clean_full_cast,
    clean_main_cast,
    clean_name,
    default_for_dash,
    format_money,
    format_runtime,
    id_from_url,
    join_genres,
    normalize_image_url,
    parse_int,
    parse_money,
    parse_optional_int,
    parse_percent,
    parse_rank,
    parse_rating,
    parse_release_date,
    parse_runtime,
    share_percent,
    split_genres,
    week_label,
)

__all__ = [
    "DEFAULT_PORTRAIT",
    "EURO_TO_DOLLAR",
    "clean_full_cast",
    "clean_main_cast",
    "clean_name",
    "default_for_dash",
    "format_money",
    "format_runtime",
    "id_from_url",
    "join_genres",
    "normalize_image_url",
    "parse_int",
    "parse_money",
    "parse_optional_int",
    "parse_percent",
    "parse_rank",
    "parse_rating",
    "parse_release_date",
    "parse_runtime",
    "share_percent",
    "split_genres",
    "week_label",
]
