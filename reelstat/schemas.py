"""Fixed schemas of the raw inputs and of the stored tables."""

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()

PERSON = T.StructType([T.StructField("person_id", S), T.StructField("name", S)])
MAIN_CAST_ENTRY = T.StructType(
    [T.StructField("person_id", S), T.StructField("name", S), T.StructField("image_url", S)]
)
FULL_CAST_ENTRY = T.StructType(
    [
        T.StructField("person_id", S),
        T.StructField("name", S),
        T.StructField("role", S),
        T.StructField("image_url", S),
    ]
)
PERIOD = T.StructType([T.StructField("year", I), T.StructField("week", I)])

RAW_CHART_COLUMNS = [
    "release_id", "year", "week", "rank", "prev_rank", "title", "gross", "gross_change_pct",
    "theaters", "theaters_change", "cum_gross", "weeks_out", "distributor", "source_url",
]
RAW_CHART = T.StructType(
    [T.StructField(c, S) for c in RAW_CHART_COLUMNS] + [T.StructField("fetched_at", T.TimestampType())]
)

RAW_DETAIL_TEXT_COLUMNS = [
    "release_id", "title_id", "title", "rating", "runtime_min", "release_date", "genres",
    "domestic_total", "world_total", "budget_text", "country", "synopsis", "poster_url",
]
RAW_DETAILS = T.StructType(
    [T.StructField(c, S) for c in RAW_DETAIL_TEXT_COLUMNS]
    + [
        T.StructField("director", PERSON),
        T.StructField("main_cast", T.ArrayType(MAIN_CAST_ENTRY)),
        T.StructField("full_cast", T.ArrayType(FULL_CAST_ENTRY)),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

CRAWL_PAGES = T.StructType(
    [
        T.StructField("page_id", L),
        T.StructField("url", S),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", I),
        T.StructField("html", S),
    ]
)

# Stored chart table, key (release_id, year, week), partitioned by year.
CHART_COLUMNS = [
    "release_id", "year", "week", "week_label", "rank", "prev_rank", "title", "gross",
    "gross_change_pct", "cum_gross", "theaters", "theaters_change", "weeks_out", "distributor",
    "fetched_at",
]
CHART = T.StructType(
    [
        T.StructField("release_id", S),
        T.StructField("year", I),
        T.StructField("week", I),
        T.StructField("week_label", S),
        T.StructField("rank", I),
        T.StructField("prev_rank", I),
        T.StructField("title", S),
        T.StructField("gross", L),
        T.StructField("gross_change_pct", D),
        T.StructField("cum_gross", L),
        T.StructField("theaters", I),
        T.StructField("theaters_change", I),
        T.StructField("weeks_out", I),
        T.StructField("distributor", S),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Typed details record (one per enrichment), before picking the latest per release.
DETAIL_COLUMNS = [
    "release_id", "title_id", "title", "rating", "runtime_min", "release_date", "genres",
    "domestic_total", "world_total", "budget_text", "country", "synopsis", "poster_url",
    "director", "main_cast", "full_cast", "fetched_at",
]

# Stored releases table, key release_id.
RELEASE_COLUMNS = DETAIL_COLUMNS[:-1] + ["enriched_through"]
RELEASES = T.StructType(
    [
        *[T.StructField(c, S) for c in ("release_id", "title_id", "title")],
        T.StructField("rating", D),
        T.StructField("runtime_min", I),
        T.StructField("release_date", T.DateType()),
        T.StructField("genres", T.ArrayType(S)),
        T.StructField("domestic_total", L),
        T.StructField("world_total", L),
        *[T.StructField(c, S) for c in ("budget_text", "country", "synopsis", "poster_url")],
        T.StructField("director", PERSON),
        T.StructField("main_cast", T.ArrayType(MAIN_CAST_ENTRY)),
        T.StructField("full_cast", T.ArrayType(FULL_CAST_ENTRY)),
        T.StructField("enriched_through", PERIOD),
        T.StructField("details_fetched_at", T.TimestampType()),
    ]
)
