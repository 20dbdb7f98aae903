"""Reference SQL (DuckDB dialect) for the typed tables, used to test the Spark plans.

The raw tables are visible as views ``chart_rows``, ``detail_records`` and
``crawl_pages``. These common table expressions restate the cleaning rules in plain SQL:
``chart_clean`` (every raw row typed, with ``reject_reason``), ``chart`` (one row per
key, first arrival wins), ``details`` (every details record typed) and ``releases``
(latest record per charted release with ``enriched_through``).
"""

from __future__ import annotations


def money(c: str) -> str:
    token = f"split_part({c}, ' ', 1)"
    amount = f"TRY_CAST(translate({token}, '$€,', '') AS BIGINT)"
    return (
        f"CASE WHEN starts_with({token}, '€') "
        f"THEN CAST(trunc(CAST({amount} AS DECIMAL(18,0)) * 1.13) AS BIGINT) ELSE {amount} END"
    )


def _opt_int(c: str) -> str:
    return f"TRY_CAST(replace({c}, ',', '') AS INTEGER)"


def _clean_name(c: str) -> str:
    return f"regexp_replace(regexp_replace({c}, '^ +', ''), '\\n+$', '')"


def _image(c: str) -> str:
    return f"coalesce(split_part({c}, 'V1', 1) || 'V1.png', 'https://img.example.net/placeholder.png')"


CHART_CTES = f"""
chart_typed AS (
    SELECT
        trim(release_id, ' ') AS release_id,
        TRY_CAST(trim(year, ' ') AS INTEGER) AS year,
        TRY_CAST(trim(week, ' ') AS INTEGER) AS week,
        CASE WHEN rank = '-' THEN 0 ELSE TRY_CAST(trim(rank, ' ') AS INTEGER) END AS rank,
        {_opt_int('prev_rank')} AS prev_rank,
        title,
        {money('gross')} AS gross,
        TRY_CAST(translate(gross_change_pct, '%+,', '') AS DOUBLE) AS gross_change_pct,
        {money('cum_gross')} AS cum_gross,
        {_opt_int('theaters')} AS theaters,
        {_opt_int('theaters_change')} AS theaters_change,
        TRY_CAST(trim(weeks_out, ' ') AS INTEGER) AS weeks_out,
        CASE WHEN distributor = '-' THEN 'Inconnu' ELSE distributor END AS distributor,
        fetched_at
    FROM chart_rows
),
chart_clean AS (
    SELECT
        release_id, year, week,
        CAST(week AS VARCHAR) || ' - ' || CAST(year AS VARCHAR) AS week_label,
        rank, prev_rank, title, gross, gross_change_pct, cum_gross, theaters, theaters_change, weeks_out,
        distributor, fetched_at,
        CASE
            WHEN release_id IS NULL OR release_id = '' THEN 'missing_key'
            WHEN year IS NULL OR week IS NULL OR week < 1 OR week > 53 THEN 'bad_period'
            WHEN gross IS NULL OR cum_gross IS NULL THEN 'bad_gross'
        END AS reject_reason
    FROM chart_typed
),
chart AS (
    SELECT * EXCLUDE (rn, reject_reason) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY release_id, year, week ORDER BY fetched_at, cum_gross, gross
        ) AS rn
        FROM chart_clean WHERE reject_reason IS NULL
    ) WHERE rn = 1
)"""

RELEASES_CTES = f"""
details AS (
    SELECT
        release_id, title_id, title,
        TRY_CAST(rating AS DOUBLE) AS rating,
        CASE
            WHEN regexp_full_match(runtime_min, '\\d+ hr \\d+ min')
                THEN CAST(regexp_extract(runtime_min, '^(\\d+) hr', 1) AS INTEGER) * 60
                     + CAST(regexp_extract(runtime_min, '(\\d+) min$', 1) AS INTEGER)
            WHEN regexp_full_match(runtime_min, '\\d+ hr')
                THEN CAST(regexp_extract(runtime_min, '^(\\d+) hr', 1) AS INTEGER) * 60
            WHEN regexp_full_match(runtime_min, '\\d+ min')
                THEN CAST(regexp_extract(runtime_min, '(\\d+) min$', 1) AS INTEGER)
        END AS runtime_min,
        CAST(try_strptime(release_date, '%b %d, %Y') AS DATE) AS release_date,
        list_filter(string_split(replace(genres, ' ', ''), chr(10)), lambda g: g <> '') AS genres,
        {money('domestic_total')} AS domestic_total,
        {money('world_total')} AS world_total,
        budget_text, country, synopsis,
        split_part(poster_url, 'V1', 1) || 'V1.png' AS poster_url,
        CASE WHEN director IS NULL THEN NULL ELSE
            struct_pack(person_id := director.person_id, name := {_clean_name('director.name')}) END AS director,
        list_transform(main_cast, lambda e: struct_pack(
            person_id := e.person_id, name := e.name, image_url := {_image('e.image_url')})) AS main_cast,
        list_transform(list_filter(full_cast, lambda e: e.name IS NOT NULL), lambda e: struct_pack(
            person_id := e.person_id, name := {_clean_name('e.name')}, role := e.role,
            image_url := {_image('e.image_url')})) AS full_cast,
        fetched_at
    FROM detail_records
),
latest_details AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY release_id ORDER BY fetched_at DESC,
                (title IS NOT NULL)::INT + (rating IS NOT NULL)::INT + (runtime_min IS NOT NULL)::INT
                + (release_date IS NOT NULL)::INT + (domestic_total IS NOT NULL)::INT + (world_total IS NOT NULL)::INT
                + (budget_text IS NOT NULL)::INT + (country IS NOT NULL)::INT + (synopsis IS NOT NULL)::INT
                + (poster_url IS NOT NULL)::INT DESC,
                title DESC NULLS LAST, rating DESC NULLS LAST, runtime_min DESC NULLS LAST,
                release_date DESC NULLS LAST, domestic_total DESC NULLS LAST, world_total DESC NULLS LAST,
                budget_text DESC NULLS LAST, country DESC NULLS LAST, synopsis DESC NULLS LAST,
                poster_url DESC NULLS LAST, array_to_string(genres, ',') DESC NULLS LAST,
                director.person_id DESC NULLS LAST, len(main_cast) DESC NULLS LAST, len(full_cast) DESC NULLS LAST
        ) AS rn
        FROM details WHERE release_id IN (SELECT release_id FROM chart)
    ) WHERE rn = 1
),
enriched AS (
    SELECT l.release_id, max(c.year * 100 + c.week) AS through
    FROM latest_details l JOIN chart c ON c.release_id = l.release_id AND c.fetched_at <= l.fetched_at
    GROUP BY l.release_id
),
releases AS (
    SELECT l.* EXCLUDE (fetched_at),
        CASE WHEN e.through IS NULL THEN NULL
             ELSE struct_pack(year := CAST(e.through // 100 AS INTEGER), week := CAST(e.through % 100 AS INTEGER))
        END AS enriched_through
    FROM latest_details l LEFT JOIN enriched e USING (release_id)
)"""

# Per release: the enriched title when present, else the chart title of its latest week.
TITLES_CTE = """
chart_titles AS (
    SELECT release_id, arg_max(title, year * 100 + week) AS chart_title FROM chart GROUP BY release_id
),
titles AS (
    SELECT t.release_id, coalesce(r.title, t.chart_title) AS title, r.release_date
    FROM chart_titles t LEFT JOIN releases r USING (release_id)
)"""

# Takings earned within each charted year.
YEARLY_CTE = """
peaks AS (
    SELECT release_id, year, max(cum_gross) AS peak_cum_gross FROM chart GROUP BY release_id, year
),
yearly AS (
    SELECT release_id, year, peak_cum_gross,
        peak_cum_gross - coalesce(lag(peak_cum_gross) OVER (PARTITION BY release_id ORDER BY year), 0) AS year_gross
    FROM peaks
)"""


def with_tables(*ctes: str) -> str:
    """``WITH`` clause holding the chart CTEs and the given further CTEs."""
    return "WITH " + ",\n".join([CHART_CTES, *ctes])


CLEAN_CHART_ROWS = "WITH " + CHART_CTES + "\nSELECT * FROM chart_clean"
INGEST_WEEKEND_CHARTS = with_tables() + "\nSELECT * FROM chart"
CLEAN_RELEASE_DETAILS = with_tables(RELEASES_CTES) + "\nSELECT * FROM details"
ENRICH_RELEASE_DETAILS = with_tables(RELEASES_CTES) + "\nSELECT * FROM releases"
