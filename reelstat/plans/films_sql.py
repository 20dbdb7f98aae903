"""Reference SQL (DuckDB) for the film queries in ``films`` and ``revenue``."""

from reelstat.plans.tables_sql import RELEASES_CTES, TITLES_CTE, YEARLY_CTE, with_tables

YEARLY_GROSS = with_tables(YEARLY_CTE) + "\nSELECT release_id, year, peak_cum_gross, year_gross FROM yearly"

FILM_RANKING_ALL_TIME = with_tables(RELEASES_CTES, TITLES_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY p.peak DESC, p.release_id) AS INTEGER) AS position,
    p.release_id, t.title, t.release_date, p.peak AS peak_cum_gross
FROM (SELECT release_id, max(cum_gross) AS peak FROM chart GROUP BY release_id) p
JOIN titles t USING (release_id)"""

FILM_RANKING_YEAR_2021 = with_tables(RELEASES_CTES, TITLES_CTE, YEARLY_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY y.year_gross DESC, y.release_id) AS INTEGER) AS position,
    y.release_id, t.title, t.release_date, y.year_gross
FROM yearly y JOIN titles t USING (release_id)
WHERE y.year = 2021"""

FILM_RANKING_YEAR_PREVIOUS_YEAR_BASELINE_2021 = with_tables(RELEASES_CTES, TITLES_CTE) + """,
peaks AS (SELECT release_id, year, max(cum_gross) AS peak FROM chart GROUP BY release_id, year),
earned AS (
    SELECT cur.release_id, cur.peak - coalesce(prev.peak, 0) AS year_gross
    FROM peaks cur LEFT JOIN peaks prev ON prev.release_id = cur.release_id AND prev.year = 2020
    WHERE cur.year = 2021
)
SELECT CAST(row_number() OVER (ORDER BY e.year_gross DESC, e.release_id) AS INTEGER) AS position,
    e.release_id, t.title, t.release_date, e.year_gross
FROM earned e JOIN titles t USING (release_id)"""

FILM_RANKINGS_BY_YEAR = with_tables(RELEASES_CTES, TITLES_CTE, YEARLY_CTE) + """
SELECT y.year,
    CAST(row_number() OVER (PARTITION BY y.year ORDER BY y.year_gross DESC, y.release_id) AS INTEGER) AS position,
    y.release_id, t.title, y.year_gross
FROM yearly y JOIN titles t USING (release_id)"""

WIDE_CHART_VIEW = with_tables(RELEASES_CTES) + """
SELECT c.release_id, c.year, c.week, c.week_label, c.rank, c.prev_rank, coalesce(r.title, c.title) AS title,
    c.gross, c.gross_change_pct, c.cum_gross, c.theaters, c.theaters_change, c.weeks_out, c.distributor,
    r.rating, r.runtime_min, r.release_date, r.genres, r.domestic_total, r.world_total, r.country,
    r.director, r.main_cast, r.full_cast
FROM chart c LEFT JOIN releases r USING (release_id)"""

FILM_HISTORY = with_tables() + """
SELECT release_id, year, week,
    CAST(row_number() OVER (PARTITION BY release_id ORDER BY year, week) AS INTEGER) AS week_order,
    cum_gross, gross, rank,
    CASE WHEN bool_and(theaters IS NOT NULL) OVER (PARTITION BY release_id) THEN theaters END AS theaters
FROM chart"""

FILM_CARD = with_tables(RELEASES_CTES, TITLES_CTE) + """,
firsts AS (SELECT release_id, arg_min(distributor, year * 100 + week) AS distributor FROM chart GROUP BY release_id)
SELECT f.release_id, t.title, f.distributor, r.release_date, r.director.name AS director_name,
    list_transform(r.main_cast, lambda e: e.name) AS main_cast_names,
    CASE WHEN r.domestic_total IS NOT NULL THEN '$' || format('{:,.2f}', CAST(r.domestic_total AS DOUBLE)) END AS domestic_text,
    CASE WHEN r.world_total IS NOT NULL THEN '$' || format('{:,.2f}', CAST(r.world_total AS DOUBLE)) END AS world_text,
    CASE WHEN r.runtime_min IS NOT NULL
        THEN CAST(r.runtime_min // 60 AS VARCHAR) || ' h ' || CAST(r.runtime_min % 60 AS VARCHAR) || ' mins' END
        AS runtime_text,
    array_to_string(r.genres, ', ') AS genres_text,
    CAST(CASE WHEN r.world_total <> 0 THEN (r.domestic_total * 100) // r.world_total END AS INTEGER) AS french_share
FROM firsts f JOIN titles t USING (release_id) LEFT JOIN releases r USING (release_id)"""

SEARCH_FILMS_OU = with_tables(RELEASES_CTES, TITLES_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY t.title COLLATE "binary", t.release_id) AS INTEGER) AS position,
    t.release_id, t.title, r.runtime_min, r.poster_url, r.synopsis, r.director.name AS director_name,
    r.release_date
FROM titles t LEFT JOIN releases r USING (release_id)
WHERE regexp_matches(t.title, 'ou')"""

RELEASE_RUNS = with_tables() + """
SELECT release_id,
    CAST(min(year * 100 + week) // 100 AS INTEGER) AS first_year, CAST(min(year * 100 + week) % 100 AS INTEGER) AS first_week,
    CAST(max(year * 100 + week) // 100 AS INTEGER) AS last_year, CAST(max(year * 100 + week) % 100 AS INTEGER) AS last_week,
    count(*) AS weeks_charted, count(DISTINCT year) AS years_charted,
    CAST(max(year) - min(year) + 1 - count(DISTINCT year) AS BIGINT) AS gap_years,
    max(cum_gross) AS peak_cum_gross
FROM chart GROUP BY release_id"""

CUMULATIVE_ANOMALIES = with_tables() + """,
ordered AS (
    SELECT release_id, year, week, cum_gross,
        lag(cum_gross) OVER (PARTITION BY release_id ORDER BY year, week) AS prev_cum_gross, gross
    FROM chart
)
SELECT release_id, year, week, cum_gross, prev_cum_gross, gross,
    CASE WHEN cum_gross < prev_cum_gross THEN 'decrease' ELSE 'gross_above_cumulative' END AS issue
FROM ordered
WHERE cum_gross < prev_cum_gross OR gross > cum_gross"""

RELEASE_TITLE_VARIANTS = with_tables() + """
SELECT release_id, list_sort(list(DISTINCT title)) AS titles, count(DISTINCT title) AS n_titles
FROM chart_clean WHERE reject_reason IS NULL AND title IS NOT NULL
GROUP BY release_id HAVING count(DISTINCT title) >= 2"""
