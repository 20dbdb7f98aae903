"""Reference SQL (DuckDB) for the breakdowns and market summaries."""

from reelstat.plans.tables_sql import RELEASES_CTES, YEARLY_CTE, money, with_tables

GROSS_BY_GENRE_2021 = with_tables(RELEASES_CTES) + """,
per_release AS (SELECT release_id, sum(gross) AS gross FROM chart WHERE year = 2021 GROUP BY release_id),
per_genre AS (
    SELECT genre, CAST(sum(gross) AS BIGINT) AS gross FROM (
        SELECT unnest(list_distinct(r.genres)) AS genre, p.gross FROM per_release p JOIN releases r USING (release_id)
    ) GROUP BY genre
)
SELECT CAST(row_number() OVER (ORDER BY gross DESC, genre) AS INTEGER) AS position, genre, gross FROM per_genre"""

GENRE_BY_YEAR = with_tables(RELEASES_CTES) + """,
per_release AS (SELECT release_id, year, sum(gross) AS gross FROM chart GROUP BY release_id, year)
SELECT year, genre, CAST(sum(gross) AS BIGINT) AS gross FROM (
    SELECT p.year, unnest(list_distinct(r.genres)) AS genre, p.gross FROM per_release p JOIN releases r USING (release_id)
) GROUP BY year, genre"""

AVG_GROSS_BY_RATING_2021 = with_tables(RELEASES_CTES) + """,
per_release AS (SELECT release_id, sum(gross) AS gross FROM chart WHERE year = 2021 GROUP BY release_id),
per_rating AS (
    SELECT r.rating, avg(p.gross) AS avg_gross FROM per_release p LEFT JOIN releases r USING (release_id) GROUP BY r.rating
)
SELECT CAST(row_number() OVER (ORDER BY rating ASC NULLS FIRST) AS INTEGER) AS position, rating, avg_gross
FROM per_rating"""

GROSS_BY_WEEK_2021 = with_tables() + """
SELECT week, CAST(sum(gross) AS BIGINT) AS gross FROM chart WHERE year = 2021 GROUP BY week"""

TOP_DISTRIBUTORS_2021 = with_tables() + """,
per_dist AS (SELECT distributor, CAST(sum(gross) AS BIGINT) AS gross FROM chart WHERE year = 2021 GROUP BY distributor),
head AS (
    SELECT CAST(row_number() OVER (ORDER BY gross DESC, distributor) AS INTEGER) AS position, distributor, gross
    FROM per_dist
)
SELECT position, distributor, gross FROM head WHERE position <= 50 AND distributor IS DISTINCT FROM 'N/A'"""

DISTRIBUTOR_YEARLY_SHARE = with_tables() + """,
per AS (SELECT year, distributor, CAST(sum(gross) AS BIGINT) AS gross FROM chart GROUP BY year, distributor)
SELECT year, distributor, gross,
    CASE WHEN sum(gross) OVER (PARTITION BY year) <> 0
        THEN gross / CAST(sum(gross) OVER (PARTITION BY year) AS DOUBLE) END AS share,
    CAST(row_number() OVER (PARTITION BY year ORDER BY gross DESC, distributor) AS INTEGER) AS year_position
FROM per"""

WEEKLY_MARKET_TOTALS = with_tables() + """,
ranked AS (
    SELECT year, week, release_id, gross,
        row_number() OVER (PARTITION BY year, week ORDER BY gross DESC, release_id) AS rn
    FROM chart
),
totals AS (SELECT year, week, CAST(sum(gross) AS BIGINT) AS gross, count(*) AS releases FROM chart GROUP BY year, week)
SELECT t.year, t.week, t.gross, t.releases, r.release_id AS top_release_id,
    CASE WHEN t.gross <> 0 THEN r.gross / CAST(t.gross AS DOUBLE) END AS top_share
FROM totals t JOIN ranked r ON r.year = t.year AND r.week = t.week AND r.rn = 1"""

YEARLY_MARKET_SUMMARY = with_tables(YEARLY_CTE) + """,
totals AS (SELECT year, CAST(sum(gross) AS BIGINT) AS gross FROM chart GROUP BY year),
counts AS (SELECT year, count(*) AS releases FROM yearly GROUP BY year),
firsts AS (SELECT release_id, min(year) AS year FROM yearly GROUP BY release_id),
news AS (SELECT year, count(*) AS new_releases FROM firsts GROUP BY year),
tops AS (
    SELECT year, release_id AS top_release_id, year_gross AS top_year_gross FROM (
        SELECT year, release_id, year_gross,
            row_number() OVER (PARTITION BY year ORDER BY year_gross DESC, release_id) AS rn
        FROM yearly
    ) WHERE rn = 1
)
SELECT t.year, t.gross, c.releases, coalesce(n.new_releases, 0) AS new_releases, p.top_release_id, p.top_year_gross
FROM totals t JOIN counts c USING (year) LEFT JOIN news n USING (year) JOIN tops p USING (year)"""

WEEKLY_GROSS = with_tables() + """
SELECT year, week, CAST(sum(gross) AS BIGINT) AS gross, count(*) AS releases FROM chart GROUP BY year, week"""

SNAPSHOT_MANIFEST = with_tables(RELEASES_CTES) + """
SELECT 'chart' AS table_name, (SELECT count(*) FROM chart) AS row_count
UNION ALL SELECT 'releases', (SELECT count(*) FROM releases)"""

BUDGET_RETURNS = with_tables(RELEASES_CTES) + f""",
films AS (
    SELECT title_id, max({money('budget_text')}) AS budget, sum(world_total) AS world
    FROM releases WHERE title_id IS NOT NULL GROUP BY title_id
),
genres AS (SELECT DISTINCT title_id, unnest(genres) AS genre FROM releases)
SELECT genre, count(*) AS films, count(*) FILTER (world >= budget) AS earned_back,
    CAST(sum(world) / sum(budget) AS DOUBLE) AS total_return, median(world / budget) AS median_return
FROM films JOIN genres USING (title_id) WHERE budget > 0 AND world IS NOT NULL AND genre IS NOT NULL
GROUP BY genre"""
