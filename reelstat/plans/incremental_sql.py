"""Reference SQL (DuckDB) for markers, work lists, gates and stored-page selection."""

from reelstat.plans.tables_sql import RELEASES_CTES, with_tables

LATEST_PERIOD = with_tables() + """
SELECT CAST(coalesce(max(year * 100 + week) // 100, 0) AS INTEGER) AS year,
    CAST(coalesce(max(year * 100 + week) % 100, 0) AS INTEGER) AS week
FROM chart"""

INDEX_PAGE_URLS = with_tables() + """,
marker AS (SELECT greatest(coalesce(max(year), 0), 2007) AS start FROM chart)
SELECT CAST(y AS INTEGER) AS year, 'https://charts.example.net/weekend/by-year/' || CAST(y AS VARCHAR) || '/?area=FR' AS url
FROM marker, range(start, 2023) t(y)"""

RELEASES_MISSING_DETAILS = with_tables(RELEASES_CTES) + """,
last AS (SELECT release_id, max(year * 100 + week) AS last FROM chart GROUP BY release_id)
SELECT l.release_id, CAST(l.last // 100 AS INTEGER) AS last_year, CAST(l.last % 100 AS INTEGER) AS last_week,
    'https://charts.example.net/release/' || l.release_id || '/weekend/' AS url
FROM last l LEFT JOIN releases r USING (release_id)
WHERE r.enriched_through IS NULL OR r.enriched_through.year * 100 + r.enriched_through.week < l.last"""

LOAD_IS_COMPLETE = with_tables() + """
SELECT count(*) AS stored_rows, CAST(1000 AS BIGINT) AS expected, count(*) >= 1000 AS complete FROM chart"""

REJECT_SUMMARY = with_tables() + """,
accepted AS (SELECT count(*) AS n, count(DISTINCT (release_id, year, week)) AS k FROM chart_clean WHERE reject_reason IS NULL),
outcomes AS (
    SELECT reject_reason AS outcome, count(*) AS rows FROM chart_clean WHERE reject_reason IS NOT NULL GROUP BY reject_reason
    UNION ALL SELECT 'stored', k FROM accepted
    UNION ALL SELECT 'repeat', n - k FROM accepted
)
SELECT outcome, CAST(rows AS BIGINT) AS rows FROM outcomes WHERE rows > 0"""

_KIND = """CASE
        WHEN contains(url, '/weekend/by-year/') THEN 'year_index'
        WHEN contains(url, '/release/') THEN 'release'
        WHEN contains(url, '/weekend/') THEN 'weekend'
        WHEN contains(url, '/fullcredits') THEN 'credits'
        WHEN contains(url, '/title/') THEN 'title'
        ELSE 'other' END"""

LATEST_PAGE_FETCHES = f"""
WITH good AS (
    SELECT url, page_id, fetched_at,
        row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM crawl_pages WHERE status = 200 AND contains(coalesce(html, ''), '</html>')
),
fetches AS (SELECT url, count(*) AS fetches FROM crawl_pages GROUP BY url)
SELECT g.url, g.page_id, g.fetched_at, f.fetches, {_KIND} AS kind
FROM good g JOIN fetches f USING (url) WHERE g.rn = 1"""

REFETCH_QUEUE = f"""
WITH ranked AS (
    SELECT url, status, fetched_at, status = 200 AND contains(coalesce(html, ''), '</html>') AS good,
        row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn,
        count(*) OVER (PARTITION BY url) AS attempts,
        bool_or(status = 200 AND contains(coalesce(html, ''), '</html>')) OVER (PARTITION BY url) AS had_good
    FROM crawl_pages
)
SELECT url, {_KIND} AS kind, status AS last_status, fetched_at AS last_fetched_at, attempts, had_good
FROM ranked WHERE rn = 1 AND NOT good"""
