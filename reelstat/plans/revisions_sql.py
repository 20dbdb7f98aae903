"""Reference SQL (DuckDB) for corrected figures and lost chart weeks."""

from reelstat.plans.tables_sql import with_tables

CHART_REVISION_HISTORY = with_tables() + """,
crawls AS (
    SELECT * FROM (
        SELECT release_id, year, week, fetched_at, gross, cum_gross,
            row_number() OVER (PARTITION BY release_id, year, week, fetched_at ORDER BY cum_gross, gross) AS rn
        FROM chart_clean WHERE reject_reason IS NULL
    ) WHERE rn = 1
),
compared AS (
    SELECT *, lag(gross) OVER w AS gross_before, lag(cum_gross) OVER w AS cum_before
    FROM crawls WINDOW w AS (PARTITION BY release_id, year, week ORDER BY fetched_at NULLS FIRST)
)
SELECT release_id, year, week, CAST(row_number() OVER w AS INTEGER) AS version, gross, cum_gross,
    fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM compared WHERE gross IS DISTINCT FROM gross_before OR cum_gross IS DISTINCT FROM cum_before
WINDOW w AS (PARTITION BY release_id, year, week ORDER BY fetched_at NULLS FIRST)"""

RECOVER_LOST_WEEKS = with_tables() + """,
proven AS (
    SELECT release_id, year AS next_year, CASE WHEN week = 1 THEN year - 1 ELSE year END AS year,
        CASE WHEN week = 1 THEN 52 ELSE week - 1 END AS week, prev_rank AS rank,
        gross / nullif(1 + gross_change_pct / 100, 0) AS gross_estimate, theaters - theaters_change AS theaters
    FROM chart WHERE prev_rank IS NOT NULL
)
SELECT release_id, year, week, rank, gross_estimate, theaters,
    EXISTS (FROM chart_clean c WHERE c.reject_reason IS NOT NULL AND c.release_id = p.release_id AND c.year = p.year AND c.week = p.week) AS was_rejected
FROM proven p
WHERE NOT EXISTS (FROM chart c WHERE c.release_id = p.release_id AND c.year = p.year AND c.week = p.week)
QUALIFY row_number() OVER (PARTITION BY release_id, year, week ORDER BY next_year) = 1"""
