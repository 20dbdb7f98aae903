"""Reference SQL (DuckDB) for the person queries in ``people`` and ``credits``."""

from reelstat.plans.tables_sql import RELEASES_CTES, YEARLY_CTE, with_tables

CREDITS_CTE = """
raw_credits AS (
    SELECT release_id, director.person_id AS person_id, 'director' AS kind, director.name AS name
    FROM releases WHERE director.person_id IS NOT NULL
    UNION ALL
    SELECT release_id, e.person_id, 'headline', e.name FROM (SELECT release_id, unnest(main_cast) AS e FROM releases)
    WHERE e.person_id IS NOT NULL
    UNION ALL
    SELECT release_id, e.person_id, 'cast', e.name FROM (SELECT release_id, unnest(full_cast) AS e FROM releases)
    WHERE e.person_id IS NOT NULL
),
person_credits AS (
    SELECT release_id, person_id, kind, min(name) AS name FROM raw_credits GROUP BY release_id, person_id, kind
)"""


def with_credits(*ctes: str) -> str:
    return with_tables(RELEASES_CTES, CREDITS_CTE, *ctes)


PERSON_CREDITS = with_credits() + "\nSELECT release_id, person_id, kind, name FROM person_credits"


def _ranking_all_time(kind: str) -> str:
    return with_credits() + f"""
SELECT CAST(row_number() OVER (ORDER BY total_gross DESC, person_id) AS INTEGER) AS position,
    person_id, name, total_gross
FROM (
    SELECT c.person_id, min(c.name) AS name, CAST(coalesce(sum(r.domestic_total), 0) AS BIGINT) AS total_gross
    FROM person_credits c JOIN releases r USING (release_id)
    WHERE c.kind = '{kind}' GROUP BY c.person_id
)"""


def _ranking_year(kind: str, year: int) -> str:
    return with_credits(YEARLY_CTE) + f"""
SELECT CAST(row_number() OVER (ORDER BY year_gross DESC, person_id) AS INTEGER) AS position,
    person_id, name, year_gross
FROM (
    SELECT c.person_id, min(c.name) AS name, CAST(sum(y.year_gross) AS BIGINT) AS year_gross
    FROM person_credits c JOIN yearly y ON y.release_id = c.release_id AND y.year = {year}
    WHERE c.kind = '{kind}' GROUP BY c.person_id
)"""


def _filmography(kind: str) -> str:
    return with_credits() + f"""
SELECT c.person_id, c.release_id,
    CAST(row_number() OVER (PARTITION BY c.person_id ORDER BY r.release_date DESC NULLS LAST, c.release_id)
        AS INTEGER) AS film_order,
    r.title, r.poster_url, r.release_date, r.domestic_total, r.world_total, r.genres
FROM person_credits c JOIN releases r USING (release_id)
WHERE c.kind = '{kind}'"""


def _totals(kind: str) -> str:
    return with_credits() + f"""
SELECT person_id, name, domestic_sum, world_sum,
    CAST(CASE WHEN world_sum <> 0 THEN (domestic_sum * 100) // world_sum END AS INTEGER) AS french_share
FROM (
    SELECT c.person_id, min(c.name) AS name,
        CAST(coalesce(sum(r.domestic_total), 0) AS BIGINT) AS domestic_sum,
        CAST(coalesce(sum(r.world_total), 0) AS BIGINT) AS world_sum
    FROM person_credits c JOIN releases r USING (release_id)
    WHERE c.kind = '{kind}' GROUP BY c.person_id
)"""


def _genre_mix(kind: str) -> str:
    return with_credits() + f"""
SELECT person_id, genre, count(*) AS films
FROM (
    SELECT c.person_id, unnest(list_distinct(r.genres)) AS genre
    FROM person_credits c JOIN releases r USING (release_id) WHERE c.kind = '{kind}'
)
GROUP BY person_id, genre"""


def _timeline(kind: str) -> str:
    return with_credits(YEARLY_CTE) + f"""
SELECT c.person_id, y.year, CAST(sum(y.year_gross) AS BIGINT) AS year_gross
FROM person_credits c JOIN yearly y USING (release_id)
WHERE c.kind = '{kind}'
GROUP BY c.person_id, y.year"""


ACTOR_RANKING_ALL_TIME = _ranking_all_time("headline")
DIRECTOR_RANKING_ALL_TIME = _ranking_all_time("director")
ACTOR_RANKING_YEAR_2021 = _ranking_year("headline", 2021)
DIRECTOR_RANKING_YEAR_2021 = _ranking_year("director", 2021)
ACTOR_FILMOGRAPHY = _filmography("cast")
DIRECTOR_FILMOGRAPHY = _filmography("director")
ACTOR_TOTALS = _totals("headline")
DIRECTOR_TOTALS = _totals("director")
ACTOR_GENRE_MIX = _genre_mix("cast")
DIRECTOR_GENRE_MIX = _genre_mix("director")
ACTOR_TIMELINE = _timeline("headline")
DIRECTOR_TIMELINE = _timeline("director")

SEARCH_ACTORS_OU = with_credits() + """,
entries AS (
    SELECT release_id, title, e.person_id, e.name, e.image_url
    FROM (SELECT release_id, title, unnest(full_cast) AS e FROM releases) WHERE e.person_id IS NOT NULL
)
SELECT person_id, min(name) AS name, min(image_url) AS image_url,
    list_sort(list(DISTINCT struct_pack(release_id := release_id, title := title))) AS films
FROM entries
WHERE person_id IN (SELECT person_id FROM entries WHERE regexp_matches(name, 'ou'))
GROUP BY person_id"""

SEARCH_DIRECTORS_OU = with_credits() + """,
entries AS (
    SELECT release_id, title, director.person_id AS person_id, director.name AS name
    FROM releases WHERE director.person_id IS NOT NULL
)
SELECT person_id, min(name) AS name,
    list_sort(list(DISTINCT struct_pack(release_id := release_id, title := title))) AS films
FROM entries
WHERE person_id IN (SELECT person_id FROM entries WHERE regexp_matches(name, 'ou'))
GROUP BY person_id"""

PERSON_NAME_VARIANTS = with_tables(RELEASES_CTES) + """,
names AS (
    SELECT director.person_id AS person_id, director.name AS name FROM detail_records
    UNION ALL SELECT e.person_id, e.name FROM (SELECT unnest(main_cast) AS e FROM detail_records)
    UNION ALL SELECT e.person_id, e.name FROM (SELECT unnest(full_cast) AS e FROM detail_records)
),
cleaned AS (
    SELECT DISTINCT person_id, regexp_replace(regexp_replace(name, '^ +', ''), '\\n+$', '') AS name
    FROM names WHERE person_id IS NOT NULL AND name IS NOT NULL
)
SELECT person_id, list_sort(list(name)) AS names, count(*) AS n_names
FROM cleaned GROUP BY person_id HAVING count(*) >= 2"""

# Brute force over within-film pairs; fine as a test oracle on small tables.
COSTAR_DEGREES = with_credits() + """,
cast_credits AS (SELECT DISTINCT person_id, release_id FROM person_credits WHERE kind = 'cast')
SELECT a.person_id, count(DISTINCT a.release_id) AS films,
    count(DISTINCT CASE WHEN b.person_id <> a.person_id THEN b.person_id END) AS costars
FROM cast_credits a JOIN cast_credits b USING (release_id)
GROUP BY a.person_id"""
