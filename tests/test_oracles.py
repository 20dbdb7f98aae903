"""Each query against its reference SQL, run by DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from reelstat import jobs
from reelstat.plans import breakdowns_sql, films_sql, incremental_sql, people_sql, revisions_sql, similar, tables_sql
from tests.compare import assert_same_rows

CASES = {
    "clean_chart_rows": (jobs.clean_chart_rows, tables_sql.CLEAN_CHART_ROWS),
    "ingest_weekend_charts": (jobs.chart_table, tables_sql.INGEST_WEEKEND_CHARTS),
    "clean_release_details": (jobs.clean_release_details, tables_sql.CLEAN_RELEASE_DETAILS),
    "enrich_release_details": (jobs.releases_table, tables_sql.ENRICH_RELEASE_DETAILS),
    "yearly_gross": (jobs.yearly_gross, films_sql.YEARLY_GROSS),
    "film_ranking_all_time": (jobs.film_ranking_all_time, films_sql.FILM_RANKING_ALL_TIME),
    "film_ranking_year": (jobs.film_ranking_year, films_sql.FILM_RANKING_YEAR_2021),
    "film_ranking_year_previous_year_baseline": (
        jobs.film_ranking_year_previous_year_baseline,
        films_sql.FILM_RANKING_YEAR_PREVIOUS_YEAR_BASELINE_2021,
    ),
    "film_rankings_by_year": (jobs.film_rankings_by_year, films_sql.FILM_RANKINGS_BY_YEAR),
    "wide_chart_view": (jobs.wide_chart_view, films_sql.WIDE_CHART_VIEW),
    "film_history": (jobs.film_history, films_sql.FILM_HISTORY),
    "film_card": (jobs.film_card, films_sql.FILM_CARD),
    "search_films": (jobs.search_films, films_sql.SEARCH_FILMS_OU),
    "release_runs": (jobs.release_runs, films_sql.RELEASE_RUNS),
    "cumulative_anomalies": (jobs.cumulative_anomalies, films_sql.CUMULATIVE_ANOMALIES),
    "release_title_variants": (jobs.release_title_variants, films_sql.RELEASE_TITLE_VARIANTS),
    "chart_revision_history": (jobs.chart_revision_history, revisions_sql.CHART_REVISION_HISTORY),
    "recover_lost_weeks": (jobs.recover_lost_weeks, revisions_sql.RECOVER_LOST_WEEKS),
    "budget_returns": (jobs.budget_returns, breakdowns_sql.BUDGET_RETURNS),
    "similar_films": (jobs.similar_films, similar.SIMILAR_FILMS),
    "person_credits": (jobs.person_credits, people_sql.PERSON_CREDITS),
    "actor_ranking_all_time": (jobs.actor_ranking_all_time, people_sql.ACTOR_RANKING_ALL_TIME),
    "director_ranking_all_time": (jobs.director_ranking_all_time, people_sql.DIRECTOR_RANKING_ALL_TIME),
    "actor_ranking_year": (jobs.actor_ranking_year, people_sql.ACTOR_RANKING_YEAR_2021),
    "director_ranking_year": (jobs.director_ranking_year, people_sql.DIRECTOR_RANKING_YEAR_2021),
    "actor_filmography": (jobs.actor_filmography, people_sql.ACTOR_FILMOGRAPHY),
    "director_filmography": (jobs.director_filmography, people_sql.DIRECTOR_FILMOGRAPHY),
    "actor_totals": (jobs.actor_totals, people_sql.ACTOR_TOTALS),
    "director_totals": (jobs.director_totals, people_sql.DIRECTOR_TOTALS),
    "actor_genre_mix": (jobs.actor_genre_mix, people_sql.ACTOR_GENRE_MIX),
    "director_genre_mix": (jobs.director_genre_mix, people_sql.DIRECTOR_GENRE_MIX),
    "actor_timeline": (jobs.actor_timeline, people_sql.ACTOR_TIMELINE),
    "director_timeline": (jobs.director_timeline, people_sql.DIRECTOR_TIMELINE),
    "search_actors": (jobs.search_actors, people_sql.SEARCH_ACTORS_OU),
    "search_directors": (jobs.search_directors, people_sql.SEARCH_DIRECTORS_OU),
    "person_name_variants": (jobs.person_name_variants, people_sql.PERSON_NAME_VARIANTS),
    "gross_by_genre": (jobs.gross_by_genre, breakdowns_sql.GROSS_BY_GENRE_2021),
    "genre_by_year": (jobs.genre_by_year, breakdowns_sql.GENRE_BY_YEAR),
    "avg_gross_by_rating": (jobs.avg_gross_by_rating, breakdowns_sql.AVG_GROSS_BY_RATING_2021),
    "gross_by_week": (jobs.gross_by_week, breakdowns_sql.GROSS_BY_WEEK_2021),
    "top_distributors": (jobs.top_distributors, breakdowns_sql.TOP_DISTRIBUTORS_2021),
    "distributor_yearly_share": (jobs.distributor_yearly_share, breakdowns_sql.DISTRIBUTOR_YEARLY_SHARE),
    "weekly_market_totals": (jobs.weekly_market_totals, breakdowns_sql.WEEKLY_MARKET_TOTALS),
    "yearly_market_summary": (jobs.yearly_market_summary, breakdowns_sql.YEARLY_MARKET_SUMMARY),
    "latest_period": (jobs.latest_period, incremental_sql.LATEST_PERIOD),
    "index_page_urls": (jobs.index_page_urls, incremental_sql.INDEX_PAGE_URLS),
    "releases_missing_details": (jobs.releases_missing_details, incremental_sql.RELEASES_MISSING_DETAILS),
    "load_is_complete": (jobs.load_is_complete, incremental_sql.LOAD_IS_COMPLETE),
    "reject_summary": (jobs.reject_summary, incremental_sql.REJECT_SUMMARY),
    "latest_page_fetches": (jobs.latest_page_fetches, incremental_sql.LATEST_PAGE_FETCHES),
    "refetch_queue": (jobs.refetch_queue, incremental_sql.REFETCH_QUEUE),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    tables_dir = f"{data_root}/{scale}"
    if scale == "odd":
        import os

        if not os.path.isdir(tables_dir):
            pytest.skip("no odd tables")
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


WRITING_CASES = {
    "ingest_weekend_charts": (jobs.ingest_weekend_charts, tables_sql.INGEST_WEEKEND_CHARTS),
    "chart_stream_ingest": (jobs.chart_stream_ingest, tables_sql.INGEST_WEEKEND_CHARTS),
    "enrich_release_details": (jobs.enrich_release_details, tables_sql.ENRICH_RELEASE_DETAILS),
    "details_stream_enrich": (jobs.details_stream_enrich, tables_sql.ENRICH_RELEASE_DETAILS),
    "export_snapshot": (jobs.export_snapshot, breakdowns_sql.SNAPSHOT_MANIFEST),
    "weekly_gross_stream": (jobs.weekly_gross_stream, breakdowns_sql.WEEKLY_GROSS),
    "costar_degrees": (jobs.costar_degrees, people_sql.COSTAR_DEGREES),
}


@pytest.mark.parametrize("name", sorted(WRITING_CASES))
def test_writing_jobs_match_reference_sql(spark, data_root, name):
    job, sql = WRITING_CASES[name]
    tables_dir = f"{data_root}/odd"
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
