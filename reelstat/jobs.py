"""One callable per query: ``fn(spark, tables_dir, **params) -> DataFrame``.

``tables_dir`` holds the raw tables (``chart_rows``, ``detail_records``,
``crawl_pages``) as Parquet. Each job derives the stored tables it needs lazily, so the
returned DataFrame is one plan from the scans to the result; nothing is collected.
Rankings take a ``limit``, film and person views the id of one film or person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.operators import cleaning, revenue
from reelstat.operators.credits import CAST, DIRECTOR, HEADLINE
from reelstat.operators import credits as credit_ops
from reelstat.plans import approx, audit, breakdowns, extract, films, incremental, layout, network, people, revisions, similar
from reelstat.sources import pages
from reelstat.session import new_work_dir
from reelstat.sources import store as stores
from reelstat.sources.tables import Tables
from reelstat.streaming import jobs as streams
from reelstat.streaming import refresh


def clean_chart_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw chart row typed, with the reason it cannot be stored (or NULL)."""
    return cleaning.clean_chart_rows(Tables(spark, tables_dir).raw_chart())


def clean_release_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw details record typed: numbers, runtime, date, genres, image links, names."""
    return Tables(spark, tables_dir).details


def chart_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chart table: valid rows, one per (release_id, year, week), first arrival kept."""
    return Tables(spark, tables_dir).chart


def releases_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The releases table: latest details per charted release, with enriched_through."""
    return Tables(spark, tables_dir).releases


def yearly_gross(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Takings earned by each release within each charted year."""
    t = Tables(spark, tables_dir)
    stored = t.stored_takings()
    return revenue.yearly_gross(t.chart) if stored is None else stored.select("release_id", "year", "peak_cum_gross", "year_gross")


def film_ranking_all_time(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Every charted release ranked by peak cumulative takings."""
    t = Tables(spark, tables_dir)
    return films.film_ranking_all_time(t.chart, t.releases, limit)


def film_ranking_year(spark: SparkSession, tables_dir: str, year: int | None = films.DEFAULT_YEAR, limit: int | None = None) -> DataFrame:
    """Releases ranked by takings earned within ``year`` (all time before 2007)."""
    t = Tables(spark, tables_dir)
    return films.film_ranking_year(t.chart, t.releases, year, limit, t.stored_takings(year))


def film_ranking_year_previous_year_baseline(
    spark: SparkSession, tables_dir: str, year: int = films.DEFAULT_YEAR
) -> DataFrame:
    """Yearly ranking by the previous-year formula: only year - 1 is subtracted, after 2008."""
    t = Tables(spark, tables_dir)
    return films.film_ranking_year_previous_year_baseline(t.chart, t.releases, year)


def film_rankings_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every year's film ranking at once."""
    t = Tables(spark, tables_dir)
    return films.film_rankings_by_year(t.chart, t.releases)


def wide_chart_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each chart week with its release's details attached."""
    t = Tables(spark, tables_dir)
    return films.wide_chart_view(t.chart, t.releases)


def film_history(spark: SparkSession, tables_dir: str, release_id: str | None = None) -> DataFrame:
    """Weekly series per release; theaters only when the series is complete."""
    return films.film_history(Tables(spark, tables_dir).chart, release_id)


def film_card(spark: SparkSession, tables_dir: str, release_id: str | None = None) -> DataFrame:
    """Display card per release: first distributor, formatted totals and runtime, French share."""
    t = Tables(spark, tables_dir)
    return films.film_card(t.chart, t.releases, release_id)


def search_films(spark: SparkSession, tables_dir: str, pattern: str = "ou") -> DataFrame:
    """Releases whose title matches a case-sensitive regular expression."""
    t = Tables(spark, tables_dir)
    return films.search_films(t.chart, t.releases, pattern)


def release_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each release's chart run: first and last week, weeks and years charted, gap years."""
    return films.release_runs(Tables(spark, tables_dir).chart)


def cumulative_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart rows whose cumulative takings fall or sit below the weekend takings."""
    return films.cumulative_anomalies(Tables(spark, tables_dir).chart)


def release_title_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Releases shown under two or more chart titles."""
    return films.release_title_variants(cleaning.clean_chart_rows(Tables(spark, tables_dir).raw_chart()))


def chart_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corrected chart figure with the period in which it was current."""
    return revisions.chart_revision_history(cleaning.clean_chart_rows(Tables(spark, tables_dir).raw_chart()))


def recover_lost_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart weeks that a release must have had but the chart lacks, with estimated figures."""
    t = Tables(spark, tables_dir)
    return revisions.recover_lost_weeks(t.chart, cleaning.clean_chart_rows(t.raw_chart()))


def similar_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten films most like each film, by shared people and genres."""
    return similar.similar_films(Tables(spark, tables_dir).releases)


# People


def person_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every credit as (release_id, person_id, kind, name)."""
    return credit_ops.person_credits(Tables(spark, tables_dir).releases)


def actor_ranking_all_time(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Headline actors ranked by summed lifetime French takings."""
    return people.ranking_all_time(Tables(spark, tables_dir).releases, HEADLINE, limit)


def director_ranking_all_time(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Directors ranked by summed lifetime French takings."""
    return people.ranking_all_time(Tables(spark, tables_dir).releases, DIRECTOR, limit)


def actor_ranking_year(spark: SparkSession, tables_dir: str, year: int | None = people.DEFAULT_YEAR, limit: int | None = None) -> DataFrame:
    """Headline actors ranked by takings their films earned within ``year``."""
    t = Tables(spark, tables_dir)
    return people.ranking_year(t.chart, t.releases, HEADLINE, year, limit, t.stored_takings(year))


def director_ranking_year(spark: SparkSession, tables_dir: str, year: int | None = people.DEFAULT_YEAR, limit: int | None = None) -> DataFrame:
    """Directors ranked by takings their films earned within ``year``."""
    t = Tables(spark, tables_dir)
    return people.ranking_year(t.chart, t.releases, DIRECTOR, year, limit, t.stored_takings(year))


def actor_filmography(spark: SparkSession, tables_dir: str, person_id: str | None = None) -> DataFrame:
    """Every actor's full-cast films, newest first."""
    return people.filmography(Tables(spark, tables_dir).releases, CAST, person_id)


def director_filmography(spark: SparkSession, tables_dir: str, person_id: str | None = None) -> DataFrame:
    """Every director's films, newest first."""
    return people.filmography(Tables(spark, tables_dir).releases, DIRECTOR, person_id)


def actor_totals(spark: SparkSession, tables_dir: str, person_id: str | None = None) -> DataFrame:
    """Career French and worldwide takings of headline actors, and the French share."""
    return people.totals(Tables(spark, tables_dir).releases, HEADLINE, person_id)


def director_totals(spark: SparkSession, tables_dir: str, person_id: str | None = None) -> DataFrame:
    """Career French and worldwide takings of directors, and the French share."""
    return people.totals(Tables(spark, tables_dir).releases, DIRECTOR, person_id)


def actor_genre_mix(spark: SparkSession, tables_dir: str, person_id: str | None = None) -> DataFrame:
    """Films per genre of every actor's full-cast filmography."""
    return people.genre_mix(Tables(spark, tables_dir).releases, CAST, person_id)


def director_genre_mix(spark: SparkSession, tables_dir: str, person_id: str | None = None) -> DataFrame:
    """Films per genre of every director."""
    return people.genre_mix(Tables(spark, tables_dir).releases, DIRECTOR, person_id)


def actor_timeline(spark: SparkSession, tables_dir: str, person_id: str | None = None) -> DataFrame:
    """Takings per year of every headline actor's films."""
    t = Tables(spark, tables_dir)
    return people.timeline(t.chart, t.releases, HEADLINE, person_id)


def director_timeline(spark: SparkSession, tables_dir: str, person_id: str | None = None) -> DataFrame:
    """Takings per year of every director's films."""
    t = Tables(spark, tables_dir)
    return people.timeline(t.chart, t.releases, DIRECTOR, person_id)


def actor_profile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per actor: film counts, totals, favourite genre, active years."""
    t = Tables(spark, tables_dir)
    return people.actor_profile_summary(t.chart, t.releases)


def director_profile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per director: films, totals, favourite genre, active years."""
    t = Tables(spark, tables_dir)
    return people.director_profile_summary(t.chart, t.releases)


def person_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person IDs credited under two or more cleaned names."""
    return people.person_name_variants(Tables(spark, tables_dir).details)


def search_actors(spark: SparkSession, tables_dir: str, pattern: str = "ou") -> DataFrame:
    """Full-cast members whose name matches, with portrait and films."""
    return people.search_actors(Tables(spark, tables_dir).releases, pattern)


def search_directors(spark: SparkSession, tables_dir: str, pattern: str = "ou") -> DataFrame:
    """Directors whose name matches, with their films."""
    return people.search_directors(Tables(spark, tables_dir).releases, pattern)


# Breakdowns and market summaries


def gross_by_genre(spark: SparkSession, tables_dir: str, year: int | None = breakdowns.DEFAULT_YEAR) -> DataFrame:
    """Weekend takings per genre within ``year``."""
    t = Tables(spark, tables_dir)
    return breakdowns.gross_by_genre(t.chart, t.releases, year)


def genre_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend takings per genre for every year."""
    t = Tables(spark, tables_dir)
    return breakdowns.genre_by_year(t.chart, t.releases)


def avg_gross_by_rating(spark: SparkSession, tables_dir: str, year: int | None = breakdowns.DEFAULT_YEAR) -> DataFrame:
    """Average per-release weekend takings per rating within ``year``."""
    t = Tables(spark, tables_dir)
    return breakdowns.avg_gross_by_rating(t.chart, t.releases, year)


def gross_by_week(spark: SparkSession, tables_dir: str, year: int | None = breakdowns.DEFAULT_YEAR) -> DataFrame:
    """Weekend takings per chart week number within ``year``."""
    return breakdowns.gross_by_week(Tables(spark, tables_dir).chart, year)


def top_distributors(spark: SparkSession, tables_dir: str, year: int | None = breakdowns.DEFAULT_YEAR) -> DataFrame:
    """The fifty distributors with most weekend takings, placeholder removed after the cut."""
    return breakdowns.top_distributors(Tables(spark, tables_dir).chart, year)


def distributor_yearly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distributor's takings per year and share of the year."""
    return breakdowns.distributor_yearly_share(Tables(spark, tables_dir).chart)


def weekly_market_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chart week: takings, rows and the top release with its share."""
    return breakdowns.weekly_market_totals(Tables(spark, tables_dir).chart)


def yearly_market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: takings, releases, new releases and the top film."""
    return breakdowns.yearly_market_summary(Tables(spark, tables_dir).chart)


def budget_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worldwide takings against production budgets, per genre."""
    return breakdowns.budget_returns(Tables(spark, tables_dir).releases)


# Incremental refresh: markers, work lists and gates


def latest_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The progress marker: the latest stored (year, week)."""
    return incremental.latest_period(Tables(spark, tables_dir).chart)


def index_page_urls(
    spark: SparkSession, tables_dir: str, through_year: int = incremental.DEFAULT_THROUGH_YEAR
) -> DataFrame:
    """Year index pages to fetch, from the marker year to ``through_year``."""
    return incremental.index_page_urls(Tables(spark, tables_dir).chart, through_year)


def releases_missing_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charted releases whose details are missing or stale, with the page to fetch."""
    t = Tables(spark, tables_dir)
    return incremental.releases_missing_details(t.chart, t.releases)


def load_is_complete(
    spark: SparkSession, tables_dir: str, expected: int = incremental.DEFAULT_EXPECTED_ROWS
) -> DataFrame:
    """Whether the chart holds at least ``expected`` rows."""
    return incremental.load_is_complete(Tables(spark, tables_dir).chart, expected)


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw chart row accounted for: stored, rejected by reason, or a repeat."""
    return incremental.reject_summary(cleaning.clean_chart_rows(Tables(spark, tables_dir).raw_chart()))


# Stored pages


def latest_page_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL, the latest complete successful fetch and the page kind."""
    return pages.latest_page_fetches(Tables(spark, tables_dir).crawl_pages())


def refetch_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URLs whose latest fetch failed or was cut short."""
    return pages.refetch_queue(Tables(spark, tables_dir).crawl_pages())


def layout_drift_report(spark: SparkSession, tables_dir: str, selectors=layout.SELECTORS) -> DataFrame:
    """Per month, the share of pages that still hold each element the extractors read."""
    return layout.layout_drift_report(Tables(spark, tables_dir).crawl_pages(), selectors)


def audit_stored_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the stored chart and the weekend pages disagree."""
    t = Tables(spark, tables_dir)
    return audit.audit_stored_charts(t.chart, t.raw_chart(), t.crawl_pages())


def extract_weekend_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend chart links read from stored year index pages."""
    return extract.extract_weekend_links(Tables(spark, tables_dir).crawl_pages())


def extract_chart_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw chart rows read from stored weekend chart pages."""
    return extract.extract_chart_rows(Tables(spark, tables_dir).crawl_pages())


def extract_release_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film link, labelled values and totals read from stored release pages."""
    return extract.extract_release_summary(Tables(spark, tables_dir).crawl_pages())


def extract_title_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, rating, poster, country and budget read from stored title pages."""
    return extract.extract_title_facts(Tables(spark, tables_dir).crawl_pages())


def extract_synopsis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synopsis read from stored title pages."""
    return extract.extract_synopsis(Tables(spark, tables_dir).crawl_pages())


def extract_main_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline cast read from stored title pages."""
    return extract.extract_main_cast(Tables(spark, tables_dir).crawl_pages())


def extract_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First director and cast rows read from stored credits pages."""
    return extract.extract_credits(Tables(spark, tables_dir).crawl_pages())


def assemble_release_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw details records assembled from release, title and credits pages."""
    return extract.assemble_release_details(Tables(spark, tables_dir).crawl_pages())


def new_weekend_links(spark: SparkSession, tables_dir: str, marker: tuple[int, int] | None = None) -> DataFrame:
    """Weekend chart links later than the marker, as absolute URLs."""
    t = Tables(spark, tables_dir)
    return incremental.new_weekend_links(extract.extract_weekend_links(t.crawl_pages()), t.chart, marker)


# Writing jobs: each writes under a new folder of the session's checkpoint root and
# returns what it stored, read back.


def ingest_weekend_charts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Raw chart rows to the stored chart table (partitioned by year) and quarantine."""
    store = stores.Store(spark, root or new_work_dir(spark, "store"))
    store.ingest_raw(Tables(spark, tables_dir).raw_chart())
    return store.chart()


def enrich_release_details(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Details records merged into a new version of the releases table."""
    t = Tables(spark, tables_dir)
    store = stores.Store(spark, root or new_work_dir(spark, "store"))
    if not streams.store_has_chart(spark, store):
        store.ingest_raw(t.raw_chart())
    streams.upsert_details(store, t.raw_details())
    return store.releases()


def export_snapshot(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Snapshot of chart and releases, with a manifest of row counts (returned)."""
    t = Tables(spark, tables_dir)
    target = folder or new_work_dir(spark, "snapshot")
    return stores.export_snapshot(spark, {"chart": t.chart, "releases": t.releases}, target)


def chart_stream_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Raw chart rows read as a stream into the chart table, with a checkpoint."""
    base = root or new_work_dir(spark, "chart-stream")
    store = stores.Store(spark, base)
    return streams.chart_stream_ingest(spark, tables_dir, store, base + "/_checkpoint_chart")


def details_stream_enrich(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Details records read as a stream and upserted into the releases table."""
    base = root or new_work_dir(spark, "details-stream")
    store = stores.Store(spark, base)
    if not streams.store_has_chart(spark, store):
        store.ingest_raw(Tables(spark, tables_dir).raw_chart())
    return streams.details_stream_enrich(spark, tables_dir, store, base + "/_checkpoint_details")


def weekly_gross_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per-week takings kept current as raw chart rows stream in, late rows included."""
    base = root or new_work_dir(spark, "weekly-stream")
    store = stores.Store(spark, base)
    totals = streams.WeeklyTotals(spark, base + "/weekly_totals")
    return streams.weekly_gross_stream(spark, tables_dir, store, totals, base + "/_checkpoint_weekly")


def refresh_from_pages(
    spark: SparkSession, tables_dir: str, root: str | None = None, expected: int = incremental.DEFAULT_EXPECTED_ROWS
) -> DataFrame:
    """Store built from the raw tables, then refreshed from the stored pages once the chart
    holds ``expected`` rows."""
    t = Tables(spark, tables_dir)
    store = stores.Store(spark, root or new_work_dir(spark, "refresh"))
    if not streams.store_has_chart(spark, store):
        store.ingest_raw(t.raw_chart())
        streams.upsert_details(store, t.raw_details())
    return refresh.refresh_from_pages(spark, store, t.crawl_pages(), expected)


# Co-star network and approximate aggregates


def costar_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per actor: films and distinct co-stars in the full-cast network."""
    return network.costar_degrees(Tables(spark, tables_dir).releases)


def costar_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the co-star network."""
    return network.costar_components(Tables(spark, tables_dir).releases)


def degrees_of_separation(spark: SparkSession, tables_dir: str, source: str = network.DEFAULT_SOURCE) -> DataFrame:
    """Shared-film distance from ``source`` to every reachable actor."""
    return network.degrees_of_separation(Tables(spark, tables_dir).releases, source)


def approx_distinct_actors_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct cast members per charted year."""
    t = Tables(spark, tables_dir)
    return approx.approx_distinct_actors_by_year(t.chart, t.releases)


def approx_gross_quantiles_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of yearly takings per year."""
    return approx.approx_gross_quantiles_by_year(Tables(spark, tables_dir).chart)


def refresh_stream_from_pages(
    spark: SparkSession, tables_dir: str, root: str | None = None, expected: int = incremental.DEFAULT_EXPECTED_ROWS
) -> DataFrame:
    """The refresh as a Structured Streaming job over fetched pages: a store built from
    the raw tables, then every page micro-batch kept, its weekend pages ingested and stale
    releases enriched from the stored pages. Returns rows per table before and after."""
    t = Tables(spark, tables_dir)
    base = root or new_work_dir(spark, "refresh-stream")
    store = stores.Store(spark, base)
    if not streams.store_has_chart(spark, store):
        store.ingest_raw(t.raw_chart())
        streams.upsert_details(store, t.raw_details())
    before = (store.chart().count(), store.releases().count())
    page_store = refresh.PageStore(spark, base + "/pages")
    refresh.pages_stream_refresh(spark, tables_dir, store, page_store, base + "/_checkpoint_pages", expected=expected)
    after = (store.chart().count(), store.releases().count())
    return spark.createDataFrame(
        [("chart", before[0], after[0]), ("releases", before[1], after[1])],
        "table_name string, rows_before bigint, rows_after bigint",
    )
