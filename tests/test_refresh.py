"""The refresh job, markers over extracted links, and queries over a written store."""

from __future__ import annotations

import os

from reelstat import jobs
from reelstat.plans import extract, incremental
from reelstat.schemas import CRAWL_PAGES, RAW_CHART, RAW_DETAILS
from reelstat.sources import pages
from reelstat.sources.store import Store
from reelstat.sources.tables import Tables
from reelstat.streaming import jobs as streams
from reelstat.streaming.refresh import PageRecords, refresh_from_pages
from tests.compare import made_up, normalize


def _rows(df):
    return sorted(normalize(r) for r in df.collect())


def _linked_tables(source: str, target: str) -> str:
    os.makedirs(target, exist_ok=True)
    for name in ("chart_rows", "detail_records", "crawl_pages"):
        os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(target, f"{name}.parquet"))
    return target


def test_refresh_is_idempotent(spark, sf001, scratch):
    t = Tables(spark, sf001)
    store = Store(spark, scratch)
    store.ingest_raw(t.raw_chart())
    streams.upsert_details(store, t.raw_details())
    first = {r.table_name: (r.rows_before, r.rows_after) for r in refresh_from_pages(spark, store, t.crawl_pages()).collect()}
    chart, releases = _rows(store.chart()), _rows(store.releases())
    again = {r.table_name: (r.rows_before, r.rows_after) for r in refresh_from_pages(spark, store, t.crawl_pages()).collect()}
    assert again["chart"][0] == again["chart"][1] == first["chart"][1]
    assert again["releases"][0] == again["releases"][1] == first["releases"][1]
    assert _rows(store.chart()) == chart
    assert _rows(store.releases()) == releases
    # Every stored key is unique and every release is charted.
    assert store.chart().groupBy("release_id", "year", "week").count().filter("count > 1").count() == 0
    assert store.releases().join(store.chart(), "release_id", "left_anti").count() == 0


def test_refresh_ingests_pages_into_an_empty_store(spark, sf001, scratch):
    t = Tables(spark, sf001)
    store = Store(spark, scratch)
    summary = {r.table_name: r.rows_after for r in refresh_from_pages(spark, store, t.crawl_pages()).collect()}
    extracted = extract.extract_chart_rows(t.crawl_pages())
    assert summary["chart"] == _count_keys(extracted)
    assert summary["releases"] <= summary["chart"]


def _count_keys(raw):
    from reelstat.operators import cleaning

    return cleaning.chart_from_raw(raw).count()


def test_new_weekend_links_compare_pairs(spark, sf001):
    t = Tables(spark, sf001)
    links = extract.extract_weekend_links(t.crawl_pages())
    pairs = {(r.link_year, r.link_week) for r in links.collect()}
    got = {(r.year, r.week) for r in incremental.new_weekend_links(links, t.chart, marker=(2021, 50)).collect()}
    assert got == {p for p in pairs if p > (2021, 50)}
    assert any(y == 2022 and w < 50 for y, w in got)
    url = incremental.new_weekend_links(links, t.chart, marker=(2022, 4)).filter("week = 5").first().url
    assert url == "https://charts.example.net/weekend/2022W05/?area=FR"
    latest = tuple(incremental.latest_period(t.chart).first())
    default = {(r.year, r.week) for r in incremental.new_weekend_links(links, t.chart).collect()}
    assert default == {p for p in pairs if p > latest}


def test_queries_read_a_written_store(spark, sf001, scratch):
    folder = _linked_tables(sf001, os.path.join(scratch, "tables"))
    jobs.ingest_weekend_charts(spark, folder, root=folder)
    jobs.enrich_release_details(spark, folder, root=folder)
    stored = Tables(spark, folder)
    assert stored.stored_chart
    for name in ("film_ranking_year", "actor_filmography", "gross_by_genre", "releases_missing_details"):
        assert _rows(getattr(jobs, name)(spark, folder)) == _rows(getattr(jobs, name)(spark, sf001)), name
    plan = jobs.gross_by_week(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan


def test_page_stream_refresh_restarts_cleanly(spark, sf001, scratch):
    from reelstat.streaming.refresh import PageStore, pages_stream_refresh
    from tests.test_store import _split_by_time

    inputs = os.path.join(scratch, "in")
    _split_by_time(spark, sf001, "crawl_pages", inputs, 3)
    t = Tables(spark, sf001)
    store = Store(spark, os.path.join(scratch, "store"))
    store.ingest_raw(t.raw_chart())
    streams.upsert_details(store, t.raw_details())
    page_store = PageStore(spark, os.path.join(scratch, "pages"))
    checkpoint = os.path.join(scratch, "ckpt")
    chart = _rows(pages_stream_refresh(spark, inputs, store, page_store, checkpoint, max_files_per_trigger=1))
    releases = _rows(store.releases())
    assert page_store.read().count() == t.crawl_pages().count()
    # Restarting on the same checkpoint, then replaying every page as one batch, adds nothing.
    assert _rows(pages_stream_refresh(spark, inputs, store, page_store, checkpoint, max_files_per_trigger=1)) == chart
    from reelstat.streaming.refresh import refresh_batch

    refresh_batch(spark, store, page_store, t.crawl_pages())
    assert _rows(store.chart()) == chart
    assert _rows(store.releases()) == releases
    # Every release with a complete page set holds details at least as recent as its pages.
    assembled = extract.assemble_release_details(page_store.read()).select("release_id", "fetched_at")
    stored = store.releases_with_times().select("release_id", "details_fetched_at")
    behind = assembled.join(stored, "release_id", "left").filter(
        "details_fetched_at IS NULL OR details_fetched_at < fetched_at"
    )
    charted = store.chart().select("release_id").distinct()
    assert behind.join(charted, "release_id", "left_semi").count() == 0


def test_a_second_refresh_parses_no_page(spark, sf001, scratch, monkeypatch):
    t = Tables(spark, sf001)
    store = Store(spark, scratch)
    refresh_from_pages(spark, store, t.crawl_pages())
    chart, releases, version = _rows(store.chart()), _rows(store.releases()), store.manifest.latest("releases")
    read = {kind: PageRecords(store).read(kind).count() for kind in ("weekend", "release", "title", "credits")}
    assert all(read.values())

    def refuse(batches, schema, layouts):
        for batch in batches:
            assert batch.num_rows == 0, "a page is parsed again"
            yield batch.from_pylist([], schema=schema)

    monkeypatch.setattr(extract.pp, "chart_row_batches", refuse)
    monkeypatch.setattr(extract, "DETAIL_PAGES", {k: (refuse, ddl) for k, (_, ddl) in extract.DETAIL_PAGES.items()})
    refresh_from_pages(spark, store, t.crawl_pages())
    assert (_rows(store.chart()), _rows(store.releases()), store.manifest.latest("releases")) == (chart, releases, version)


def test_stream_and_batch_refresh_give_the_same_tables(spark, sf001, scratch):
    from reelstat.streaming.refresh import PageStore, refresh_batch

    t = Tables(spark, sf001)
    whole, parts = Store(spark, os.path.join(scratch, "whole")), Store(spark, os.path.join(scratch, "parts"))
    refresh_from_pages(spark, whole, t.crawl_pages())
    page_store = PageStore(spark, os.path.join(scratch, "pages"))
    for part in range(2):
        refresh_batch(spark, parts, page_store, t.crawl_pages().filter(f"page_id % 2 = {part}"))
    keys = ["release_id", "year", "week"]
    assert _rows(parts.chart().select(keys)) == _rows(whole.chart().select(keys))
    details = ["release_id", "title_id", "details_fetched_at"]
    assert _rows(parts.releases_with_times().select(details)) == _rows(whole.releases_with_times().select(details))


def test_nothing_is_refreshed_below_the_expected_rows(spark, sf001, scratch):
    store = Store(spark, scratch)
    found = refresh_from_pages(spark, store, Tables(spark, sf001).crawl_pages(), expected=1).collect()
    assert [(r.rows_before, r.rows_after) for r in found] == [(0, 0), (0, 0)]
    assert store.chart().isEmpty() and store.releases() is None


def test_pages_are_parsed_in_many_tasks_and_kept_in_few_files(spark, scratch):
    fetched = made_up(
        spark, CRAWL_PAGES, 80, page_id="id", url="concat('https://charts.example.net/release/rl', id, '/weekend/')",
        fetched_at="timestamp_seconds(1600000000 + id)", status="200", html="'<html></html>'",
    )
    assert pages.usable_pages(fetched, pages.RELEASE).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    records = PageRecords(Store(spark, scratch))
    records.read_details(pages.RELEASE, fetched)
    kept = records.read(pages.RELEASE)
    assert kept.count() == 80 and len(kept.inputFiles()) == 1


def test_few_and_many_newer_details_are_stored_alike(spark, scratch, monkeypatch):
    weeks = made_up(
        spark, RAW_CHART, 60, release_id="concat('rl', id % 20)", year="2021", week="1 + id % 50", gross="'$5'", cum_gross="'$9'",
        fetched_at="timestamp_seconds(1600000000 + id)",
    )

    def details(n, title, at):
        return made_up(spark, RAW_DETAILS, n, release_id="concat('rl', id)", title=f"'{title}'", fetched_at=f"timestamp_seconds({at})")

    found = []
    for limit in (100, 0):
        monkeypatch.setattr(streams, "FEW_RELEASES", limit)
        store = Store(spark, os.path.join(scratch, str(limit)))
        store.ingest_raw(weeks)
        streams.upsert_details(store, details(15, "old", "1600000030 + id"))
        # Later than what is stored for rl0 to rl3 only; rl20 and beyond are not charted.
        streams.upsert_details(store, details(9, "new", "1600000100 - 20 * id").unionByName(details(25, "late", "1600000200").where("substr(release_id, 3) * 1 > 16")))
        found.append(_rows(store.releases_with_times().select("release_id", "title", "enriched_through", "details_fetched_at")))
    assert found[0] == found[1]
    titles = {r[0]: r[1] for r in found[0]}
    want = {i: "new" if i < 4 else "old" for i in range(15)} | {i: "late" for i in range(17, 20)}
    assert titles == {f"rl{i}": title for i, title in want.items()}
