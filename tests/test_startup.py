"""The start-up job against the same steps done plainly, also when it stops in between."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstat.operators import cleaning
from reelstat.plans import extract, incremental
from reelstat.sources.store import Store, export_snapshot
from reelstat.sources.tables import Tables
from reelstat.streaming import startup
from tests.compare import normalize

CUT = (2022, 27)


def _rows(df):
    return sorted(normalize(r) for r in df.collect())


@pytest.fixture(scope="module")
def published(spark, sf001, tmp_path_factory):
    """A snapshot that lacks the last weeks, and all pages."""
    t = Tables(spark, sf001)
    chart = t.chart.where(F.struct("year", "week") < F.struct(*map(F.lit, CUT)))
    releases = cleaning.latest_details(t.details.where("fetched_at < '2022-07-01'"), chart, keep_fetched_at=True)
    folder = str(tmp_path_factory.mktemp("published") / "snapshot")
    export_snapshot(spark, {"chart": chart, "releases": releases}, folder)
    return folder, t.crawl_pages()


def _plainly(spark, folder, crawl_pages):
    """Per release: weeks, added weeks, latest week and origin of its details."""
    chart = spark.read.parquet(f"{folder}/chart")
    marker = max((r.year, r.week) for r in chart.select("year", "week").distinct().collect())
    added = cleaning.chart_from_raw(extract.extract_chart_rows(crawl_pages)).where(F.struct("year", "week") > F.struct(*map(F.lit, marker)))
    weeks = {}
    for part, rows in enumerate((chart, added)):
        for r in rows.select("release_id", "year", "week").collect():
            weeks.setdefault(r.release_id, []).append((r.year, r.week, part))
    releases = spark.read.parquet(f"{folder}/releases")
    known = {r.release_id: (r.title_id, r.details_fetched_at, "snapshot") for r in releases.collect()}
    whole = chart.select("release_id", "year", "week").unionByName(added.select("release_id", "year", "week"))
    missing = {r.release_id for r in incremental.releases_missing_details(whole, releases).collect()}
    for r in extract.assemble_release_details(crawl_pages).collect():
        if r.release_id in missing and (r.release_id not in known or r.fetched_at > known[r.release_id][1]):
            known[r.release_id] = (r.title_id, r.fetched_at, "pages")
    out = []
    for release, own in weeks.items():
        title, _, origin = known.get(release, (None, None, None))
        out.append((release, len(own), sum(p for *_, p in own), *max(own)[:2], title, origin))
    return sorted(out)


def test_startup_equals_its_steps_and_repeats_change_nothing(spark, published, scratch):
    store = Store(spark, scratch)
    found = _rows(startup.startup_refresh(spark, store, *published))
    assert found == _plainly(spark, *published)
    assert {r[-1] for r in found} == {"snapshot", "pages", None} and any(r[2] for r in found)
    tables = _rows(store.chart()), store.manifest.latest("releases")
    assert _rows(startup.startup_refresh(spark, store, *published)) == found
    assert (_rows(store.chart()), store.manifest.latest("releases")) == tables


def test_nothing_is_refreshed_behind_a_closed_gate(spark, published, scratch):
    store = Store(spark, scratch)
    found = _rows(startup.startup_refresh(spark, store, *published, expected=10**9))
    assert len(found) > 0 and {(r[2], r[-1]) for r in found} <= {(0, "snapshot"), (0, None)}
    assert store.chart().count() == spark.read.parquet(f"{published[0]}/chart").count()


@pytest.mark.parametrize("module, step", [(startup, "_restore_releases"), (startup, "apply_pages"), (Store, "upsert_releases"), (startup.Journal, "add")])
def test_a_stopped_run_can_be_started_again(spark, published, scratch, monkeypatch, module, step):
    store, real, calls = Store(spark, scratch), getattr(module, step), []

    def stops_after_its_work(*args, **kwargs):
        real(*args, **kwargs)
        calls.append(step)
        raise InterruptedError

    for run in range(2):  # the second run gets one step further, then stops as well
        monkeypatch.setattr(module, step, stops_after_its_work)
        try:
            startup.startup_refresh(spark, store, *published)
        except InterruptedError:
            pass
        monkeypatch.setattr(module, step, real)
    assert calls
    assert _rows(startup.startup_refresh(spark, store, *published)) == _plainly(spark, *published)
