"""Stored yearly takings equal those computed from the whole chart, after any order of appends and
after a run that stopped between the chart and its takings."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelstat import jobs
from reelstat.operators import revenue
from reelstat.sources.store import Store
from reelstat.sources.tables import Tables
from tests.compare import normalize


def _rows(df):
    return sorted((normalize(r) for r in df.collect()), key=str)


def _computed(store):
    return _rows(revenue.takings(revenue.year_summaries(store.chart())))


def test_appends_rewrite_only_years_that_change(spark, data_root, scratch):
    chart = Tables(spark, os.path.join(data_root, "odd")).chart
    store = Store(spark, scratch)
    assert store.takings.read() is None
    in_first = F.pmod(F.hash("release_id", "year", "week"), F.lit(3)) > 0
    store.append_rows(chart.where(in_first))
    assert _rows(store.takings.read()) == _computed(store) != []
    store.append_rows(chart)
    assert _rows(store.takings.read()) == _computed(store)
    before = store.takings._state()
    store.append_rows(chart)
    assert store.takings._state() == before
    last = chart.agg(F.max("year")).first()[0]
    new = chart.where(F.col("year") == last).limit(1).withColumns({"release_id": F.lit("rl_new"), "title": F.lit(None).cast("string")})
    store.append_rows(new)
    assert _rows(store.takings.read()) == _computed(store)
    after = store.takings._state()
    assert [y for y in after[2] if after[2][y] != before[2][y]] == [last]


def test_takings_that_miss_rows_are_not_read(spark, data_root, scratch, monkeypatch):
    chart = Tables(spark, os.path.join(data_root, "odd")).chart
    store = Store(spark, scratch)
    store.append_rows(chart.where("year < 2015"))
    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(store.takings, "settle", lambda _: (_ for _ in ()).throw(KeyboardInterrupt))
        store.append_rows(chart)
    assert store.takings.read() is None
    store.append_rows(chart)
    assert _rows(store.takings.read()) == _computed(store)


def test_one_year_rankings_leave_the_stored_chart_alone(spark, data_root, scratch):
    raw = Tables(spark, os.path.join(data_root, "odd"))
    store = Store(spark, scratch)
    store.append_rows(raw.chart)
    store.write_releases(raw.releases.withColumn("details_fetched_at", F.lit(None).cast("timestamp")))
    for job in (jobs.film_ranking_year, jobs.actor_ranking_year, jobs.director_ranking_year):
        found = job(spark, scratch, year=2019)
        assert _rows(found) == _rows(job(spark, raw.tables_dir, year=2019)) != []
        read = {os.path.relpath(f.removeprefix("file:"), scratch).split(os.sep)[0] for f in job(spark, scratch, year=2019, limit=5).inputFiles()}
        assert "chart" not in read
    assert _rows(jobs.yearly_gross(spark, scratch)) == _rows(jobs.yearly_gross(spark, raw.tables_dir))
