"""Published rankings against the single ones, and the chart audit on a chart with planted faults."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelstat import jobs
from reelstat.plans.audit import audit_stored_charts
from reelstat.plans.publication import Publication, all_rankings
from reelstat.schemas import CHART, RELEASES
from reelstat.sources.tables import Tables
from tests.compare import made_up


def test_publication_equals_the_single_rankings(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    publication = Publication(spark, scratch)
    assert publication.read() is None
    older = t.chart.where("year < 2021")
    former = {(r.kind, r.year, r.id): r.position for r in publication.publish(older, t.releases).collect()}
    rows = publication.publish(t.chart, t.releases).collect()
    assert all(r.previous_position == former.get((r.kind, r.year, r.id)) for r in rows) and any(r.previous_position is None for r in rows)
    single = {
        ("film", 0): jobs.film_ranking_all_time(spark, sf0001), ("film", 2021): jobs.film_ranking_year(spark, sf0001, 2021),
        ("actor", 0): jobs.actor_ranking_all_time(spark, sf0001), ("actor", 2021): jobs.actor_ranking_year(spark, sf0001, 2021),
        ("director", 0): jobs.director_ranking_all_time(spark, sf0001), ("director", 2021): jobs.director_ranking_year(spark, sf0001, 2021),
    }
    for (kind, year), ranking in single.items():
        want = sorted((r.position, r[1], r[2], r[-1]) for r in ranking.collect())
        assert want and sorted((r.position, r.id, r.name, r.takings) for r in rows if (r.kind, r.year) == (kind, year)) == want
    again = publication.publish(t.chart, t.releases).collect()
    assert sorted(r[:6] for r in again) == sorted(r[:6] for r in rows) and all(r.position == r.previous_position for r in again)


def test_audit_finds_planted_faults(spark, sf0001):
    t = Tables(spark, sf0001)
    raw, crawled = t.raw_chart(), t.crawl_pages()
    before = {tuple(r)[:3]: r.issue for r in audit_stored_charts(t.chart, raw, crawled).collect()}
    pages = jobs.extract_chart_rows(spark, sf0001).select(F.trim("release_id").alias("release_id"), F.col("year").cast("int"), F.trim("week").cast("int").alias("week"), "source_url").distinct()
    fine = [tuple(r) for r in t.chart.join(pages, ["release_id", "year", "week"]).select("release_id", "year", "week", "source_url").orderBy("release_id", "year", "week").collect() if tuple(r)[:3] not in before]
    gone, changed, url = fine[0][:3], fine[1][:3], fine[0][3]
    key = F.struct("release_id", "year", "week")
    is_gone, is_changed = (key == F.struct(*map(F.lit, k)) for k in (gone, changed))
    extra = t.chart.where(is_gone).withColumn("release_id", F.lit("rl-extra"))
    faulty = t.chart.where(~is_gone).withColumn("gross", F.when(is_changed, F.lit(None)).otherwise(F.col("gross"))).unionByName(extra)
    sources = raw.where(F.trim("release_id") == gone[0]).limit(1).withColumns({"release_id": F.lit("rl-extra"), "year": F.lit(str(gone[1])), "week": F.lit(str(gone[2])), "source_url": F.lit(url)})
    after = {tuple(r)[:3]: r.issue for r in audit_stored_charts(faulty, raw.unionByName(raw).unionByName(sources), crawled).collect()}
    assert after == before | {gone: "not_stored", changed: "figures_differ", ("rl-extra", *gone[1:]): "not_on_page"}


def test_all_rankings_take_one_pass_over_the_chart(spark):
    read = spark.sparkContext.accumulator(0)
    chart = made_up(spark, CHART, 300, release_id="concat('rl', id % 30)", year="2019 + id % 3", week="1 + id % 50", title="concat('Film ', id % 30)", cum_gross="id")
    releases = made_up(spark, RELEASES, 30, release_id="concat('rl', id)", title="concat('Film ', id)")

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    assert all_rankings(chart.mapInArrow(counted, chart.schema), releases).count() > 0
    assert read.value == chart.count()
