"""A hand-made dataset with known answers: a release crossing New Year, one in a single
year, one crossing 2007-2008, one with a gap year, one never enriched and one spanning
three years. Titles and names equal their IDs."""

from __future__ import annotations

import datetime as dt

import pytest

from reelstat.operators import revenue
from reelstat.operators.credits import CAST, DIRECTOR, HEADLINE
from reelstat.plans import  incremental, people
from reelstat.schemas import CHART

CHART_ROWS = [
    ("A", 2020, 51, 100, 150, "North"),
    ("A", 2020, 52, 80, 300, "North"),
    ("A", 2021, 1, 50, 400, "North"),
    ("B", 2021, 1, 200, 250, "N/A"),
    ("B", 2021, 2, 120, 450, "N/A"),
    ("C", 2007, 52, 60, 70, "North"),
    ("C", 2008, 1, 40, 130, "North"),
    ("D", 2019, 10, 30, 40, "Inconnu"),
    ("D", 2021, 2, 10, 55, "Inconnu"),
    ("E", 2021, 2, 20, 25, "South"),
    ("F", 2019, 52, 10, 10, "South"),
    ("F", 2020, 1, 10, 30, "South"),
    ("F", 2021, 1, 5, 36, "South"),
]

# release, director, headline cast, full cast, genres, rating, domestic, world, date
RELEASE_ROWS = [
    ("A", "d1", ["a1", "a2"], ["a1", "a2", "a3"], ["Action", "Drama"], 7.0, 400, 1000, dt.date(2020, 12, 16)),
    ("B", "d1", ["a2"], ["a2"], ["Drama"], 7.0, 450, 900, dt.date(2021, 1, 6)),
    ("C", "d2", ["a1"], ["a1"], ["Comedy"], None, 130, 260, dt.date(2007, 12, 26)),
    ("D", "d2", ["a4"], ["a4"], ["Comedy"], 5.5, 55, 55, dt.date(2019, 3, 6)),
    ("F", "d3", ["a5"], ["a5"], ["Drama"], 5.5, 36, 360, dt.date(2019, 12, 25)),
]

RELEASES_SCHEMA = (
    "release_id string, title_id string, title string, rating double, runtime_min int, release_date date, "
    "genres array<string>, domestic_total bigint, world_total bigint, budget_text string, country string, "
    "synopsis string, poster_url string, director struct<person_id: string, name: string>, "
    "main_cast array<struct<person_id: string, name: string, image_url: string>>, "
    "full_cast array<struct<person_id: string, name: string, role: string, image_url: string>>, "
    "enriched_through struct<year: int, week: int>"
)


@pytest.fixture(scope="module")
def chart(spark):
    ts = dt.datetime(2022, 1, 1)
    rows = [
        (r, y, w, f"{w} - {y}", 1, None, r, g, None, c, None, None, 1, d, ts) for r, y, w, g, c, d in CHART_ROWS
    ]
    return spark.createDataFrame(rows, CHART)


@pytest.fixture(scope="module")
def releases(spark):
    last = {}
    for r, y, w, *_ in CHART_ROWS:
        last[r] = max(last.get(r, (0, 0)), (y, w))
    rows = [
        (
            r, None, r, rating, None, date, genres, dom, world, None, None, None, None, (d, d),
            [(a, a, None) for a in main], [(a, a, None, None) for a in full], last[r],
        )
        for r, d, main, full, genres, rating, dom, world, date in RELEASE_ROWS
    ]
    return spark.createDataFrame(rows, RELEASES_SCHEMA)


def _pairs(df, key, value):
    return [(r[key], r[value]) for r in df.orderBy("position").collect()]


def test_yearly_gross_sums_to_last_peak(chart):
    rows = revenue.yearly_gross(chart).collect()
    totals, last = {}, {}
    for r in rows:
        totals[r.release_id] = totals.get(r.release_id, 0) + r.year_gross
        if r.year >= last.get(r.release_id, (0, 0))[0]:
            last[r.release_id] = (r.year, r.peak_cum_gross)
    assert all(totals[k] == last[k][1] for k in totals)


def test_people_rankings(chart, releases):
    assert _pairs(people.ranking_all_time(releases, HEADLINE), "person_id", "total_gross") == [
        ("a2", 850), ("a1", 530), ("a4", 55), ("a5", 36)
    ]
    assert _pairs(people.ranking_year(chart, releases, HEADLINE, 2021), "person_id", "year_gross") == [
        ("a2", 550), ("a1", 100), ("a4", 15), ("a5", 6)
    ]
    assert _pairs(people.ranking_all_time(releases, DIRECTOR), "person_id", "total_gross") == [
        ("d1", 850), ("d2", 185), ("d3", 36)
    ]
    assert _pairs(people.ranking_year(chart, releases, DIRECTOR, 2021), "person_id", "year_gross") == [
        ("d1", 550), ("d2", 15), ("d3", 6)
    ]


def test_filmography_totals_genres_timeline(chart, releases):
    films_a2 = people.filmography(releases, CAST).filter("person_id = 'a2'").orderBy("film_order")
    assert [r.release_id for r in films_a2.collect()] == ["B", "A"]
    assert [r.release_id for r in people.filmography(releases, CAST).filter("person_id = 'a3'").collect()] == ["A"]
    a1 = people.totals(releases, HEADLINE).filter("person_id = 'a1'").first()
    assert (a1.domestic_sum, a1.world_sum, a1.french_share) == (530, 1260, 42)
    mix = {(r.genre, r.films) for r in people.genre_mix(releases, CAST).filter("person_id = 'a2'").collect()}
    assert mix == {("Drama", 2), ("Action", 1)}
    line = people.timeline(chart, releases, HEADLINE)
    assert sorted((r.year, r.year_gross) for r in line.filter("person_id = 'a1'").collect()) == [
        (2007, 70), (2008, 60), (2020, 300), (2021, 100)
    ]
    assert sorted((r.year, r.year_gross) for r in line.filter("person_id = 'a4'").collect()) == [(2019, 40), (2021, 15)]
    assert sorted((r.year, r.year_gross) for r in line.filter("person_id = 'a5'").collect()) == [
        (2019, 10), (2020, 20), (2021, 6)
    ]


def test_markers(chart, releases):
    assert tuple(incremental.latest_period(chart).first()) == (2021, 2)
    stale = releases.filter("release_id <> 'D'")
    missing = {r.release_id for r in incremental.releases_missing_details(chart, stale).collect()}
    assert missing == {"D", "E"}


def test_latest_period_of_empty_chart(spark):
    empty = spark.createDataFrame([], CHART)
    assert tuple(incremental.latest_period(empty).first()) == (0, 0)
    urls = incremental.index_page_urls(empty, 2008).collect()
    assert [r.year for r in urls] == [2007, 2008]
    assert incremental.index_page_urls(empty, 2005).count() == 0


@pytest.mark.parametrize("person", ["a1", "a2", "a3", "nobody"])
def test_one_person_equals_everyone_filtered(chart, releases, person):
    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    for kind in (CAST, HEADLINE):
        assert rows(people.filmography(releases, kind, person)) == rows(
            people.filmography(releases, kind).filter(f"person_id = '{person}'")
        )
        assert rows(people.totals(releases, kind, person)) == rows(
            people.totals(releases, kind).filter(f"person_id = '{person}'")
        )
        assert rows(people.genre_mix(releases, kind, person)) == rows(
            people.genre_mix(releases, kind).filter(f"person_id = '{person}'")
        )
        assert rows(people.timeline(chart, releases, kind, person)) == rows(
            people.timeline(chart, releases, kind).filter(f"person_id = '{person}'")
        )
    assert rows(people.totals(releases, DIRECTOR, "d2")) == rows(people.totals(releases, DIRECTOR).filter("person_id = 'd2'"))
