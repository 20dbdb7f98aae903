"""Jobs for one person, one film or the head of a ranking agree with the full results."""

from __future__ import annotations

import pytest

from reelstat import jobs


@pytest.mark.parametrize("job", [jobs.actor_filmography, jobs.director_totals, jobs.actor_timeline])
def test_one_person(spark, sf0001, job):
    full = job(spark, sf0001).collect()
    person = min(r.person_id for r in full)
    assert sorted(job(spark, sf0001, person_id=person).collect(), key=str) == sorted((r for r in full if r.person_id == person), key=str)


def test_one_film(spark, sf0001):
    full = jobs.film_card(spark, sf0001).collect()
    film = min(r.release_id for r in full)
    assert jobs.film_card(spark, sf0001, release_id=film).collect() == [r for r in full if r.release_id == film]


@pytest.mark.parametrize("job", [jobs.film_ranking_year, jobs.actor_ranking_all_time])
def test_limited_ranking(spark, sf0001, job):
    full = sorted(job(spark, sf0001).collect())
    assert sorted(job(spark, sf0001, limit=5).collect()) == full[:5]
