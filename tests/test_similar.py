"""Similar films against a comparison of all pairs, with people who are in very many films."""

from __future__ import annotations

from reelstat.plans import similar

PERSON = "struct<person_id:string,name:string>"
SCHEMA = f"title_id string, genres array<string>, director {PERSON}, main_cast array<{PERSON}>, full_cast array<{PERSON}>"


def _films(n: int) -> dict[str, tuple[set[str], set[str]]]:
    """Made up for the test: one director of all films, two actors in many, and small casts."""
    films = {}
    for i in range(n):
        cast = {f"c{i % 97}", f"d{i % 61}"} | {f"e{i}-{j}" for j in range(i % 5)} | ({"star"} if i % 2 else set()) | ({"lead"} if i % 3 else set())
        films[f"tt{i:04}"] = ({"boss"} | cast, {g for k, g in enumerate(("Drama", "War", "Crime")) if i >> k & 1})
    return films


def _most_alike(films: dict, shown: int) -> set[tuple]:
    rows = set()
    for a, (people, genres) in films.items():
        found = []
        for b, (others, kinds) in films.items():
            if a != b and people & others:
                common = len(people & others) + len(genres & kinds)
                found.append((-common / (len(people) + len(genres) + len(others) + len(kinds) - common), b, len(people & others)))
        rows |= {(a, k, b, n, -score) for k, (score, b, n) in enumerate(sorted(found)[:shown], 1)}
    return rows


def test_films_of_busy_people_are_not_all_paired(spark, monkeypatch):
    films, made, pairs = _films(400), [], similar._pairs
    monkeypatch.setattr(similar, "_pairs", lambda *args: made.append(pairs(*args)) or made[-1])
    rows = [(t, sorted(genres), ("boss", None), None, [(p, None) for p in sorted(people)]) for t, (people, genres) in films.items()]
    found = similar.similar_films(spark.createDataFrame(rows, SCHEMA), shown=3).collect()
    assert {tuple(r) for r in found} == _most_alike(films, 3) and len(found) == 3 * len(films)
    # All pairs of the director's films would be 400 for each film.
    assert sum(df.count() for df in made) < 100 * len(films)
