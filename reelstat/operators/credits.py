"""Credits: people held in nested columns of the releases table, as rows.

A release row carries its director (struct), headline cast and full cast (arrays). A
person may be listed twice in one film, so each array is deduplicated inside its own row
(sorted by person, the first entry per person kept) before it is exploded. Rows of one
release never need a shuffle to be deduplicated, and every credit row keeps the release
columns the caller asks for, so no join back to releases is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.operators.filters import filter_array_member, filter_key

DIRECTOR, HEADLINE, CAST = "director", "headline", "cast"
KIND_SOURCE = {DIRECTOR: "director", HEADLINE: "main_cast", CAST: "full_cast"}


def distinct_people(entries: Column, extra: Sequence[str] = ()) -> Column:
    """Array of ``struct(person_id, name, *extra)``, one element per non-NULL person_id,
    carrying that person's least non-NULL name (and least ``extra`` values after it)."""
    keyed = F.transform(
        F.filter(entries, lambda e: e["person_id"].isNotNull()),
        lambda e: F.struct(
            e["person_id"].alias("person_id"),
            e["name"].isNull().alias("_no_name"),
            e["name"].alias("name"),
            *[e[x].isNull().alias(f"_no_{x}") for x in extra],
            *[e[x].alias(x) for x in extra],
        ),
    )
    ordered = F.array_sort(keyed)
    firsts = F.filter(
        ordered, lambda e, i: (i == 0) | (F.element_at(ordered, i)["person_id"] != e["person_id"])
    )
    return F.transform(
        firsts,
        lambda e: F.struct(e["person_id"].alias("person_id"), e["name"].alias("name"), *[e[x].alias(x) for x in extra]),
    )


def credit_rows(
    releases: DataFrame,
    kind: str,
    keep: Sequence[str] = (),
    extra: Sequence[str] = (),
    person_id: str | None = None,
) -> DataFrame:
    """One row per (release_id, person_id) credit of ``kind`` with ``keep`` release columns.

    ``extra`` names further entry fields to carry (for example ``image_url``).
    ``person_id`` keeps one person's credits; releases without them are dropped before
    anything is unnested.
    """
    cols = ["release_id", *keep]
    if kind == DIRECTOR:
        d = F.col("director")
        picked = releases.filter(d["person_id"].isNotNull())
        if person_id is not None:
            picked = filter_key(picked, director__person_id=person_id)
        return picked.select(
            *cols, d["person_id"].alias("person_id"), d["name"].alias("name"), *[d[x].alias(x) for x in extra]
        )
    source = KIND_SOURCE[kind]
    if person_id is not None:
        releases = filter_array_member(releases, source, person_id)
    people = distinct_people(F.col(source), extra)
    rows = releases.select(*cols, F.explode(people).alias("_p")).select(*cols, "_p.*")
    return rows if person_id is None else rows.filter(F.col("person_id") == person_id)


def person_credits(releases: DataFrame) -> DataFrame:
    """Every credit as ``(release_id, person_id, kind, name)``, distinct per kind."""
    parts = [credit_rows(releases, k).withColumn("kind", F.lit(k)) for k in (DIRECTOR, HEADLINE, CAST)]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.select("release_id", "person_id", "kind", "name")
