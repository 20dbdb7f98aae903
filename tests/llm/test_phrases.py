"""Phrase mining against plain counting, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from reelstat.llm import phrases

_UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def plain_collocations(rows, longest, least, top):
    """The same table by counting every phrase in plain Python."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(_UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i : i + m]) for m in range(1, longest + 1) for i in range(len(words) - m + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j]: 0 for p in found for i in range(len(p)) for j in range(i + 2, len(p) + 1)}
        for p, a in found.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        n, kept = totals[lang], []
        for p, a in found.items():
            if inside[p] < a:
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


def made_up_rows():
    rng = random.Random(7)
    words = ["a", "B", "the", "of", "é", "naïve", "x y", "\x1c", "Long", "tail"]
    rows = [(rng.choice(["en", "fr", None]), "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\r\n"]) for _ in range(rng.randint(0, 60)))) for _ in range(120)]
    passage = "never seen apart from this one passage of words"
    return rows + [("en", passage)] * 9 + [("en", f"{passage} {w}") for w in words] + [("en", None), ("fr", ""), (None, " . "), ("en", "same same " * 3000)]


def test_phrases_equal_plain_counting(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, code1 int").repartition(5)
    for longest, least, top in ((5, 6, 2000), (3, 15, 7), (2, 4, 2000)):
        got = sorted(map(tuple, phrases.collocations(df, longest, least, top).collect()))
        want = plain_collocations(rows, longest, least, top)
        assert want and got == want
    assert phrases.collocations(df.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, n = 3_000_000_007, 90_000_000_000_011
    words = spark.createDataFrame([("en", "x", 1, a + 1), ("en", "y", 2, a + 2)], "lang string, word string, code bigint, n bigint")
    pair = spark.createDataFrame([([1, 2], a)], "codes array<bigint>, a bigint")
    row = phrases._scored(pair, words, words.select("lang", F.lit(n).alias("n")).limit(1)).first()
    assert row.cut.score == 1000 * a * n // ((a + 1) * (a + 2))


def test_quicksort_counts_shared_beginnings():
    rng = np.random.default_rng(3)
    suffixes = rng.integers(1, 4, size=(400, 4))
    suffixes[:50, 2:] = 0
    sizes = rng.integers(1, 3, size=400)
    found = {tuple(suffixes[i, :m]): n for i, m, n in phrases.frequent_prefixes(list(suffixes.T), sizes, 20)}
    want = Counter()
    for s, n in zip(suffixes.tolist(), sizes.tolist()):
        for m in range(1, 5):
            if s[m - 1]:
                want[tuple(s[:m])] += n
    assert found == {p: n for p, n in want.items() if n >= 20}
