"""Lexical search against plain scoring of every document for every item, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from reelstat.llm import lexical_search

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def terms_of(text):
    return _TERM.findall((text or "").translate(_UPPER))


def plain_ranking(documents, items, k):
    counts = [(i, Counter(terms_of(t))) for i, t in documents]
    n_documents, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    out = []
    for item, text in items:
        scores = []
        for doc, own in counts:
            m, score = 25 + 75 * own.total() * n_documents // max(n_terms, 1), 0
            for term in terms_of(text):
                df = sum(term in c for _, c in counts)
                w = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1)))
                score += w * (10**9 * own[term] // (1000 * own[term] + 8 * m))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def made_up(spark):
    rng = random.Random(3)
    words = ["the", "The", "cat", "é", "straße", "a1", "x_y", "don't", "\xa0", "ÉTÉ", "zz"] + [f"w{i}" for i in range(40)]
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(150)]
    documents = [*enumerate(texts), (200, None), (201, ""), (202, "..."), (203, "the cat " * 4000), (204, texts[3]), (205, texts[3]), (None, "cat w1")]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(12)] + [(50, "the cat the cat"), (51, "thecat unknown"), (52, "!")]
    return (
        documents, items, spark.createDataFrame([(*d, "x") for d in documents], "doc_id bigint, text string, score string").repartition(4),
        spark.createDataFrame([*items, (53, None), (None, "cat"), items[0]], "item_id bigint, text string"),
    )


def test_best_documents_equal_plain_scoring(spark, monkeypatch):
    documents, items, documents_df, items_df = made_up(spark)
    want = plain_ranking(documents, items, 10)
    assert sorted(map(tuple, lexical_search.best_documents(documents_df, items_df).collect())) == want
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 4)  # several automata
    monkeypatch.setattr(lexical_search, "_LARGEST_TF", 1 << 60)  # and whole numbers throughout
    assert sorted(map(tuple, lexical_search.best_documents(documents_df, items_df, 3).collect())) == plain_ranking(documents, items, 3)


def test_empty_tables_have_no_results(spark):
    _, _, documents, items = made_up(spark)
    assert lexical_search.best_documents(documents.limit(0), items).count() == 0
    assert lexical_search.best_documents(documents, items.limit(0)).count() == 0
