"""Ranked lexical search: for each item of a list, the documents that say most of its words.

The terms of all items make up one Aho-Corasick automaton. Each term stands between two guards, and
so does every term of a text, so only whole terms match. The automaton goes to every task and
reads each document once: its outputs are the term frequencies, and no index of the documents is kept.
A first scan counts how many documents hold each term; a second one weighs the terms, adds up
the scores of a few documents against all items at once, and keeps each item's best ones.

Items come in blocks of bounded size, each with an automaton of its own, so a long list of items
takes more scans and no more memory.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.grouped import best_of_each
from reelstat.session import checkpointed

ITEMS_AT_ONCE = 256
ITEM_CHARACTERS_AT_ONCE = 1 << 18
_DOCUMENTS_AT_ONCE = 256
_LARGEST_TF = 10**6  # no term counts for more in a document
# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_GUARDED = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))
_GUARDED = _GUARDED.translate(bytes(b + 32 if 65 <= b <= 90 else b for b in range(256)))


def guarded(text: str | None) -> str:
    """``text`` in lower case (A-Z only) with spaces for all that parts terms, and around it."""
    return f" {(text or '').encode('utf-8', 'replace').translate(_GUARDED).decode()} "


@dataclass
class Terms:
    """The terms of a block of items; ``repeats[t, i]`` is how often item i says term t."""

    item_ids: list
    terms: list[str]
    repeats: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[object, str]]) -> Terms:
        counts = [Counter(guarded(text).split(" ")) for _, text in items]
        terms = sorted(set().union(*counts) - {""})
        place = {t: i for i, t in enumerate(terms)}
        repeats = np.zeros((len(terms), len(items)), np.int64)
        for i, own in enumerate(counts):
            for term, n in own.items():
                if term:
                    repeats[place[term], i] = n
        return cls([i for i, _ in items], terms, repeats)

    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for i, term in enumerate(self.terms):
            automaton.add_word(f" {term} ", i)
        automaton.make_automaton()
        return automaton


def _found(automaton: ahocorasick.Automaton, text: str) -> np.ndarray:
    """Places among the terms of all that occur in a guarded text, with repeats."""
    return np.fromiter((term for _, term in automaton.iter(text)), np.int64)


def _document_counts(terms: Terms):
    """How many documents of the task hold each term; then at -1 those with any term, at -2 all terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, df, n_documents, n_terms = terms.automaton(), np.zeros(len(terms.terms), np.int64), 0, 0
        for batch in batches:
            for text in map(guarded, batch.column("text").to_pylist()):
                df[np.unique(_found(automaton, text))] += 1
                n = len(text.encode().split())
                n_documents += n > 0
                n_terms += n
        held = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[held, -1, -2]), pa.array(np.r_[df[held], n_documents, n_terms])], ["term", "n"])

    return run


class _Best:
    """The k best documents of each item so far."""

    def __init__(self, n_items: int, k: int):
        self.k, self.least = k, np.ones(n_items)
        self.item, self.doc, self.score = (np.empty(0, np.int64) for _ in range(3))

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        row, item = np.nonzero(scores >= self.least)
        if not len(row):
            return
        item, doc = np.r_[self.item, item], np.r_[self.doc, docs[row]]
        score = np.r_[self.score, scores[row, item[len(self.item) :]].astype(np.int64)]
        order = np.lexsort((doc, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        kept = order[rank < self.k]
        last = order[rank == self.k - 1]
        self.least[item[rank == self.k - 1]] = score[last]
        self.item, self.doc, self.score = item[rank < self.k], doc[kept], score[kept]


def _scored(terms: Terms, weights: np.ndarray, n_documents: int, n_terms: int, k: int):
    """The best documents of the task for each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, best = terms.automaton(), _Best(len(terms.item_ids), k)
        matrix = terms.repeats * weights[:, None]
        if int(matrix.sum(axis=0).max(initial=0)) * _LARGEST_TF < 1 << 53:
            matrix = matrix.astype(float)  # every sum is a whole number that a double holds exactly
        for batch in batches:
            docs, texts = batch.column("doc_id").to_numpy(), batch.column("text")
            for start in range(0, len(docs), _DOCUMENTS_AT_ONCE):
                own = texts.slice(start, _DOCUMENTS_AT_ONCE).to_pylist()
                shares = np.zeros((len(own), len(weights)), matrix.dtype)
                for row, text in enumerate(map(guarded, own)):
                    held, tf = np.unique(_found(automaton, text), return_counts=True)
                    length = 25 + 75 * len(text.encode().split()) * n_documents // n_terms if n_terms else 25
                    shares[row, held] = 10**9 * tf // (1000 * tf + 8 * length)
                best.add(docs[start : start + len(own)], shares @ matrix)
        items = pa.array([terms.item_ids[i] for i in best.item.tolist()], pa.int64())
        yield pa.RecordBatch.from_arrays([items, pa.array(best.doc), pa.array(best.score)], ["item_id", "doc_id", "score"])

    return run


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size, one at a time."""
    texts = items.where("item_id is not null and text is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text")
    )
    texts = checkpointed(texts)
    n, characters = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = max(math.ceil(n / ITEMS_AT_ONCE), math.ceil(characters / ITEM_CHARACTERS_AT_ONCE))
    for block in range(blocks):
        yield sorted(map(tuple, texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()))


def best_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the k documents with the highest scores above 0 for each item.

    A term that few documents hold counts for more, and so does one that a short document repeats.
    With N documents that hold a term, L terms in all, a document of n terms and tf places of a term that df
    documents hold, the term adds ``w * (10**9 * tf // (1000 * tf + 8 * m))`` each time the item says it, where
    ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and ``m = 25 + 75 * n * N // L``. Equal scores are ranked by doc_id.

    Null and empty texts hold no term. Documents without a doc_id count towards N, L and df but are never returned;
    repeated documents are ranked each for itself. Items without an id or a text are left out; different texts
    under one item_id make one item, equal ones count once. Other columns are ignored.
    """
    spark, texts = documents.sparkSession, documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    found = []
    for block in _item_blocks(items):
        terms = Terms.of(block)
        counted = texts.select("text").mapInArrow(_document_counts(terms), "term bigint, n bigint").groupBy("term").agg(F.sum("n"))
        counts = dict(map(tuple, counted.collect()))  # one row per term of the block
        n_documents, n_terms = counts.get(-1, 0), counts.get(-2, 0)
        df = [counts.get(t, 0) for t in range(len(terms.terms))]
        weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * d + 1))) for d in df], np.int64)
        scored = _scored(terms, weights, n_documents, n_terms, k)
        found.append(texts.where("doc_id is not null").mapInArrow(scored, "item_id bigint, doc_id bigint, score bigint"))
    if not found:
        return spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    rows = reduce(DataFrame.unionAll, found)
    return best_of_each(rows, "item_id", [F.desc("score"), F.asc("doc_id")], k).select("item_id", "rank", "doc_id", "score")
