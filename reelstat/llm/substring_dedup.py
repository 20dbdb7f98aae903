"""Removal of repeated passages: every run of words that already occurs earlier goes.

1. Anchors. Texts are cut into fixed blocks of half a window. A window of ``WINDOW`` words
   always holds one whole block, so two equal windows always make a rolling window of block
   length in one text equal to a fixed block of the other. All fixed blocks are indexed, all
   rolling ones probe the index, and places that hit nothing but themselves are done.
2. Extension. Around the hits, whole windows are compared by 64-bit hashes; each one whose
   words start earlier elsewhere is repeated, and adjoining ones make up a maximal repeat.

Both steps deal hashes out to buckets of equal hash ranges, packed as one row per bucket and
block of texts, so a passage that very many documents share costs no more than any other text.
Set ``spark.sql.shuffle.partitions`` by the size of the input; it is also the number of buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.grouped import gathered, whole_groups
from reelstat.llm.word_hashes import blocks, inside_one_text, run_hashes, word_hashes
from reelstat.session import checkpointed

WINDOW = 20
_BLOCK_BYTES = 1 << 21
_PACKED = "bucket int, origin bigint, docs binary, hashes binary, starts binary"
_NONE = np.empty(0, np.uint32)


def _dealt(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of the hashes of each bucket, a range of their upper halves."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    order = np.argsort(bucket.astype(np.uint16 if buckets <= 1 << 16 else np.uint32), kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    for b in range(buckets):
        if cuts[b] < cuts[b + 1]:
            yield b, order[cuts[b] : cuts[b + 1]]


def _origins() -> Iterator[int]:
    n = TaskContext.get().partitionId() << 32
    while True:
        yield n
        n += 1


def _row(bucket: int, origin: int, *arrays: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([bucket], pa.int32()), pa.array([origin], pa.int64()), *(pa.array([a.tobytes()], pa.binary()) for a in arrays)]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "origin", "docs", "hashes", "starts"])


def _rolling(anchor: int, window: int, buckets: int):
    """Every rolling block of every text: the lower half of its hash, and twice its distance from the
    one before, plus 1 if it is a fixed block. One more row for each block of texts has their doc_ids and word
    counts in ``docs``, to find texts by position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        origins = _origins()
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, block in blocks(batch.column("text").to_pylist(), _BLOCK_BYTES):
                words, counts = word_hashes(block)
                base = np.repeat(np.cumsum(counts) - counts, counts)
                at = np.flatnonzero(inside_one_text(counts, anchor) & np.repeat(counts >= window, counts))
                if not len(at):
                    continue
                hashes = run_hashes(words, anchor)[at]
                fixed = (at - base[at]) % anchor == 0
                docs, origin = np.concatenate([ids[first : first + len(block)], counts]).astype(np.int64), next(origins)
                yield _row(origin % buckets, origin, docs, _NONE, _NONE)
                for b, own in _dealt(hashes, buckets):
                    steps = 2 * np.diff(at[own], prepend=0) + fixed[own]
                    yield _row(b, origin, _NONE, hashes[own].astype(np.uint32), steps.astype(np.uint32))

    return run


def _by_bucket(table: pa.Table) -> Iterator[tuple[np.ndarray, list[bytes], list[bytes], list[bytes]]]:
    bucket = table.column("bucket").to_numpy()
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
    for a, b in zip(cuts, cuts[1:]):
        part = table.slice(a, b - a)
        yield part.column("origin").to_numpy(), *(part.column(c).to_pylist() for c in ("docs", "hashes", "starts"))


def _places(origin: int, docs: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([int(origin)], pa.int64()), pa.array([docs.astype(np.int64).tobytes()], pa.binary()), pa.array([starts.astype(np.int64).tobytes()], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["origin", "docs", "starts"])


def _hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Positions of rolling blocks that equal a fixed block at another place, and the rows with ``docs``."""
    for table in whole_groups(batches, "bucket"):
        for origins, docs, hashes, steps in _by_bucket(table):
            steps = [np.frombuffer(s, np.uint32) for s in steps]
            hashes = [np.frombuffer(h, np.uint32) for h in hashes]
            known, times = np.unique(np.concatenate([h[s % 2 == 1] for h, s in zip(hashes, steps)]), return_counts=True)
            for origin, d, h, s in zip(origins, docs, hashes, steps):
                if d:
                    yield _places(origin, np.frombuffer(d, np.int64), _NONE)
                elif len(known):
                    at = np.minimum(np.searchsorted(known, h), len(known) - 1)
                    hit = (known[at] == h) & ((times[at] > 1) | (s % 2 == 0))
                    if hit.any():
                        yield _places(origin, _NONE, np.cumsum(s >> 1, dtype=np.int64)[hit])


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hits with the doc_id of their text and their place in it, instead of a position among all texts."""
    for table in whole_groups(batches, "origin"):
        origins = table.column("origin").to_numpy()
        cuts = np.flatnonzero(np.r_[True, origins[1:] != origins[:-1], True])
        for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
            docs, starts = (np.frombuffer(b"".join(table.column(c).slice(a, b - a).to_pylist()), np.int64) for c in ("docs", "starts"))
            if len(starts):
                ids, ends = docs[: len(docs) // 2], np.cumsum(docs[len(docs) // 2 :])
                text = np.searchsorted(ends, starts, "right")
                yield _places(origins[a], ids[text], starts - np.r_[0, ends][text])


def _spans(before: int, after: int):
    """Starts widened to ``[start - before, start + after)`` and merged: doc_id and flat borders."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "origin"):
            docs = np.frombuffer(b"".join(table.column("docs").to_pylist()), np.int64)
            starts = np.frombuffer(b"".join(table.column("starts").to_pylist()), np.int64)
            order = np.lexsort((starts, docs))
            docs, starts = docs[order], starts[order]
            opens = np.r_[True, (docs[1:] != docs[:-1]) | (starts[1:] - before > starts[:-1] + after)]
            first = np.flatnonzero(opens)
            last = np.r_[first[1:], len(docs)] - 1
            borders = np.stack([np.maximum(starts[first] - before, 0), starts[last] + after], axis=1)
            owner = docs[first]
            cuts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1], True])
            spans = pa.ListArray.from_arrays(pa.array(cuts * 2, pa.int32()), pa.array(borders.ravel(), pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(owner[cuts[:-1]], pa.int64()), spans], ["doc_id", "spans"])

    return run


def _windows(window: int, buckets: int):
    """Hashes of the windows that start inside the spans of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        origins = _origins()
        for batch in batches:
            batch = batch.filter(batch.column("spans").is_valid())
            ids, spans = batch.column("doc_id").to_numpy(), batch.column("spans").to_pylist()
            for first, block in blocks(batch.column("text").to_pylist(), _BLOCK_BYTES):
                words, counts = word_hashes(block)
                base = np.cumsum(counts) - counts
                wanted = np.zeros(len(words) + 1, np.int64)
                for start, n, borders in zip(base.tolist(), counts.tolist(), spans[first : first + len(block)]):
                    borders = np.minimum(np.array(borders), n) + start
                    np.add.at(wanted, borders[0::2], 1)
                    np.add.at(wanted, borders[1::2], -1)
                at = np.flatnonzero((np.cumsum(wanted[:-1]) > 0) & inside_one_text(counts, window))
                if not len(at):
                    continue
                text = np.searchsorted(np.cumsum(counts), at, "right")
                hashes, docs, starts = run_hashes(words, window)[at], ids[first + text], at - base[text]
                origin = next(origins)
                for b, own in _dealt(hashes, buckets):
                    yield _row(b, origin, docs[own].astype(np.int64), hashes[own], starts[own].astype(np.uint32))

    return run


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows whose words start earlier: in a smaller doc_id, or before in the same text."""
    for table in whole_groups(batches, "bucket"):
        for origins, docs, hashes, starts in _by_bucket(table):
            sizes = [len(h) // 8 for h in hashes]
            doc, hash_, start = (np.frombuffer(b"".join(x), t) for x, t in ((docs, np.int64), (hashes, np.uint64), (starts, np.uint32)))
            order = np.lexsort((start, doc, hash_))
            opens = np.flatnonzero(np.r_[True, hash_[order][1:] != hash_[order][:-1]])
            least = order[np.repeat(opens, np.diff(np.r_[opens, len(order)]))]
            later = np.zeros(len(order), bool)
            later[order] = (doc[order] != doc[least]) | (start[order] != start[least])
            at = 0
            for origin, n in zip(origins, sizes):
                own = later[at : at + n]
                if own.any():
                    yield _places(origin, doc[at : at + n][own], start[at : at + n][own])
                at += n


def _rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            # bytes.split() parts at ASCII white space only.
            words = (text or "").encode().split()
            total = len(words)
            if spans:
                borders = np.array(spans)
                gone = np.zeros(total + 1, np.int64)
                np.add.at(gone, np.minimum(borders[0::2], total), 1)
                np.add.at(gone, np.minimum(borders[1::2], total), -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
            rows.append((total, total - len(words), b" ".join(words).decode()))
        n_words, n_removed, kept = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.large_string())],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


def _merged(places: DataFrame, before: int, after: int) -> DataFrame:
    """Spans of each text around ``places``, whose rows of one origin lie together."""
    spans = places.mapInArrow(_spans(before, after), "doc_id bigint, spans array<bigint>")
    return spans.groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def without_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and kept_text, its other words joined by spaces.

    A word goes when a window of ``window`` words that covers it starts earlier as well, in a
    smaller doc_id or before in the same text; windows are judged on the texts as given. Null
    texts have no words. A document with a null doc_id is kept whole and makes no other one
    shorter. Rows that repeat a doc_id count as one place, so neither loses words to the other.
    Other columns are ignored.
    """
    if window < 2:
        raise ValueError("a window has two words or more")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchor = (window + 1) // 2
    rolling = texts.where("doc_id is not null").mapInArrow(_rolling(anchor, window, buckets), _PACKED)
    places = "origin bigint, docs binary, starts binary"
    hits = gathered(gathered(rolling, "bucket").mapInArrow(_hits, places), "origin").mapInArrow(_located, places)
    near = checkpointed(_merged(hits, window - anchor, 1))
    # Both joins keep every text, so that they read one and the same shuffle of the texts.
    around = texts.join(near, "doc_id", "left").select("doc_id", F.when(F.col("spans").isNotNull(), F.col("text")).alias("text"), "spans")
    repeats = gathered(gathered(around.mapInArrow(_windows(window, buckets), _PACKED), "bucket").mapInArrow(_repeats, places), "origin")
    found = texts.join(_merged(repeats, 0, window), "doc_id", "left").select("doc_id", "text", "spans")
    return found.mapInArrow(_rest, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")
