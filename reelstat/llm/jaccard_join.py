"""Near-duplicate documents: an exact Jaccard join on word shingles.

1. Every text becomes its set of distinct 5-word shingles (as 64-bit hashes), of which three
   things are kept: the least ``ANCHORS`` hashes, a parity bitmap about as wide as the set is
   large, and a fingerprint. Texts with equal sets are one class from here on.
2. Classes that share an anchor and a size band meet in a tile. Hashes order the shingles at
   random, so two similar sets have many anchors in common: fewer than ``spare + 1`` with a
   probability below 1e-10 (:func:`spare_anchors`). Each class can therefore leave out its
   ``spare`` most frequent anchors, and the rarest common anchor still joins every pair;
   passages that many documents share no longer bring them together. Size bands are as wide
   as the similarity allows, so partners lie in one band or the next. Large tiles are cut
   into blocks, and every pair of blocks is its own tile.
3. In a tile, the differing bits of two bitmaps bound the sets' overlap from above. Each class
   names two possible partners, the most similar and the best connected one; those pairs are
   checked by intersecting the sorted sets and joined into groups. This is done ``SWEEPS``
   times, each time with partners outside the class's group.
4. All pairs that the bound allows and that are still in different groups are then checked too.
   Within a group of copies no further pair is made, so work follows the rows, not their square.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.llm.grouped import gathered, whole_groups
from reelstat.llm.word_hashes import blocks, inside_one_text, mixed, run_hashes, word_hashes
from reelstat.operators.components import connected_components
from reelstat.session import checkpointed

WORDS = 5
SIMILARITY = 80  # percent
ANCHORS = 32
MISS = 1e-10
BLOCK_ROWS = 512
SWEEPS = 2
ROWS_PER_PART = 4_000
_PAIRS_AT_ONCE = 1 << 18


def shingle_sets(texts: list[str | None], words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a text of fewer words has one, of all of them."""
    for _, block in blocks(texts):
        hashes, counts = word_hashes(block, lower=True)
        runs = run_hashes(hashes, words)
        first = 0
        for n in counts.tolist():
            if n >= words:
                yield np.unique(runs[first : first + n - words + 1])
            elif n:
                yield run_hashes(hashes[first : first + n], n) + np.uint64(n)
            else:
                yield np.empty(0, np.uint64)
            first += n


def spare_anchors(anchors: int, similarity: int, miss: float = MISS) -> int:
    """The largest n such that two similar sets share n anchors or fewer with probability < ``miss``.

    Each of the least hashes of the union is in both sets with at least that probability.
    """
    t, total = similarity / 100, 0.0
    for n in range(anchors):
        total += math.comb(anchors, n) * t**n * (1 - t) ** (anchors - n)
        if total >= miss:
            return max(0, n - 1)
    return anchors - 1


def _width(size: int) -> int:
    """Bits of a bitmap: a power of two of about the set's size, four times that for small sets,
    where the bound would otherwise be loose and the bits cost little."""
    power = 1 << (size.bit_length() - 1)
    return max(64, power, min(4 * power, 1024))


def bitmap(shingles: np.ndarray) -> bytes:
    """Parity of the shingles in each of :func:`_width` bins.

    The bitmaps of two sets differ in at most as many bits as the sets do in elements. Folding
    a bitmap in half by exclusive or gives the bitmap of half the width.
    """
    width = _width(len(shingles))
    bins = np.bincount((mixed(shingles) & np.uint64(width - 1)).astype(np.int64), minlength=width)
    return np.packbits((bins & 1).astype(np.uint8)).tobytes()


_SIGNATURE = "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, anchors array<bigint>, bits binary"


def _signatures(words: int, anchors: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for s in shingle_sets(batch.column("text").to_pylist(), words):
                prints = (np.bitwise_xor.reduce(s), np.add.reduce(mixed(s))) if len(s) else (np.uint64(0), np.uint64(0))
                rows.append((len(s), *(int(p.astype(np.int64)) for p in prints), s[:anchors].astype(np.int64), bitmap(s) if len(s) else b""))
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["doc_id", "n_shingles", "print_a", "print_b", "anchors", "bits"],
            )

    return run


def _meetings(classes: DataFrame, similarity: int, anchors: int) -> DataFrame:
    """Rows ``(anchor, band, own, node, n_shingles)``: classes that may have a partner there.

    A class enters its own size band and, as a guest (``own`` is false), the band below.
    """
    every = classes.select("node", "n_shingles", F.explode("anchors").alias("anchor"))
    counts = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # A class has at most ``anchors`` rows here, so gathering them is bounded.
    shared = every.join(counts, "anchor").groupBy("node", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("n", "anchor")), asc=False).alias("found"))
    spare = F.floor(F.least("n_shingles", F.lit(anchors)) * spare_anchors(anchors, similarity) / anchors).cast("int")
    band = F.floor(F.log("n_shingles") / _band_step(similarity)).cast("int")
    return (
        shared.select("node", "n_shingles", F.explode(F.slice("found", spare + 1, anchors)).alias("_a"), band.alias("_band"))
        .select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("own"))
        .select("_a.anchor", F.when(F.col("own"), F.col("_band")).otherwise(F.col("_band") - 1).alias("band"), "own", "node", "n_shingles")
    )


def _band_step(similarity: int) -> float:
    # Slightly wider than 1 / similarity, so that rounding never parts two partners.
    return math.log(100 / similarity) * 1.001


def _tiles(meetings: DataFrame, similarity: int, block_rows: int, visits: bool) -> DataFrame:
    """Deal the classes that meet out to tiles of one or two blocks of about ``block_rows``.

    ``meetings`` also names each class's ``group``; classes of one group need no comparison.
    Without ``visits``, each block of a meeting is a tile. With them, every pair of blocks is one
    too, so every pair of two groups meets; the meeting's largest group has blocks of its own,
    which are not paired with each other. ``side`` is 0 in a tile of one block, and otherwise tells
    its two blocks apart.
    """
    parts = meetings.groupBy("anchor", "band", "group").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node", "own")).alias("h"), F.min("node").alias("a"), F.max("node").alias("b"), F.max("own").alias("own")
    )
    whole = parts.groupBy("anchor", "band").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"), F.max(F.struct("n", "group")).alias("main"),
        F.bit_xor("h").alias("h"), F.min("a").alias("a"), F.max("b").alias("b"), F.max("own").alias("own"),
    ).where("groups > 1 and own")
    # Anchors with the same members meet once.
    chosen = whole.groupBy("band", "n", "h", "a", "b").agg(F.min(F.struct("anchor", "main")).alias("_c")).select("band", "n", "_c.*")
    placed, draw = meetings.join(chosen, ["anchor", "band"]), F.xxhash64("node", "anchor")
    if visits:
        cut = F.col("n") > block_rows
        mains = F.when(cut, F.ceil(F.col("main.n") / block_rows)).otherwise(0).cast("int")
        others = F.when(cut, F.ceil((F.col("n") - F.col("main.n")) / block_rows)).otherwise(1).cast("int")
        placed = placed.withColumns({"_mains": mains, "_others": others, "_in_main": cut & (F.col("group") == F.col("main.group"))})
        block = F.when(F.col("_in_main"), F.pmod(draw, F.greatest("_mains", F.lit(1)))).otherwise(F.col("_mains") + F.pmod(draw, "_others"))
        met = F.explode(F.sequence(F.when(F.col("_in_main"), F.col("_mains")).otherwise(0), F.col("_mains") + F.col("_others") - 1))
    else:
        block = F.pmod(draw, F.ceil(F.col("n") / block_rows))
        met = F.col("_block")
    placed = placed.withColumn("_block", block.cast("int")).withColumn("_met", met)
    side = F.when(F.col("_block") == F.col("_met"), 0).when(F.col("_block") < F.col("_met"), 1).otherwise(2)
    # The width of the band's smallest sets, to which all others can be folded.
    power = F.pow(F.lit(2.0), F.floor(F.greatest(F.col("band") * _band_step(similarity) / math.log(2), F.lit(0.0)))).cast("int")
    width = F.greatest(F.lit(64), power, F.least(4 * power, F.lit(1024)))
    return placed.select(
        F.xxhash64("anchor", "band", F.least("_block", "_met"), F.greatest("_block", "_met")).alias("tile"), width.alias("width"), "own", side.alias("side"), "node", "n_shingles", "group"
    )


def _folded(bits: list[bytes], width: int) -> np.ndarray:
    out = np.empty((len(bits), width // 64), np.uint64)
    for i, data in enumerate(bits):
        row = np.frombuffer(data, np.uint64)
        while len(row) > width // 64:
            row = row[: len(row) // 2] ^ row[len(row) // 2 :]
        out[i] = row
    return out


def _pairs_in(first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs (left < right) of rows in one group; ``first``: where each row's group begins."""
    before = np.arange(len(first)) - first
    ends = np.cumsum(before)
    at = 0
    while at < len(first):
        base = ends[at] - before[at]
        to = max(at + 1, int(np.searchsorted(ends, base + _PAIRS_AT_ONCE, "right")))
        n = before[at:to]
        right = np.repeat(np.arange(at, to), n)
        left = np.arange(len(right)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[at:to], n)
        yield left, right
        at = to


def _possible(table: pa.Table, similarity: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of rows whose bitmaps allow the similarity, with the largest overlap share they allow."""
    tile, width, own, side, size, group = (
        table.column(c).to_numpy() for c in ("tile", "width", "own", "side", "n_shingles", "group")
    )
    for w in np.unique(width):
        rows = np.flatnonzero(width == w)
        keys = tile[rows]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        first = np.repeat(starts, np.diff(np.r_[starts, len(rows)]))
        bits = _folded([x.as_py() for x in table.column("bits").take(pa.array(rows))], int(w))
        for left, right in _pairs_in(first):
            a, b = rows[left], rows[right]
            ok = (own[a] | own[b]) & ((side[a] == 0) | (side[a] != side[b])) & (group[a] != group[b])
            left, right, a, b = left[ok], right[ok], a[ok], b[ok]
            differ = np.bitwise_count(bits[left] ^ bits[right]).sum(axis=1, dtype=np.int64)
            both = size[a] + size[b]
            # overlap <= (both - differ) / 2 and union >= (both + differ) / 2
            ok = 100 * (both - differ) >= similarity * (both + differ)
            yield a[ok], b[ok], ((both - differ) / (both + differ))[ok]


def _candidates(similarity: int, best_only: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile"):
            node = table.column("node").to_numpy()
            found = list(_possible(table, similarity))
            a, b, share = (np.concatenate([f[i] for f in found]) if found else np.empty(0, np.int64) for i in range(3))
            degree = np.bincount(np.r_[a, b], minlength=len(node))
            if best_only and len(a):
                row, partner, both = np.r_[a, b], np.r_[b, a], np.r_[share, share]
                picks = []
                for order in (np.lexsort((node[partner], -both, row)), np.lexsort((node[partner], -both, -degree[partner], row))):
                    picks.append(order[np.r_[True, row[order][1:] != row[order][:-1]]])
                pick = np.unique(np.concatenate(picks))
                a, b, share = row[pick], partner[pick], both[pick]
            columns = (node[a], node[b], share.astype(float), degree[b])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "share", "degree"])

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column("text").to_pylist(), words)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.binary())], ["node", "shingles"])

    return run


def _verified(similarity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.searchsorted(x, y)
                common = int((x[np.minimum(at, len(x) - 1)] == y).sum())
                keep.append(100 * common >= similarity * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicates(documents: DataFrame, words: int = WORDS, similarity: int = SIMILARITY, anchors: int = ANCHORS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the least doc_id reachable by links.

    Two documents are linked when ``100 * intersection >= similarity * union`` of their shingle
    sets. Letters A to Z count as lower case. Null or blank texts have no shingles and link with
    nothing; a document with a null doc_id links with nothing either and has a null component.
    Rows that repeat a doc_id are one node. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = checkpointed(texts.mapInArrow(_signatures(words, anchors), _SIGNATURE))
    # Small inputs are kept in few parts, however finely the cluster would shuffle them.
    parts = 1 + signed.count() // ROWS_PER_PART
    signed = signed.coalesce(parts)
    prints = ["n_shingles", "print_a", "print_b"]
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = checkpointed(usable.groupBy(*prints).agg(F.min(F.struct("doc_id", "anchors", "bits")).alias("_c")).select(*prints, "_c.*").withColumnRenamed("doc_id", "node").coalesce(parts))
    meetings = checkpointed(_meetings(classes, similarity, anchors).coalesce(parts))

    def possible(labelled: DataFrame, best_only: bool) -> DataFrame:
        tiles = _tiles(labelled, similarity, block_rows, visits=not best_only)
        rows = gathered(tiles.join(classes.select("node", "bits"), "node"), "tile")
        found = rows.mapInArrow(_candidates(similarity, best_only), "a bigint, b bigint, share double, degree bigint")
        if best_only:
            nearest, hub = F.max(F.struct("share", "b"))["b"], F.max(F.struct("degree", "share", "b"))["b"]
            found = found.groupBy("a").agg(F.array(nearest, hub).alias("_b")).select("a", F.explode("_b").alias("b"))
        return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    nodes = meetings.select("node").distinct()
    sets = checkpointed(texts.withColumnRenamed("doc_id", "node").join(nodes, "node").dropDuplicates(["node"]).mapInArrow(_sets(words), "node bigint, shingles binary").coalesce(parts))

    def links(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
        right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
        return checkpointed(pairs.join(left, "a").join(right, "b").mapInArrow(_verified(similarity), "a bigint, b bigint").coalesce(parts))

    linked, labelled = None, meetings.withColumn("group", F.col("node"))
    for sweep in range(SWEEPS + 1):
        found = links(possible(labelled, best_only=sweep < SWEEPS))
        linked = found if linked is None else linked.unionByName(found)
        if sweep < SWEEPS:
            groups = connected_components(linked)
            labelled = meetings.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    # Documents with equal sets meet in their class, and so do rows that repeat a doc_id.
    equal = usable.join(classes.select(*prints, "node"), prints).select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    groups = connected_components(linked.unionByName(equal))
    return signed.join(groups, signed["doc_id"] == groups["node"], "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
