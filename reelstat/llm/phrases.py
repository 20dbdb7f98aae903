"""Phrases whose words occur together more often than by chance, per language.

1. Words are counted, and so are pairs of words: the places that start with an infrequent pair are left.
2. Where two frequent pairs follow each other starts a suffix pointer: the codes of up to ``longest``
   words from there on, as far as all pairs in them are frequent. Pointers are routed by their three
   leading words, so that all places of one phrase meet.
3. Each route's pointers go through a three-way quicksort with one key per word. The pointers
   equal to the pivot go on with the next word; how many they are is the count of the phrase they
   share. Parts with fewer than ``least`` pointers can hold no frequent phrase and are left.
4. Counts of phrases and of their parts are joined for the scores.

Equal suffixes of a block of texts travel as one pointer with a count, so a passage that very
many documents share costs little. Frequent pairs are passed on as a bitmap of a fixed size: a wrong
bit costs a needless pointer, never a phrase. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.grouped import best_of_each, gathered, whole_groups
from reelstat.llm.word_hashes import blocks, hashed_words, lowered, mixed
from reelstat.session import checkpointed

LONGEST = 5
LEAST = 100
TOP = 2000
NO_LANGUAGE = "und"
FILTER_BITS = 26
_BLOCK_BYTES = 1 << 22
_ROUTES = 1 << 16
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_IS_WORD = bytes(0 if b in b" \t" + _BREAKS else 1 for b in range(256))
_IS_BREAK = bytes(b in _BREAKS for b in range(256))
_PAIR = np.uint64(0xD6E8FEB86659FD93)


class _Words:
    """The words of some texts of one language: their codes, and which are followed by another
    word of the same piece."""

    def __init__(self, lang: str, block: list[bytes]):
        self.joined = lowered(b"\n".join(block) + b"\n")
        codes, self.starts, self.ends = hashed_words(self.joined, _IS_WORD)
        own = hashed_words(b"-" + lang.encode(), bytes([1]) * 256)[0][0]
        self.codes = mixed(codes ^ own)
        piece = np.cumsum(np.frombuffer(self.joined.translate(_IS_BREAK), np.int8), dtype=np.int32)[self.starts]
        self.goes_on = np.r_[piece[1:] == piece[:-1], False][: len(piece)]

    def pairs(self) -> np.ndarray:
        """Code of the pair that starts at each word (of no meaning where the piece ends)."""
        return mixed(self.codes * _PAIR + np.r_[self.codes[1:], np.uint64(0)][: len(self.codes)])


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Words]]:
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        texts = batch.column("text").to_pylist()
        for lang in sorted(set(langs)):
            for _, block in blocks([texts[i] for i in np.flatnonzero(langs == lang)], _BLOCK_BYTES):
                yield lang, _Words(lang, block)


def _signed(codes: np.ndarray) -> pa.Array:
    return pa.array(codes.view(np.int64))


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each block with their counts; a row without a word has the total."""
    for lang, words in _by_language(batches):
        codes, first, times = np.unique(words.codes, return_index=True, return_counts=True)
        spans = zip(words.starts[first].tolist(), words.ends[first].tolist())
        texts = [None, *(words.joined[a:b].decode("utf-8", "replace") for a, b in spans)]
        columns = [pa.array([lang] * len(texts)), pa.array(texts, pa.string()), _signed(np.r_[np.uint64(0), codes]), pa.array(np.r_[len(words.codes), times])]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "code", "n"])


def _is_in(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    slot = codes & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _counted_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct pairs of words of each block with their counts."""
    for _, words in _by_language(batches):
        at = np.flatnonzero(words.goes_on)
        _, first, times = np.unique(words.pairs()[at], return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([_signed(words.codes[at[first]]), _signed(words.codes[at[first] + 1]), pa.array(times)], ["code1", "code2", "n"])


def _pointers(frequent_pairs, longest: int):
    """Suffix pointers where two frequent pairs follow each other; ``route`` depends on the first three words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _by_language(batches):
            on = np.r_[words.goes_on & _is_in(frequent_pairs.value, words.pairs()), np.zeros(longest, bool)]
            codes = np.r_[words.codes, np.zeros(longest, np.uint64)]
            at = np.flatnonzero(on[:-1] & on[1:])
            # One column per word; a suffix that ends early is filled up with zeros.
            suffix, alive = [codes[at + depth] for depth in range(3)], np.ones(len(at), bool)
            for depth in range(3, longest):
                alive = alive & on[np.minimum(at + depth - 1, len(on) - 1)]
                suffix.append(np.where(alive, codes[np.minimum(at + depth, len(codes) - 1)], np.uint64(0)))
            route = mixed(mixed(suffix[0] * _PAIR + suffix[1]) * _PAIR + suffix[2])
            key = route
            for more in suffix[3:]:
                key = mixed(key * _PAIR + more)
            _, first, times = np.unique(key, return_index=True, return_counts=True)
            columns = [pa.array((route[first] & np.uint64(_ROUTES - 1)).astype(np.int32)), *(_signed(c[first]) for c in suffix), pa.array(times)]
            yield pa.RecordBatch.from_arrays(columns, ["route", *_columns(longest), "n"])

    return run


def _columns(longest: int) -> list[str]:
    return [f"code{i}" for i in range(1, longest + 1)]


def frequent_prefixes(keys: list[np.ndarray], sizes: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """``(row, length, count)`` of every run of leading words that ``least`` pointers or more share.

    ``keys`` has one array of codes per depth, 0 after a suffix's end. A multikey quicksort: each
    part is cut in three by the code at its depth; the middle part moves on to the next depth.
    """
    work = [(np.arange(len(sizes)), 0)]
    while work:
        rows, depth = work.pop()
        code = keys[depth][rows]
        pivot = code[len(code) // 2]
        for part in (rows[code < pivot], rows[code > pivot]):
            if len(part) and sizes[part].sum() >= least:
                work.append((part, depth))
        same = rows[code == pivot]
        count = int(sizes[same].sum())
        if pivot and count >= least:
            yield int(same[0]), depth + 1, count
            if depth + 1 < len(keys):
                work.append((same, depth + 1))


def _phrases(longest: int, least: int):
    """Phrases of three words or more; those are what the pointers of one route share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "route"):
            keys = [table.column(c).to_numpy() for c in _columns(longest)]
            prefixes = frequent_prefixes(keys, table.column("n").to_numpy(), least)
            found = [([int(k[row]) for k in keys[:length]], n) for row, length, n in prefixes if length > 2]
            codes, counts = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.list_(pa.int64())), pa.array(counts, pa.int64())], ["codes", "a"])

    return run


def _longer_phrases(texts: DataFrame, pairs: DataFrame, longest: int, least: int) -> DataFrame:
    codes = ", ".join(f"{c} bigint" for c in _columns(longest))
    pointers = texts.mapInArrow(_pointers(_bitmap(pairs), longest), f"route int, {codes}, n bigint")
    return gathered(pointers, "route").mapInArrow(_phrases(longest, least), "codes array<bigint>, a bigint")


def _bitmap(pairs: DataFrame):
    """A broadcast bitmap of 2**FILTER_BITS bits, one set for each pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (batch.column(c).to_numpy().view(np.uint64) for c in ("code1", "code2"))
            slot = mixed(first * _PAIR + second) & np.uint64((1 << FILTER_BITS) - 1)
            columns = [pa.array((slot >> np.uint64(6)).astype(np.int32)), _signed(np.uint64(1) << (slot & np.uint64(63)))]
            yield pa.RecordBatch.from_arrays(columns, ["place", "bits"])

    slots = pairs.select("code1", "code2").mapInArrow(run, "place int, bits bigint")
    bits = slots.groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bitmap[bits.column("place").to_numpy()] = bits.column("bits").to_numpy().view(np.uint64)
    return pairs.sparkSession.sparkContext.broadcast(bitmap)


def _parts(codes: str, least: int) -> F.Column:
    """All runs of ``least`` codes or more that are shorter than the whole."""
    size = F.size(codes)
    runs = F.transform(F.sequence(F.lit(least), size - 1), lambda m: F.transform(F.sequence(F.lit(1), size - m + 1), lambda i: F.slice(codes, i, m)))
    return F.flatten(runs)


def _scored(phrases: DataFrame, words: DataFrame, totals: DataFrame) -> DataFrame:
    """Every phrase with the cut at which its two parts explain it best."""
    counts = words.select(F.array("code").alias("part"), F.col("n").alias("times")).unionAll(phrases.select("codes", "a"))
    cuts = phrases.join(words.select(F.col("code").alias("_head"), "lang"), F.col("codes")[0] == F.col("_head")).drop("_head").join(totals, "lang")
    cuts = cuts.select("*", F.explode(F.sequence(F.lit(1), F.size("codes") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("codes", F.lit(1), F.col("k")), "rest": F.slice("codes", F.col("k") + 1, F.size("codes"))})
    cuts = cuts.join(counts.select(F.col("part").alias("first"), F.col("times").alias("l")), "first").join(counts.select(F.col("part").alias("rest"), F.col("times").alias("r")), "rest")
    whole = {c: F.col(c).cast("decimal(19,0)") for c in "anlr"}
    # Both products may pass 64 bits; as decimals of 38 digits they are exact.
    score = F.call_function("div", (whole["a"] * 1000).cast("decimal(19,0)") * whole["n"], whole["l"] * whole["r"])
    best = cuts.select("codes", "lang", "a", "n", F.struct(score.alias("score"), "k", "l", "r").alias("cut"))
    return best.groupBy("codes").agg(F.first("lang").alias("lang"), F.first("a").alias("a"), F.first("n").alias("n"), F.min("cut").alias("cut"))


def collocations(documents: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """Per language the ``top`` phrases of 2 to ``longest`` words: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z only) and parted at punctuation and line ends; phrases stay inside a part.
    ``a`` counts a phrase, ``l`` and ``r`` its two parts and ``n`` all words of the language. The
    score ``floor(1000 * a * n / (l * r))`` is that of the lowest-scoring cut, the first one of equals. Phrases with
    fewer than ``least`` places are left out, and so are those that occur only inside one longer
    phrase. Equal scores are ranked by ``a``, then by the phrase. Null and empty texts have no words; a null language
    counts as ``und``; repeated rows count each time; other columns are ignored.
    """
    if longest < 2:
        raise ValueError("a phrase has two words or more")
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), "text").where("text is not null")
    counted = texts.mapInArrow(_counted_words, "lang string, word string, code bigint, n bigint")
    counted = checkpointed(counted.groupBy("lang", "word", "code").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("word").isNull()))
    words, totals = counted.where("word is not null"), counted.where("word is null").select("lang", "n")
    pairs = texts.mapInArrow(_counted_pairs, "code1 bigint, code2 bigint, n bigint").groupBy("code1", "code2").agg(F.sum("n").alias("n"))
    pairs = checkpointed(pairs.where(F.col("n") >= least))
    phrases = pairs.select(F.array("code1", "code2").alias("codes"), F.col("n").alias("a"))
    if longest > 2:
        phrases = checkpointed(phrases.unionAll(_longer_phrases(texts, pairs, longest, least)))
    inner = phrases.where(F.size("codes") > 2).select("a", F.explode(_parts("codes", 2)).alias("codes")).groupBy("codes").agg(F.max("a").alias("longer"))
    kept = _scored(phrases, words, totals).join(inner, "codes", "left").where("longer is null or longer < a")
    spelled = kept.select("codes", F.posexplode("codes").alias("at", "code")).join(words.select("code", "word"), "code").groupBy("codes").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase")
    )
    rows = kept.join(spelled, "codes").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    return best_of_each(rows, "lang", order, top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
