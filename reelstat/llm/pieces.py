"""SentencePiece encoding and decoding by the best path over piece scores.

Texts are cut into words (spaces belong to the word they precede, as in the vocabulary).
Long words, as in scripts without spaces, are cut wherever no piece holds the two characters that
meet there. Each new word is encoded once: words of equal length, long ones filled up to it, advance
together, one position at a time.
Hashes of all their substrings probe the sorted hashes of the pieces, and the best score of
every prefix comes from one vectorised maximum, which also leaves the backpointer. Characters
without a piece become byte pieces, so every text can be read back exactly.

The best path is what a unigram model prescribes. A vocabulary made by merges has ranks in place
of scores; its pieces are then scored by Zipf's law, as minus the logarithm of their rank. Its
merge order is not followed, so some words split differently than merging would split them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reelstat.llm.word_hashes import mixed

_SPACE = 0x2581  # how the vocabulary writes a space
_NO_PIECE = 0x110000  # beyond Unicode: stands for a character that only bytes can express
_WORD = re.compile(r" *[^ ]+| +")
_BASE = 0x9E3779B97F4A7C15
_CELLS = 1 << 18
_RANK_OFFSET = 300
_CACHED_WORDS = 400_000  # per Python process; only saves time
_CACHED_LENGTH = 40
_CUT_LENGTH = 24  # longer words are cut where no piece can cross
_LENGTH_BITS = 4  # lengths are rounded up to this many leading bits, so at most an eighth is filling
_TEXTS_AT_ONCE = 300
_NEVER = -1e9  # the score of pieces that a vocabulary keeps but does not want used
_FILTER_BITS = 20


def _piece_codes(text: str) -> np.ndarray:
    """Code points as the vocabulary writes them."""
    raw = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.where(raw == 32, _SPACE, np.where(raw == _SPACE, _NO_PIECE, raw)).astype(np.uint64)


@dataclass
class PieceVocabulary:
    """Pieces with their scores; ``bytes_`` maps each byte to its piece, ``texts`` each id to bytes."""

    pieces: list[str]
    ids: list[int]
    scores: list[float]
    bytes_: list[int]
    texts: list[bytes]
    _cache: dict[str, bytes] = field(default_factory=dict, repr=False)

    @classmethod
    def read(cls, model_file: str) -> PieceVocabulary:
        """Read a SentencePiece model that has byte pieces."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        pieces, ids, scores, texts, bytes_ = [], [], [], [], [-1] * 256
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                bytes_[int(piece[3:5], 16)] = i
                texts.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                texts.append(b"")
            else:
                pieces.append(piece)
                ids.append(i)
                scores.append(model.get_score(i))
                texts.append(piece.replace(chr(_SPACE), " ").encode())
        if all(score in (-rank, _NEVER) for rank, score in enumerate(scores)):
            scores = [score if score == _NEVER else -math.log(rank + _RANK_OFFSET) for rank, score in enumerate(scores)]
        return cls(pieces, ids, scores, bytes_, texts)

    def __post_init__(self):
        if min(self.bytes_) < 0:
            raise ValueError("the vocabulary has no piece for some bytes, so texts could not be read back")
        self.longest = max(map(len, self.pieces))
        powers = np.full(self.longest + 1, _BASE, np.uint64)
        powers[0] = 1
        self._powers = np.cumprod(powers, dtype=np.uint64)
        keys = np.array([self._hash(np.array([[ord(c) for c in p]], np.uint64))[0] for p in self.pieces], np.uint64)
        order = np.argsort(keys)
        self._keys, self._key_ids = keys[order], np.array(self.ids)[order]
        self._key_scores = np.array(self.scores, float)[order]
        pairs = {(ord(a) << 32) | ord(b) for p in self.pieces for a, b in zip(p, p[1:])}
        self._pairs = np.array(sorted(pairs) or [0], np.uint64)
        self._unknown = min(s for s in self.scores if s != _NEVER) - 10.0
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[(self._keys & np.uint64(len(self._filter) - 1)).astype(np.int64)] = True

    def __getstate__(self):
        return (self.pieces, self.ids, self.scores, self.bytes_, self.texts)

    def __setstate__(self, state):
        self.__init__(*state)

    def _hash(self, codes: np.ndarray) -> np.ndarray:
        return mixed(((codes + np.uint64(1)) * self._powers[: codes.shape[1]]).sum(axis=1, dtype=np.uint64))

    def _cut(self, word: str) -> list[str]:
        """``word`` in parts between which no piece can lie, so their best paths make up its own."""
        codes = _piece_codes(word)
        pairs = (codes[:-1] << np.uint64(32)) | codes[1:]
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        cuts = [0, *(np.flatnonzero(self._pairs[at] != pairs) + 1).tolist(), len(word)]
        return [word[a:b] for a, b in zip(cuts, cuts[1:])]

    def _words(self, text: str | None) -> list[str]:
        words = _WORD.findall(" " + text) if text else []
        if len(words) and max(map(len, words)) > _CUT_LENGTH:
            return [part for word in words for part in (self._cut(word) if len(word) > _CUT_LENGTH else (word,))]
        return words

    def _best_paths(self, words: list[str], length: int) -> list[bytes]:
        """Ids (as int32 bytes) of words of up to ``length`` characters."""
        n, most = len(words), min(self.longest, length)
        codes = _piece_codes("".join([word.ljust(length, "\0") for word in words])).reshape(n, length) + np.uint64(1)
        # found[:, s, m - 1]: place among the keys of the piece of m characters that starts at s.
        found = np.full((n, length, most), -1, np.int32)
        sums = np.zeros((n, length), np.uint64)
        for m in range(1, most + 1):
            sums = sums[:, : length - m + 1] + codes[:, m - 1 :] * self._powers[m - 1]
            key = mixed(sums)
            # Most substrings are no piece; a table of the keys' lowest bits rules them out.
            row, start = np.nonzero(self._filter[(key & np.uint64(len(self._filter) - 1)).astype(np.int64)])
            key = key[row, start]
            at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            found[row, start, m - 1] = np.where(self._keys[at] == key, at, -1)
        gain = np.where(found >= 0, self._key_scores[found], -np.inf)
        gain[:, :, 0] = np.where(found[:, :, 0] >= 0, gain[:, :, 0], self._unknown)
        best, back = np.zeros((n, length + 1)), np.zeros((n, length + 1), np.int32)
        rows = np.arange(n)
        for end in range(1, length + 1):
            sizes = np.arange(min(most, end), 0, -1)  # longest first, so it wins a tie
            total = best[:, end - sizes] + gain[:, end - sizes, sizes - 1]
            pick = total.argmax(axis=1)
            best[:, end], back[:, end] = total[rows, pick], sizes[pick]
        # All words walk back from their ends together, one piece at a time.
        end, word, path = np.array([len(word) for word in words]), rows, []
        while len(word):
            size = back[word, end]
            end = end - size
            path.append((word, end, found[word, end, size - 1]))
            word, end = word[end > 0], end[end > 0]
        word, start, at = (np.concatenate(x[::-1]) for x in zip(*path))
        order = np.argsort(word, kind="stable")
        word, start, at = word[order], start[order], at[order]
        ids = self._key_ids[at].astype(np.int32)
        cuts = np.searchsorted(word, np.arange(n + 1))
        data = ids.tobytes()
        out = [data[4 * a : 4 * b] for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
        for i in np.unique(word[at < 0]).tolist():
            own = range(cuts[i], cuts[i + 1])
            parts = [[ids[j]] if at[j] >= 0 else [self.bytes_[b] for b in words[i][start[j]].encode()] for j in own]
            out[i] = np.array([x for part in parts for x in part], np.int32).tobytes()
        return out

    def _learn(self, words: Iterable[str]) -> dict[str, bytes]:
        by_length: dict[int, list[str]] = {}
        for word in words:
            unit = 1 << max(0, len(word).bit_length() - _LENGTH_BITS)
            by_length.setdefault(-(-len(word) // unit) * unit, []).append(word)
        new = {}
        for length, same in by_length.items():
            step = max(1, _CELLS // (length * min(length, self.longest)))
            for i in range(0, len(same), step):
                new.update(zip(same[i : i + step], self._best_paths(same[i : i + step], length)))
        return new

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; none for null or empty text. New words of all texts are learned
        together, so pass texts by the batch."""
        words = [self._words(text) for text in texts]
        new = self._learn(set().union(*words) - self._cache.keys())
        if len(self._cache) + len(new) > _CACHED_WORDS:
            self._cache.clear()
            new = self._learn(set().union(*words))
        self._cache.update(new)
        out = [np.frombuffer(b"".join(map(self._cache.__getitem__, own)), np.int32) for own in words]
        for word in new:
            if len(word) > _CACHED_LENGTH:
                del self._cache[word]
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.texts.__getitem__, ids)).removeprefix(b" ").decode("utf-8", "replace")


def encoded(documents: DataFrame, vocabulary: PieceVocabulary, keep_text: bool = True, read_back: bool = False) -> DataFrame:
    """``documents`` with ``token_ids`` for their ``text``; null and empty texts have no tokens.

    All other columns stay as they are; a column already called token_ids is replaced. Without
    ``keep_text`` the texts go, which spares their way back from Python. With ``read_back``, the
    ids are decoded by the same process into ``decoded_text``, as :func:`decoded` does on its own.
    """
    documents = documents.drop("token_ids", *(["decoded_text"] if read_back else []))
    kept = documents if keep_text else documents.drop("text")
    names = kept.columns
    added = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded_text", T.StringType())][: 1 + read_back]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Each slice leaves as soon as it is encoded, so that no task holds a whole batch of ids.
            for i in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(i, _TEXTS_AT_ONCE)
                ids = vocabulary.encode(part.column("text").to_pylist())
                ends = np.cumsum([0, *map(len, ids)])
                found = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))]
                if read_back:
                    found.append(pa.array([vocabulary.decode(own.tolist()) for own in ids], pa.string()))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), *found], [*names, *(column.name for column in added)])

    return documents.mapInArrow(run, T.StructType([*kept.schema, *added]))


def decoded(tokens: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """``tokens`` with ``decoded_text`` read back from ``token_ids`` (null: empty)."""
    tokens = tokens.drop("decoded_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [vocabulary.decode(ids.values.to_pylist() if ids.is_valid else ()) for ids in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded_text"])

    return tokens.mapInArrow(run, T.StructType([*tokens.schema, T.StructField("decoded_text", T.StringType())]))
