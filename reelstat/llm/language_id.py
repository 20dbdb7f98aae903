"""Language identification: a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in both directions, gives every position a probability
for each language, and a document the mean over all of its positions. It is trained in numpy
by backpropagation through time on a bounded sample of labelled texts. Texts are read in
stretches of ``STRETCH`` bytes, thousands at a time, so long and short ones cost alike.

Update and reset gates are straight lines cut off at 0 and 1, which train as well as the usual
curves here and are several times faster to compute.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.llm.names import free_names

UNKNOWN = "und"
STRETCH = 64
UNITS = 8
TEXTS_PER_LANGUAGE = 400  # bound of the training sample
STRETCHES_PER_TEXT = 6
EPOCHS = 10
BATCH = 256
_AT_ONCE = 2048
_LETTER = re.compile(r"[^\W\d_]")


def _read(table: np.ndarray, u: np.ndarray, codes: np.ndarray, keep: bool = False):
    """Run one direction over ``codes`` (steps x texts); yields the state after each step.

    ``table`` holds the input's share of both gates and the candidate for every byte.
    """
    n = len(u) // 3
    h = np.zeros((n, codes.shape[1]), np.float32)
    for code in codes:
        x, s = table.take(code, axis=1), u @ h
        gates = x[: 2 * n] + s[: 2 * n]
        gates *= 0.25
        gates += 0.5
        np.clip(gates, 0, 1, out=gates)
        z, r = gates[:n], gates[n:]
        c = np.tanh(x[2 * n :] + r * s[2 * n :])
        new = c + z * (h - c)
        yield (new, h, z, r, c, s[2 * n :]) if keep else new
        h = new


def _backward(u: np.ndarray, codes: np.ndarray, steps: list, dh_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``table`` and ``u`` from those of the states, by going back in time."""
    n = len(u) // 3
    du, dx_all = np.zeros_like(u), np.empty((len(codes), 3 * n, codes.shape[1]), np.float32)
    dh = np.zeros_like(dh_out[0])
    for t in range(len(codes) - 1, -1, -1):
        _, h, z, r, c, s = steps[t]
        dh = dh + dh_out[t]
        dc = dh * (1 - z) * (1 - c * c)
        dz = dh * (h - c) * 0.25 * ((z > 0) & (z < 1))
        dr = dc * s * 0.25 * ((r > 0) & (r < 1))
        ds = np.concatenate([dz, dr, dc * r])
        dx_all[t] = np.concatenate([dz, dr, dc])
        du += ds @ h.T
        dh = dh * z + u.T @ ds
    flat = dx_all.transpose(0, 2, 1).reshape(-1, 3 * n)
    dtable = np.stack([np.bincount(codes.ravel(), weights=flat[:, k], minlength=256) for k in range(3 * n)])
    return dtable.astype(np.float32), du


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-2, keepdims=True))
    return e / e.sum(axis=-2, keepdims=True)


@dataclass
class LanguageModel:
    """``weights``: for each direction the input table and recurrent matrix, then the output's."""

    languages: list[str]
    weights: list[np.ndarray]

    @classmethod
    def train(cls, stretches: list[bytes], labels: list[str], units: int = UNITS, epochs: int = EPOCHS, seed: int = 5) -> LanguageModel:
        """Fit every position of each stretch to its text's label, with Adam."""
        languages = sorted(set(labels))
        rng = np.random.default_rng(seed)
        shapes = [(3 * units, 256), (3 * units, units)] * 2 + [(len(languages), 2 * units), (len(languages), 1)]
        w = [rng.normal(0, 0.3, s).astype(np.float32) for s in shapes]
        if not languages:
            return cls([], w)
        codes = np.frombuffer(b"".join(stretches), np.uint8).reshape(-1, STRETCH).T
        target = np.searchsorted(languages, labels)
        mean, square, step = [np.zeros_like(x) for x in w], [np.zeros_like(x) for x in w], 0
        total = epochs * -(-len(target) // BATCH)
        for _ in range(epochs):
            order = rng.permutation(len(target))
            for i in range(0, len(order), BATCH):
                batch, goal = codes[:, order[i : i + BATCH]], target[order[i : i + BATCH]]
                ahead, back = list(_read(w[0], w[1], batch, True)), list(_read(w[2], w[3], batch[::-1], True))
                h = np.concatenate([np.stack([s[0] for s in ahead]), np.stack([s[0] for s in back])[::-1]], axis=1)
                d = _softmax(w[4] @ h + w[5])
                d[:, goal, np.arange(len(goal))] -= 1
                d /= d.shape[0] * d.shape[2]
                dh = w[4].T @ d
                grads = [
                    *_backward(w[1], batch, ahead, dh[:, :units]),
                    *_backward(w[3], batch[::-1], back, dh[::-1, units:]),
                    np.einsum("tcb,thb->ch", d, h, optimize=True),
                    d.sum(axis=(0, 2))[:, None],
                ]
                step += 1
                rate = 0.02 * (1 - 0.9 * step / total)
                for x, g, m, v in zip(w, grads, mean, square):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    x -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return cls(languages, w)

    def _position_sums(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probabilities of each language summed over the first ``lengths`` positions of each stretch."""
        units = self.weights[1].shape[1]
        out, bias = self.weights[4], self.weights[5]
        ahead = [out[:, :units] @ h + bias for h in _read(*self.weights[:2], codes)]
        total = np.zeros((len(self.languages), codes.shape[1]), np.float32)
        for t, h in enumerate(_read(*self.weights[2:4], codes[::-1])):
            t = len(codes) - 1 - t
            e = np.exp(ahead[t] + out[:, units:] @ h)
            total += e * ((t < lengths) / e.sum(axis=0))
        return total

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The likeliest language of each whole text and its mean probability."""
        data = [t.encode("utf-8", "surrogatepass") if t and _LETTER.search(t) else b"" for t in texts]
        if not self.languages:
            return [(UNKNOWN, 0.0)] * len(data)
        sums = np.zeros((len(data), len(self.languages)))
        owners = np.repeat(np.arange(len(data)), [-(-len(d) // STRETCH) for d in data])
        joined = np.frombuffer(b"".join(d + bytes(-len(d) % STRETCH) for d in data), np.uint8).reshape(-1, STRETCH)
        sizes = np.array([len(d) for d in data])
        firsts = np.searchsorted(owners, owners)
        lengths = np.minimum(sizes[owners] - STRETCH * (np.arange(len(owners)) - firsts), STRETCH)
        for i in range(0, len(owners), _AT_ONCE):
            part = slice(i, i + _AT_ONCE)
            np.add.at(sums, owners[part], self._position_sums(np.ascontiguousarray(joined[part].T), lengths[part]).T)
        best = sums.argmax(axis=1)
        return [(self.languages[b], float(min(1.0, s[b] / n))) if n else (UNKNOWN, 0.0) for b, s, n in zip(best, sums, sizes)]


def is_held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, by the CRC of their id; never used in training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Evenly spread stretches of each text, short texts filled up by repeating them."""
    for batch in batches:
        order, langs, found = [], [], []
        for key, lang, text in zip(*(batch.column(c).to_pylist() for c in ("_order", "lang", "text"))):
            data = text.encode()
            data = data * (STRETCH // len(data) + 1) if len(data) < STRETCH else data
            for at in np.linspace(0, len(data) - STRETCH, STRETCHES_PER_TEXT).astype(int):
                order.append(key)
                langs.append(lang)
                found.append(data[at : at + STRETCH])
        yield pa.RecordBatch.from_arrays([pa.array(order, pa.int64()), pa.array(langs, pa.string()), pa.array(found, pa.binary())], ["_order", "lang", "stretch"])


def fit(documents: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Train on about ``texts_per_language`` texts of each language, picked by a hash of doc_id.

    Only rows with a language and a letter in their text count, and none that is held out. The
    driver receives ``STRETCHES_PER_TEXT`` short stretches of each picked text.
    """
    labelled = documents.select("doc_id", "lang", "text").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~is_held_out(F.col("doc_id")))
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    draw = F.xxhash64(F.lit(3), "doc_id")
    # One row per language, no more than the model has outputs: broadcast, so that texts stay where they are.
    picked = labelled.join(F.broadcast(sizes), "lang").withColumn("_order", draw).where(F.shiftrightunsigned("_order", 11) / F.lit(float(2**53)) * F.col("n") < texts_per_language)
    rows = picked.select("_order", "lang", "text").mapInArrow(_stretches, "_order bigint, lang string, stretch binary").collect()
    rows.sort(key=lambda r: (r._order, r.lang, r.stretch))
    return LanguageModel.train([bytes(r.stretch) for r in rows], [r.lang for r in rows])


def identified(documents: DataFrame, model: LanguageModel, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``documents`` with the predicted language and its score (0 to 1) for each whole text, under ``names``.

    Null texts and texts without a letter get ``und`` and 0, and so does every text if the model
    has learned no language. Other columns stay; earlier ones of these two names are replaced.
    """
    documents = documents.drop(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(0, batch.num_rows, 500):
                found += model.predict(batch.column("text").slice(i, 500).to_pylist())
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *names])

    return documents.mapInArrow(run, T.StructType([*documents.schema, T.StructField(names[0], T.StringType()), T.StructField(names[1], T.DoubleType())]))


def in_a_known_language(documents: DataFrame, model: LanguageModel, least_score: float = 0.35) -> DataFrame:
    """The documents that the model places in a language with at least ``least_score``.

    A model that has learned no language cannot tell them apart: all documents with a letter stay.
    Every column keeps its values, whatever its name.
    """
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    language, score = free_names(documents, "language", "language_score")
    return identified(documents, model, (language, score)).where((F.col(language) != UNKNOWN) & (F.col(score) >= least_score)).drop(language, score)
