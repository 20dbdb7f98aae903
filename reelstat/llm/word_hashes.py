"""64-bit hashes of words and of runs of words, for many texts at once.

A word is a run of characters other than ASCII white space. Words are hashed as polynomials
over their UTF-8 bytes: one running sum over a block of texts gives every word's hash by a
difference, so no word becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_RUN_BASE = 0xD6E8FEB86659FD93
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IS_WORD = bytes(0 if b == 32 or 9 <= b <= 13 else 1 for b in range(256))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 4096), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.cumprod(table, dtype=np.uint64)
    return table[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(32))


def blocks(texts: Sequence[str | None], block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts (null: empty) in UTF-8, about ``block_bytes`` together, never split."""
    first, size, block = 0, 0, []
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if block and size + len(data) > block_bytes:
            yield first, block
            first, size, block = i, 0, []
        block.append(data)
        size += len(data) + 1
    if block:
        yield first, block


def hashed_words(joined: bytes, is_word: bytes = _IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word in ``joined``; ``is_word`` maps each byte to 1 inside words."""
    flags = np.frombuffer(joined.translate(is_word), np.int8)
    edges = np.flatnonzero(np.diff(flags, prepend=np.int8(0), append=np.int8(0)))
    starts, ends = edges[0::2], edges[1::2]
    sums = np.frombuffer(joined, np.uint8).astype(np.uint64)
    sums += np.uint64(1)
    sums *= _power_table(_BASE, len(sums))
    np.cumsum(sums, out=sums)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mixed((sums[ends - 1] - before) * _power_table(_BASE_INVERSE, len(sums))[starts]), starts, ends


def lowered(joined: bytes) -> bytes:
    """``joined`` with A-Z in lower case and all else as it is."""
    return joined.translate(_LOWER)


def word_hashes(block: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block in order, and the number of words of each text."""
    joined = b"\n".join(block) + b"\n"
    hashes, starts, _ = hashed_words(lowered(joined) if lower else joined)
    text_ends = np.cumsum([len(t) + 1 for t in block])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return hashes, counts


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by its first word's position.

    Runs are built by doubling, so long runs cost a logarithmic number of passes. The result
    is shorter than ``words`` by ``length - 1`` (empty if there are fewer words).
    """
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total, done, power, size = np.zeros(n, np.uint64), 0, words, 1
    while True:
        if length & size:
            total += power[done : done + n] * np.uint64(pow(_RUN_BASE, done, 1 << 64))
            done += size
        if done == length:
            return mixed(total)
        power = power[: len(power) - size] + power[size:] * np.uint64(pow(_RUN_BASE, size, 1 << 64))
        size *= 2


def inside_one_text(counts: np.ndarray, length: int) -> np.ndarray:
    """For each word position of a block: does a run of ``length`` words start and end in one text?"""
    ends = np.repeat(np.cumsum(counts), counts)
    return np.arange(len(ends)) + length <= ends
