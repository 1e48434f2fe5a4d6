"""Words of many texts at once, as NumPy arrays over the bytes of an Arrow string column.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Texts are worked on in blocks of a few megabytes,
so memory follows the block size (or one single text, if that is larger).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4_000_000

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets of each text in them; null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``size`` bytes; a larger text is a slice of its own."""
    offsets = text_bytes(texts)[1]
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield texts.slice(start, end - start)
        start = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them can be used alone."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def powers(n: int) -> np.ndarray:
    out = np.full(n, _STEP, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """All words of a block: byte range, row of the text and a 64-bit hash of each."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    rows: int

    def first(self) -> np.ndarray:
        """For each text, the position of its first word; one entry more than there are texts."""
        return np.searchsorted(self.row, np.arange(self.rows + 1))

    def ngrams(self, n: int) -> np.ndarray:
        """Hash of the ``n`` words from each position on; only positions in ``whole(n)`` mean something."""
        total = self.hash.copy()
        for step, factor in enumerate(powers(n)[1:], 1):
            total[:-step] += self.hash[step:] * factor
        return mix(total)

    def whole(self, n: int) -> np.ndarray:
        """Whether ``n`` words of the same text begin at each position."""
        out = np.zeros(len(self.row), bool)
        if len(out) >= n:
            out[:len(out) - n + 1] = self.row[:len(out) - n + 1] == self.row[n - 1:]
        return out


def split_words(texts: pa.Array, fold: np.ndarray | None = None) -> Words:
    """Find the words of every text; ``fold`` maps bytes before hashing, for example ``LOWER``."""
    data, offsets = text_bytes(texts)
    space = SPACE[data]
    inside = ~space
    begins = inside.copy()
    begins[1:] &= space[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    start = np.flatnonzero(begins)
    if not len(start):
        none = np.empty(0, np.int64)
        return Words(none, none, none, np.empty(0, np.uint64), len(texts))
    length = np.add.reduceat(inside, start, dtype=np.int64)
    at = np.cumsum(length) - length
    chars = data[inside] if fold is None else fold[data[inside]]
    place = np.arange(len(chars)) - np.repeat(at, length)
    value = _BYTE[chars] * powers(int(length.max()))[place]
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(start, start + length, row, mix(np.add.reduceat(value, at)), len(texts))


def covered(start: np.ndarray, length: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in one of the ranges ``start .. start + length``."""
    edge = np.bincount(start, minlength=n + 1) - np.bincount(start + length, minlength=n + 1)
    return np.cumsum(edge)[:n] > 0


def per_row(flags: np.ndarray, words: Words) -> np.ndarray:
    """Sum of ``flags`` over the words of each text."""
    total = np.concatenate(([0], np.cumsum(flags)))
    first = words.first()
    return total[first[1:]] - total[first[:-1]]
