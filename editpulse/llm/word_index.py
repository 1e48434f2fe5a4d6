"""A compressed full-text index over short sequences of symbols: Burrows-Wheeler text in a wavelet tree.

Backward search finds all places of a pattern by narrowing a range of the sorted suffixes,
one symbol at a time.  Here every step is taken for all patterns at once.
"""

from __future__ import annotations

import numpy as np


class Bits:
    """A packed bit string that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.frombuffer(np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).tobytes(), "<u8")
        ones = np.bitwise_count(self.words).astype(np.int32)
        self.before = np.cumsum(ones, dtype=np.int32) - ones
        self.zeros = len(bits) - int(ones.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class WordIndex:
    """Index of a text of symbols 1, 2, ...; 0 separates its sequences.

    Suffixes are sorted by their first ``depth`` symbols, so patterns may have that many.
    """

    def __init__(self, text: np.ndarray, depth: int):
        n = len(text)
        rank, span = text.astype(np.int64), 1
        while True:
            after = np.zeros(n, np.int64)
            if span < depth:
                after[:-span] = rank[span:] + 1
            key = rank * (n + 2) + after
            self.suffixes = np.argsort(key, kind="stable")
            if span >= depth:
                break
            key = key[self.suffixes]
            rank[self.suffixes] = np.cumsum(np.concatenate(([0], key[1:] != key[:-1])))
            span *= 2
        symbols = text[self.suffixes - 1]  # before the first suffix stands the last separator
        self.first = np.searchsorted(text[self.suffixes], np.arange(int(text.max()) + 2))
        self.levels: list[tuple[int, Bits]] = []
        for shift in range(int(text.max()).bit_length() - 1, -1, -1):
            bit = (symbols >> shift) & 1 == 1
            self.levels.append((shift, Bits(bit)))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])
        every = np.arange(len(self.first))
        self.start = self._walk(every, np.zeros(len(every), np.int64))

    def _walk(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits in self.levels:
            ones = bits.ones(at)
            at = np.where((symbol >> shift) & 1 == 1, bits.zeros + ones, at - ones)
        return at

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of sorted suffixes that begin with each row of ``patterns``; symbols must occur in the text."""
        last = patterns[:, -1]
        low, high = self.first[last], self.first[last + 1]
        for column in range(patterns.shape[1] - 2, -1, -1):
            symbol = patterns[:, column]
            base = self.first[symbol] - self.start[symbol]
            low, high = base + self._walk(symbol, low), base + self._walk(symbol, high)
        return low, high
