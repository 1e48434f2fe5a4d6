"""Finds benchmark passages in documents, small edits included, by the q-gram lemma.

If a passage of ``m`` letters is in a text with at most ``k`` edits, the two share at
least ``m - q + 1 - k * q`` strings of ``q`` letters, all within ``k`` diagonals of each
other.  Shared strings are counted in overlapping bands of diagonals; bands that reach the
bound are verified by an alignment that stays inside the band.

Short passages must occur without edits and as whole words, or "a cat" would be found in
"a category"; one automaton finds them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from editpulse.llm.storage import free_prefix
from editpulse.llm.words import blocks, text_bytes

Q = 8

#: Edits allowed, as a share of the passage's letters.
EDIT_SHARE = 0.1

#: Passages with fewer letters and digits must occur unchanged, unless the caller says otherwise.
EDITED_LETTERS = 32

#: Benchmark letters searched for at once; a larger benchmark takes more than one search.
BLOCK_LETTERS = 4_000_000

#: Letters, digits and everything beyond ASCII; case is folded before.
KEPT = np.array([chr(b).isalnum() or b > 127 for b in range(256)])

#: Kept bytes that continue a word; scripts beyond ASCII may not part their words.
_JOINS = KEPT & (np.arange(256) < 128)

_MATCH = StructType([StructField(name, LongType()) for name in ("item_id", "start", "end", "edits")])
_ARROW_MATCH = pa.struct([(name, pa.int64()) for name in ("item_id", "start", "end", "edits")])
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 22


def _grams(letters: np.ndarray) -> np.ndarray:
    """The ``Q`` bytes from each position on as one number; the last ``Q - 1`` positions have none."""
    n = max(len(letters) - Q + 1, 0)
    out = np.empty(n, np.uint64)
    for shift in range(min(Q, n)):
        count = (n - shift + Q - 1) // Q
        out[shift::Q] = np.frombuffer(letters[shift:shift + count * Q].tobytes(), "<u8")
    return out


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first[i] .. first[i] + count[i]`` for every i, one after another."""
    return np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)


@dataclass
class Passages:
    """An index of benchmark passages by their q-grams."""

    ids: np.ndarray
    letters: np.ndarray
    first: np.ndarray

    def __post_init__(self):
        self.size = np.diff(self.first)
        self.budget = np.minimum((self.size * EDIT_SHARE).astype(np.int64), (self.size - Q) // Q)
        self.least = self.size - Q + 1 - self.budget * Q
        grams = _grams(self.letters)
        item = np.repeat(np.arange(len(self.ids)), self.size)[:len(grams)]
        at = np.arange(len(grams)) - self.first[item]
        inside = at <= self.size[item] - Q
        order = np.argsort(grams[inside], kind="stable")
        self.item, self.at = item[inside][order], at[inside][order]
        self.grams, self.posting, self.postings = np.unique(grams[inside][order], return_index=True, return_counts=True)
        self.maybe = np.zeros(1 << _TABLE_BITS, bool)
        self.maybe[(self.grams * _SPREAD) >> np.uint64(64 - _TABLE_BITS)] = True

    def search(self, texts: pa.Array) -> list[list[tuple[int, int, int, int]]]:
        """For each lower-case text: passage id, first and last byte and edits of each passage's best match."""
        data, offsets = text_bytes(texts)
        place = np.flatnonzero(KEPT[data])
        letters, bounds = data[place], np.searchsorted(place, offsets)
        found: list[list] = [[] for _ in range(len(texts))]
        grams = _grams(letters)
        at = np.flatnonzero(self.maybe[(grams * _SPREAD) >> np.uint64(64 - _TABLE_BITS)])
        which = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        hit = self.grams[which] == grams[at]
        at, which = at[hit], which[hit]
        count = self.postings[which]
        posting = _ranges(self.posting[which], count)
        item, at = self.item[posting], np.repeat(at, count)
        text = np.searchsorted(bounds, at, "right") - 1
        inside = at + Q <= bounds[text + 1]
        # bands two widths wide, one width apart: close diagonals always share one
        width = self.budget[item] + 1
        diagonal = at - self.at[posting] + self.size[item]
        keys = np.stack([np.concatenate([text[inside]] * 2), np.concatenate([item[inside]] * 2),
                         np.concatenate([(diagonal // width)[inside], (diagonal // width)[inside] - 1])])
        if not keys.shape[1]:
            return found
        span = int(keys[2].max()) + 2
        code = (keys[0] * len(self.ids) + keys[1]) * span + keys[2] + 1
        code, shared = np.unique(code, return_counts=True)
        text, item, band = code // span // len(self.ids), code // span % len(self.ids), code % span - 1
        enough = shared >= self.least[item]
        text, item, band = text[enough], item[enough], band[enough]
        if not len(text):
            return found
        start = band * (self.budget[item] + 1) - self.size[item] - self.budget[item]
        matches = self._align(letters, bounds[text], bounds[text + 1], item, start)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for t, i, *match in zip(text.tolist(), item.tolist(), *(x.tolist() for x in matches), strict=True):
            if match[0] <= self.budget[i]:
                best[t, i] = min(best.get((t, i), tuple(match)), tuple(match))
        for (t, i), (e, last, before) in best.items():
            found[t].append((int(self.ids[i]), int(place[-before] - offsets[t]), int(place[last - 1] + 1 - offsets[t]), e))
        return found

    def _align(self, letters, low, high, item, start) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fewest edits of each passage within its band, and where in ``letters`` that match ends and begins.

        Of equally close matches the first to end is taken, and of those the shortest; the
        begin is given as a negative number, so that smaller is better in all three.  One
        step handles a letter of every passage at once.
        """
        n, wide = len(item), 4 * int(self.budget[item].max()) + 4
        diagonals = np.arange(wide)
        # a cost counts edits in units of ``edit``; what is left over says how far before the band's end the match began
        edit = 1 << int(wide).bit_length()
        cost = np.tile(wide - 1 - diagonals, (n, 1))
        best, end, begin = np.full(n, 1 << 30), np.zeros(n, np.int64), np.zeros(n, np.int64)
        size, first = self.size[item], self.first[item]
        for row in range(int(size.max())):
            at = start[:, None] + row + diagonals
            outside = (at < low[:, None]) | (at >= high[:, None])
            wanted = self.letters[np.minimum(first + row, len(self.letters) - 1)]
            differs = (letters[np.clip(at, 0, len(letters) - 1)] != wanted[:, None]) | outside
            skipped = np.concatenate([cost[:, 1:] + edit, np.full((n, 1), 1 << 60)], axis=1)
            cost = np.minimum(cost + differs * edit, skipped)
            cost = np.minimum.accumulate(cost - diagonals * edit, axis=1) + diagonals * edit
            done = np.flatnonzero(size == row + 1)
            if len(done):
                column = np.argmin(cost[done] // edit, axis=1)
                best[done], before = np.divmod(cost[done, column], edit)
                end[done] = np.clip(start[done] + row + column + 1, low[done] + 1, high[done])
                begin[done] = np.clip(start[done] + wide - 1 - before, low[done], end[done] - 1)
        return best, end, -begin


@dataclass
class ShortPassages:
    """Benchmark passages that are searched for as they are, by their letters."""

    ids: dict[bytes, list[int]]

    def __getstate__(self) -> dict:
        return {"ids": self.ids}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for letters in self.ids:
            found.add_word(letters.decode("latin-1"), letters)
        found.make_automaton()
        return found

    def search(self, texts: pa.Array) -> list[list[tuple[int, int, int, int]]]:
        """For each lower-case text: passage id, first and last byte of each passage's first match, and no edits."""
        data, offsets = text_bytes(texts)
        place = np.flatnonzero(KEPT[data])
        bounds = np.searchsorted(place, offsets)
        joins = _JOINS[data[place]]
        inside = np.zeros(len(place) + 1, bool)  # whether a letter goes on with the word of the one before
        inside[1:-1] = joins[1:] & joins[:-1] & (np.diff(place) == 1)
        inside[bounds] = False
        letters = data[place].tobytes().decode("latin-1")
        found = []
        for low, high, offset in zip(bounds[:-1].tolist(), bounds[1:].tolist(), offsets[:-1].tolist(), strict=True):
            first: dict[bytes, tuple[int, int]] = {}
            for last, passage in self.automaton.iter(letters[low:high]):
                end = low + last + 1
                start = end - len(passage)
                if passage not in first and not inside[start] and not inside[end]:
                    first[passage] = int(place[start]) - offset, int(place[end - 1]) + 1 - offset
            found.append([(i, *at, 0) for passage, at in first.items() for i in self.ids[passage]])
        return found


def _passage_blocks(benchmark: DataFrame, key: str, text: str, edited_letters: int) -> Iterator[Passages | ShortPassages]:
    ids, parts, held = [], [], 0
    short: dict[bytes, list[int]] = {}
    rows = benchmark.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.lower(text).alias("text"))
    for row in rows.toLocalIterator():
        letters = np.frombuffer(row["text"].encode(), np.uint8)
        letters = letters[KEPT[letters]]
        if len(letters) < max(edited_letters, 2 * Q):
            if len(letters):
                short.setdefault(letters.tobytes(), []).append(row["id"])
            continue
        ids.append(row["id"])
        parts.append(letters)
        held += len(letters)
        if held >= BLOCK_LETTERS:
            yield _passages(ids, parts)
            ids, parts, held = [], [], 0
    if ids:
        yield _passages(ids, parts)
    if short:
        yield ShortPassages(short)


def _passages(ids: list[int], parts: list[np.ndarray]) -> Passages:
    return Passages(np.array(ids, np.int64), np.concatenate(parts), np.cumsum([0, *map(len, parts)]))


def _matches(text: Column, passages: Passages | ShortPassages) -> Column:
    @F.arrow_udf(ArrayType(_MATCH))
    def search(texts: pa.Array) -> pa.Array:
        found = [text for block in blocks(texts) for text in passages.search(block)]
        rows = [[dict(zip(_MATCH.names, match, strict=True)) for match in text] for text in found]
        return pa.array(rows, pa.list_(_ARROW_MATCH))

    return search(text)


def with_leaks(docs: DataFrame, benchmark: DataFrame, into: str = "leaks", text: str = "text",
               item_key: str = "item_id", item_text: str = "text", edited_letters: int = EDITED_LETTERS) -> DataFrame:
    """Add an array of the benchmark passages found in each text; all rows and other columns stay.

    A match has ``item_id``, its ``start`` and ``end`` as byte positions in the lower-case
    text, and its ``edits``; of a passage that occurs more than once the closest match is
    given.  Case, white space and punctuation do not count.  Null or empty texts hold
    none.  Passages under ``edited_letters`` letters (16 at least) must occur as whole words and
    without edits; those without letters and digits are nowhere.
    """
    lower = F.lower(F.coalesce(F.col(text), F.lit("")))
    none = F.array().cast(ArrayType(_MATCH))
    found = [_matches(lower, passages) for passages in _passage_blocks(benchmark, item_key, item_text, edited_letters)]
    return docs.withColumn(into, reduce(F.concat, found) if found else none)


def leaked_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document and benchmark passage in it."""
    found = with_leaks(docs.select(key, text), benchmark, "_leaks", text)
    return found.select(key, F.inline("_leaks"))


def drop_leaked(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, with their columns as they were."""
    leaks = f"{free_prefix(docs)}leaks"
    return with_leaks(docs, benchmark, leaks, text).where(F.size(leaks) == 0).drop(leaks)
