"""Quality rules on repetition inside a text, from a suffix array over its words.

Neighbours in the suffix array share the longest repeats: the longest sequence of
words that begins at a position and also begins elsewhere in the text is the larger
common prefix with its two neighbours.  The union of these spans is what repetition
covers.  Texts that are mostly repeats, or hold one very long repeat, are rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from editpulse.llm.storage import free_prefix
from editpulse.llm.words import SPACE, blocks, covered, mix, per_row, split_words, text_bytes

#: Base rules: fewest words, and most percent of words in repeated three-word windows.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Suffix-array rules: repeats of at least so many words count; most of a text they may
#: cover, and the longest single repeat as a share of the text.
LONG_REPEAT_WORDS = 5
MAX_COVERED = 0.5
MAX_LONGEST = 0.3

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words",
            "longest_repeat")
_TYPE = pa.struct([(name, pa.int64()) for name in MEASURES])


def longest_repeats(row: np.ndarray, word: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest repeat that begins there.

    ``row`` numbers the texts and ``word`` holds word hashes; repeats are looked for
    within a text only.  Suffixes are ranked by prefix doubling: each pass sorts the
    ones that still tie by the words that follow, so the sorted part shrinks quickly.
    """
    n = len(word)
    if n == 0:
        return np.empty(0, np.int64)
    key = mix(word + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    key, tied, levels, span = key[order], np.arange(n), [], 1
    while True:
        new = np.concatenate(([True], key[1:] != key[:-1]))
        rank = levels[-1].copy() if levels else np.empty(n, np.int32)
        rank[order[tied]] = np.maximum.accumulate(np.where(new, tied, 0))
        levels.append(rank)
        tied = tied[~(new & np.concatenate((new[1:], [True])))]
        if not len(tied):
            break
        suffix = order[tied]
        after = np.where(suffix + span < n, rank[np.minimum(suffix + span, n - 1)] + 1, 0)
        key = rank[suffix].astype(np.int64) * (n + 1) + after
        by = np.argsort(key)
        order[tied], key = suffix[by], key[by]
        span *= 2
    near = np.flatnonzero(levels[0][order[:-1]] == levels[0][order[1:]])
    a, b = order[near], order[near + 1]
    common = np.zeros(len(near), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        x, y = a + common, b + common
        inside = np.maximum(x, y) < n
        same = levels[level][np.minimum(x, n - 1)] == levels[level][np.minimum(y, n - 1)]
        common += (same & inside).astype(np.int64) << level
    longest = np.zeros(n, np.int64)
    longest[a] = common
    longest[b] = np.maximum(longest[b], common)
    return longest


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _measure(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    data, offsets = text_bytes(texts)
    repeat = longest_repeats(words.row, words.hash)
    n = len(repeat)

    def spans(least: int, most: int | None = None) -> np.ndarray:
        at = np.flatnonzero(repeat >= least)
        return covered(at, repeat[at] if most is None else np.full(len(at), most), n)

    def in_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags)))
        return total[offsets[1:]] - total[offsets[:-1]]

    longest = np.zeros(words.rows, np.int64)
    np.maximum.at(longest, words.row, repeat)
    first = words.first()
    columns = {
        "n_words": first[1:] - first[:-1],
        "word_chars": in_text(~SPACE[data] & (data & 0xC0 != 0x80)),
        "n_symbols": in_text(SYMBOL[data]),
        "n_dup_lines": np.array([_repeated_lines(data[a:b].tobytes())
                                 for a, b in zip(offsets[:-1], offsets[1:], strict=True)], np.int64),
        "n_repeat_words": per_row(spans(3, 3), words),
        "n_covered_words": per_row(spans(LONG_REPEAT_WORDS), words),
        "longest_repeat": longest,
    }
    return pa.StructArray.from_arrays([pa.array(columns[name], pa.int64()) for name in MEASURES],
                                      fields=list(_TYPE))


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def repetition_measures(texts: pa.Array) -> pa.Array:
    """Counts of words, symbols and repeats of each text; a null text counts as empty."""
    parts = [_measure(block) for block in blocks(texts)]
    return pa.concat_arrays(parts) if parts else pa.array([], _TYPE)


def _verdict(m: Column, min_words: int, max_repeat_percent: int, max_covered: float, max_longest: float):
    base_failed = (m.n_words < min_words) | (100 * m.n_repeat_words > max_repeat_percent * m.n_words)
    repetitive = (m.n_covered_words > max_covered * m.n_words) | (m.longest_repeat > max_longest * m.n_words)
    return base_failed, ~base_failed & ~repetitive


def judge(docs: DataFrame, text: str = "text", into: str = "quality_rules", min_words: int = MIN_WORDS,
          max_repeat_percent: int = MAX_REPEAT_PERCENT, max_covered: float = MAX_COVERED,
          max_longest: float = MAX_LONGEST) -> DataFrame:
    """Add one struct column ``into``: the measures, ``base_failed`` and ``kept``.

    All other columns and all rows stay, repeated rows included.  An empty or null
    text has no words and so fails the base rules.  A column already named ``into``
    is replaced.
    """
    measured = docs.withColumn(into, repetition_measures(F.col(text)))
    base_failed, kept = _verdict(F.col(into), min_words, max_repeat_percent, max_covered, max_longest)
    return measured.withColumn(into, F.col(into).withField("base_failed", base_failed).withField("kept", kept))


def keep_good(docs: DataFrame, text: str = "text", **limits) -> DataFrame:
    """The rows whose text passes every rule, with their columns as they were."""
    mark = f"{free_prefix(docs)}quality_rules"
    return judge(docs, text, mark, **limits).where(F.col(mark).kept).drop(mark)
