"""Draws the documents that look most like a target corpus, by importance resampling on hashed words.

Features are runs of consecutive words, counted in buckets by their CRC-32.  How much more
often a bucket occurs in the target than in the documents is its gain; a document's weight
is the sum of its features' gains, and a repeatable random term makes the draw a sample.

Most features are a few frequent words and pairs.  These are counted exactly, and the CRC
states of the words and the buckets of the pairs are sent to all workers.  A state goes on
into the next word, so only rare words are read letter by letter.  Both ways give the same
CRC-32, so bucket totals are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.llm.storage import stored
from editpulse.llm.words import LOWER, blocks, text_bytes

BUCKETS = 10_000
#: A word or pair is frequent if it is at least one in so many; so there are at most so many of them.
FREQUENT = 50_000

#: Letters of a word after lower-casing: digits, a-z and everything beyond ASCII.
LETTER = np.zeros(256, bool)
LETTER[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass(frozen=True)
class Frequent:
    """CRC-32 states of frequent words, and buckets of frequent pairs of words."""

    states: dict[bytes, int] = field(default_factory=dict)
    pairs: dict[tuple[bytes, bytes], int] = field(default_factory=dict)


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of a block of texts, the word at each place and the text it is in."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    inside = LETTER[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    start = np.flatnonzero(begins)
    if not len(start):
        return pa.array([], pa.large_binary()), np.empty(0, np.int64), np.empty(0, np.int64)
    length = np.add.reduceat(inside, start, dtype=np.int64)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [
        None, pa.py_buffer(np.concatenate(([0], np.cumsum(length)))), pa.py_buffer(data[inside])]).dictionary_encode()
    return words.dictionary, words.indices.to_numpy().astype(np.int64), np.searchsorted(offsets, start, "right") - 1


def _pairs(which: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Every two consecutive words of a text as one number, and the text."""
    joined = row[1:] == row[:-1]
    return (which[:-1] * n + which[1:])[joined], row[1:][joined]


def _features(texts: pa.Array, longest: int, frequent: Frequent, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every feature of a block, and the number of words of each text."""
    words, which, row = _split(texts)
    words = words.to_pylist()
    states = [frequent.states.get(w) for w in words]
    states = [crc32(w) if s is None else s for w, s in zip(words, states, strict=True)]
    bucket, of = [np.array(states, np.int64)[which] % buckets if len(which) else which], [row]
    if longest > 1:
        pairs, pair_row = _pairs(which, row, len(words))
        different, at = np.unique(pairs, return_inverse=True)
        found = np.empty(len(different), np.int64)
        for i, pair in enumerate(different.tolist()):
            a, b = divmod(pair, len(words))
            known = frequent.pairs.get((words[a], words[b]))
            found[i] = crc32(b" " + words[b], states[a]) % buckets if known is None else known
        bucket.append(found[at])
        of.append(pair_row)
    return np.concatenate(bucket), np.concatenate(of), np.bincount(row, minlength=len(texts))


def _frequent(texts: DataFrame, longest: int, buckets: int, share: int) -> Frequent:
    """Words, then pairs of frequent words, that are at least one in ``share`` of all."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                words, which, _ = _split(block)
                yield pa.RecordBatch.from_arrays([words.cast(pa.binary()), pa.array(np.bincount(which, minlength=len(words)))],
                                                 names=["word", "n"])

    counted = texts.mapInArrow(count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = stored(counted, "word-counts")
    total = counted.agg(F.sum("n")).first()[0] or 0
    states = {bytes(r.word): crc32(r.word) for r in counted.where(F.col("n") * share >= total).select("word").collect()}
    if longest == 1:
        return Frequent(states)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                words, which, row = _split(block)
                words = words.to_pylist()
                pairs, n = np.unique(_pairs(which, row, len(words))[0], return_counts=True)
                first, second = np.divmod(pairs, max(len(words), 1))
                often = np.array([w in states for w in words], bool)
                both = often[first] & often[second] if len(pairs) else np.empty(0, bool)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([words[i] for i in first[both]], pa.binary()), pa.array([words[i] for i in second[both]], pa.binary()),
                     pa.array(n[both])], names=["a", "b", "n"])

    counted = texts.mapInArrow(count_pairs, "a binary, b binary, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    pairs = counted.where(F.col("n") * share >= total).select("a", "b").collect()
    return Frequent(states, {(bytes(r.a), bytes(r.b)): crc32(bytes(r.a) + b" " + bytes(r.b)) % buckets for r in pairs})


def _totals(texts: DataFrame, longest: int, frequent, buckets: int) -> np.ndarray:
    """Features of all texts in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                total += np.bincount(_features(block, longest, frequent.value, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n  # one row for each bucket
    return out


def bucket_gains(ours: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more often each bucket occurs in the target: a thousand times the logarithm, rounded down."""
    s_all, t_all, n = int(ours.sum()), int(target.sum()), len(ours)
    return np.array([floor(1000 * log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for s, t in zip(ours.tolist(), target.tolist(), strict=True)], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, seed: int = 2024,
             buckets: int = BUCKETS, key: str = "doc_id", text: str = "text", frequent_share: int = FREQUENT) -> DataFrame:
    """One row for each row of ``docs``: its key, ``n_features``, ``weight``, ``score`` and ``rank``.

    Features are words and, with ``longest`` 2, also pairs of neighbouring words.  Of the
    documents with at least ``least_words`` words, the ``percent`` with the highest scores are
    drawn; ``rank`` counts them from 1, and ties go to the smaller key.  All others have a null
    rank.  A null text has no words.  A row without a key has no score and is never drawn.
    Either table may be empty.
    """
    if longest not in (1, 2):
        raise ValueError("longest must be 1 or 2 words")
    spark = docs.sparkSession
    texts, wanted = docs.select(F.col(text).alias("text")), target.select(F.col(text).alias("text"))
    frequent = spark.sparkContext.broadcast(_frequent(texts, longest, buckets, frequent_share))
    gains = bucket_gains(_totals(texts, longest, frequent, buckets), _totals(wanted, longest, frequent, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in blocks(batch.column(1)):
                bucket, row, n_words = _features(block, longest, frequent.value, buckets)
                weight = np.zeros(len(block), np.int64)
                np.add.at(weight, row, gains[bucket])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(block)), pa.array(n_words), pa.array(np.bincount(row, minlength=len(block))),
                     pa.array(weight)], names=["id", "n_words", "n_features", "weight"])
                at += len(block)

    weighed = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        weigh, "id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    ranked = _ranked(spark, scored.withColumn("usable", F.col("id").isNotNull() & (F.col("n_words") >= least_words)), percent)
    return ranked.select(F.col("id").alias(key), "n_features", "weight", "score", "rank")


def _ranked(spark: SparkSession, scored: DataFrame, percent: int) -> DataFrame:
    """Add ``rank`` to the highest scores of the usable rows, by a sort over all partitions."""
    order = [F.col("usable").desc(), F.col("score").desc(), F.col("id")]
    placed = stored(scored.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()), "scored-documents")
    part, place = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(part.alias("part")).agg(F.count_if("usable").alias("n"), F.count("*").alias("size"))
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))  # one row for each partition
    drawn = (placed.where("usable").count() * percent) // 100
    rank = F.col("start") + place + 1
    return placed.withColumn("part", part).join(parts, "part").withColumn("rank", F.when(F.col("usable") & (rank <= drawn), rank))
