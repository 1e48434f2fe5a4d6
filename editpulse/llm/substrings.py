"""Removes passages of 50 words or more that an earlier document has too.

Every window of 50 words is assigned an anchor, the smallest hash of its 10-word strings.
Equal windows have equal anchors, so windows that share an anchor are compared in one
shard and no others need to be.  Neighbouring windows with one anchor form a stretch;
equal stretches are merged before they are shuffled, which keeps copies out of the shards.
Each shard builds a compressed full-text index of its stretches and streams their windows
through it by backward search.  The range found holds every place of the window, and so
the earliest document that has it.

An anchor with more surroundings than fit in a shard has none: its windows are hashed
whole and grouped by these hashes, so no task needs to hold them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from editpulse.llm.storage import free_prefix, stored
from editpulse.llm.word_index import WordIndex
from editpulse.llm.words import Words, blocks, mix, split_words

WINDOW = 50

#: Words in a symbol of the index; a window is ``WINDOW // GRAM`` symbols.
GRAM = 10

#: Symbols in a shard, for which its index takes some hundred megabytes.
SHARD_SYMBOLS = 1_000_000

#: Stretches whose windows are hashed at once.
BATCH_STRETCHES = 1000


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols at each position; positions at which a window begins; and the anchors of those windows."""
    symbols = words.ngrams(GRAM)
    begins = np.flatnonzero(words.whole(WINDOW))
    least, span, reach = mix(symbols ^ np.uint64(0x5851F42D4C957F2D)), 1, WINDOW - GRAM + 1
    while span * 2 <= reach:
        least = np.minimum(least, np.append(least[span:], np.full(min(span, len(least)), least[-1:])))
        span *= 2
    return symbols, begins, np.minimum(least[begins], least[begins + reach - span])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, row, text) to one row for each stretch of windows with one anchor."""
    for batch in batches:
        at = 0
        for block in blocks(batch.column(2)):
            words = split_words(block)
            keys = [batch.column(i).slice(at, len(block)) for i in (0, 1)]
            at += len(block)
            if not words.whole(WINDOW).any():
                continue
            symbols, begins, anchor = _anchors(words)
            new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (begins[1:] != begins[:-1] + 1)))
            start = np.flatnonzero(new)
            count = np.diff(np.append(start, len(begins)))
            first = begins[start]
            # content: the symbols that cover the stretch, each weighed by its place
            weight = mix(np.arange(int(count.max()) + WINDOW, dtype=np.uint64) + np.uint64(1))
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            content = np.add.reduceat(symbols[begins] * weight[place], start)
            for k in range(GRAM, WINDOW, GRAM):
                content = mix(content) + np.add.reduceat(symbols[begins + k] * weight[place], start)
            row = words.row[first]
            yield pa.RecordBatch.from_arrays(
                [keys[0].take(pa.array(row)), keys[1].take(pa.array(row)), pa.array(anchor[start].view(np.int64)),
                 pa.array(mix(content).view(np.int64)), pa.array(first - words.first()[row], pa.int32()),
                 pa.array(count, pa.int32())],
                names=["doc_id", "row", "anchor", "content", "first", "n"])


def _symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, wanted stretches) to the symbols that cover each of these stretches."""
    for batch in batches:
        at = 0
        for block in blocks(batch.column(0)):
            wanted = batch.column(1).slice(at, len(block))
            at += len(block)
            words = split_words(block)
            symbols, row, flat = words.ngrams(GRAM).astype("<u8"), pc.list_parent_indices(wanted), wanted.flatten()
            first = flat.field("first").to_numpy() + words.first()[row.to_numpy()]
            size = flat.field("n").to_numpy() + WINDOW - GRAM
            data = symbols.tobytes()
            yield pa.RecordBatch.from_arrays(
                [*(flat.field(name) for name in ("anchor", "content", "source")),
                 pa.array([data[8 * a:8 * (a + n)] for a, n in zip(first.tolist(), size.tolist(), strict=True)], pa.binary())],
                names=["anchor", "content", "source", "symbols"])


def _earliest(shard: pa.Table) -> pa.Table:
    """For the windows of each stretch, the earliest document that has them, as runs of equal values."""
    lists = shard["symbols"].to_pylist()
    size = np.array([len(x) // 8 for x in lists])
    values, flat = np.unique(np.frombuffer(b"".join(lists), "<u8"), return_inverse=True)
    stretch = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)
    # a stretch becomes GRAM sequences: every GRAM-th symbol from its first, second, ... on
    order = np.lexsort((place, place % GRAM, stretch))
    phase = stretch[order] * GRAM + place[order] % GRAM
    gap = np.concatenate(([0], np.cumsum(phase[1:] != phase[:-1])))
    text = np.zeros(len(flat) + int(gap[-1]) + 1, np.int64)
    text[np.arange(len(flat)) + gap] = flat[order] + 1
    index = WordIndex(text, WINDOW // GRAM)
    owner = np.zeros(len(text), np.int64)
    owner[np.arange(len(flat)) + gap] = shard["source"].to_numpy()[stretch[order]]
    window = np.flatnonzero(place + WINDOW - GRAM < size[stretch])
    low, high = index.search(np.stack([flat[window + k] + 1 for k in range(0, WINDOW, GRAM)], axis=1))
    found, which = np.unique(low, return_inverse=True)
    end = np.zeros(len(found), np.int64)
    end[which] = high
    edges = np.stack([found, end], axis=1).ravel()
    earliest = np.minimum.reduceat(np.append(owner[index.suffixes], 0), edges)[::2][which]
    new = np.concatenate(([True], (earliest[1:] != earliest[:-1]) | (stretch[window][1:] != stretch[window][:-1])))
    start = np.flatnonzero(new)
    own = pa.array(stretch[window][start])
    return pa.table({"anchor": shard["anchor"].take(own), "content": shard["content"].take(own),
                     "at": pa.array(place[window][start], pa.int32()),
                     "length": pa.array(np.diff(np.append(start, len(window))), pa.int32()), "source": earliest[start]})


def _window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches' symbols to one row for each window, with two hashes of the whole window."""
    for batch in batches:
        for start in range(0, len(batch), BATCH_STRETCHES):
            block = batch.slice(start, BATCH_STRETCHES)
            lists = block.column(3).to_pylist()
            size = np.array([len(x) // 8 for x in lists])
            symbols = np.frombuffer(b"".join(lists), "<u8")
            place = np.arange(len(symbols)) - np.repeat(np.cumsum(size) - size, size)
            stretch = np.repeat(np.arange(len(size)), size)
            window = np.flatnonzero(place + WINDOW - GRAM < size[stretch])
            x, y = np.zeros((2, len(window)), np.uint64)
            for k in range(0, WINDOW, GRAM):
                x, y = mix(x) + symbols[window + k], mix(y + symbols[window + k])
            own = pa.array(stretch[window])
            yield pa.RecordBatch.from_arrays(
                [*(block.column(i).take(own) for i in range(3)), pa.array(place[window], pa.int32()),
                 pa.array(x.view(np.int64)), pa.array(y.view(np.int64))],
                names=["anchor", "content", "source", "at", "x", "y"])


def _earliest_by_hash(symbols: DataFrame) -> DataFrame:
    """What ``_earliest`` gives, for stretches of any number."""
    windows = stored(symbols.mapInArrow(_window_hashes, "anchor long, content long, source long, at int, x long, y long"),
                     "passage-windows")
    first = windows.groupBy("x", "y").agg(F.min("source").alias("source"))
    found = windows.drop("source").join(first, ["x", "y"])
    before = F.row_number().over(Window.partitionBy("anchor", "content", "source").orderBy("at"))
    return (found.withColumn("run", F.col("at") - before).groupBy("anchor", "content", "source", "run")
            .agg(F.min("at").alias("at"), F.count("*").cast("int").alias("length"))
            .select("anchor", "content", "at", "length", "source"))


@F.arrow_udf(StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()),
                         StructField("kept", StringType())]))
def _cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    out = []
    for text, cuts in zip(texts, ranges, strict=True):
        words = (text.as_py() or "").encode().split()  # splits at the six ASCII white-space characters
        total = len(words)
        for start, end in sorted(((r["start"], r["end"]) for r in cuts.as_py() or []), reverse=True):
            words[start:end] = [None] * (min(end, total) - start)
        kept = [w for w in words if w is not None]
        out.append((total, total - len(kept), b" ".join(kept).decode()))
    columns = list(zip(*out, strict=True)) or [[], [], []]
    return pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                       pa.array(columns[2], pa.string())], names=["n_words", "n_removed", "kept"])


def _symbols_of(held: DataFrame, rows: DataFrame) -> DataFrame:
    """The symbols of each stretch in ``held``, read from the document that has it first."""
    wanted = held.groupBy("at.doc_id", "at.row").agg(F.collect_list(
        F.struct("anchor", "content", F.col("at.doc_id").alias("source"), "at.first", "at.n")).alias("wanted"))
    return rows.join(wanted, ["doc_id", "row"]).select("text", "wanted").mapInArrow(
        _symbols, "anchor long, content long, source long, symbols binary")


def repeated_ranges(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document with words to remove: its key, a hash of its text and the ranges of those words."""
    rows = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).cast("long").alias("doc_id"), F.xxhash64(text).alias("row"), F.col(text).alias("text"))
    stretches = stored(rows.mapInArrow(_stretches, "doc_id long, row long, anchor long, content long, first int, n int"),
                       "passage-stretches")
    shared = stretches.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor")
    held = stored(stretches.join(shared, "anchor", "left_semi").groupBy("anchor", "content").agg(
        F.min(F.struct("doc_id", "row", "first", "n")).alias("at")), "passage-contents")
    sizes = stored(held.groupBy("anchor").agg(F.sum(F.col("at.n") + WINDOW - GRAM).alias("size")), "anchor-sizes")
    common = sizes.where(F.col("size") > SHARD_SYMBOLS).select("anchor")
    total = sizes.where(F.col("size") <= SHARD_SYMBOLS).agg(F.sum("size")).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(total // SHARD_SYMBOLS + 1))
    if common.isEmpty():
        few, many = held, None
    else:  # each common anchor has SHARD_SYMBOLS symbols or more, so they are few
        few, many = (held.join(F.broadcast(common), "anchor", how) for how in ("left_anti", "left_semi"))
    earliest = _symbols_of(few, rows).groupBy(shard.alias("shard")).applyInArrow(
        _earliest, "anchor long, content long, at int, length int, source long")
    if many is not None:
        earliest = earliest.union(_earliest_by_hash(_symbols_of(many, rows)))
    start = F.col("first") + F.col("at")
    return (stretches.join(earliest, ["anchor", "content"]).where(F.col("source") < F.col("doc_id"))
            .groupBy("doc_id", "row").agg(F.collect_set(F.struct(
                start.alias("start"), (start + F.col("length") + WINDOW - 1).alias("end"))).alias("ranges")))


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text", into: str = "deduplicated") -> DataFrame:
    """Add a struct ``into`` with ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by blanks.

    A word goes if it is in a window of 50 words that also begins in a document with a
    smaller key.  Windows are judged on the texts as given.  All rows and other columns
    stay; a null text has no words.  Rows without a key are kept whole and count as no
    one's source, and rows that share a key do not remove each other's words.
    """
    doc, row, ranges = (free_prefix(docs) + name for name in ("doc", "row", "ranges"))
    found = repeated_ranges(docs, key, text).select("doc_id", "row", "ranges").toDF(doc, row, ranges)
    joined = docs.join(found, (F.col(key) == F.col(doc)) & (F.xxhash64(text) == F.col(row)), "left")
    return joined.withColumn(into, _cut(F.col(text), F.col(ranges))).drop(doc, row, ranges)
