"""Removes lines that also occur earlier, in another document or the same one, give or take two edits.

If two lines are within ``EDITS`` edits and one is cut into ``EDITS + 1`` segments, the
other holds at least one segment unchanged, at nearly the same place.  So each line is
indexed by its segments, and probes every place at which a line of its own or a slightly
smaller length could have one.  Lines that meet are first compared by the parities of
their letters, then by a banded bit-parallel edit distance.

Many versions of one line share their segments.  Each segment first proposes one hub, and
only lines that no hub has brought together are then compared with each other, in blocks,
so that no more than the links found leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from editpulse.llm.components import components
from editpulse.llm.storage import free_prefix, stored
from editpulse.llm.words import blocks, mix, powers, text_bytes

EDITS = 2

#: Shorter lines must be equal to count as repeated.
LEAST_CHARS = 20

#: Rounds in which shared segments propose hubs.
HUB_ROUNDS = 1

#: Lines with the same segment that one task compares with as many others at a time.
BLOCK_LINES = 200

#: Line ids up to which their table, 8 bytes a row, is broadcast to fetch the lines' texts.
BROADCAST_LINES = 1_000_000

_BACK = np.uint64(pow(int(powers(2)[1]), -1, 1 << 64))


def _segment(length: np.ndarray, i: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of segment ``i`` of lines of this length; the last ones take what is left over."""
    size, over = length // (EDITS + 1), length % (EDITS + 1)
    long = i - (EDITS + 1 - over)
    return i * size + np.maximum(long, 0), size + (long >= 0)


def _keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all lines, one row for each place; which rows are the lines' own segments; parities of letters."""
    data, offsets = text_bytes(texts)
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    start = np.searchsorted(np.flatnonzero(data & 0xC0 != 0x80), offsets)
    start, length = start[:-1], np.diff(start)
    value = mix(chars.astype(np.uint64) + np.uint64(1))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(value * powers(len(chars)), dtype=np.uint64)))
    back = np.full(len(chars) + 1, _BACK, np.uint64)
    back[0] = 1
    back = np.multiply.accumulate(back)
    letters = np.bitwise_xor.reduceat(np.uint64(1) << (value & np.uint64(63)), start)
    keys, own = [], []
    for shorter in range(EDITS + 1):
        of = length - shorter
        for i in range(EDITS + 1):
            at, size = _segment(of, i)
            for shift in range(max(-i, shorter - EDITS + i), min(i, shorter + EDITS - i) + 1):
                begin = start + np.clip(at + shift, 0, length - size)
                part = (sums[begin + size] - sums[begin]) * back[begin]
                keys.append(mix(mix(part) + (of * (EDITS + 1) + i).astype(np.uint64)))
                own.append(shorter == shift == 0)
    return np.stack(keys), np.array(own), letters


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(line_id, line) to the keys of each line; a line that repeats within a batch is taken once."""
    for batch in batches:
        lines, first = np.unique(batch.column(0).to_numpy(), return_index=True)
        at = 0
        for block in blocks(batch.column(1).take(pa.array(first))):
            keys, own, letters = _keys(block)
            line = lines[at:at + len(block)]
            at += len(block)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), pa.array(np.tile(line, len(keys))),
                 pa.array(np.tile(letters.view(np.int64), len(keys))), pa.array(np.repeat(own, len(block)))],
                names=["key", "line", "letters", "own"])


def within_edits(x: str, y: str, edits: int = EDITS) -> bool:
    """Whether ``x`` becomes ``y`` with at most so many letters inserted, removed or replaced.

    One bit stands for each diagonal of a band ``2 * edits + 1`` wide, and one bit string
    for each number of edits; a letter of ``x`` moves all diagonals on at once.
    """
    start = len(commonprefix((x, y)))
    x, y = x[start:], y[start:]
    end = len(commonprefix((x[::-1], y[::-1])))
    x, y = x[:len(x) - end], y[:len(y) - end]
    if abs(len(x) - len(y)) > edits:
        return False
    band = (1 << (2 * edits + 1)) - 1
    # bit d + edits is set if x[:i] can become y[:i + d]
    reach = [0] * (edits + 1)
    for e in range(edits + 1):
        reach[e] = (1 << edits if e == 0 else reach[e - 1] << 1 | reach[e - 1]) & band
    for i, letter in enumerate(x):
        same = sum(1 << d for d in range(2 * edits + 1) if 0 <= i + d - edits < len(y) and y[i + d - edits] == letter)
        before, reach = reach, []
        for e in range(edits + 1):
            now = before[e] & same
            if e:  # replace the letter, remove it, or insert one after it
                now |= before[e - 1] | before[e - 1] >> 1 | reach[e - 1] << 1
            reach.append(now & band)
        if not reach[-1]:
            return False
    return bool(reach[-1] >> (len(y) - len(x) + edits) & 1)


@F.arrow_udf(BooleanType())
def _close(x: pa.Array, y: pa.Array) -> pa.Array:
    return pa.array([within_edits(a.as_py(), b.as_py()) for a, b in zip(x, y, strict=True)], pa.bool_())


@F.arrow_udf(ArrayType(StructType([StructField("a", LongType()), StructField("b", LongType())])))
def _links(asked: pa.Array, held: pa.Array) -> pa.Array:
    """For each pair of blocks, the lines of different components within ``EDITS`` edits."""
    out = []
    for xs, ys in zip(asked, held, strict=True):
        xs, ys = xs.as_py(), ys.as_py()
        letters = [np.array([line["letters"] for line in side], np.int64).view(np.uint64) for side in (xs, ys)]
        component = [np.array([line["component"] for line in side], np.int64) for side in (xs, ys)]
        near = np.bitwise_count(letters[0][:, None] ^ letters[1]) <= 2 * EDITS
        near &= component[0][:, None] != component[1]
        out.append([{"a": xs[i]["line"], "b": ys[j]["line"]} for i, j in zip(*map(np.ndarray.tolist, np.nonzero(near)), strict=True)
                    if within_edits(xs[i]["text"], ys[j]["text"])])
    return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))


def _open_links(shared: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between lines of different components that share a segment."""
    sizes = shared.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_LINES).alias("n_blocks"))
    placed = (shared.join(texts.toDF("line", "text"), "line").join(sizes, "key")
              .withColumn("block", F.pmod(F.xxhash64("line"), "n_blocks")))
    line = F.struct("line", "component", "letters", "text")
    sides = stored(placed.groupBy("key", "block").agg(
        F.collect_list(line).alias("asked"), F.collect_list(F.when(F.col("own"), line)).alias("held")), "line-blocks")
    both = sides.select("key", "asked").join(sides.where(F.size("held") > 0).select("key", "held"), "key")
    return both.select(F.inline(_links("asked", "held"))).distinct()


def _hub_links(shared: DataFrame, texts: DataFrame, seed: int) -> DataFrame:
    """Links (a, b) between lines and the hubs that their segments propose."""
    line = F.struct("line", "letters", "component")
    hubs = shared.where("own").groupBy("key").agg(F.min_by(line, F.xxhash64(F.lit(seed), "line")).alias("hub"))
    parity = F.bit_count(F.col("letters").bitwiseXOR(F.col("hub.letters")))
    pairs = (shared.join(hubs, "key").where((F.col("component") != F.col("hub.component")) & (parity <= 2 * EDITS))
             .select(F.col("line").alias("a"), F.col("hub.line").alias("b")).distinct())
    return pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b").where(_close("x", "y")).select("a", "b")


def _unsettled(shared: DataFrame, found: DataFrame | None) -> DataFrame:
    """Shared segments with their lines' components, without segments that only one component has."""
    if found is None:
        return shared.withColumn("component", F.col("line"))
    named = shared.join(found.withColumnRenamed("node", "line"), "line", "left").withColumn(
        "component", F.coalesce("component", "line"))
    open_keys = named.groupBy("key").agg(F.min("component").alias("l"), F.max("component").alias("h")).where("l < h")
    return stored(named.join(open_keys.select("key"), "key", "left_semi"), "open-segments")


def _line_classes(lines: DataFrame) -> DataFrame:
    """(node, component) for ids of lines that are linked by ``EDITS`` edits or fewer; ``lines`` has ``line_id`` and ``line``."""
    long = lines.where(F.length("line") >= LEAST_CHARS).select("line_id", "line")
    signed = long.mapInArrow(_signatures, "key long, line long, letters long, own boolean")
    by_key = Window.partitionBy("key")
    met = signed.select("*", F.min("line").over(by_key).alias("l"), F.max("line").over(by_key).alias("h"), F.max("own").over(by_key).alias("o"))
    shared = stored(met.where("o and l < h").drop("l", "h", "o").distinct(), "shared-segments")

    ids = stored(shared.select(F.col("line").alias("line_id")).distinct(), "line-ids")
    few = ids.count() <= BROADCAST_LINES
    texts = stored(long.join(F.broadcast(ids) if few else ids, "line_id", "left_semi").distinct(), "line-texts")

    links = found = None
    for step in range(HUB_ROUNDS + 1):
        unsettled = _unsettled(shared, found)
        new = _hub_links(unsettled, texts, step) if step < HUB_ROUNDS else _open_links(unsettled, texts)
        links = stored(new if links is None else links.union(new), "line-links")
        found = components(links)
    return found


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document with repeated lines: its key, a hash of its text and the numbers of these lines, from 0 on.

    Of equal or nearly equal lines, and lines linked through others, the first stays: the
    one in the document with the least key, and there the first.  Lines without a word are
    never repeated.  Rows without a key or text have no lines.
    """
    rows = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).cast("long").alias("doc_id"), F.xxhash64(text).alias("row"), F.posexplode(F.split(text, "\n")).alias("no", "line"))
    lines = rows.where(F.length(F.translate("line", " \t\r\v\f", "")) > 0).withColumn("line_id", F.xxhash64("line"))
    places = stored(lines.select("doc_id", "row", "no", "line_id"), "line-places")
    classes = _line_classes(lines)
    named = places.join(classes.withColumnRenamed("node", "line_id"), "line_id", "left").withColumn(
        "component", F.coalesce("component", "line_id"))
    first = named.groupBy("component").agg(F.min(F.struct("doc_id", "row", "no")).alias("first"), F.count("*").alias("times"))
    return (named.join(first.where("times > 1"), "component").where(F.struct("doc_id", "row", "no") != F.col("first"))
            .groupBy("doc_id", "row").agg(F.sort_array(F.collect_set("no")).alias("repeated")))


@F.arrow_udf(StructType([StructField("n_lines", IntegerType()), StructField("n_removed", IntegerType()),
                         StructField("kept", StringType())]))
def _without(texts: pa.Array, repeated: pa.Array) -> pa.Array:
    out = []
    for text, numbers in zip(texts, repeated, strict=True):
        lines, gone = (text.as_py() or "").split("\n"), set(numbers.as_py() or [])
        out.append({"n_lines": len(lines), "n_removed": len(gone),
                    "kept": "\n".join(line for i, line in enumerate(lines) if i not in gone)})
    return pa.array(out, pa.struct([("n_lines", pa.int32()), ("n_removed", pa.int32()), ("kept", pa.string())]))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", into: str = "lines") -> DataFrame:
    """Add a struct ``into`` with ``n_lines``, ``n_removed`` and ``kept``, the text without its repeated lines.

    All rows and other columns stay; a null text counts as empty, which is one line.
    """
    doc, row, repeated = (free_prefix(docs) + name for name in ("doc", "row", "repeated"))
    found = repeated_lines(docs, key, text).toDF(doc, row, repeated)
    joined = docs.join(found, (F.col(key) == F.col(doc)) & (F.xxhash64(text) == F.col(row)), "left")
    return joined.withColumn(into, _without(F.col(text), F.col(repeated))).drop(doc, row, repeated)
