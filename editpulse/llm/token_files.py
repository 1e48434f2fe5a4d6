"""Token-id files: documents in a chosen order, entropy-coded in blocks that decode alone.

A file set is a Parquet folder with one row for each group of documents.  The group's
ids share a frequency table and are coded by ``rans``; beside them stand the document
ids and lengths.  Spark writes and commits the rows, so a lost executor leaves no
partial file, and readers may take any group, or any block of it, on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.llm import rans
from editpulse.llm.pretokens import encoder, read_vocabulary
from editpulse.llm.words import blocks
from editpulse.llm.workers import release_memory

#: Ids after which a group is closed, so a group takes a few dozen megabytes while coded.
GROUP_IDS = 1 << 22

GROUP_SCHEMA = ("shard int, part int, doc_ids array<long>, lengths array<long>, n_ids long, symbols binary, "
                "shares binary, states array<binary>, words array<binary>, checksums array<long>")


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int | None = None, key: str = "doc_id",
                 text: str = "text", group_ids: int = GROUP_IDS, order: Column | None = None) -> None:
    """Encode every text, append ``end_id`` and write the ids to ``path`` in ascending ``order``.

    Without ``order``, that is by ``key``: a null key comes first, and repeated keys stand
    in the order of their texts' hashes.  A null text is empty and has only the end id.
    Columns that are not named are not read.  ``path`` must not exist yet.
    """
    vocabulary = read_vocabulary(tokenizer_path)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, part, held = TaskContext.get().partitionId(), 0, []
        for batch in batches:
            at = 0
            for block in blocks(batch.column(1)):
                ids, counts = encoder(vocabulary).encode(block)
                if end_id is not None:
                    ids = np.insert(ids, np.cumsum(counts), end_id).astype(np.uint32)
                    counts = counts + 1
                held.append((batch.column(0).slice(at, len(block)), counts, ids))
                at += len(block)
                if sum(len(ids) for *_, ids in held) >= group_ids:
                    yield _group(shard, part, held)
                    part, held = part + 1, []
        if held:
            yield _group(shard, part, held)
        held.clear()
        release_memory()

    by = [F.col(key).cast("long"), F.xxhash64(text)] if order is None else [order]
    names = [f"by_{i}" for i in range(len(by))]
    (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), *map(Column.alias, by, names))
     .repartitionByRange(*names).sortWithinPartitions(*names).select("key", "text")
     .mapInArrow(code, GROUP_SCHEMA).write.parquet(path))


def shuffled(seed: int = 0) -> Column:
    """A random order for ``write_tokens`` that depends on the row's place, so equal rows are spread too."""
    return F.xxhash64(F.lit(seed), F.monotonically_increasing_id())


def _group(shard: int, part: int, held: list) -> pa.RecordBatch:
    ids = np.concatenate([ids for *_, ids in held])
    empty = {"n_ids": 0, "symbols": b"", "shares": b"", "states": [], "words": [], "checksums": []}
    row = {"shard": shard, "part": part, "doc_ids": [i for keys, *_ in held for i in keys.to_pylist()],
           "lengths": np.concatenate([counts for _, counts, _ in held]).tolist(),
           **(rans.encode(ids) if len(ids) else empty)}
    kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary(),
             pa.list_(pa.binary()), pa.list_(pa.binary()), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row.values(), kinds, strict=True)],
                                      names=list(row))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in batch.to_pylist():
            lengths = np.array(group["lengths"], np.int64)
            data = (rans.decode(group) if group["n_ids"] else np.empty(0, "<u4")).tobytes()
            ends = np.concatenate(([0], np.cumsum(lengths))) * 4
            n = len(lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, group["shard"]), pa.int32()), pa.array(np.full(n, group["part"]), pa.int32()),
                 pa.array(ends[:-1] // 4), pa.array(group["doc_ids"], pa.int64()), pa.array(lengths),
                 pa.array([data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())],
                names=["shard", "part", "before", "doc_id", "n_tokens", "ids"])
        release_memory()


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row for each written document: its ids as little-endian 32-bit integers, and where they are.

    ``shard`` and ``part`` name the group and ``before`` counts the ids that precede the
    document in it.  Every block is checked against its checksum.
    """
    return spark.read.parquet(path).mapInArrow(
        _documents, "shard int, part int, before long, doc_id long, n_tokens long, ids binary")


def group_starts(spark: SparkSession, path: str) -> DataFrame:
    """For each group, the number of ids in all groups before it: within its shard, then over shards."""
    groups = spark.read.parquet(path).select("shard", "part", "n_ids")
    shards = groups.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    inside = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return (groups.withColumn("in_shard", F.coalesce(F.sum("n_ids").over(inside), F.lit(0))).join(shards, "shard")
            .select("shard", "part", (F.col("shard_start") + F.col("in_shard")).alias("group_start")))


def document_digests(spark: SparkSession, path: str) -> DataFrame:
    """For each document read back: position of its first id over the whole file set, length and CRC-32."""
    docs = read_tokens(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return docs.join(group_starts(spark, path), ["shard", "part"]).select(
        "doc_id", (F.col("group_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
