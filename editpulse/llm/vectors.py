"""Finds near-duplicate embeddings: vectors of one label with a cosine of 0.98 or more.

Normalised vectors are projected on random directions and the projections cut into steps
(Euclidean p-stable hashing).  The steps of several projections name a bucket; close
vectors share one in at least one of several tables.  The number of projections and tables
follows from the number of vectors and the recall asked for.  All pairs of a bucket are
compared exactly, and a pair counts in the first table in which it meets.

Equal vectors are compared once.  A large bucket is cut into blocks, each pair of blocks is
compared on its own, and only counts and a spanning forest leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from editpulse.llm.components import components
from editpulse.llm.storage import stored

COSINE = 0.98
#: Share of the links at exactly the least cosine that must be found; closer vectors are missed less often.
RECALL = 0.99
#: Length of a step on a projection, in multiples of the largest distance of a link.
STEP = 8.0
#: Vectors of a bucket that are compared with each other, or with as many others, at once.
BLOCK = 1000
#: Buckets up to this size are compared side by side.
SMALL = 24


@dataclass(frozen=True)
class Tables:
    """How vectors are hashed: bucket tables, projections for each and the length of a step."""

    tables: int
    projections: int
    step: float

    def directions(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Random directions and offsets for vectors of ``size`` numbers; the same in every worker."""
        rng = np.random.default_rng([20240313, size])
        n = self.tables * self.projections
        return rng.standard_normal((size, n)), rng.uniform(0, self.step, n)


def _same_step(distance: float, step: float) -> float:
    """Chance that two vectors at ``distance`` fall into one step of a random projection."""
    r = step / distance
    return erf(r / sqrt(2)) - 2 / (sqrt(2 * pi) * r) * (1 - exp(-r * r / 2))


def plan_tables(vectors: int, cosine: float = COSINE, recall: float = RECALL) -> Tables:
    """Enough projections that unrelated vectors rarely meet, and enough tables for the recall."""
    near = sqrt(2 * (1 - cosine)) or 1e-6
    step = STEP * near
    projections = max(1, ceil(log(max(vectors, 2)) / -log(_same_step(sqrt(2), step))))
    met = _same_step(near, step) ** projections
    return Tables(max(1, ceil(log(1 - recall) / log(1 - met))), projections, step)


def _matrices(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The usable vectors of a column as (rows, normalised matrix), one matrix for each length.

    Null and zero vectors and those with null or non-finite numbers are left out.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    size = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null becomes NaN
    first = np.cumsum(size) - size
    for length in np.unique(size[size > 0]).tolist():
        rows = np.flatnonzero(size == length)
        matrix = flat[first[rows][:, None] + np.arange(length)]
        largest = np.abs(matrix).max(axis=1)
        fine = np.isfinite(largest) & (largest > 0)
        matrix = matrix[fine] / largest[fine, None]
        yield rows[fine], matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def _buckets(tables: Tables) -> Callable:
    """A column function: the bucket of a vector in each table, or null if it cannot be compared."""

    @F.arrow_udf(ArrayType(IntegerType()))
    def buckets(vectors: pa.Array) -> pa.Array:
        out = np.zeros((len(vectors), tables.tables), np.int32)
        used = np.zeros(len(vectors), bool)
        for rows, matrix in _matrices(vectors):
            directions, offsets = tables.directions(matrix.shape[1])
            steps = np.floor((matrix @ directions + offsets) / tables.step).astype(np.int64)
            rng = np.random.default_rng(matrix.shape[1])
            odd = rng.integers(1, 2**62, (1, tables.tables, tables.projections)) * 2 + 1
            mixed = (steps.reshape(len(rows), tables.tables, tables.projections) * odd).sum(axis=2)
            out[rows] = mixed >> 32
            used[rows] = True
        edges = np.concatenate(([0], np.cumsum(used * tables.tables))).astype(np.int32)
        lists = pa.ListArray.from_arrays(edges, pa.array(out[used].ravel()))
        return lists if used.all() else pa.array(
            [x if u else None for x, u in zip(lists.to_pylist(), used.tolist(), strict=True)], pa.list_(pa.int32()))

    return buckets


def _forest(nodes: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each node, the least node it can reach over the links (x, y)."""
    root = np.arange(nodes)
    while True:
        least = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], least)
        np.minimum.at(new, root[y], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(cosine: float) -> Callable:
    """Rows sorted by bucket to, for each vector, the number of links found there and a vector it is linked with."""

    def links(block: pa.Table) -> pa.Table:
        repeated = (np.diff(block["same"].to_numpy()) == 0) & ~_new_group(block)
        block = block.filter(pa.array(np.concatenate(([True], ~repeated)))).combine_chunks()
        same, weight, number, own, low, high = (
            block[c].to_numpy() for c in ("same", "weight", "number", "block", "low", "high"))
        buckets = np.array(block["buckets"].combine_chunks().flatten()).reshape(len(same), -1)
        edges = np.flatnonzero(np.concatenate(([True], _new_group(block), [True])))
        group = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        vectors = np.zeros((len(same), 0))
        length = np.zeros(len(same), np.int64)
        for rows, matrix in _matrices(block["vector"]):
            if matrix.shape[1] > vectors.shape[1]:
                vectors = np.pad(vectors, ((0, 0), (0, matrix.shape[1] - vectors.shape[1])))
            vectors[rows, :matrix.shape[1]], length[rows] = matrix, matrix.shape[1]

        def first_met(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            """Pairs of one length and of different blocks, if there are two, that share no bucket of an earlier table."""
            earlier = (buckets[x] == buckets[y]) & (np.arange(buckets.shape[1]) < number[x][:, None])
            return (length[x] == length[y]) & ((low[x] == high[x]) | (own[x] != own[y])) & ~earlier.any(axis=1)

        count, root = np.zeros(len(same), np.int64), np.arange(len(same))

        def settle(x: np.ndarray, y: np.ndarray, start: int, end: int) -> None:
            chosen = first_met(x, y)
            x, y = x[chosen], y[chosen]
            np.add.at(count, x, weight[y])
            np.add.at(count, y, weight[x])
            root[start:end] = start + _forest(end - start, x - start, y - start)

        size = np.diff(edges)
        for g in np.flatnonzero(size > SMALL).tolist():
            start, end = edges[g], edges[g + 1]
            x, y = np.nonzero(np.triu(vectors[start:end] @ vectors[start:end].T >= cosine, 1))
            settle(x + start, y + start, start, end)
        small = np.flatnonzero(size[group] <= SMALL)
        pairs = [small[:0]] * 2
        for step in range(1, int(size[size <= SMALL].max(initial=1))):
            x = small[small + step < len(same)]
            x = x[group[x] == group[x + step]]
            x = x[np.einsum("ij,ij->i", vectors[x], vectors[x + step]) >= cosine]
            pairs = [np.concatenate([pairs[0], x]), np.concatenate([pairs[1], x + step])]
        if len(pairs[0]):
            chosen = root.copy()
            settle(*pairs, 0, len(same))
            root = np.where(size[group] <= SMALL, root, chosen)
        linked = count > 0
        return pa.table({"a": same[linked], "b": same[root[linked]], "n_links": count[linked]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table]).combine_chunks()
            starts = np.flatnonzero(_new_group(held)) + 1
            if len(starts):  # the last bucket may go on in the next batch
                yield from links(held.slice(0, starts[-1])).to_batches()
                held = held.slice(starts[-1])
        if held is not None and len(held):
            yield from links(held).to_batches()

    return compare


def _new_group(table: pa.Table) -> np.ndarray:
    """Whether each row but the first belongs to another bucket or pair of blocks than the row before."""
    new = np.zeros(max(len(table) - 1, 0), bool)
    for name in ("kind", "number", "bucket", "low", "high"):
        new |= np.diff(table[name].to_numpy()) != 0
    return new


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """One row for each row of ``vectors``: its key, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label are linked at ``cosine`` or more.  ``component_id`` is the least key
    that can be reached over links, the own one included, and ``kept`` marks the rows that
    have it.  Rows with a null label, and vectors that are null, zero, or hold null or
    non-finite numbers, have no links.  Vectors of different lengths are never linked.
    Repeated rows are linked like any equal vectors.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.xxhash64(label).alias("kind"), F.col(vector).alias("vector"),
                          F.when(F.col(label).isNotNull(), F.xxhash64(label, vector)).alias("same"))
    largest = vectors.where(F.col(label).isNotNull()).groupBy(label).count().agg(F.max("count")).first()[0] or 0
    tables = plan_tables(largest, cosine, recall)

    equal = stored(rows.where("same is not null").withColumn("buckets", _buckets(tables)("vector"))
                   .where("buckets is not null").groupBy("same")
                   .agg(F.min("id").alias("id"), F.count("*").alias("weight"), F.first("kind").alias("kind"),
                        F.first("buckets").alias("buckets")), "distinct-vectors")
    places = equal.select("same", "kind", F.posexplode("buckets").alias("number", "bucket"))
    shared = places.groupBy("kind", "number", "bucket").agg(F.count("*").alias("n")).where("n > 1").withColumn(
        "blocks", F.ceil(F.col("n") / BLOCK))
    met = places.join(shared, ["kind", "number", "bucket"]).groupBy("same").agg(
        F.collect_list(F.struct("number", "bucket", "blocks")).alias("places"))
    whole = rows.join(met.join(equal, "same").select("same", "id", "weight", "buckets", "places"), ["same", "id"])
    # a row that is repeated with its key is in ``whole`` more than once; the comparison skips it
    dealt = (whole.select("same", "weight", "kind", "buckets", "vector", F.inline("places"))
             .withColumn("block", F.pmod(F.xxhash64("same"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .drop("blocks", "other"))
    group = ["kind", "number", "bucket", "low", "high"]
    found = stored(dealt.repartition(*group).sortWithinPartitions(*group, "same")
                   .mapInArrow(_compare(cosine), "a long, b long, n_links long"), "vector-links")

    counts = found.groupBy(F.col("a").alias("same")).agg(F.sum("n_links").alias("links"))
    reached = components(found.select("a", "b")).withColumnRenamed("node", "same")
    least = reached.join(equal, "same").groupBy("component").agg(F.min("id").alias("component_id"))
    classes = (equal.select("same", "weight", "id").join(counts, "same", "left").join(reached, "same", "left")
               .join(least, "component", "left").where("weight > 1 or links is not null")
               .select("same", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                       F.coalesce("component_id", "id").alias("component_id")))
    return rows.select("id", "same").join(classes, "same", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"))
