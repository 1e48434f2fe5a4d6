"""Finds near-duplicate documents: word shingles with a Jaccard similarity of 75 percent or more.

Shingles have one global order, the rarest first, by counts in a table of fixed size.  Of
two similar sets, the first shingles must agree in many places, so only a prefix of each
set is compared.  A document whose prefix looks costly, because others hold its shingles
too, gets a longer one and must then share more of it.  Documents with too few shared
prefix shingles have no partner.

For the others, each shared shingle proposes one hub, and sets with the same hub are a family.
Each set is first compared within the family of most of its shingles, which joins nearly all
copies.  Then all pairs that are not yet in one component and share enough of their prefixes
are compared.  Prefixes alone tell which sets can have a partner, and only their texts are
fetched.  Every comparison is exact, on whole sets, and only links that join two components
leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editpulse.llm.components import components
from editpulse.llm.storage import stored
from editpulse.llm.words import LOWER, Words, blocks, mix, split_words
from editpulse.llm.workers import release_memory

SHINGLE = 5
PERCENT = 75

#: Shared shingles asked for, besides one, as a share of the set: for usual and for costly prefixes.
MATCH_SHARES = (0.05, 0.15)
#: A prefix is costly if its shingles' counts are so many times the mean.
COSTLY = 1.5

#: Counters in the table of shingle counts, and the rows that it is split into.
COUNTERS = 1 << 18
COUNTER_ROWS = 64

#: Sets of a family, and shingles in them, that are compared with each other, or with as many others, in one task.
BLOCK_SETS = 1500
BLOCK_SHINGLES = 2_000_000

#: Bits of the table that tells which documents' texts to fetch; 8 MB if all are in use.
KEY_BITS = 1 << 25


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts in a block, and the row of each; short texts are one shingle."""
    words: Words = split_words(texts, LOWER)
    whole = words.whole(SHINGLE)
    shingles, row = words.ngrams(SHINGLE)[whole], words.row[whole]
    first = words.first()
    size = np.diff(first)
    for n in range(1, SHINGLE):
        short = np.flatnonzero(size == n)
        shingles = np.concatenate([shingles, words.ngrams(n)[first[short]] + np.uint64(n)])
        row = np.concatenate([row, short])
    order = np.lexsort((shingles, row))
    shingles, row = shingles[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], row[new]


def _identity(shingles: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's set, and a number that equal sets share."""
    size = np.bincount(row, minlength=rows)
    total = np.zeros(rows, np.uint64)
    if len(row):
        total[size > 0] = np.add.reduceat(mix(shingles), np.flatnonzero(np.diff(row, prepend=-1)))
    return size, mix(total + size.astype(np.uint64)).view(np.int64)


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(COUNTERS)).astype(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to one row for each document, and at the end this partition's shingle counts."""
    names = ["doc_id", "n", "same", "part", "counts"]
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        at = 0
        for block in blocks(batch.column(1)):
            shingles, row = _sets(block)
            counts += np.bincount(_counter(shingles), minlength=COUNTERS)
            size, same = _identity(shingles, row, len(block))
            none = pa.nulls(len(block))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(block)), pa.array(size), pa.array(same),
                                              none.cast(pa.int32()), none.cast(pa.binary())], names=names)
            at += len(block)
        release_memory()
    if counts.any():
        none = pa.nulls(COUNTER_ROWS, pa.int64())
        parts = [part.astype("<i8").tobytes() for part in np.split(counts, COUNTER_ROWS)]
        yield pa.RecordBatch.from_arrays([none, none, none, pa.array(range(COUNTER_ROWS), pa.int32()),
                                          pa.array(parts, pa.binary())], names=names)


def _add(group: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(x.as_py(), "<i8") for x in group["counts"]], axis=0)
    return pa.table({"part": group["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def _shingle_counts(described: DataFrame) -> np.ndarray:
    """Sum of all partitions' counts, in two steps so that no task adds up very many."""
    parts = described.where("part is not null").select("part", "counts")
    for salt in (F.floor(F.rand(1) * 64), F.lit(0)):
        parts = parts.groupBy("part", salt.alias("salt")).applyInArrow(_add, "part int, counts binary")
    rows = {row["part"]: np.frombuffer(row["counts"], "<i8") for row in parts.collect()}  # COUNTER_ROWS rows
    return np.concatenate([rows[i] for i in range(COUNTER_ROWS)]) if rows else np.zeros(COUNTERS, np.int64)


def _prefixes(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """For each document: ``same``, size ``n``, prefix length ``p`` and the prefix's shingles."""
    held = docs.sparkSession.sparkContext.broadcast(counts.astype(np.float32) / max(counts.mean(), 1e-9))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                shingles, row = _sets(block)
                size, same = _identity(shingles, row, len(block))
                common = held.value[_counter(shingles)]
                order = np.lexsort((shingles, common, row))
                shingles, common = shingles[order], common[order]
                first = np.cumsum(size) - size
                place = np.arange(len(row)) - first[row]
                least = size - (PERCENT * size + 99) // 100
                short, long = (np.minimum(size, least + 1 + (share * size).astype(np.int64)) for share in MATCH_SHARES)
                cost = np.bincount(row, common * (place < short[row]), len(block)) / np.maximum(short, 1)
                length = np.where(cost > COSTLY, long, short)
                kept = shingles[place < length[row]].view(np.int64)
                edges = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(same), pa.array(size), pa.array(length), pa.ListArray.from_arrays(edges, kept)],
                    names=["same", "n", "p", "shingles"])
            release_memory()

    return docs.select("text").mapInArrow(cut, "same long, n long, p long, shingles array<long>")


def _whole_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All shingles of all texts, one text after another, where each text begins, and its number as in ``_identity``."""
    flat, sizes, same = [], [], []
    for block in blocks(texts):
        shingles, row = _sets(block)
        size, number = _identity(shingles, row, len(block))
        flat.append(shingles), sizes.append(size), same.append(number)
    return np.concatenate(flat), np.concatenate(([0], np.cumsum(np.concatenate(sizes)))), np.concatenate(same)


class _Family:
    """One or two blocks of a family, and how many of the shingles that propose it each two sets share."""

    def __init__(self, group: pa.Table):
        self.same, self.component, self.block, self.n, self.p, self.total = (
            group[c].to_numpy() for c in ("same", "component", "block", "n", "p", "total"))
        self.one_block = group["low"][0].as_py() == group["high"][0].as_py()
        lists = group["shingles"].combine_chunks()
        self.size = lists.value_lengths().to_numpy()
        holder = np.repeat(np.arange(len(self.same)), self.size)
        shingle = lists.flatten().to_numpy()
        order = np.argsort(shingle, kind="stable")
        shingle, holder = shingle[order], holder[order]
        self.met = np.zeros((len(self.same), len(self.same)), np.int32)
        edges = np.flatnonzero(np.concatenate(([True], shingle[1:] != shingle[:-1], [True])))
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if end - start > 1:
                own = holder[start:end]
                self.met[own[:, None], own] += 1

    def partners(self, x: int) -> np.ndarray:
        """Sets of other components that share enough shingles with set ``x`` to be similar."""
        met, n, p, total = self.met[x], self.n, self.p, self.total
        y = np.flatnonzero((met > 0) & (self.component != self.component[x]) & (self.one_block | (self.block != self.block[x])))
        needed = np.maximum(-(-PERCENT * (n[x] + n[y]) // (100 + PERCENT)) - np.maximum(n[x] - p[x], n[y] - p[y]), 1)
        # sets that share ``needed`` of ``total`` shingles share at least that part of them in some family
        enough = (met[y] * total[x] >= needed * self.size[x]) | (met[y] * total[y] >= needed * self.size[y])
        # no set is similar to one that is a third larger
        return y[enough & (100 * np.minimum(n[x], n[y]) >= PERCENT * np.maximum(n[x], n[y]))]


def _with_partner(group: pa.Table) -> pa.Table:
    """The sets of a family that have to be compared with another one."""
    family = _Family(group)
    return group.filter(pa.array([len(family.partners(x)) > 0 for x in range(len(group))], pa.bool_()))


def _joining(group: pa.Table) -> pa.Table:
    """Of one or two blocks of a family, similar sets that join two components; a pair that adds nothing is left out."""
    flat, first, number = _whole_sets(group["text"].combine_chunks())
    # where a document id is repeated with another text, that text came along too
    right = np.flatnonzero(number == group["same"].to_numpy())
    right = right[np.unique(number[right], return_index=True)[1]]
    first, after = first[:-1][right], first[1:][right]
    family = _Family(group.drop_columns(["text"]).take(pa.array(right)))
    same, n = family.same, family.n
    family.component = component = np.unique(family.component, return_inverse=True)[1]
    found = []
    for x in range(len(same)):
        y = family.partners(x)
        if len(y):
            own = flat[first[x]:after[x]]
            others = np.concatenate([flat[first[i]:after[i]] for i in y.tolist()])
            hit = own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others
            shared = np.add.reduceat(hit, np.cumsum(n[y]) - n[y], dtype=np.int64)
            y = y[100 * shared >= PERCENT * (n[x] + n[y] - shared)]
            _, new = np.unique(component[y], return_index=True)
            found += [(same[x], same[i]) for i in y[new].tolist()]
            component[np.isin(component, component[y])] = component[x]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _likely_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """All rows whose key is in ``wanted``, and few others.

    The wanted keys' hashes are bits of a table of bounded size that every task holds, so
    rows that a join would drop are dropped before they are shuffled for it.
    """
    place = F.pmod(F.xxhash64(key), F.lit(KEY_BITS))
    bits = wanted.select(place.alias("place")).groupBy(F.expr("place div 64").alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("_bits"))
    placed = rows.withColumn("_place", place).withColumn("_word", F.expr("_place div 64"))
    return placed.join(F.broadcast(bits), "_word").where(F.getbit("_bits", F.expr("cast(_place % 64 as int)")) == 1).select(*rows.columns)


def _family_links(shared: DataFrame, found: DataFrame | None, holders: DataFrame, rows: DataFrame, only_main: bool) -> DataFrame:
    """Similar pairs of different components, enough to join all that have one; ``found`` has the components so far.

    Shingles that propose the same hub are a family; those that only one component holds are
    settled.  A set goes to the family of most of its shingles or to all of its families.
    There its prefix is compared with the others, in blocks.  Texts are fetched only for sets
    that can have a partner; these are compared whole, and only links that join two
    components leave the task.
    """
    named = shared.withColumn("component", F.col("same")) if found is None else shared.join(
        found.withColumnRenamed("node", "same"), "same", "left").withColumn("component", F.coalesce("component", "same"))
    hubs = named.groupBy("shingle").agg(F.min("component").alias("l"), F.max("component").alias("h"),
                                        F.min_by("same", F.xxhash64("same")).alias("family")).where("l < h").drop("l", "h")
    held = stored(named.join(hubs, "shingle").groupBy("family", "same").agg(
        F.collect_list("shingle").alias("shingles"), *[F.first(c).alias(c) for c in ("component", "n", "p")]), "shingle-families")
    totals = held.groupBy("same").agg(F.sum(F.size("shingles")).alias("total"),
                                      F.max_by("family", F.struct(F.size("shingles"), "family")).alias("main"))
    member = held.join(totals, "same")
    if only_main:
        member = member.where("family = main")
    blocks_of = member.groupBy("family").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).alias("n_blocks"),
        F.min("component").alias("l"), F.max("component").alias("h")).where("l < h").drop("l", "h")
    placed = (member.drop("main").join(blocks_of, "family")
              .withColumn("block", F.pmod(F.xxhash64("same"), "n_blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
              .drop("n_blocks", "other"))
    group = ["family", "low", "high"]
    # stored, so that Spark knows how small this is before it joins the texts
    likely = stored(placed.groupBy(*group).applyInArrow(_with_partner, placed.schema), "likely-near")
    wanted = stored(holders.join(likely.select("same").distinct(), "same"), "likely-documents")
    texts = _likely_among(rows, wanted, "doc_id").join(wanted, "doc_id").select("same", "text")
    return likely.join(texts, "same").groupBy(*group).applyInArrow(_joining, "a long, b long")


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its key, ``n_shingles`` and ``component_id``.

    ``component_id`` is the least key that can be reached over links, the own key included.
    A text with fewer than five words has one shingle, its words; a text without words has
    none and no links.  Rows with a null key have a null component unless linked.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = stored(rows.mapInArrow(_describe, "doc_id long, n long, same long, part int, counts binary"), "shingle-sets")
    members = described.where("part is null").select("doc_id", "n", "same")

    postings = _prefixes(rows, _shingle_counts(described)).select("same", "n", "p", F.explode("shingles").alias("shingle"))
    by_shingle = Window.partitionBy("shingle")
    shared = stored(postings.withColumn("l", F.min("same").over(by_shingle)).withColumn("h", F.max("same").over(by_shingle))
                    .where("l < h").drop("l", "h").distinct(), "shared-shingles")
    enough = 1 + F.floor(F.col("n") * MATCH_SHARES[0] * PERCENT / 100 - 1e-9)
    hopeful = stored(shared.groupBy("same", "n").count().where(F.col("count") >= enough).select("same"), "hopeful-sets")
    shared = stored(shared.join(hopeful, "same", "left_semi"), "shared-shingles")

    holders = stored(members.join(hopeful, "same", "left_semi").groupBy("same").agg(F.min("doc_id").alias("doc_id")), "set-holders")

    links = found = None
    for only_main in (True, False):
        new = _family_links(shared, found, holders, rows, only_main)
        links = stored(new if links is None else links.union(new), "near-links")
        found = components(links)

    named = members.join(found.withColumnRenamed("node", "same"), "same", "left").withColumn(
        "component", F.when(F.col("n") > 0, F.coalesce("component", "same")))
    least = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "component", "left").select(
        F.col("doc_id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the least key of every group of near duplicates, with its columns as they were.

    Rows without a key are kept.
    """
    extra = near_duplicate_classes(docs, key, text).where(F.col(key) != F.col("component_id")).select(key).distinct()
    return docs.join(extra, key, "left_anti")
