"""Aligns the tokens that two tokenizers make of the same texts, by sparse matrix products.

Both tokenizers cut a blank and the text into tokens of bytes.  The places where both end a
token cut the text into groups; tokens of one group are linked.  Tokens and bytes, tokens and
groups, texts and words are incidence matrices in compressed rows.  Their products give the
overlaps of tokens, the links, and the linked id pairs of each text.

Neither tokenizer has a token that goes on over a blank after a printed ASCII character.  So
texts are cut there, and each distinct piece of a block is aligned once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.llm.pretokens import Vocabulary, encoder, read_vocabulary, token_bytes
from editpulse.llm.storage import stored
from editpulse.llm.words import blocks, text_bytes

#: Text that is aligned at once.
BLOCK_BYTES = 2_000_000
#: Id pairs whose counts are sent to all executors (about 100 MB); more are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000

BLANK = "▁"


@dataclass(frozen=True)
class Matrix:
    """A sparse matrix in compressed rows: where each row begins, then columns and values of its entries."""

    first: np.ndarray
    column: np.ndarray
    value: np.ndarray
    columns: int

    def __matmul__(self, other: "Matrix") -> "Matrix":
        """Gustavson's product: each row adds up the rows of ``other`` that its columns name."""
        size = np.diff(other.first)[self.column]
        entry = np.arange(size.sum()) + np.repeat(other.first[self.column] - (np.cumsum(size) - size), size)
        rows = len(self.first) - 1
        row = np.repeat(np.repeat(np.arange(rows), np.diff(self.first)), size)
        return matrix(row, other.column[entry], np.repeat(self.value, size) * other.value[entry], rows, other.columns)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Sum over each row's entries of value and the column's weight."""
        total = np.concatenate(([0], np.cumsum(self.value * weights[self.column])))
        return total[self.first[1:]] - total[self.first[:-1]]


def matrix(row: np.ndarray, column: np.ndarray, value: np.ndarray, rows: int, columns: int) -> Matrix:
    """A matrix from single entries, in any order; equal places are added up."""
    place = row * columns + column
    if (place[1:] <= place[:-1]).any():
        order = np.argsort(place, kind="stable")
        place, value = place[order], value[order]
        new = np.flatnonzero(np.diff(place, prepend=-1))
        place, value = place[new], np.add.reduceat(value, new)
    row, column = np.divmod(place, max(columns, 1))
    return Matrix(np.searchsorted(row, np.arange(rows + 1)), column, value, columns)


def _one_in_each(column: np.ndarray, columns: int) -> Matrix:
    """One entry in every row."""
    return Matrix(np.arange(len(column) + 1), column, np.ones(len(column), np.int64), columns)


def _transposed(column: np.ndarray, columns: int) -> Matrix:
    """The transpose of ``_one_in_each`` for ascending columns."""
    return Matrix(np.searchsorted(column, np.arange(columns + 1)), np.arange(len(column)), np.ones(len(column), np.int64),
                  len(column))


@dataclass(frozen=True)
class PieceModel:
    """The content of a sentencepiece model file, to be sent to the executors."""

    data: bytes = field(repr=False)


def read_pieces(path: str) -> PieceModel:
    """Read a piece model that adds a blank before a text and has no piece with a blank inside."""
    with open(path, "rb") as file:
        model = PieceModel(file.read())
    library = _pieces(model)[0]
    if any(BLANK in library.id_to_piece(i).lstrip(BLANK) for i in range(library.get_piece_size())):
        raise ValueError(f"{path} has pieces that go on over a blank")
    if library.encode("a", out_type=str)[0][0] != BLANK:
        raise ValueError(f"{path} does not add a blank before a text")
    return model


@lru_cache(maxsize=2)
def _pieces(model: PieceModel) -> tuple:
    """The library and the bytes of each piece, once for each worker process."""
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=model.data)
    names = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    return library, pa.array([bytes([int(name[3:5], 16)]) if library.is_byte(i) else name.replace(BLANK, " ").encode()
                              for i, name in enumerate(names)], pa.large_binary())


_token_bytes = lru_cache(maxsize=2)(token_bytes)


@dataclass(frozen=True)
class Aligned:
    """A block of texts: which pieces each text has, and what the two tokenizers make of each piece."""

    texts: Matrix
    counts: dict[str, np.ndarray]
    groups: pa.Array
    pairs: Matrix
    ids: np.ndarray


def _cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct pieces of a blank and each text, the piece at each place, and its text."""
    spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts.cast(pa.large_string()), pa.scalar("", pa.large_string()))
    data, offsets = text_bytes(pc.if_else(pc.equal(pc.binary_length(spaced), 1), None, spaced))
    begins = data == 0x20
    begins[1:] &= (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    start = np.flatnonzero(begins)
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [
        None, pa.py_buffer(np.append(start, len(data))), pa.py_buffer(data)]).dictionary_encode()
    return pieces.dictionary, pieces.indices.to_numpy().astype(np.int64), np.searchsorted(offsets, start, "right") - 1


def _joined(values: pa.Array, first: np.ndarray, by: str) -> pa.Array:
    """Consecutive strings joined; ``first`` says where each result begins."""
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(first.astype(np.int64)), values), pa.scalar(by, values.type))


def _align(texts: pa.Array, vocabulary: Vocabulary, model: PieceModel) -> Aligned:
    pieces, which, row = _cut(texts)
    library, b_bytes = _pieces(model)
    a_bytes = _token_bytes(vocabulary)
    strings = pieces.cast(pa.large_string())
    a_ids, a_counts = encoder(vocabulary).encode(strings)
    alone = [library.piece_to_id(BLANK)]
    coded = [ids or alone for ids in library.encode([s[1:] for s in strings.to_pylist()], num_threads=1)] if len(pieces) else []
    b_counts = np.fromiter(map(len, coded), np.int64, len(coded))
    b_ids = np.fromiter(chain.from_iterable(coded), np.int64, int(b_counts.sum()))
    a_ids = a_ids.astype(np.int64)

    # pieces that a tokenizer does not give back byte by byte have no tokens, and nor have their texts
    broken = np.zeros(len(pieces), bool)
    for ids, counts, table in ((a_ids, a_counts, a_bytes), (b_ids, b_counts, b_bytes)):
        first = np.concatenate(([0], np.cumsum(counts)))
        broken |= pc.not_equal(_joined(table.take(pa.array(ids)), first, b""), pieces).to_numpy(zero_copy_only=False)
    a_ids, a_counts = a_ids[~np.repeat(broken, a_counts)], np.where(broken, 0, a_counts)
    b_ids, b_counts = b_ids[~np.repeat(broken, b_counts)], np.where(broken, 0, b_counts)
    fine = np.bincount(row, broken[which], len(texts))[row] == 0
    which, row = which[fine], row[fine]

    a_end, b_end = (np.cumsum(pc.binary_length(table.take(pa.array(ids))).to_numpy())
                    for ids, table in ((a_ids, a_bytes), (b_ids, b_bytes)))
    size = int(a_end[-1]) if len(a_end) else 0
    a_of, b_of = np.repeat(np.arange(len(a_end)), np.diff(a_end, prepend=0)), np.repeat(np.arange(len(b_end)), np.diff(b_end, prepend=0))
    overlaps = _transposed(a_of, len(a_end)) @ _one_in_each(b_of, len(b_end))

    ends = np.zeros(size + 1, np.int8)
    ends[a_end] += 1
    ends[b_end] += 1
    cuts = np.flatnonzero(ends == 2)
    a_group, b_group = np.searchsorted(cuts, a_end), np.searchsorted(cuts, b_end)
    links = _one_in_each(a_group, len(cuts)) @ _transposed(b_group, len(cuts))

    a_piece, b_piece = np.repeat(np.arange(len(pieces)), a_counts), np.repeat(np.arange(len(pieces)), b_counts)
    group_piece = a_piece[np.searchsorted(a_group, np.arange(len(cuts)))] if len(cuts) else cuts
    link_a = np.repeat(np.arange(len(a_end)), np.diff(links.first))
    ids, pair = np.unique(a_ids[link_a] << 32 | b_ids[links.column], return_inverse=True)
    pairs = matrix(a_piece[link_a], pair, np.ones(len(pair), np.int64), len(pieces), len(ids))
    sides = [_joined(pa.array(x).cast(pa.large_string()), np.searchsorted(group, np.arange(len(cuts) + 1)), ",")
             for x, group in ((a_ids, a_group), (b_ids, b_group))]
    groups = pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string()))
    counted = {"n_a": a_counts, "n_b": b_counts, "n_groups": np.bincount(group_piece, minlength=len(pieces)),
               "n_links": np.bincount(a_piece[link_a], minlength=len(pieces)),
               "n_overlaps": np.bincount(np.repeat(a_piece, np.diff(overlaps.first)), minlength=len(pieces))}
    texts_of = matrix(row, which, np.ones(len(row), np.int64), len(texts), len(pieces))
    by_piece = _joined(groups, np.searchsorted(group_piece, np.arange(len(pieces) + 1)), ";")
    by_text = _joined(by_piece.take(pa.array(which)), np.searchsorted(row, np.arange(len(texts) + 1)), ";")
    return Aligned(texts_of, counted, by_text, pairs, ids)


COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_overlaps"]


def align_tokens(docs: DataFrame, byte_bpe: str, pieces: str, key: str = "doc_id", text: str = "text",
                 keep: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """One row for each row of ``docs``: how the tokens of two tokenizers correspond in its text.

    ``byte_bpe`` is a byte-level BPE file (A) and ``pieces`` a piece model (B).  Strings of
    special tokens are ordinary text.  ``groups`` lists the groups as ``a1,a2|b1;a3|b2,b3``; as
    that is longer than the text, ``keep`` may turn it into what is needed of it, such as a
    digest, before anything is stored.  ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and
    ``n_overlaps`` count tokens, groups, pairs of one group and pairs that share a byte.

    A pair of ids counts as often as texts link it: ``count_sum`` adds that up over the links,
    and ``n_best`` counts the links whose pair is the most frequent one of its A id.  Null and
    empty texts, and texts that a tokenizer does not give back byte by byte, have no tokens:
    zeros and an empty string.
    """
    vocabulary, model = read_vocabulary(byte_bpe, special=False), read_pieces(pieces)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 33
        for batch in batches:
            at = 0
            for block in blocks(batch.column(1), BLOCK_BYTES):
                found = _align(block, vocabulary, model)
                linked = found.texts @ found.pairs
                links = [pa.ListArray.from_arrays(linked.first.astype(np.int32), pa.array(x))
                         for x in (found.ids[linked.column], linked.value.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(block)), pa.array(np.arange(place, place + len(block))),
                     *[pa.array(found.texts.times(found.counts[name])) for name in COUNTS], found.groups.cast(pa.string()), *links],
                    names=["id", "place", *COUNTS, "groups", "pairs", "times"])
                at, place = at + len(block), place + len(block)

    schema = f"id long, place long, {', '.join(f'{name} long' for name in COUNTS)}, groups string, pairs array<long>, times array<int>"
    aligned = stored(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(describe, schema)
                     .withColumn("groups", keep(F.col("groups"))), "aligned-texts")

    counted = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pair-counts")
    most = counted.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("most"))
    weights = counted.join(most, F.shiftright("pair", 32) == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    if counted.count() <= BROADCAST_PAIRS:
        weights = F.broadcast(weights)
    linked = aligned.select("place", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))
    sums = linked.join(weights, "pair").groupBy("place").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    return aligned.join(sums, "place", "left").select(
        F.col("id").alias(key), *COUNTS, F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups")
