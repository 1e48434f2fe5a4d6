"""Token counts and token files against the tokenizers library."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from editpulse.config import run_folder
from editpulse.llm import token_counts, token_files
from tests.llm.conftest import ODD


@pytest.fixture(scope="module")
def rows():
    """Odd texts, special strings, and random mixes of what the split pattern treats differently."""
    rng = random.Random(7)
    mixed = ["".join(rng.choice(" '  \n\tstrevmlda1é!.😀") for _ in range(rng.randrange(40))) for _ in range(300)]
    return [*ODD, *enumerate(["x<|endoftext|> y", *mixed], 100)]


@pytest.fixture(scope="module")
def wanted(rows, tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    return [(i, library.encode(text or "", add_special_tokens=False).ids) for i, text in rows]


def in_order(pairs):
    return sorted(pairs, key=lambda pair: (pair[0] is not None, pair[0] or 0, pair[1]))


def test_counts_equal_the_library(documents, rows, wanted, tokenizer_path):
    found = token_counts.with_token_counts(documents(rows), tokenizer_path).collect()
    assert in_order([(r.doc_id, r.n_tokens) for r in found]) == in_order([(i, len(ids)) for i, ids in wanted])


def test_files_round_trip(spark, documents, rows, wanted, tokenizer_path):
    path = run_folder(spark, "test-tokens") + "/tokens"
    token_files.write_tokens(documents(rows), path, tokenizer_path, 2, group_ids=500)
    found = token_files.read_tokens(spark, path).collect()
    ids = [(r.doc_id, [int.from_bytes(r.ids[k:k + 4], "little") for k in range(0, len(r.ids), 4)]) for r in found]
    assert in_order(ids) == in_order([(i, [*x, 2]) for i, x in wanted])
    digests = token_files.document_digests(spark, path).orderBy("start").collect()
    keys = [-1 if r.doc_id is None else r.doc_id for r in digests]
    assert keys == sorted(keys)
    assert [r.start for r in digests] == [sum(x.n_tokens for x in digests[:k]) for k in range(len(digests))]


def test_shuffled_files_part_equal_documents(spark, documents, tokenizer_path):
    docs = documents([(i // 20, f"text {i // 20}") for i in range(2000)])
    orders = []
    for _ in range(2):
        path = run_folder(spark, "test-tokens") + "/tokens"
        token_files.write_tokens(docs, path, tokenizer_path, 2, order=token_files.shuffled(3))
        orders.append([r.doc_id for r in token_files.document_digests(spark, path).orderBy("start").collect()])
    assert orders[0] == orders[1] and sorted(orders[0]) == [i // 20 for i in range(2000)]
    assert sum(a == b for a, b in zip(orders[0], orders[0][1:])) < 100


def test_empty_table(spark, documents, tokenizer_path):
    path = run_folder(spark, "test-tokens") + "/tokens"
    token_files.write_tokens(documents([]), path, tokenizer_path, 2)
    assert token_files.document_digests(spark, path).agg(F.count("*")).first()[0] == 0
