"""Benchmark passages in edited texts against the edit distance to every part of a text."""

import random

import pytest

from editpulse.llm import contamination

LETTERS = "abcdefghijklmnop"


def closest(passage, text):
    """Fewest edits that make the passage a part of the text, with the first end and, for it, the last start."""
    # each cell: edits, and the start as a negative number
    row = [(0, -j) for j in range(len(text) + 1)]
    for i, letter in enumerate(passage, 1):
        new = [(i, 0)]
        for j, other in enumerate(text, 1):
            new.append(min((row[j - 1][0] + (letter != other), row[j - 1][1]), (row[j][0] + 1, row[j][1]),
                           (new[j - 1][0] + 1, new[j - 1][1])))
        row = new
    edits, end, start = min((e, j, s) for j, (e, s) in enumerate(row))
    return -start, end, edits


def edited(rng, passage, edits):
    out = list(passage)
    for _ in range(edits):
        at = rng.randrange(len(out))
        out[at:at + 1] = rng.choice([[], [rng.choice(LETTERS)], [out[at], rng.choice(LETTERS)]])
    return "".join(out)


@pytest.mark.parametrize("edited_letters", [32, 16])
def test_positions_equal_brute_force(spark, documents, edited_letters):
    rng = random.Random(11)
    passages = {i: "".join(rng.choice(LETTERS) for _ in range(rng.choice([16, 25, 40, 90, 150]))) for i in range(40)}
    texts = {}
    for i, passage in passages.items():
        for edits in range(5):
            around = ["".join(rng.choice(LETTERS) for _ in range(rng.choice([0, 3, 60]))) for _ in range(2)]
            texts[i * 10 + edits] = around[0] + edited(rng, passage, edits) + around[1]
    benchmark = spark.createDataFrame(list(passages.items()), "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.start, r.end, r.edits) for r in contamination.with_leaks(
        documents(list(texts.items())), benchmark, edited_letters=edited_letters).selectExpr("doc_id", "inline(leaks)").collect()}
    wanted = {}
    for doc, text in texts.items():
        for i, passage in passages.items():
            if len(passage) >= edited_letters:
                start, end, edits = closest(passage, text)
                if edits <= min(len(passage) // 10, (len(passage) - 8) // 8):
                    wanted[doc, i] = start, end, edits
    found = {key: match for key, match in found.items() if len(passages[key[1]]) >= edited_letters}
    assert len(wanted) > 60 and found == wanted
