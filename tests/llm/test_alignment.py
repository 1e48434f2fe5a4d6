"""Token alignment against both libraries on whole texts and a plain comparison of all token pairs."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from editpulse.llm import alignment
from tests.llm.conftest import ODD


@pytest.fixture(scope="module")
def piece_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def rows():
    """Odd texts, special strings and random mixes of white space, scripts and signs."""
    rng = random.Random(3)
    mixed = ["".join(rng.choice([" ", "  ", "'", "\n", "\t", "the", "ing", "é", "1", "!", ".", "😀", "　", " ", "猫", "ß", "a"])
                     for _ in range(rng.randrange(40))) for _ in range(250)]
    return [*ODD, *enumerate(["x<|endoftext|> <s>y</s>", "a▁b", " ", "a ", "\x00", *mixed], 100)]


def plain_version(rows, byte_bpe, pieces):
    a_library, b_library = Tokenizer.from_file(byte_bpe), SentencePieceProcessor(model_file=pieces)
    a_library.encode_special_tokens = True
    texts, pairs = [], Counter()
    for key, text in rows:
        groups, overlaps = [], 0
        if text:
            whole = (" " + text).encode()
            # a vocabulary string of A has one character for each byte
            a = [(i, len(a_library.id_to_token(i))) for i in a_library.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, 1 if b_library.is_byte(i) else len(b_library.id_to_piece(i).replace("▁", " ").encode())) for i in b_library.encode(text)]
            if sum(n for _, n in a) == sum(n for _, n in b) == len(whole):
                spans = []
                for side in (a, b):
                    at, out = 0, []
                    for i, n in side:
                        out.append((i, at, at + n))
                        at += n
                    spans.append(out)
                cuts = sorted({q for _, _, q in spans[0]} & {q for _, _, q in spans[1]})
                # all pairs of a very long text take too long; each token but the first of a group adds one overlap
                overlaps = (sum(p < v and u < q for _, p, q in spans[0] for _, u, v in spans[1]) if len(text) < 1000
                            else len(a) + len(b) - len(cuts))
                sides = []
                for side in spans:
                    parts, k = [[] for _ in cuts], 0
                    for i, _, end in side:
                        while end > cuts[k]:
                            k += 1
                        parts[k].append(i)
                    sides.append(parts)
                groups = list(zip(*sides))
        texts.append((key, groups, overlaps))
        pairs.update({(i, j) for a, b in groups for i in a for j in b})
    most = Counter()
    for (i, _), n in pairs.items():
        most[i] = max(most[i], n)
    out = []
    for key, groups, overlaps in texts:
        links = [(i, j) for a, b in groups for i in a for j in b]
        out.append((key, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links), overlaps,
                    sum(pairs[x] == most[x[0]] for x in links), sum(pairs[x] for x in links),
                    ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)))
    return out


def test_alignment_equals_the_plain_version(documents, rows, tokenizer_path, piece_path, monkeypatch):
    wanted = plain_version(rows, tokenizer_path, piece_path)
    for pairs in (alignment.BROADCAST_PAIRS, 0):
        monkeypatch.setattr(alignment, "BROADCAST_PAIRS", pairs)
        found = [tuple(r) for r in alignment.align_tokens(documents(rows), tokenizer_path, piece_path).collect()]
        assert sorted(found, key=str) == sorted(wanted, key=str)


def test_empty_table(documents, tokenizer_path, piece_path):
    assert alignment.align_tokens(documents([]), tokenizer_path, piece_path).count() == 0


def test_products_equal_full_matrices():
    rng = random.Random(1)
    full = [[[rng.randrange(3) if rng.random() < 0.4 else 0 for _ in range(m)] for _ in range(n)] for n, m in ((6, 5), (5, 7))]
    left, right = (np.array(x) for x in full)
    sparse = [alignment.matrix(*np.nonzero(x), x[np.nonzero(x)], *x.shape) for x in (left, right)]
    product = sparse[0] @ sparse[1]
    out = np.zeros((6, 7), int)
    out[np.repeat(np.arange(6), np.diff(product.first)), product.column] = product.value
    assert (out == left @ right).all()
    assert (product.times(np.arange(7)) == left @ right @ np.arange(7)).all()
