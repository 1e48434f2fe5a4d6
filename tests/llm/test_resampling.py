"""The resampled documents against a plain version of the same draw."""

import hashlib
import random
import re
from collections import Counter
from math import floor, log
from zlib import crc32

import pytest

from editpulse.llm import resampling
from tests.llm.conftest import ODD

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def features(text, longest):
    raw = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    words = WORD.findall(raw)
    return words, [b" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_version(docs, target, longest, percent=10, buckets=resampling.BUCKETS, least=20):
    ours, wanted = Counter(), Counter()
    for counter, rows in ((ours, docs), (wanted, target)):
        for _, text in rows:
            counter.update(crc32(f) % buckets for f in features(text, longest)[1])
    s_all, t_all = sum(ours.values()), sum(wanted.values())
    out, usable = {}, []
    for key, text in docs:
        words, found = features(text, longest)
        weight = sum(floor(1000 * log((wanted[b] + 1) * (s_all + buckets) / ((ours[b] + 1) * (t_all + buckets))))
                     for b in (crc32(f) % buckets for f in found))
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        score = weight + floor(-1000 * log(-log((h + 0.5) / 4294967296)))
        out[key] = [len(found), weight, score, None]
        if len(words) >= least:
            usable.append((-score, key))
    for rank, (_, key) in enumerate(sorted(usable)[:len(usable) * percent // 100], 1):
        out[key][3] = rank
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few different words, and odd ones under keys of their own."""
    rng = random.Random(8)
    words = ["River", "boat", "éclair", "42", "x-ray", "don't", "ÉTÉ", "the", "日本", "a_b"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(60))) for _ in range(400)]
    return [*enumerate(texts), *((1000 + i, text) for i, (_, text) in enumerate(ODD))]


@pytest.mark.parametrize("longest, share", [(1, 50_000), (2, 50_000), (2, 12), (1, 1)])
def test_draw_equals_the_plain_version(documents, rows, longest, share):
    target = [(1, "the river boat the boat"), (2, None), (3, "42 éclair")]
    result = resampling.resample(documents(rows), documents(target), longest=longest, frequent_share=share)
    assert {r.doc_id: [r.n_features, r.weight, r["score"], r["rank"]] for r in result.collect()} == plain_version(rows, target, longest)


def test_rows_without_key_repeated_rows_and_empty_tables(documents):
    long = "word " * 30
    rows = [(None, long), *[(7, long)] * 10, (8, None)]
    result = resampling.resample(documents(rows), documents([]), percent=50).collect()
    assert len(result) == 12
    assert sorted(r["rank"] for r in result if r["rank"]) == [1, 2, 3, 4, 5]
    assert [(r["score"], r["rank"]) for r in result if r.doc_id is None] == [(None, None)]
    assert resampling.resample(documents([]), documents(rows)).count() == 0
