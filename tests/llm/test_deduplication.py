"""Deduplication operators against brute force on small invented texts."""

import random

import pytest

from editpulse.llm import lines, near_duplicates, substrings
from tests.llm.conftest import ODD


def made_up_texts(seed, n=60):
    """Random words, with passages and whole texts copied between documents, some words changed."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcde") for _ in range(rng.randint(1, 5)))
    texts = [[word() for _ in range(rng.randint(1, 160))] for _ in range(n)]
    for _ in range(n):
        source, target = rng.choice(texts), rng.randrange(n)
        if rng.random() < 0.5:
            texts[target] = [w if rng.random() < 0.98 else word() for w in source]
        else:
            at = rng.randrange(len(texts[target]))
            texts[target] = texts[target][:at] + source[:90] + texts[target][at:]
    return [(i, " ".join(t)) for i, t in enumerate(texts)]


def shingles(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def classes(rows):
    least = {i: i for i, _ in rows}
    sets = {i: shingles(text) for i, text in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {i: (len(sets[i]), least[i]) for i in sets}


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicates_equal_brute_force(documents, seed):
    rows = made_up_texts(seed)
    found = near_duplicates.near_duplicate_classes(documents(rows)).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == classes(rows)


def test_texts_are_fetched_only_for_possible_partners(documents, monkeypatch):
    words = [f"w{i}" for i in range(500)]
    short, more, copied = words[:200], words[200:300], words[300:]
    # the second text shares most of its shingles with others, but is too long to be similar to them
    rows = [(1, short), (2, short + more), (3, more), (4, copied), (5, copied[:-1] + ["changed"])]
    fetched, store = [], near_duplicates.stored

    def watched(df, name):
        table = store(df, name)
        if name == "likely-documents":
            fetched.extend(row.doc_id for row in table.collect())
        return table

    monkeypatch.setattr(near_duplicates, "stored", watched)
    found = near_duplicates.near_duplicate_classes(documents([(i, " ".join(text)) for i, text in rows])).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4}
    assert sorted(fetched) == [4, 5]


def test_one_document_of_each_group_stays(documents):
    docs = documents([(1, "a b c d e f"), (2, "a b c d e f"), (3, None), (4, None), (None, "a b c d e f")])
    kept = near_duplicates.keep_one_of_each(docs)
    assert set(kept.columns) == set(docs.columns)
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "4", "None"]


@pytest.mark.parametrize("seed", [3, 4])
def test_repeated_passages_equal_brute_force(documents, seed):
    rows = made_up_texts(seed)
    first, wanted = {}, {}
    for i, text in rows:
        words = text.split()
        for at in range(len(words) - 49):
            first.setdefault(tuple(words[at:at + 50]), i)
    for i, text in rows:
        words = text.split()
        gone = {at + k for at in range(len(words) - 49) if first[tuple(words[at:at + 50])] < i for k in range(50)}
        wanted[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    found = substrings.remove_repeated(documents(rows)).collect()
    assert {r.doc_id: tuple(r.deduplicated) for r in found} == wanted


def test_an_anchor_with_many_surroundings_is_not_held_by_one_task(documents, monkeypatch):
    rng = random.Random(8)
    phrase, texts = [f"common{i}" for i in range(40)], []
    for _ in range(60):
        texts.append([str(rng.randrange(999)) for _ in range(20)] + phrase + [str(rng.randrange(999)) for _ in range(20)])
    texts += [texts[3][5:75] + ["end"], texts[9][20:]]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    usual = {r.doc_id: tuple(r.deduplicated) for r in substrings.remove_repeated(documents(rows)).collect()}
    assert {i: r[1] for i, r in usual.items() if r[1]} == {60: 70, 61: 60}
    held = []
    earliest = substrings._earliest_by_hash
    monkeypatch.setattr(substrings, "_earliest_by_hash", lambda symbols: held.append(symbols.count()) or earliest(symbols))
    monkeypatch.setattr(substrings, "SHARD_SYMBOLS", 500)
    assert {r.doc_id: tuple(r.deduplicated) for r in substrings.remove_repeated(documents(rows)).collect()} == usual
    assert held and held[0]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_banded_distance_equals_full_distance():
    rng = random.Random(5)
    for _ in range(3000):
        a, b = ("".join(rng.choice("ab") for _ in range(rng.randrange(9))) for _ in range(2))
        assert lines.within_edits(a, b) == (distance(a, b) <= lines.EDITS)


def test_versions_of_a_line_are_linked_as_by_comparing_all(documents):
    # made-up lines: versions of one template, some linked only through others, some not at all
    rng = random.Random(5)
    texts = []
    for _ in range(50):
        letters = list("a template of which many versions exist in the corpus")
        for _ in range(rng.randint(0, 4)):
            letters[rng.randrange(len(letters))] = rng.choice("xyz")
        texts.append("".join(letters))
    near = [[j for j, y in enumerate(texts) if distance(x, y) <= lines.EDITS] for x in texts]
    first = list(range(len(texts)))
    for _ in texts:
        first = [min(first[j] for j in linked) for linked in near]
    found = {r.doc_id for r in lines.repeated_lines(documents(list(enumerate(texts)))).collect()}
    assert found == {i for i, least in enumerate(first) if least != i}


def test_nearly_equal_lines_go_and_the_first_stays(documents):
    line = "The quick brown fox jumps over the lazy dog"
    docs = documents([(1, f"{line}\nshort"), (2, f"new\n{line}!\n\n"), (3, f"{line} again and again"), (4, "short\nshorx")])
    found = {r.doc_id: tuple(r.lines) for r in lines.remove_repeated_lines(docs).collect()}
    assert found == {1: (2, 0, f"{line}\nshort"), 2: (4, 1, "new\n\n"), 3: (1, 0, f"{line} again and again"), 4: (2, 1, "shorx")}


@pytest.mark.parametrize("operator", [near_duplicates.near_duplicate_classes, substrings.remove_repeated,
                                      lines.remove_repeated_lines], ids=lambda f: f.__name__)
def test_odd_rows_and_empty_tables(documents, operator):
    assert operator(documents(ODD)).count() == len(ODD)
    assert operator(documents([])).count() == 0
