"""Near-duplicate vectors against all pairs compared by NumPy."""

import os

import numpy as np
import pytest

from editpulse.llm import vectors
from editpulse.llm.workers import ship_package

SCHEMA = "vec_id long, embedding array<double>, label int, same string, n_links string"


@pytest.fixture(scope="module")
def table(spark):
    ship_package(spark)
    return lambda rows: spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)


def brute_force(rows, cosine=0.98):
    """Links and least reachable id of every row, by comparing all pairs."""
    links = {i: set() for i in range(len(rows))}
    units = []
    for _, v, label in rows:
        fine = label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)
        units.append(np.array(v) / np.abs(v).max() if fine else None)
    for i, a in enumerate(units):
        for j, b in enumerate(units[:i]):
            if a is not None and b is not None and rows[i][2] == rows[j][2] and len(a) == len(b):
                if a @ b / np.sqrt((a @ a) * (b @ b)) >= cosine:
                    links[i].add(j), links[j].add(i)
    out = []
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out.append((rows[i][0], len(links[i]), min(rows[k][0] for k in seen)))
    return sorted(out)


def made_up(seed, groups=60, dimensions=24):
    """Groups of near copies at very different distances, in two labels, and one large group."""
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        centre = rng.standard_normal(dimensions)
        for _ in range(150 if g == 0 else int(rng.integers(1, 7))):
            noise = rng.standard_normal(dimensions) * rng.choice([0, 0.02, 0.08, 0.14])
            rows.append((len(rows), (centre + noise).tolist(), int(g % 2)))
    return rows


def found(df):
    return sorted((r.vec_id, r.n_links, r.component_id) for r in df.collect())


@pytest.mark.parametrize("block", [1000, 16])
def test_links_equal_brute_force(table, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rows = made_up(5)
    result = vectors.near_vectors(table(rows), recall=1 - 1e-9)
    assert found(result) == brute_force(rows)
    assert result.where("kept <> (vec_id = component_id)").count() == 0


def test_recall_at_the_default_setting(spark):
    """Against brute force on stored vectors moved by made-up noise: none wrong, at most one link in a hundred missed."""
    ship_package(spark)
    stored = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "embeddings.parquet")).collect()
    rng = np.random.default_rng(2)
    rows = [(i * 5 + k, (np.array(r.embedding) + rng.normal(0, 0.012, len(r.embedding))).tolist(), r.label)
            for i, r in enumerate(stored[:300]) for k in range(5)]
    wanted = brute_force(rows)
    got = found(vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")))
    total = sum(n for _, n, _ in wanted)
    assert total > 1000
    assert all(g[1] <= w[1] for g, w in zip(got, wanted, strict=True))
    assert sum(g[1] for g in got) >= 0.99 * total


def test_odd_rows(table):
    odd = [(1, None, 1), (2, [], 1), (3, [0.0, 0.0], 1), (4, [float("nan"), 1.0], 1), (5, [float("inf"), 1.0], 1),
           (6, [None, 1.0], 1), (7, [1.0, 1.0], None), (8, [1.0, 1.0], None), (9, [1.0, 1.0], 1), (10, [2.0, 2.0], 1),
           (11, [1.0, 1.0], 2), (12, [1.0, 1.0, 0.0], 1), (13, [1e200, 1e200], 1), (14, [1.0, 1.0], 1), (14, [1.0, 1.0], 1)]
    assert found(vectors.near_vectors(table(odd))) == brute_force(odd)
    assert vectors.near_vectors(table([])).count() == 0
