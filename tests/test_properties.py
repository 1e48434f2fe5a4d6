"""Session operators against a plain-Python version on random edits.

The edits are made up for the test: one hot user holds a third of them,
steps between a user's edits hit exactly one gap, one gap plus 1 ms and
zero, rows arrive out of order and some are redelivered with the same seq.
"""

import random

import pytest
from pyspark.sql import functions as F

from editpulse.functions.time import MS_PER_DAY, MS_PER_MINUTE, floor_to
from editpulse.operators import sessions as ses
from editpulse.operators.intervals import merge_intervals
from editpulse.operators.select import dedupe_by_seq

GAP = 5
GAP_MS = GAP * MS_PER_MINUTE
BASE = 1709251200000  # 2024-03-01T00:00:00Z


def random_edits(seed: int, n: int = 400):
    rng = random.Random(seed)
    users = ["hot"] * 10 + ["a", "b", "c", "A", "a ", "10.0.0.1", "fd00::1", "Ñandú"] * 2
    clock = {u: BASE + rng.randrange(0, 3 * MS_PER_DAY) for u in set(users)}
    rows = []
    for seq in range(n):
        user = rng.choice(users)
        step = rng.choice([0, 1, GAP_MS, GAP_MS + 1, GAP_MS - 1, 30_000, 3 * GAP_MS,
                           MS_PER_DAY // 3, rng.randrange(0, 2 * GAP_MS)])
        clock[user] += step
        ts = clock[user] - rng.choice([0, 0, 0, 400, 120_000])  # some disorder
        rows.append((seq, ts, user, rng.randrange(-2**31, 2**31)))
        if rng.random() < 0.05:
            rows.append((seq, ts, user, rows[-1][3]))             # redelivered copy
    rng.shuffle(rows)
    return rows


def brute_sessions(rows, gap_ms):
    by_user = {}
    for seq, ts, user, delta in rows:
        by_user.setdefault(user, []).append((ts, seq, delta))
    out = {}
    for user, edits in by_user.items():
        edits.sort()
        start = last = None
        for ts, seq, delta in edits:
            if last is None or ts - last > gap_ms:
                start = ts
                out[(user, start)] = [ts, 0, 0]
            out[(user, start)][0] = ts
            out[(user, start)][1] += 1
            out[(user, start)][2] += delta
            last = ts
    return {k: tuple(v) for k, v in out.items()}


def frame(spark, rows):
    return spark.createDataFrame(rows, "seq long, ts_ms long, user string, byte_diff int")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sessions_equal_brute_force(spark, seed):
    rows = random_edits(seed)
    got = {(r["user"], r["start_ms"]): (r["last_ms"], r["count"], r["bytes"])
           for r in ses.session_totals(frame(spark, rows), GAP).collect()}
    assert got == brute_sessions(rows, GAP_MS)


@pytest.mark.parametrize("seed", [4, 5])
def test_deduped_sessions_equal_brute_force(spark, seed):
    rows = random_edits(seed)
    distinct = list(dict.fromkeys(rows))
    got = {(r["user"], r["start_ms"]): (r["last_ms"], r["count"], r["bytes"])
           for r in ses.session_totals(dedupe_by_seq(frame(spark, rows)), GAP).collect()}
    assert got == brute_sessions(distinct, GAP_MS)


def test_assignment_equals_brute_force(spark):
    rows = random_edits(6)
    sessions = brute_sessions(rows, GAP_MS)
    starts = {}
    for (user, start), (last, _, _) in sessions.items():
        starts.setdefault(user, []).append((start, last))
    expected = sorted(
        (seq, next((s, l) for s, l in starts[user] if s <= ts <= l)) for seq, ts, user, _ in rows)
    tagged = ses.assign_sessions(frame(spark, rows), GAP).collect()
    got = sorted((r["seq"], (r["session_start_ms"], r["session_last_ms"])) for r in tagged)
    assert got == expected


def test_day_pieces_merge_to_whole_sessions(spark):
    rows = random_edits(7)
    df = frame(spark, rows).withColumn("_day", floor_to("ts_ms", MS_PER_DAY))
    pieces = ses.session_totals(df, GAP, keys=("user", "_day")).select(
        "user", "start_ms", (F.col("last_ms") + GAP_MS).alias("end_ms"), "count", "bytes")
    merged = merge_intervals(pieces, ["user"], sums=("count", "bytes"))
    got = {(r["user"], r["start_ms"]): (r["end_ms"] - GAP_MS, r["count"], r["bytes"])
           for r in merged.collect()}
    assert got == brute_sessions(rows, GAP_MS)


@pytest.mark.parametrize("seed", [1, 2])
def test_session_counts_of_all_gaps_equal_brute_force(spark, seed):
    rows = random_edits(seed)
    unique = list({r[0]: r for r in rows}.values())
    gaps = [GAP, 2 * GAP, 3 * GAP, 8 * 60]
    counts = ses.session_counts_by_gap(dedupe_by_seq(frame(spark, rows)), gaps)
    sizes = {g: [s[1] for s in brute_sessions(unique, g * MS_PER_MINUTE).values()] for g in gaps}
    assert {tuple(r) for r in counts.collect()} == {(g, len(s), s.count(1), len(unique)) for g, s in sizes.items()}
    assert ses.session_counts_by_gap(frame(spark, rows).where("false"), gaps).count() == 0


def test_gap_histogram_cells_count_every_gap(spark):
    rows = list(dict.fromkeys(random_edits(8)))
    cells = ses.session_cells(frame(spark, rows), MS_PER_MINUTE)
    inside = cells.agg(F.sum(F.col("edits") - 1)).first()[0]
    by_user = {}
    for seq, ts, user, _ in rows:
        by_user.setdefault(user, []).append((ts, seq))
    short = 0
    for edits in by_user.values():
        edits.sort()
        short += sum(1 for (a, _), (b, _) in zip(edits, edits[1:])
                     if b - a <= MS_PER_MINUTE and (b - b % MS_PER_MINUTE) == (a - a % MS_PER_MINUTE))
    assert inside == short


def brute_union(pieces):
    """Union of closed intervals per key by repeated pairwise merging."""
    groups = {}
    for key, start, end, count in pieces:
        groups.setdefault(key, []).append([start, end, count, 1])
    out = set()
    for key, items in groups.items():
        merged = True
        while merged:
            merged = False
            for i in range(len(items)):
                for j in range(i + 1, len(items)):
                    a, b = items[i], items[j]
                    if a[0] <= b[1] and b[0] <= a[1]:
                        items[i] = [min(a[0], b[0]), max(a[1], b[1]), a[2] + b[2], a[3] + b[3]]
                        del items[j]
                        merged = True
                        break
                if merged:
                    break
        out |= {(key, s, e, c, p) for s, e, c, p in items}
    return out


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_interval_merge_equals_brute_force_union(spark, seed):
    rng = random.Random(seed)
    pieces = []
    for _ in range(300):
        key = rng.choice(["hot", "hot", "hot", "a", "b"])
        start = rng.randrange(0, 5000)
        end = start + rng.choice([0, 1, 5, 20, rng.randrange(0, 300)])
        pieces.append((key, start, end, rng.randrange(1, 9)))
    # chains that only touch, to exercise transitive merging at exact boundaries
    pieces += [("chain", 10 * i, 10 * i + 10, 1) for i in range(30)]
    df = spark.createDataFrame(pieces, "user string, start_ms long, end_ms long, count long") \
        .withColumn("parts", F.lit(1).cast("long"))
    for slice_by in (None, F.floor(F.col("start_ms") / 97)):
        merged = merge_intervals(df, ["user"], sums=("count", "parts"), slice_by=slice_by)
        got = {tuple(r) for r in merged.select("user", "start_ms", "end_ms", "count", "parts").collect()}
        assert got == brute_union(pieces)
    rows = sorted(got)
    for (k1, _, e1, _, _), (k2, s2, _, _, _) in zip(rows, rows[1:]):
        assert k1 != k2 or s2 > e1
