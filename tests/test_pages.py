"""Reports on pages and editors against plain Python, with ties in time and one very busy page."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from editpulse.plans import pages, reports
from editpulse.plans.common import Tables
from tests.compare import data_dir

HOUR = 3_600_000
BASE = 1704067200000  # Monday 2024-01-01T00:00:00Z
SCHEMA = "seq long, ts_ms long, channel string, title string, user string, byte_diff int, summary string, received_at timestamp"


@pytest.fixture(scope="module")
def rows():
    """Made-up edits: half of them on one page, times that tie, missing users and times, copies and future dates."""
    rng = random.Random(4)
    out = []
    for seq in range(3000):
        t = BASE + rng.choice([rng.randrange(40), rng.randrange(900)]) * HOUR + rng.choice([0, 0, 1, HOUR - 1, rng.randrange(HOUR)])
        title, user = ("busy" if seq % 2 else f"page {rng.randrange(60)}"), rng.choice(["a", "b", "c", "A", None, "d", "e"])
        summary = rng.choice(["", None, "RV spam", "  rv x", "rvx", "Undid revision 5", "reverted EDITS by b", "typo", "\trv x", "not rv x"])
        received = BASE + 2_000 * HOUR if rng.random() > 0.02 else t - 1
        out.append((seq, t if rng.random() > 0.02 else None, rng.choice(["#en", "#ko"]), title, user, rng.randrange(-2**31, 2**31),
                    summary, datetime.fromtimestamp(received / 1000, timezone.utc)))
    return out + out[::7]


def usable(rows):
    return [r for r in sorted(set(rows), key=lambda r: r[0]) if r[1] is not None and r[1] <= r[7].timestamp() * 1000]


def by_page(rows):
    out = defaultdict(list)
    for r in usable(rows):
        out[r[2], r[3]].append(r)
    return {page: sorted(edits, key=lambda r: (r[1], r[0])) for page, edits in out.items()}


def test_revert_network_equals_plain_python(spark, rows):
    reverts, on = Counter(), defaultdict(set)
    for page, edits in by_page(rows).items():
        for before, edit in zip(edits, edits[1:]):
            summary = (edit[6] or "").lstrip(" ").lower()
            if summary.startswith(("rv ", "undid revision", "reverted edits")) and None not in (edit[4], before[4]) and edit[4] != before[4]:
                reverts[edit[4], before[4]] += 1
                on[edit[4], before[4]].add(page)
    found = {tuple(r) for r in pages.revert_pairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(a, b, n, len(on[a, b]), reverts[b, a]) for (a, b), n in reverts.items()} and len(found) > 10


@pytest.mark.parametrize("least", [1, 3, 5])
def test_bursts_equal_plain_python(spark, rows, least):
    wanted = set()
    for (channel, title), edits in by_page(rows).items():
        starts = [0, *(i for i in range(1, len(edits)) if edits[i][1] - edits[i - 1][1] > HOUR), len(edits)]
        for part in (edits[a:b] for a, b in zip(starts, starts[1:])):
            editors = {r[4] for r in part} - {None}
            if len(editors) >= least:
                wanted.add((channel, title, part[0][1], part[-1][1] + HOUR, len(part), len(editors), sum(r[5] for r in part)))
    found = pages.edit_bursts(spark.createDataFrame(rows, SCHEMA), least_editors=least).selectExpr(
        "channel", "title", "unix_millis(start_at)", "unix_millis(end_at)", "edits", "editors", "bytes").collect()
    assert len(found) == len(wanted) >= 5 and set(map(tuple, found)) == wanted


def _week(t):
    day = datetime.fromtimestamp(t / 1000, timezone.utc).date()
    return day - timedelta(days=day.weekday())


def plain_retention(edits):
    weeks = defaultdict(set)
    for user, t in edits:
        weeks[user].add(_week(t))
    cohorts, active = Counter(min(w) for w in weeks.values()), Counter()
    for w in weeks.values():
        active.update((min(w), (x - min(w)).days // 7) for x in w)
    return {(c, later, n, cohorts[c], n / cohorts[c]) for (c, later), n in active.items()}


def test_retention_equals_plain_python_and_ignores_copies(spark, rows):
    edits = [r for r in usable(rows) if r[4]]
    wanted = plain_retention((r[4], r[1]) for r in edits)
    for part in (edits, edits + edits[:500]):
        assert {tuple(r) for r in reports.retention(spark.createDataFrame(part, SCHEMA)).collect()} == wanted
    assert {share for _, later, _, _, share in wanted if later == 0} == {1.0}


def test_reports_over_stored_edits(spark):
    tables = data_dir("odd")
    kept = Tables(spark, tables).session_edits(accepted_only=True).select("user", "ts_ms").collect()
    assert {tuple(r) for r in reports.editor_retention(spark, tables).collect()} == plain_retention(map(tuple, kept))
    edits = [tuple(r) for r in Tables(spark, tables).edits().select(*[c.split()[0] for c in SCHEMA.split(", ")]).collect()]
    edits = [(*r[:7], r[7].replace(tzinfo=timezone.utc) if r[7].tzinfo is None else r[7]) for r in edits]
    found = pages.page_edit_bursts(spark, tables).collect()
    wanted = 0
    for page_rows in by_page(edits).values():
        starts = [0, *(i for i in range(1, len(page_rows)) if page_rows[i][1] - page_rows[i - 1][1] > HOUR), len(page_rows)]
        wanted += sum(len({r[4] for r in page_rows[a:b]} - {None}) >= 3 for a, b in zip(starts, starts[1:]))
    assert len(found) == wanted
    assert pages.revert_network(spark, tables).where("user = undone_user or returned < 0").count() == 0
