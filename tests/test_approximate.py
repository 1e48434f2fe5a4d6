"""Approximate reports stay within their stated error of the exact answer."""

from pyspark.sql import functions as F

from editpulse.plans import reports, sessions
from tests.compare import data_dir, duck


def _rank_ok(values, reported, q):
    """True if ``reported`` is a value whose rank lies within 1% of n of q * n."""
    n = len(values)
    tol = 0.01 * n
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return any(abs(r - q * n) <= tol + 1 for r in ranks)


def test_byte_diff_percentiles_within_rank_error(spark):
    tables = data_dir("sf0.01")
    got = {r["channel"]: r for r in reports.byte_diff_percentiles_by_channel(spark, tables).collect()}
    con = duck(tables)
    per_channel = {}
    rows = con.execute("SELECT channel, byte_diff FROM (SELECT DISTINCT * FROM edit_events)").fetchall()
    for channel, diff in rows:
        per_channel.setdefault(channel, []).append(diff)
    assert set(got) == set(per_channel)
    for channel, values in per_channel.items():
        values.sort()
        row = got[channel]
        assert row["edits"] == len(values)
        for col, q in (("p01", 0.01), ("p50", 0.5), ("p99", 0.99)):
            assert _rank_ok(values, row[col], q), (channel, col)


def test_session_length_percentiles_within_rank_error(spark):
    tables = data_dir("sf0.01")
    got = {r["measure"]: r for r in sessions.session_length_percentiles(spark, tables).collect()}
    totals = sessions._deduped_sessions(spark, tables).select(
        "count", F.floor((F.col("last_ms") - F.col("start_ms")) / 1000).alias("d")).collect()
    edits = sorted(r["count"] for r in totals)
    durations = sorted(r["d"] for r in totals)
    for measure, values in (("edits", edits), ("duration_s", durations)):
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(values, got[measure][col], q), (measure, col)


def test_hourly_active_users_within_five_percent(spark):
    tables = data_dir("sf0.01")
    got = {(r["channel"], r["hour"].replace(tzinfo=None)): r["active_users"]
           for r in reports.hourly_active_users_approx(spark, tables).collect()}
    con = duck(tables)
    exact = con.execute("""
        SELECT channel, epoch_ms((ts_ms // 3600000) * 3600000) AS hour, count(DISTINCT "user")
        FROM edit_events WHERE "user" IS NOT NULL AND ts_ms IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    for channel, hour, n in exact:
        assert abs(got[(channel, hour)] - n) <= max(1, 0.05 * n)

