"""Hand-built edits that hit the edges: gap boundaries, disorder, bridging, 64-bit sums.

All rows here are made up for the test.
"""

import json
import os

import pytest
from pyspark.sql import functions as F

from editpulse import schema as S
from editpulse.functions.encode import contents_value, summary_value
from editpulse.operators import sessions as ses
from editpulse.operators.contents import edit_contents, latest_edit
from editpulse.operators.intervals import merge_intervals
from editpulse.operators.select import select_channels, union_feeds, with_keys
from editpulse.operators.watermark import with_prior_max
from editpulse.sources import feed as fd
from editpulse.sources.tables import SchemaMismatch, read_edits

BASE = 1704067200000  # 2024-01-01T00:00:00Z

# seq, user, offset_ms, code, byte_diff
GOLDEN = [
    (1, "ann", 0, "en", 10),
    (2, "ann", 120000, "ko", -4),
    (3, "bob", 130000, "en", 7),
    (4, "ann", 420000, "en", 1),          # exactly one gap later: merges
    (5, "bob", 430001, "en", 2),          # one gap plus 1 ms: splits
    (6, "cy", 500000, "ko", 5),
    (7, "cy", 499500, "ko", 3),           # out of order by less than a second
    (8, "dee", 600000, "en", 2147483647),
    (9, "dee", 900500, "en", 2147483647),
    (10, "dee", 899900, "en", 1),         # bridges both; the sum needs 64 bits
    (11, "eve", 900600, "de", 9),         # channel not selected
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(seq, BASE + off, f"#{code}.wikipedia", user, f"Page {seq}", delta, f"edit {seq}",
             f"https://{code}.example.org/diff/{seq}", False, False, False, False, False, False, None)
            for seq, user, off, code, delta in GOLDEN]
    return spark.createDataFrame(rows, S.EDIT).withColumn(
        "received_at", F.timestamp_millis(F.col("ts_ms") + 500))


def _summary(df):
    return {(r["user"], r["start_ms"]): (r["last_ms"], r["count"], r["bytes"], r.asDict().get("last_seq_ms"))
            for r in df.collect()}


def test_sessions_of_the_small_workload(golden):
    edits = with_keys(select_channels(golden, ["en", "ko"]))
    got = _summary(ses.session_totals(edits, 5, last_arrival=True))
    g = 300000
    assert {k: (v[0] - k[1] + g, v[1], v[2]) for k, v in got.items()} == {
        ("ann", BASE + 0): (720000, 3, 7),
        ("bob", BASE + 130000): (300000, 1, 7),
        ("bob", BASE + 430001): (300000, 1, 2),
        ("cy", BASE + 499500): (300500, 2, 8),
        ("dee", BASE + 600000): (600500, 3, 4294967295),
    }
    # the original aggregate's start: time of the last-arrived edit
    assert {k[0] + str(k[1] - BASE): v[3] - BASE for k, v in got.items()} == {
        "ann0": 420000, "bob130000": 130000, "bob430001": 430001, "cy499500": 499500,
        "dee600000": 899900}


def test_sessions_do_not_depend_on_row_order(golden):
    edits = with_keys(select_channels(golden, ["en", "ko"]))
    shuffled = edits.orderBy(F.rand(7)).repartition(5)
    assert _summary(ses.session_totals(edits, 5)) == _summary(ses.session_totals(shuffled, 5))


def test_cells_agree_with_session_window(golden):
    edits = with_keys(golden).withColumn("event_time", F.timestamp_millis("ts_ms"))
    windowed = (edits.groupBy("user", F.session_window("event_time", "5 minutes"))
                .agg(F.min("ts_ms").alias("start_ms"), F.count(F.lit(1)).alias("count"))
                .select("user", "start_ms", "count"))
    cells = ses.session_totals(edits, 5).select("user", "start_ms", "count")
    assert sorted(windowed.collect()) == sorted(cells.collect())


def test_contents_and_latest_edit(golden):
    kept = select_channels(golden, ["en", "ko"])
    assert edit_contents(kept).count() == 10
    assert sorted(r["seq"] for r in latest_edit(kept).collect()) == [4, 5, 7, 10]


def test_messages(golden, spark):
    edits = with_keys(select_channels(golden, ["en", "ko"]))
    cy = ses.session_summary(edits, 5).where(F.col("user") == "cy")
    value = cy.select(summary_value().alias("v")).first()["v"]
    assert json.loads(value) == {"user": "cy", "start_at": "2024-01-01T00:08:19Z", "count": 2, "bytes": 8}
    assert list(json.loads(value)) == ["user", "start_at", "count", "bytes"]
    edit2 = edit_contents(golden.where("seq = 2")).select(contents_value().alias("v")).first()["v"]
    assert json.loads(edit2) == {
        "user": "ann", "created_at": "2024-01-01T00:02:00Z", "title": "Page 2",
        "channel": "#ko.wikipedia", "summaries": "edit 2", "url": "https://ko.example.org/diff/2"}
    nulls = spark.createDataFrame([(None, None, None, None, None, None)],
                                  "user string, created_at timestamp, title string, channel string, "
                                  "summaries string, url string")
    assert json.loads(nulls.select(contents_value().alias("v")).first()["v"]) == {
        k: None for k in ["user", "created_at", "title", "channel", "summaries", "url"]}


def test_union_keeps_duplicates(golden):
    merged = union_feeds(golden.where("seq <= 3"), golden.where("seq <= 2"))
    assert merged.count() == 5


def test_empty_channel_list_is_an_error(golden):
    with pytest.raises(ValueError):
        select_channels(golden, [])
    assert select_channels(golden, ["en", "en"]).count() == select_channels(golden, ["en"]).count()


# Feed lines made up for the test; the second has a comment with brackets and a bullet.
FEED = [
    (1, "[[Seoul]] M https://en.example.org/diff/1 * ann * (+12) fix typo", ("Seoul", "ann", 12, "fix typo")),
    (2, "[[서울]]  https://ko.example.org/diff/2 * 192.0.2.7 * (-40) see [[한강]] * (1)",
     ("서울", "192.0.2.7", -40, "see [[한강]] * (1)")),
    (3, "[[Talk:Spark]] !N https://en.example.org/diff/3 * Bo B * (0)", ("Talk:Spark", "Bo B", 0, "")),
    (4, "[[Big]] M https://en.example.org/diff/4 * ann * (+99999999999) overflow", None),
    (5, "server notice", None),
    (6, "[[Cut]] M https://en.example.org/diff/6 * ann * (+1", None),
    (7, "[[X]] M u * a * (+1) tail\n", None),
]


def test_decode_feed_lines(spark):
    lines = spark.createDataFrame([(seq, BASE, "#en.wikipedia", line) for seq, line, _ in FEED], S.FEED_LINE)
    parsed = {r["seq"]: r for r in fd.parse_feed_lines(lines).collect()}
    for seq, _, want in FEED:
        r = parsed[seq]
        if want is None:
            assert r["outcome"] != "ok", seq
        else:
            assert (r["title"], r["user"], r["byte_diff"], r["summary"]) == want
    assert parsed[4]["outcome"] == "delta_out_of_range"
    assert parsed[5]["outcome"] == "no_match"
    edits, quarantine = fd.split_feed(lines)
    assert edits.count() + quarantine.count() == len(FEED)


def test_prior_max_matches_brute_force(spark):
    # event times in arrival order, with repeated seq and disorder
    rows = [(1, 50), (2, 10), (2, 10), (3, 70), (4, 20), (5, 5), (6, 90), (7, 80), (8, 1), (9, 100)]
    df = spark.createDataFrame(rows, "seq long, ts_ms long")
    for chunk in (1, 2, 3, 64):
        got = sorted((r["seq"], r["ts_ms"], r["prior_max_ms"]) for r in with_prior_max(df, chunk=chunk).collect())
        want = sorted((s, t, max([u for v, u in rows if v < s], default=None)) for s, t in rows)
        assert got == want, chunk


def test_interval_merge_any_split_equals_whole(spark):
    # pieces [start, end] of two users; 30-35 touches 35-40, and a chain 1-5, 4-9, 9-12
    pieces = [("a", 1, 5, 1), ("a", 4, 9, 2), ("a", 9, 12, 3), ("a", 20, 25, 4), ("a", 30, 35, 5),
              ("a", 35, 40, 6), ("b", 1, 100, 7), ("b", 2, 3, 8), ("b", 101, 102, 9)]
    df = spark.createDataFrame(pieces, "user string, start_ms long, end_ms long, count long")
    whole = merge_intervals(df, ["user"], sums=("count",))
    got = sorted(tuple(r) for r in whole.select("user", "start_ms", "end_ms", "count").collect())
    assert got == [("a", 1, 12, 6), ("a", 20, 25, 4), ("a", 30, 40, 11), ("b", 1, 100, 15), ("b", 101, 102, 9)]
    sliced = merge_intervals(df, ["user"], sums=("count",), slice_by=F.floor(F.col("start_ms") / 7))
    assert sorted(tuple(r) for r in sliced.select("user", "start_ms", "end_ms", "count").collect()) == got


def test_missing_user_column_fails(spark, tmp_path):
    path = os.path.join(str(tmp_path), "no_user.parquet")
    spark.createDataFrame([(1, 2)], "seq long, ts_ms long").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="channel|user"):
        read_edits(spark, path)
    typed = os.path.join(str(tmp_path), "typed.parquet")
    spark.range(1).select(*[F.lit(None).cast("string" if f.name == "byte_diff" else f.dataType).alias(f.name)
                            for f in S.EDIT.fields]).write.parquet(typed)
    with pytest.raises(SchemaMismatch, match="byte_diff"):
        read_edits(spark, typed)


def test_live_job_on_golden_edits(spark, golden, tmp_path):
    from editpulse.config import JobConfig
    from editpulse.streaming.jobs import accepted_edits, start_monitor
    from editpulse.streaming.metrics import CounterListener

    feed_dir = os.path.join(str(tmp_path), "feed")
    out = os.path.join(str(tmp_path), "out")
    golden.write.parquet(feed_dir)
    stream = spark.readStream.schema(S.EDIT).parquet(feed_dir)
    config = JobConfig(codes=("en", "ko"), gap_minutes=5)
    queries = start_monitor(spark, stream, config, out)
    listener = CounterListener()
    for q in queries:
        q.processAllAvailable()
    # a far-later edit of another user moves the watermark past every golden session
    sentinel = golden.where("seq = 1").select(
        F.lit(99).cast("long").alias("seq"), F.lit(BASE + 9_000_000).cast("long").alias("ts_ms"),
        *[c for c in golden.columns if c not in ("seq", "ts_ms", "user", "received_at")],
        F.lit("flush").alias("user"), F.timestamp_millis(F.lit(BASE + 9_000_500)).alias("received_at"))
    sentinel.select(*golden.columns).write.mode("append").parquet(feed_dir)
    for q in queries:
        q.processAllAvailable()
        q.processAllAvailable()
        listener.poll(q)
        q.stop()
    summary = spark.read.parquet(os.path.join(out, "summary"))
    contents = spark.read.parquet(os.path.join(out, "contents"))
    assert sorted((r["user"], r["count"], r["bytes"]) for r in summary.collect()) == [
        ("ann", 3, 7), ("bob", 1, 2), ("bob", 1, 7), ("cy", 2, 8), ("dee", 3, 4294967295)]
    assert contents.count() == 11
    quarantine = spark.read.schema("seq long, reason string").parquet(os.path.join(out, "quarantine"))
    expected = accepted_edits(golden, ["#en.wikipedia", "#ko.wikipedia"])[1].select("seq", "reason")
    assert sorted(quarantine.collect(), key=str) == sorted(expected.collect(), key=str)
    assert listener.total("summaries") == 5
    assert listener.total("contents") == 11


def test_edits_without_receipt_time_are_held_against_the_clock(spark, golden):
    from editpulse.streaming.jobs import accepted_edits

    edit = golden.where("seq = 1").withColumn("received_at", F.lit(None).cast("timestamp"))
    ahead = edit.withColumn("seq", F.lit(2).cast("long")).withColumn("ts_ms", F.lit(BASE * 3).cast("long"))
    accepted, quarantined = accepted_edits(edit.union(ahead), ["#en.wikipedia", "#ko.wikipedia"])
    assert [r["seq"] for r in accepted.collect()] == [1]
    assert [(r["seq"], r["reason"]) for r in quarantined.collect()] == [(2, "future")]


@pytest.mark.parametrize("store", ["default", "rocksdb"])
def test_restart_keeps_open_sessions(spark, golden, tmp_path, store):
    from editpulse.config import JobConfig, state_store_conf
    from editpulse.streaming.jobs import start_monitor

    feed_dir = os.path.join(str(tmp_path), "feed")
    out = os.path.join(str(tmp_path), "out")
    config = JobConfig(codes=("en", "ko"), gap_minutes=5, topic_contents="", state_store=store)
    previous = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    try:
        golden.where("seq <= 5").write.parquet(feed_dir)
        first = start_monitor(spark, spark.readStream.schema(S.EDIT).parquet(feed_dir), config, out)
        for q in first:
            q.processAllAvailable()
            q.stop()
        # nothing is closed yet: the newest edit is within one gap of every session
        golden.where("seq > 5").write.mode("append").parquet(feed_dir)
        sentinel = golden.where("seq = 1").selectExpr(
            "99L AS seq", f"{BASE + 9_000_000}L AS ts_ms",
            *[c for c in golden.columns if c not in ("seq", "ts_ms")]).withColumn("user", F.lit("flush")) \
            .withColumn("received_at", F.timestamp_millis(F.lit(BASE + 9_000_500)))
        sentinel.select(*golden.columns).write.mode("append").parquet(feed_dir)
        second = start_monitor(spark, spark.readStream.schema(S.EDIT).parquet(feed_dir), config, out)
        for q in second:
            q.processAllAvailable()
            q.processAllAvailable()
            q.stop()
    finally:
        key = "spark.sql.streaming.stateStore.providerClass"
        spark.conf.set(key, previous or state_store_conf("default")[key])
    summary = spark.read.parquet(os.path.join(out, "summary"))
    assert sorted((r["user"], r["count"], r["bytes"]) for r in summary.collect()) == [
        ("ann", 3, 7), ("bob", 1, 2), ("bob", 1, 7), ("cy", 2, 8), ("dee", 3, 4294967295)]


def test_decode_line_holding_the_group_separator(spark):
    # made-up line whose comment holds a NUL character
    line = "[[T]] M https://en.example.org/diff/9 * ann * (+5) odd \u0000 text"
    lines = spark.createDataFrame([(1, BASE, "#en.wikipedia", line)], S.FEED_LINE)
    r = fd.parse_feed_lines(lines).first()
    assert (r["outcome"], r["title"], r["user"], r["byte_diff"], r["summary"], r["diff_url"]) == (
        "ok", "T", "ann", 5, "odd \u0000 text", "https://en.example.org/diff/9")


def test_feeds_of_a_channel_layout_are_read_separately(spark, golden, tmp_path):
    from editpulse.plans.records import is_partitioned_by
    from editpulse.sources.tables import read_edits as read
    path = str(tmp_path / "edit_events.parquet")
    golden.write.partitionBy("channel").parquet(path)
    assert is_partitioned_by(spark, path, "channel")
    feeds = union_feeds(*[read(spark, path).where(F.col("channel") == c)
                          for c in ["#en.wikipedia", "#ko.wikipedia"]])
    assert feeds.count() == 10


def test_channel_mix_of_sessions(golden):
    from editpulse.plans.sessions import channel_mix
    edits = with_keys(select_channels(golden, ["en", "ko"]))
    mix = {r["user"] + str(r["count"]): dict(r["channel_shares"])
           for r in channel_mix(edits, 5).collect()}
    assert mix["ann3"] == pytest.approx({"#en.wikipedia": 2 / 3, "#ko.wikipedia": 1 / 3})
    assert mix["cy2"] == {"#ko.wikipedia": 1.0}
    assert mix["dee3"] == {"#en.wikipedia": 1.0}


def test_a_hundred_channels_take_part_in_sessions(spark):
    from editpulse.plans.sessions import channel_mix
    # made-up edits of one user, a minute apart, each in a channel of its own
    edits = spark.range(100).selectExpr(
        "'ann' AS user", "id * 60000 AS ts_ms", "concat('#c', id) AS channel", "1 AS byte_diff")
    (session,) = channel_mix(edits, 5).collect()
    assert session["count"] == 100
    assert session["channel_shares"] == {f"#c{i}": 0.01 for i in range(100)}
