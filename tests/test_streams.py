"""Session streams against batch sessions, within what a watermark may drop.

A stream emits a session once the watermark passes its end, and drops an
edit whose session window closed before it arrived.  So the stream must
equal the batch sessions of accepted edits that end at or before the final
watermark, except for users with an edit listed as late.
"""

from pyspark.sql import functions as F

from editpulse.functions.channels import names_for_codes
from editpulse.operators import sessions as ses
from editpulse.operators.select import with_keys
from editpulse.operators.watermark import late_rows, with_prior_max
from editpulse.plans import streams
from editpulse.plans.common import Tables
from editpulse.schema import EDIT
from editpulse.streaming.replay import READ_OPTIONS, ensure_folder, median, replay
from editpulse.streaming.tables import newest_rows, store_changes
from tests.compare import data_dir


def _expected(spark, tables, accepted, gap_minutes):
    final_wm = accepted.agg(F.max("ts_ms")).first()[0] - 1000
    late = late_rows(with_prior_max(accepted.select("seq", "user", "ts_ms"), chunk=1 << 12),
                     ses.gap_ms(gap_minutes), 1000).select("user").distinct()
    batch = ses.session_summary(accepted, gap_minutes).where(
        F.unix_millis("end_at") <= F.lit(final_wm))
    return batch.join(late, "user", "left_anti"), late


def _accepted(t: Tables, names):
    edits = with_keys(t.edits().where(F.col("channel").isin(names)))
    return edits.where(F.timestamp_millis("ts_ms") <= F.col("received_at"))


def _assert_within_late_users(got, expected, late):
    got = got.join(late, "user", "left_anti").select("user", "start_at", "count", "bytes")
    want = expected.select("user", "start_at", "count", "bytes")
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0
    assert want.count() > 0


def test_session_summary_job_matches_batch(spark):
    tables = data_dir("sf0.01")
    t = Tables(spark, tables)
    names = sorted(r[0] for r in t.large_list().collect())
    expected, late = _expected(spark, tables, _accepted(t, names), 60)
    got = streams.session_summary_job(spark, tables)
    _assert_within_late_users(got, expected, late)
    # every message carries its session as JSON and the session end minus 1 ms
    bad = got.where(F.get_json_object("value", "$.count").cast("long") != F.col("count"))
    assert bad.count() == 0


def test_small_workload_stream_matches_batch(spark):
    tables = data_dir("odd")
    t = Tables(spark, tables)
    expected, late = _expected(spark, tables, _accepted(t, names_for_codes(["en", "ko"])), 5)
    _assert_within_late_users(streams.stream_session_summary_en_ko(spark, tables), expected, late)


def test_restart_equals_uninterrupted_run(spark):
    tables = data_dir("sf0.01")
    t = Tables(spark, tables)
    names = sorted(r[0] for r in t.large_list().collect())
    expected, late = _expected(spark, tables, _accepted(t, names), 60)
    got = streams.edit_monitor_restart(spark, tables)
    _assert_within_late_users(got, expected, late)
    # no session is written twice across the two runs
    assert got.groupBy("user", "start_at").count().where("count > 1").count() == 0


def test_late_drop_report_totals(spark):
    report = streams.stream_late_drop_report(spark, data_dir("sf0.01"))
    rows = report.orderBy("batch_id").collect()
    assert rows, "the stream ran no batch"
    assert all(r["dropped_rows"] >= 0 for r in rows)
    assert sum(r["input_rows"] for r in rows) == Tables(spark, data_dir("sf0.01")).edits().count()


def test_late_edits_of_one_user_are_counted_one_by_one(spark, tmp_path, monkeypatch):
    # made-up edits; four of user a arrive long after their session closed
    hour = 3_600_000
    offsets = [("a", 0), ("b", 5 * hour), ("b", 6 * hour), ("b", 7 * hour),
               ("a", 1000), ("a", 1000), ("a", 2000), ("a", 3000), ("b", 8 * hour), ("b", 9 * hour)]
    edits = spark.createDataFrame(
        [(i, 1704067200000 + at, "#en.wikipedia", user, "T", 1, "", "u", False, False, False, False,
          False, False, None) for i, (user, at) in enumerate(offsets)], EDIT).withColumn(
              "received_at", F.timestamp_millis(F.lit(1704067200000 + 10 * hour)))
    monkeypatch.setattr(Tables, "edits", lambda self: edits)
    monkeypatch.setattr(Tables, "large_list_names", lambda self: ["#en.wikipedia"])
    rows = streams.stream_late_drop_report(spark, str(tmp_path)).orderBy("batch_id").collect()
    assert rows[-1]["total_dropped"] == sum(r["dropped_rows"] for r in rows) == 4


def test_replay_reads_the_table_once_and_hands_over_slices_in_order(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    def read(seq):
        reads.add(1)
        return seq

    counted = F.udf(read, "long").asNondeterministic()
    table = spark.range(1000).select(((F.col("id") * 7) % 1000).alias("seq")).withColumn("copy", counted("seq"))
    folder, seen = str(tmp_path / "input"), []
    ensure_folder(spark, folder)
    replay(table, "seq", folder, 5, lambda _: seen.append(
        sorted(r.copy for r in spark.read.schema("copy long").parquet(folder).collect())))
    assert len(seen) == 5 and seen[-1] == list(range(1000))
    assert all(rows == list(range(len(rows))) for rows in seen) and all(len(a) < len(b) for a, b in zip(seen, seen[1:]))
    assert reads.value == 1000


def test_large_tables_get_larger_slices_not_more_of_them(spark, tmp_path):
    assert [streams.slices_of(rows) for rows in (0, 10, 5_000_000)] == [(4, 1), (4, 1), (5, 1)]
    for rows in (18_000_000, 108_000_000, 10**10):
        slices, files = streams.slices_of(rows)
        assert slices <= 12 and slices * files * streams.FILE_ROWS >= rows
    folder, sizes = str(tmp_path / "input"), []
    ensure_folder(spark, folder)
    stream = spark.readStream.schema("seq long").options(**READ_OPTIONS).parquet(folder)
    query = stream.writeStream.foreachBatch(lambda batch, _: sizes.append(sorted(r.seq for r in batch.collect()))).option(
        "checkpointLocation", str(tmp_path / "checkpoint")).start()
    try:
        replay(spark.range(1000).toDF("seq"), "seq", folder, 4, lambda _: query.processAllAvailable(), files=3)
    finally:
        query.stop()
    assert len(sizes) == 4 and sum(sizes, []) == list(range(1000))


def test_state_of_a_stream_has_no_more_parts_than_cores_can_use(spark, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert _scripted(spark, str(tmp_path / "run"), [[("a", 0, 500)], [("b", 9_000_000, 9_000_500)]], guard=True) == {"a": 1}
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [p for p in (tmp_path / "run" / "cp" / "state" / "0").iterdir() if p.name.isdigit()]
    assert 0 < len(parts) <= max(12, spark.sparkContext.defaultParallelism)


def test_median_is_exact(spark):
    for values in ([5], [1, 9], [3, 3, 3], [-7, 0, 10**12], list(range(0, 12_800, 128))):
        rows = spark.createDataFrame([(v,) for v in values], "seq long")
        assert median(rows, "seq") == sorted(values)[(len(values) - 1) // 2]


def test_changes_leave_earlier_batches_as_they_are(spark, tmp_path):
    path = str(tmp_path / "latest")
    store = store_changes(path)
    store(spark.createDataFrame([("a", 1), ("b", 2)], "user string, seq long"), 0)
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "latest" / "batch_id=0").iterdir()}
    for _ in range(2):  # a retried batch changes nothing
        store(spark.createDataFrame([("a", 3)], "user string, seq long"), 1)
    assert {p: p.stat().st_mtime_ns for p in (tmp_path / "latest" / "batch_id=0").iterdir()} == files
    newest = newest_rows(spark.read.parquet(path), "user", "seq").select("user", "seq")
    assert sorted(map(tuple, newest.collect())) == [("a", 3), ("b", 2)]


def _scripted(spark, tmp, batches, guard: bool, listener=None):
    """Run a 5-minute session stream over input files written one by one."""
    import os

    from pyspark.sql import types as T

    from editpulse import schema as S
    from editpulse.streaming import jobs as live
    feed, out = os.path.join(tmp, "feed"), os.path.join(tmp, "out")
    os.makedirs(feed)
    stream = spark.readStream.schema(S.EDIT).parquet(feed)
    if guard:
        edits, _ = live.accepted_edits(stream, ["#en.wikipedia"])
    else:
        edits = stream
    q = live.start_file_sink(live.session_stream(edits, 5), out, os.path.join(tmp, "cp"), "scripted")
    base = 1704067200000
    for i, batch in enumerate(batches):
        # made-up edits: (user, offset_ms, received offset_ms)
        rows = [(i * 100 + k, base + off, "#en.wikipedia", user, "T", 1, "", "u", False, False,
                 False, False, False, False, None, base + recv) for k, (user, off, recv) in enumerate(batch)]
        schema = T.StructType(S.EDIT.fields[:-1] + [T.StructField("received_at", T.TimestampType()),
                                                      T.StructField("_recv", T.LongType())])
        df = spark.createDataFrame(rows, schema).withColumn(
            "received_at", F.timestamp_millis("_recv")).drop("_recv")
        df.write.mode("append").parquet(feed)
        q.processAllAvailable()
    q.processAllAvailable()
    if listener is not None:
        listener.poll(q)
    q.stop()
    return {r["user"]: r["count"] for r in spark.read.parquet(out).collect()}


def test_future_row_without_guard_loses_valid_edits(spark, tmp_path):
    century = 100 * 365 * 86_400_000
    batches = [[("a", 0, 500), ("f", century, 600)], [("a", 1000, 1500)], [("a", 2000, 2500)],
               [("flush", 9_000_000, 9_000_500)]]
    unguarded = _scripted(spark, str(tmp_path / "unguarded"), batches, guard=False)
    guarded = _scripted(spark, str(tmp_path / "guarded"), batches, guard=True)
    assert unguarded.get("a") == 1
    assert guarded["a"] == 3


def test_late_rows_are_dropped_and_counted(spark, tmp_path):
    from editpulse.streaming.metrics import CounterListener
    listener = CounterListener()
    batches = [[("a", 0, 500), ("c", 1_000_000, 1_000_500)], [("c", 1_000_001, 1_000_501)],
               [("a", 100_000, 1_000_600), ("near", 900_000, 1_000_600), ("old", 600_000, 1_000_600),
                ("c", 650_000, 1_000_600)],
               [("flush", 9_000_000, 9_000_500)]]
    counts = _scripted(spark, str(tmp_path / "late"), batches, guard=True, listener=listener)
    assert counts == {"a": 1, "c": 2, "near": 1}
    assert sum(b["dropped_rows"] for b in listener.batches) == 3


def test_contents_stream_keeps_late_rows(spark, tmp_path):
    import os

    from editpulse import schema as S
    from editpulse.streaming import jobs as live
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    os.makedirs(feed)
    q = live.start_file_sink(live.contents_messages(spark.readStream.schema(S.EDIT).parquet(feed)),
                             out, str(tmp_path / "cp"), "contents-late")
    base = 1704067200000
    for i, off in enumerate([9_000_000, 9_000_001, 0]):
        # made-up edit of user a; the last one arrives two and a half hours late
        row = [(i, base + off, "#en.wikipedia", "a", "T", 1, "", "u", False, False, False, False,
                False, False, None)]
        spark.createDataFrame(row, S.EDIT).write.mode("append").parquet(feed)
        q.processAllAvailable()
    q.stop()
    assert spark.read.parquet(out).count() == 3


def test_summary_job_quarantines_keyless_and_future_rows(spark):
    from editpulse.plans import reports
    tables = data_dir("odd")
    t = Tables(spark, tables)
    names = sorted(r[0] for r in t.large_list().collect())
    run, _ = streams._run_session_job(spark, tables, "quarantine-check", names, 60)
    side = spark.read.parquet(run.folder("quarantine"))
    got = {(r["reason"]): r["count"] for r in side.groupBy("reason").count().collect()}
    report = reports.summary_quarantine_report(spark, tables).where("reason != 'accepted'")
    want = {r["reason"]: r["n"] for r in report.groupBy("reason").agg(F.sum("rows").alias("n")).collect()}
    assert got == want and sum(want.values()) > 0
