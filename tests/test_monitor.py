"""The live job with its counters, open sessions and quarantine, also across a restart."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from editpulse import schema as S
from editpulse.config import JobConfig
from editpulse.functions.decode import edits_from_json, json_object
from editpulse.plans import jobs, reports, streams
from editpulse.plans.common import Tables
from editpulse.sinks import kafka_frame, stream_messages_to_kafka
from editpulse.streaming.monitor import LiveMonitor, written_messages
from tests.compare import data_dir
from tests.stream_rules import GAP, expected_sessions

BASE = 1704067200000  # 2024-01-01T00:00:00Z


def made_up_edits(spark, rows):
    """Edits from (seq, user, minute, received minute or None), all on one channel."""
    full = [(seq, None if minute is None else BASE + minute * 60_000, "#en.wikipedia", user, "T", 1, "", "u", False, False,
             False, False, False, False, None, received) for seq, user, minute, received in rows]
    schema = S.T.StructType([*S.EDIT.fields, S.T.StructField("_received", S.T.LongType())])
    return spark.createDataFrame(full, schema).withColumn(
        "received_at", F.timestamp_millis(F.lit(BASE) + F.col("_received") * 60_000)).drop("_received")


@pytest.fixture(scope="module")
def accepted(spark):
    """(seq, user, t, bytes) of the large-list edits that may enter sessions."""
    return [tuple(r) for r in Tables(spark, data_dir("sf0.01")).session_edits(accepted_only=True).select(
        "seq", "user", "ts_ms", "byte_diff").collect()]


def test_counters_equal_the_messages_also_after_a_restart(spark, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    config = JobConfig(codes=("en",))
    parts = [[(1, "ann", 0, 0), (2, "ann", 30, 30), (3, None, 31, 31), (4, "bob", None, 32), (5, "cy", 9000, 33)],
             [(6, "ann", 80, 80), (7, "dee", 500, 500)], [(8, "dee", 510, None), (9, "flush", 900, 900)]]
    emitted = 0
    for part in parts:
        made_up_edits(spark, part).write.mode("append").parquet(feed)
        monitor = LiveMonitor(spark, spark.readStream.schema(S.EDIT).parquet(feed), config, out)
        for query in monitor.queries:
            query.processAllAvailable()
        still_open = {(r.user, r.start_at) for r in monitor.open_sessions().collect()}
        monitor.stop()
        written = Counter(r.topic for r in written_messages(spark, out, config).collect())
        assert monitor.counters() == {"summaries": written["edits-summary"], "contents": written["edits-contents"]}
        closed = {(r.user, r.start_at) for r in spark.read.parquet(f"{out}/summary").collect()}
        assert not still_open & closed and len(still_open) + len(closed) == len({u for p in parts[:parts.index(part) + 1]
                                                                               for _, u, m, _ in p if u and m is not None and m < 9000})
        emitted += len(part)
        assert written["edits-contents"] == emitted
    assert {(r.user, r["count"]) for r in spark.read.parquet(f"{out}/summary").collect()} == {("ann", 3), ("dee", 2)}
    assert sorted(r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()) == ["future", "no_time", "no_user"]


def test_live_job_over_stored_edits(spark, accepted):
    tables = data_dir("sf0.01")
    rows = streams.live_edit_monitor_job(spark, tables).collect()
    assert sum(r.topic == "edits-contents" for r in rows) == Tables(spark, tables).large_list_edits().count()
    found = {(v["user"], v["start_at"]): (v["count"], v["bytes"])
             for v in (json.loads(r.value) for r in rows if r.topic == "edits-summary")}
    sessions, watermark = expected_sessions(accepted)
    wanted = {(user, _seconds(start)): (n, total) for user, start, last, n, total, certain in sessions
              if certain and last + GAP <= watermark}
    assert len(wanted) > 1000 and wanted.items() <= found.items()
    uncertain = {user for user, *_, certain in sessions if not certain}
    assert {user for user, _ in found.keys() - wanted.keys()} <= uncertain


def _seconds(t):
    import datetime
    return datetime.datetime.fromtimestamp(t // 1000, datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def test_contents_can_be_turned_off(spark):
    rows = streams.live_edit_monitor_job(spark, data_dir("sf0.001"), JobConfig(topic_contents=""))
    assert rows.where("topic <> 'edits-summary'").count() == 0 and rows.count() > 0


def test_active_sessions_are_those_not_emitted(spark, accepted):
    rows = streams.stream_active_sessions(spark, data_dir("sf0.01")).select(
        "user", F.unix_millis("start_at"), F.unix_millis("last_edit"), "count", "bytes").collect()
    sessions, watermark = expected_sessions(accepted)
    still_open = [s for s in sessions if s[2] + GAP > watermark]
    assert len(still_open) > 5
    assert {s[:5] for s in still_open if s[5]} <= set(map(tuple, rows))
    assert {r.user for r in rows} == {s[0] for s in still_open}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_report_equals_the_batch_report(spark, scale):
    found = streams.stream_quarantine_report(spark, data_dir(scale)).collect()
    wanted = reports.summary_quarantine_report(spark, data_dir(scale)).where("reason <> 'accepted'").collect()
    assert sorted(map(tuple, found)) == sorted((r.channel, r.reason, r["rows"]) for r in wanted)


def test_a_json_object_is_alone_and_may_repeat_a_key(spark):
    Tables(spark, "")  # applies the session settings
    texts = {'{"a":1}': True, ' {"a": {"b": []}} ': True, '{"a":1,"a":2}': True, '{"a":1},11]': False, '{"a":1} x': False,
             '{"a":1}{"b":2}': False, '[{"a":1}]': False, '"a"': False, "": False, '{"a":1': False}
    rows = spark.createDataFrame([(t,) for t in texts], "value string")
    assert {r.value: r.ok for r in rows.select("value", json_object().isNotNull().alias("ok")).collect()} == texts


def test_messages_that_are_no_edits_are_marked(spark):
    texts = {'{"seq":1,"user":"a","ts_ms":5}': True, '{"ts_ms":"x"}': False, '{"byte_diff":2147483648}': False, "nope": False,
             None: False, '{"seq":1} x': False, "{}": True}
    found = edits_from_json(spark.createDataFrame([(t,) for t in texts], "value string")).collect()
    assert {r.value: r.readable for r in found} == texts
    assert [(r.seq, r.user, r.ts_ms) for r in found if r.seq] == [(1, "a", 5)]


def test_topic_job_quarantines_what_it_cannot_use(spark, tmp_path, monkeypatch):
    # made-up messages; one is dated a century ahead, and the clock stands at minute 1000
    def message(seq, user, minute, channel="#en.wikipedia"):
        return seq, json.dumps({"seq": seq, "user": user, "ts_ms": None if minute is None else BASE + minute * 60_000,
                                "channel": channel, "byte_diff": 2})
    rows = [message(1, "ann", 0), message(2, "eve", 52_560_000), message(3, "ann", 59), (4, "broken {"), message(5, None, 1),
            message(6, "ann", None), message(7, "zoe", 2, "#other"), message(8, "flush", 999), (9, None)]
    folders = []
    monkeypatch.setattr(streams, "run_folder", lambda spark, job: folders.append(str(tmp_path / str(len(folders)))) or folders[-1])
    clock = F.timestamp_millis(F.lit(BASE + 60_000_000))
    results = [streams.topic_summary_job(spark, spark.createDataFrame(part, "seq long, value string"), ["#en.wikipedia"], clock).collect()
               for part in (rows, [r for r in rows if r[0] != 2])]
    assert results[0] == results[1] and [(r.user, r["count"], r.bytes) for r in results[0]] == [("ann", 2, 4)]
    reasons = Counter(r.reason for r in spark.read.parquet(f"{folders[0]}/quarantine").collect())
    assert reasons == {"unreadable": 2, "future": 1, "no_user": 1, "no_time": 1}


def test_topic_sink_without_a_broker(spark, monkeypatch):
    """The message frame, and the options that reach the writer."""
    messages = spark.sql("SELECT '{}' AS value, TIMESTAMP '2024-01-01 00:00:01.002' AS record_time, 't1' AS topic")
    record = kafka_frame(messages).first()
    assert (record.value, record.topic) == ("{}", "t1")
    assert [(h.key, bytes(h.value)) for h in record.headers] == [("record_time", b"1704067201002")]
    assert kafka_frame(messages.withColumn("record_time", F.lit(None).cast("timestamp"))).first().headers is None
    assert kafka_frame(messages, "t2").first().topic == "t2"

    given = {}

    class Writer:
        def __getattr__(self, call):
            def keep(*args, **kwargs):
                given[call] = {**given.get(call, {}), **kwargs} if kwargs else {**given.get(call, {}), args[0]: args[1:]} if args else True
                return self
            return keep

    monkeypatch.setattr(type(messages), "writeStream", property(lambda self: Writer()))
    config = JobConfig(kafka_bootstrap_servers="broker.example.org:9092", kafka_options={"compression.type": "zstd"})
    stream_messages_to_kafka(messages, config.kafka_producer_options(), "/cp", topic="t", trigger={"once": True})
    assert given["options"] == {
        "kafka.bootstrap.servers": "broker.example.org:9092", "kafka.max.request.size": "1048576",
        "kafka.transaction.timeout.ms": "900000", "kafka.compression.type": "zstd"}
    assert given["option"] == {"includeHeaders": ("true",), "checkpointLocation": ("/cp",)}
    assert given["format"] == {"kafka": ()} and given["trigger"] == {"once": True} and given["start"] is True


def test_settings_a_topic_writer_cannot_use_are_rejected():
    for wrong in ({"topic_summary": ""}, {"kafka_max_request_size": 0}, {"kafka_transaction_timeout_ms": -1}):
        with pytest.raises(ValueError):
            JobConfig(**wrong)
    with pytest.raises(ValueError):
        JobConfig().kafka_producer_options()


def test_topic_records_are_the_messages_of_the_backfill(spark):
    tables = data_dir("sf0.001")
    records = jobs.topic_output_records(spark, tables, JobConfig(topic_summary="s", topic_contents="c")).collect()
    counters = {r.counter: r.value for r in jobs.output_counters(spark, tables).collect()}
    assert Counter(r.topic for r in records) == {"s": counters["summaries"], "c": counters["contents"]}
    assert {r.key for r in records} == {None}
    times = {(r.value, r.time_header) for r in records}
    wanted = jobs.edit_monitor_job(spark, tables).select("value", F.unix_millis("record_time").cast("string")).collect()
    assert times == {tuple(r) for r in wanted}
