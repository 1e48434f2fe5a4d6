"""Laws of the writing jobs: nothing lost, nothing written twice, counters match output."""

import os
from datetime import date

from pyspark.sql import functions as F

from editpulse.plans import feed, jobs, topics
from editpulse.plans.common import Tables
from editpulse.sources import feed as fd
from tests.compare import data_dir


def test_feed_ingest_covers_every_line_once(spark, tmp_path):
    t = Tables(spark, data_dir("odd"))
    edits_path, quarantine_path = str(tmp_path / "edits"), str(tmp_path / "quarantine")
    feed.ingest_feed(t.feed_lines(), edits_path, quarantine_path)
    edits = spark.read.parquet(edits_path)
    quarantine = spark.read.parquet(quarantine_path)
    assert edits.count() + quarantine.count() == t.feed_lines().count()
    assert edits.join(quarantine, "seq").count() == 0
    assert {r[0] for r in quarantine.select("reason").distinct().collect()} <= {
        fd.NO_MATCH, fd.DELTA_OUT_OF_RANGE}


def test_topic_ingest_covers_every_delivery(spark, tmp_path):
    records = Tables(spark, data_dir("odd")).topic_records()
    for topic in (topics.SUMMARY_TOPIC, topics.CONTENTS_TOPIC):
        messages_path, quarantine_path = str(tmp_path / topic / "m"), str(tmp_path / topic / "q")
        topics.ingest_topic(records, topic, messages_path, quarantine_path)
        delivered = spark.read.parquet(messages_path).agg(F.sum("deliveries")).first()[0]
        quarantined = spark.read.parquet(quarantine_path).count()
        assert delivered + quarantined == records.where(F.col("topic") == topic).count()


def test_backfill_rerun_replaces_partitions(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.01"))
    table, quarantine = str(tmp_path / "sessions"), str(tmp_path / "quarantine")
    jobs.backfill_sessions(t.edits(), t.large_list(), table, quarantine)
    first = spark.read.parquet(table).count()
    jobs.backfill_sessions(t.edits(), t.large_list(), table, quarantine)
    assert spark.read.parquet(table).count() == first
    assert os.path.isdir(os.path.join(table, "start_date=2024-03-15"))


def test_backfill_rerun_moves_a_session_to_the_day_before(spark, tmp_path):
    # made-up edits of user a: the one before midnight arrives after the first run
    edits = spark.sql("""
        SELECT user, unix_millis(t) AS ts_ms, t AS received_at, '#en.wikipedia' AS channel, 1 AS byte_diff
        FROM VALUES ('a', TIMESTAMP'2024-03-15 23:50:00'), ('a', TIMESTAMP'2024-03-16 00:30:00'),
                    ('b', TIMESTAMP'2024-03-18 12:00:00') AS edits(user, t)""")
    names = spark.sql("SELECT '#en.wikipedia' AS channel")
    table, quarantine = str(tmp_path / "sessions"), str(tmp_path / "quarantine")
    jobs.backfill_sessions(edits.where("received_at > '2024-03-16'"), names, table, quarantine)
    jobs.backfill_sessions(edits.where("user = 'a'"), names, table, quarantine)
    stored = spark.read.parquet(table).select("user", F.col("start_date").cast("string"), "count")
    assert sorted(map(tuple, stored.collect())) == [("a", "2024-03-15", 2), ("b", "2024-03-18", 1)]


def test_backfill_of_single_days_counts_no_edit_twice(spark, tmp_path):
    # made-up edits: user a goes on over midnight, user c without a pause for four days
    edits = spark.sql("""
        SELECT user, unix_millis(t) AS ts_ms, t AS received_at, '#en.wikipedia' AS channel, 1 AS byte_diff
        FROM VALUES ('a', TIMESTAMP'2024-03-15 23:50:00'), ('a', TIMESTAMP'2024-03-16 00:30:00'),
                    ('b', TIMESTAMP'2024-03-16 12:00:00') AS edits(user, t)
        UNION ALL
        SELECT 'c', unix_millis(t), t, '#en.wikipedia', 1
        FROM (SELECT explode(sequence(TIMESTAMP'2024-03-14 10:00:00', TIMESTAMP'2024-03-18 10:00:00', INTERVAL 50 MINUTES)) AS t)""")
    names = spark.sql("SELECT '#en.wikipedia' AS channel")
    table, quarantine = str(tmp_path / "sessions"), str(tmp_path / "quarantine")

    def stored():
        return sorted(map(tuple, spark.read.parquet(table).select("user", F.col("start_date").cast("string"), "count").collect()))

    jobs.backfill_sessions(edits, names, table, quarantine)
    whole = stored()
    assert whole == [("a", "2024-03-15", 2), ("b", "2024-03-16", 1), ("c", "2024-03-14", 116)]
    for day in (14, 15, 16, 17):
        jobs.backfill_sessions(edits, names, table, quarantine, days=(date(2024, 3, day), date(2024, 3, day)))
        assert stored() == whole
    jobs.backfill_sessions(edits.where("user <> 'b'"), names, table, quarantine, days=(date(2024, 3, 16), date(2024, 3, 17)))
    assert stored() == [whole[0], whole[2]]


def test_guard_stores_the_quarantine_and_sessions_of_accepted_edits(spark, tmp_path):
    from editpulse.plans import records
    edits = Tables(spark, data_dir("odd")).edits()
    marked = records.guard_before_sessions(edits, str(tmp_path))
    assert marked.count() == edits.count()
    side = spark.read.parquet(str(tmp_path / "edits" / "accepted=false"))
    assert side.count() == marked.where("reason is not null").count() > 0
    in_sessions = spark.read.parquet(str(tmp_path / "sessions")).agg(F.sum("count")).first()[0]
    assert in_sessions == marked.where("accepted and user is not null").count()


def test_counters_equal_messages_written(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.01"))
    run = jobs.run_monitor_backfill(t.edits(), t.large_list(), str(tmp_path / "out"))
    written = {r["topic"]: r["count"] for r in
               spark.read.parquet(run.output).groupBy("topic").count().collect()}
    assert written == {"edits-summary": run.summaries, "edits-contents": run.contents}


def test_channel_mix_matches_sessions_and_sums_to_one(spark):
    from editpulse.plans import sessions
    tables = data_dir("sf0.01")
    mix = sessions.session_channel_mix(spark, tables)
    plain = sessions.session_summary_deduped(spark, tables).select("user", "start_at", "count")
    assert mix.select("user", "start_at", "count").exceptAll(plain).count() == 0
    assert plain.exceptAll(mix.select("user", "start_at", "count")).count() == 0
    off = mix.select(F.aggregate(F.map_values("channel_shares"), F.lit(0.0), lambda a, x: a + x).alias("s")) \
        .where(F.abs(F.col("s") - 1.0) > 1e-9)
    assert off.count() == 0
