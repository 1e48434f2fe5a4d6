"""Batch jobs of the edit monitor: both outputs in backfill mode, and backfill tables.

The live job reads the merged feed once and fans it out to the session
summary branch and the per-edit contents branch.  In backfill mode the same
happens over stored edits: the kept edits are read once and persisted, both
branches are counted as they are written (the ``summaries`` and
``contents`` counters), and the two message sets go out in one write with a
``topic`` column, so a Kafka sink routes each row to its topic and a folder
sink partitions by topic.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from editpulse.config import JobConfig, run_folder
from editpulse.functions.channels import keep_channels
from editpulse.functions.encode import contents_value, session_record_time, summary_value
from editpulse.functions.time import MS_PER_DAY, millis_to_time
from editpulse.operators import sessions as ses
from editpulse.operators.select import guard_future_events, with_keys
from editpulse.plans.common import Tables
from editpulse.sinks import kafka_frame, write_messages_to_kafka, write_table
from editpulse.streaming.tables import child_names

MESSAGE_COLUMNS = ["topic", "value", "record_time"]


def summary_branch(edits: DataFrame, gap_minutes: int, topic: str) -> DataFrame:
    """Summary messages of the sessions of accepted edits (keyed, not future-dated)."""
    accepted = with_keys(edits).where(millis_to_time("ts_ms") <= F.col("received_at"))
    sessions = ses.session_summary(accepted, gap_minutes)
    return sessions.select(
        F.lit(topic).alias("topic"),
        summary_value().alias("value"),
        session_record_time().alias("record_time"))


def contents_branch(edits: DataFrame, topic: str) -> DataFrame:
    """One contents message per edit, copies, late rows and nulls included."""
    return edits.select(
        F.lit(topic).alias("topic"),
        contents_value(created_at=millis_to_time("ts_ms"), summaries="summary", url="diff_url")
        .alias("value"),
        millis_to_time("ts_ms").alias("record_time"))


@dataclass
class MonitorRun:
    """Where a backfill run wrote its messages and how many each branch emitted."""

    output: str
    summaries: int
    contents: int


def run_monitor_backfill(edits: DataFrame, channel_names: DataFrame, output: str,
                         config: JobConfig = JobConfig()) -> MonitorRun:
    """Run both branches over stored edits and write their messages.

    ``output`` is a folder (Parquet partitioned by topic) unless the config
    names Kafka brokers.  An empty contents topic turns that branch off.
    """
    kept = keep_channels(edits, channel_names).select(
        "seq", "ts_ms", "channel", "user", "title", "byte_diff", "summary", "diff_url", "received_at")
    shared = kept.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counted_summary = Observation("summaries")
        branches = [summary_branch(shared, config.gap_minutes, config.topic_summary)
                    .observe(counted_summary, F.count(F.lit(1)).alias("n"))]
        counted_contents = None
        if config.topic_contents:
            counted_contents = Observation("contents")
            branches.append(contents_branch(shared, config.topic_contents)
                            .observe(counted_contents, F.count(F.lit(1)).alias("n")))
        messages = branches[0] if len(branches) == 1 else branches[0].unionByName(branches[1])
        if config.kafka_bootstrap_servers:
            write_messages_to_kafka(messages, config.kafka_producer_options())
        else:
            write_table(messages, output, partition_by="topic")
        return MonitorRun(
            output=output,
            summaries=int(counted_summary.get["n"]),
            contents=int(counted_contents.get["n"]) if counted_contents else 0)
    finally:
        shared.unpersist()


def _monitor_run(spark: SparkSession, tables_dir: str, config: JobConfig = JobConfig()) -> str:
    """Run both branches; returns the folder with their ``messages`` and ``counters``."""
    t = Tables(spark, tables_dir)
    folder = run_folder(spark, "edit_monitor")
    run = run_monitor_backfill(t.edits(), t.large_list(), f"{folder}/messages", config)
    counters = spark.createDataFrame(
        [("summaries", run.summaries), ("contents", run.contents)], "counter string, value bigint")
    write_table(counters, f"{folder}/counters")
    return folder


def edit_monitor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both outputs over stored edits of the large-list channels, as written."""
    return spark.read.parquet(f"{_monitor_run(spark, tables_dir)}/messages").select(*MESSAGE_COLUMNS)


def topic_output_records(spark: SparkSession, tables_dir: str, config: JobConfig = JobConfig()) -> DataFrame:
    """Both outputs as the records a broker would receive, to check them where none runs."""
    messages = spark.read.parquet(f"{_monitor_run(spark, tables_dir, config)}/messages")
    return kafka_frame(messages).select("topic", F.lit(None).cast("string").alias("key"), "value",
                                        F.get("headers", F.lit(0))["value"].cast("string").alias("time_header"))


def output_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``summaries`` and ``contents`` counters of a backfill run of both branches."""
    return spark.read.parquet(f"{_monitor_run(spark, tables_dir)}/counters")


def backfill_sessions(edits: DataFrame, channel_names: DataFrame, table_path: str, quarantine_path: str,
                      gap_minutes: int = 60, days: tuple[date, date] | None = None) -> None:
    """Write sessions of stored edits to a table partitioned by start date.

    Rejected edits (no user, no time, future-dated) go to the quarantine
    table with their reason.  ``edits`` must be all stored edits, because a
    session may go on over midnight.  With ``days``, only the start dates
    from the first to the last of them are written again.  A run replaces
    every date it covers, also those that no longer hold a session, so an
    edit is never counted twice.
    """
    marked = guard_future_events(keep_channels(edits, channel_names)).withColumn(
        "reason", F.when(F.col("user").isNull(), F.lit("no_user")).otherwise(F.col("reason")))
    accepted = marked.where(F.col("reason").isNull()).drop("reason", "accepted")
    if days:
        accepted = _edits_of_sessions(accepted, days, gap_minutes)
    start_date = F.to_date("start_at")
    run_id = uuid.uuid4().hex
    sessions = (ses.session_summary(accepted, gap_minutes)
                .withColumn("run_id", F.lit(run_id)).withColumn("start_date", start_date))
    if days:
        sessions = sessions.where(F.col("start_date").between(*map(F.lit, days)))
    span = Observation("span")
    last_edit = F.col("end_at") - F.make_dt_interval(mins=F.lit(gap_minutes))
    write_table(sessions.observe(span, F.min("start_date").alias("first"), F.max(F.to_date(last_edit)).alias("last")),
                table_path, partition_by="start_date", dynamic_partitions=True)
    write_table(marked.where(F.col("reason").isNotNull()).drop("accepted"), quarantine_path)
    first, last = days or (span.get["first"], span.get["last"])
    if first is not None:
        _empty_replaced_dates(edits.sparkSession, table_path, run_id, first, last)


def _edits_of_sessions(accepted: DataFrame, days: tuple[date, date], gap_minutes: int) -> DataFrame:
    """Edits from the first to the last day, and those around them that may belong to the same sessions.

    A pause of more than a gap over all users ends every session, but a busy feed has none.
    So the margin grows until no session of the days reaches its edge.
    """
    start, end = (F.lit(day).cast("timestamp") for day in (days[0], days[1] + timedelta(days=1)))
    low, high = (F.unix_millis(side) for side in (start, end))
    gap, margin = ses.gap_ms(gap_minutes), MS_PER_DAY
    while True:
        near = accepted.where((F.col("ts_ms") >= low - margin) & (F.col("ts_ms") < high + margin))
        sessions = ses.session_totals(near.select("user", "ts_ms", "byte_diff"), gap_minutes)
        cut = sessions.where((F.col("last_ms") >= low) & (F.col("start_ms") < high)
                             & ((F.col("start_ms") <= low - margin + gap) | (F.col("last_ms") >= high + margin - gap)))
        if cut.isEmpty():
            return near
        margin *= 2


def _empty_replaced_dates(spark: SparkSession, table_path: str, run_id: str, first: date, last: date) -> None:
    """Overwrite with no rows the start dates from ``first`` to ``last`` that only earlier runs wrote."""
    if not child_names(spark, table_path):
        return
    table = spark.read.parquet(table_path)
    dates = table.where(F.col("start_date").between(F.lit(first), F.lit(last))).groupBy("start_date").agg(
        F.bool_or(F.col("run_id") == run_id).alias("written")).where("not written")
    nothing = spark.createDataFrame([], table.drop("start_date").schema)
    for row in dates.collect():
        write_table(nothing, f"{table_path}/start_date={row['start_date']}")


def session_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill 60-minute sessions into a table partitioned by start date; return the table."""
    t = Tables(spark, tables_dir)
    out = run_folder(spark, "session_backfill")
    table, quarantine = f"{out}/sessions", f"{out}/quarantine"
    backfill_sessions(t.edits(), t.large_list(), table, quarantine)
    return spark.read.parquet(table).select(
        "user", "start_at", "count", "bytes", "end_at", "start_date")


def compat_messages(edits: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Summary messages as the original aggregate emits them: count 1, last-arrived start."""
    sessions = ses.session_summary_compat(edits, gap_minutes)
    return sessions.select("user", "end_at", summary_value().alias("value"))


def session_summary_compat_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the original job's summary messages to a folder; return what was written."""
    messages = compat_messages(Tables(spark, tables_dir).session_edits(), 60)
    out = f"{run_folder(spark, 'compat_summary')}/summary"
    write_table(messages, out)
    return spark.read.parquet(out).select("user", "end_at", "value")
