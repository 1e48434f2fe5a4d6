"""The live jobs as Structured Streaming queries.

* Summary branch: accepted edits -> watermark -> per-user session windows
  -> summary messages, emitted once when the watermark passes a session's
  end (append mode), counted as ``summaries``.
* Contents branch: every edit -> contents message at once, counted as
  ``contents``; no state, no watermark, so late rows are kept.
* Latest edit per user, running channel counts and feed ingest keep their
  results in tables written per micro-batch with ``foreachBatch``.

Future-dated edits are quarantined before the watermark: Spark's watermark
follows the largest event time seen, so one edit dated years ahead would
otherwise close every open session and drop all valid edits after it.
Every query is checkpointed, so a restart resumes its offsets and its open
sessions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from editpulse.config import JobConfig, state_store_conf
from editpulse.functions.channels import names_for_codes
from editpulse.functions.encode import contents_value, session_record_time, summary_value
from editpulse.functions.time import millis_to_time, with_event_time, with_watermark
from editpulse.operators.contents import edit_contents
from editpulse.operators.select import guard_future_events
from editpulse.operators.sessions import session_windows
from editpulse.sources import feed as fd
from editpulse.sinks import stream_messages_to_kafka
from editpulse.streaming.metrics import count_contents, count_summaries

SUMMARY_COLUMNS = ["user", "start_at", "count", "bytes", "end_at"]


#: Merge session windows within each partition before the shuffle, so a busy
#: user's edits of one micro-batch reach the state store as a few sessions.
LOCAL_SESSION_MERGE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
#: Parts of a stream's state that are allowed even where fewer cores are known when it starts.
LEAST_STATE_PARTITIONS = 12


def apply_state_store(spark: SparkSession, config: JobConfig) -> None:
    """Choose the state store provider if ``config`` names one; else the session's choice stays."""
    if config.state_store != "default":
        for key, value in state_store_conf(config.state_store).items():
            spark.conf.set(key, value)
    spark.conf.set(LOCAL_SESSION_MERGE, "true")


@contextmanager
def state_partitions(spark: SparkSession):
    """Cut the state of streams started inside into no more parts than cores can work on at once.

    Every micro-batch opens and stores each part, however few rows it has, so
    their number must not follow the settings for large batch jobs.  A stream
    keeps the number it first started with.
    """
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    most = max(LEAST_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    spark.conf.set(SHUFFLE_PARTITIONS, min(int(before), most))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def accepted_edits(edits: DataFrame, channel_names: Sequence[str], tolerance_ms: int = 0,
                   clock: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Edits of the channels that may enter sessions, and the quarantined rest.

    Accepted edits have a user and an event time not after their receipt
    time (plus ``tolerance_ms``), or not after ``clock`` where the receipt
    time is missing; the clock is the current time unless given.  Quarantined
    rows carry a ``reason``.  Messages that were read from a topic and are
    marked as not readable are quarantined whatever their channel, which is
    not known.
    """
    chosen = F.col("channel").isin(list(channel_names))
    reason = F.when(F.col("user").isNull(), F.lit("no_user")).otherwise(F.col("reason"))
    if "readable" in edits.columns:
        chosen = chosen | ~F.col("readable")
        reason = F.when(~F.col("readable"), F.lit("unreadable")).otherwise(reason)
    now = F.coalesce("received_at", F.current_timestamp() if clock is None else clock)
    marked = guard_future_events(edits.where(chosen), tolerance_ms, now).withColumn("reason", reason)
    accepted = marked.where(F.col("reason").isNull()).drop("reason", "accepted")
    quarantined = marked.where(F.col("reason").isNotNull()).drop("accepted")
    return accepted, quarantined


def session_stream(accepted: DataFrame, gap_minutes: int, delay: str = "1 second") -> DataFrame:
    """Closed sessions of accepted edits: user, start_at, count, bytes, end_at.

    Append mode emits each session once, when the watermark (largest event
    time minus ``delay``) reaches its end, the last edit plus the gap.
    """
    timed = with_watermark(with_event_time(accepted), delay)
    return session_windows(timed, gap_minutes)


def summary_messages(sessions: DataFrame) -> DataFrame:
    """Sessions with their summary message and record time, counted as ``summaries``."""
    messages = sessions.select(*SUMMARY_COLUMNS, summary_value().alias("value"),
                               session_record_time().alias("record_time"))
    return count_summaries(messages)


def contents_messages(edits: DataFrame) -> DataFrame:
    """Contents message and record time of every edit, counted as ``contents``."""
    messages = edit_contents(edits).select(
        contents_value().alias("value"), F.col("created_at").alias("record_time"))
    return count_contents(messages)


def start_file_sink(df: DataFrame, path: str, checkpoint: str, name: str,
                    mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Start writing a stream to Parquet files; exactly once through the sink's log."""
    writer = (df.writeStream.format("parquet").outputMode(mode).queryName(name)
              .option("path", path).option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    with state_partitions(df.sparkSession):
        return writer.start()


def start_foreach_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                        name: str, mode: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream whose every micro-batch is handed to ``fn(batch, batch_id)``."""
    writer = (df.writeStream.outputMode(mode).queryName(name)
              .option("checkpointLocation", checkpoint).foreachBatch(fn))
    if trigger:
        writer = writer.trigger(**trigger)
    with state_partitions(df.sparkSession):
        return writer.start()


def latest_edit_stream(edits: DataFrame, channel_names: Sequence[str]) -> DataFrame:
    """Per user, the kept edit with the largest ``seq``; update mode emits changed users."""
    kept = edits.where(F.col("channel").isin(list(channel_names)) & F.col("user").isNotNull())
    row = F.struct(
        F.col("seq"), millis_to_time("ts_ms").alias("created_at"), F.col("title"),
        F.col("channel"), F.col("summary").alias("summaries"), F.col("diff_url").alias("url"))
    latest = kept.groupBy("user").agg(F.max_by(row, "seq").alias("_r"))
    return latest.select("user", "_r.seq", "_r.created_at", "_r.title", "_r.channel",
                         "_r.summaries", "_r.url")


def quarantine_count_stream(quarantined: DataFrame) -> DataFrame:
    """Running number of quarantined edits per channel and reason."""
    return quarantined.groupBy("channel", "reason").agg(F.count(F.lit(1)).alias("edits"))


def open_sessions(spark: SparkSession, checkpoint: str, gap_minutes: int, batch_id: int | None = None) -> DataFrame:
    """Sessions that a session stream holds open after a micro-batch, by default the last one.

    They are read from the stream's stored state, so this works beside the
    running stream.  A session is either here or among the emitted ones.
    """
    options = {} if batch_id is None else {"batchId": batch_id}
    state = spark.read.format("statestore").options(**options).load(checkpoint)
    return state.select(
        "value.user", F.col("value.min").alias("start_at"),
        (F.col("value.session_window.end") - F.make_dt_interval(mins=F.lit(int(gap_minutes)))).alias("last_edit"),
        F.col("value.count").alias("count"), F.col("value.sum").alias("bytes"))


def channel_count_stream(edits: DataFrame) -> DataFrame:
    """Running edits and net bytes per channel over everything received."""
    return (edits.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("edits"),
                 F.sum(F.col("byte_diff").cast("long")).alias("bytes")))


def parsed_feed_stream(lines: DataFrame, pattern: str = fd.FEED_LINE_PATTERN) -> DataFrame:
    """Feed lines with their decode outcome and decoded fields (stateless)."""
    return fd.parse_feed_lines(lines, pattern)


def summary_sink(messages: DataFrame, config: JobConfig, path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Write summary messages to the summary topic, or to a folder without brokers."""
    if config.kafka_bootstrap_servers:
        with state_partitions(messages.sparkSession):
            return stream_messages_to_kafka(messages.select("value", "record_time"),
                                            config.kafka_producer_options(), checkpoint,
                                            topic=config.topic_summary, query_name="summaries",
                                            trigger=trigger)
    return start_file_sink(messages, path, checkpoint, "summaries", trigger=trigger)


def contents_sink(messages: DataFrame, config: JobConfig, path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery | None:
    """Write contents messages; an empty contents topic turns the branch off."""
    if not config.topic_contents:
        return None
    if config.kafka_bootstrap_servers:
        return stream_messages_to_kafka(messages, config.kafka_producer_options(), checkpoint,
                                        topic=config.topic_contents, query_name="contents",
                                        trigger=trigger)
    return start_file_sink(messages, path, checkpoint, "contents", trigger=trigger)


def start_monitor(spark: SparkSession, edits: DataFrame, config: JobConfig, output: str,
                  trigger: dict | None = None, channel_names: Sequence[str] | None = None) -> list[StreamingQuery]:
    """Start the whole live job on a stream of edits: both branches, both sinks.

    ``edits`` is a streaming frame of the edit schema (from Kafka, or from
    a folder the collector fills).  The summary branch keeps accepted edits
    of the configured channels and emits closed sessions; the contents
    branch emits every edit of those channels at once.  Edits that may not
    enter sessions go to ``output``/quarantine.  Each query has its own
    checkpoint under ``output``.  ``channel_names`` replaces the channels of
    ``config.codes``.  :class:`editpulse.streaming.monitor.LiveMonitor` adds
    counters and a view of the open sessions.
    """
    apply_state_store(spark, config)
    names = list(channel_names) if channel_names is not None else names_for_codes(config.codes)
    accepted, quarantined = accepted_edits(edits, names, config.future_tolerance_ms)
    sessions = session_stream(accepted, config.gap_minutes, config.watermark_delay)
    queries = [summary_sink(summary_messages(sessions), config, f"{output}/summary",
                            f"{output}/checkpoint-summary", trigger),
               start_file_sink(quarantined, f"{output}/quarantine", f"{output}/checkpoint-quarantine",
                               "quarantine", trigger=trigger)]
    chosen = edits.where(F.col("channel").isin(names))
    contents = contents_sink(contents_messages(chosen), config, f"{output}/contents",
                             f"{output}/checkpoint-contents", trigger)
    if contents is not None:
        queries.append(contents)
    return queries
