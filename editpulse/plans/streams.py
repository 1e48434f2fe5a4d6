"""The live jobs run over stored tables, replayed in arrival order.

Each function replays a stored table into a fresh input folder slice by
slice (one micro-batch per slice), runs the streaming job on it with its
checkpoint and sink under the shared checkpoint folder, and returns what
the sink holds at the end.  The same streaming code runs against Kafka or
a folder that a collector fills.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.config import JobConfig, prepare_session, run_folder
from editpulse.functions.channels import names_for_codes
from editpulse.functions.decode import edits_from_json
from editpulse.plans.common import Tables
from editpulse.schema import EDIT, FEED_LINE
from editpulse.sources import feed as fd
from editpulse.streaming import jobs as live
from editpulse.streaming.metrics import CounterListener, count_messages, open_edits
from editpulse.streaming.monitor import LiveMonitor, written_messages
from editpulse.streaming.replay import READ_OPTIONS, ensure_folder, median, replay, slice_rows
from editpulse.streaming.tables import SnapshotTable, ingest_feed_batches, newest_rows, replace_all, store_changes

#: Rows of a file that a replay writes.
FILE_ROWS = 1_000_000
#: Micro-batches of a replay.  Each takes seconds to start and to store its state, however many
#: rows it has, so large tables get larger ones, of several files, and not ever more of them.
LEAST_SLICES = 4
MOST_SLICES = 12


def slices_of(rows: int) -> tuple[int, int]:
    """Micro-batches that a replay of so many rows is cut into, and the files of each."""
    slices = min(MOST_SLICES, max(LEAST_SLICES, -(-rows // FILE_ROWS)))
    return slices, max(1, -(-rows // (slices * FILE_ROWS)))


class Run:
    """Folders of one streaming run: input, sinks and checkpoints."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = run_folder(spark, job)
        self.input = f"{self.root}/input"
        ensure_folder(spark, self.input)
        self.listener = CounterListener()

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def stream(self, schema) -> DataFrame:
        """The input folder as a stream with a declared schema."""
        return self.spark.readStream.schema(schema).options(**READ_OPTIONS).parquet(self.input)

    def feed(self, table: DataFrame, queries, after_slice: Callable[[Run], None] | None = None) -> None:
        """Replay ``table`` in ``seq`` order, letting every query finish each slice."""
        def drain(_):
            for q in queries:
                q.processAllAvailable()
                self.listener.poll(q)
            if after_slice:
                after_slice(self)
        slices, files = slices_of(table.count())
        replay(table, "seq", self.input, slices, drain, files)

    def stop(self, queries) -> None:
        for q in queries:
            q.processAllAvailable()
            self.listener.poll(q)
            q.stop()


def _large_list_names(t: Tables) -> list[str]:
    return t.large_list_names()


def _run_session_job(spark: SparkSession, tables_dir: str, job: str, names, gap_minutes: int,
                     config: JobConfig = JobConfig(),
                     after_slice: Callable[[Run], None] | None = None) -> tuple[Run, str]:
    t = Tables(spark, tables_dir)
    live.apply_state_store(spark, config)
    run = Run(spark, job)
    accepted, quarantined = live.accepted_edits(run.stream(EDIT), names, config.future_tolerance_ms)
    accepted = count_messages(accepted, "accepted_edits")
    sessions = live.session_stream(accepted, gap_minutes, config.watermark_delay)
    sessions = sessions.observe("closed_edits", F.sum("count").alias("closed_edits"))
    out = run.folder("summary")
    summary = live.start_file_sink(live.summary_messages(sessions), out,
                                   run.folder("checkpoint-summary"), f"summaries-{job}")
    side = live.start_file_sink(quarantined, run.folder("quarantine"),
                                run.folder("checkpoint-quarantine"), f"quarantine-{job}")
    run.feed(t.edits(), [summary, side], after_slice)
    run.stop([summary, side])
    return run, out


def session_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary branch as a stream: closed 60-minute sessions as messages."""
    t = Tables(spark, tables_dir)
    _, out = _run_session_job(spark, tables_dir, "session_summary_job", _large_list_names(t), 60)
    return spark.read.parquet(out).select("user", "start_at", "count", "bytes", "value", "record_time")


def stream_session_summary_en_ko(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The small documented workload live: en and ko, 5-minute sessions, 1-second watermark."""
    _, out = _run_session_job(spark, tables_dir, "session_summary_en_ko",
                              names_for_codes(["en", "ko"]), 5)
    return spark.read.parquet(out).select("user", "start_at", "count", "bytes", "end_at")


def stream_late_drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch, edits the 60-minute session stream dropped as too late, with the total.

    An accepted edit is in a closed session, in an open one, or dropped, so
    the dropped ones are what the other two leave over.
    """
    t = Tables(spark, tables_dir)
    still_open: dict[int, int] = {}

    def summary_batches(run: Run) -> list[dict]:
        return sorted((b for b in run.listener.batches if b["query"].startswith("summaries-")),
                      key=lambda b: b["batch_id"])

    def count_open(run: Run) -> None:
        for batch in summary_batches(run):
            if batch["batch_id"] not in still_open:
                still_open[batch["batch_id"]] = open_edits(
                    spark, run.folder("checkpoint-summary"), batch["batch_id"])

    run, _ = _run_session_job(spark, tables_dir, "late_drop_report", _large_list_names(t), 60,
                              after_slice=count_open)
    count_open(run)
    rows, before = [], 0
    for batch in summary_batches(run):
        now = still_open[batch["batch_id"]]
        accepted, closed = (batch["observed"].get(name, 0) for name in ("accepted_edits", "closed_edits"))
        rows.append((batch["batch_id"], batch["input_rows"], before + accepted - closed - now, batch["watermark"]))
        before = now
    report = spark.createDataFrame(
        rows, "batch_id bigint, input_rows bigint, dropped_rows bigint, watermark string")
    running = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return report.select(
        "batch_id", "input_rows", "dropped_rows",
        F.sum("dropped_rows").over(running).alias("total_dropped"),
        F.to_timestamp("watermark").alias("watermark"))


def contents_job(spark: SparkSession, tables_dir: str, config: JobConfig = JobConfig()) -> DataFrame:
    """The contents branch as a stream: every large-list edit out at once, late rows kept."""
    t = Tables(spark, tables_dir)
    run = Run(spark, "contents_job")
    out = run.folder("contents")
    if not config.topic_contents:
        return spark.createDataFrame([], "value string, record_time timestamp")
    edits = run.stream(EDIT).where(F.col("channel").isin(_large_list_names(t)))
    q = live.start_file_sink(live.contents_messages(edits), out, run.folder("checkpoint"), "contents")
    run.feed(t.edits(), [q])
    run.stop([q])
    return spark.read.parquet(out).select("value", "record_time")


def edit_monitor_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the summary stream midway and restart it from its checkpoint.

    The first run ends with the edits below the median ``seq``; the second
    run, a new query on the same checkpoint and sink, reads the rest.  Open
    sessions survive in the checkpointed state and the file sink's log
    keeps any message from being written twice.
    """
    t = Tables(spark, tables_dir)
    names = _large_list_names(t)
    edits = t.edits()
    middle = median(edits, "seq")
    run = Run(spark, "edit_monitor_restart")
    out, checkpoint = run.folder("summary"), run.folder("checkpoint")

    def start():
        accepted, quarantined = live.accepted_edits(run.stream(EDIT), names)
        return [live.start_file_sink(live.summary_messages(live.session_stream(accepted, 60)),
                                     out, checkpoint, "summaries-restart"),
                live.start_file_sink(quarantined, run.folder("quarantine"),
                                     run.folder("checkpoint-quarantine"), "quarantine-restart")]

    for part in (slice_rows(edits, "seq", None, middle), slice_rows(edits, "seq", middle, None)):
        running = start()
        run.feed(part, running)
        run.stop(running)
    return spark.read.parquet(out).select("user", "start_at", "count", "bytes")


def stream_latest_edit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A live table of each user's last-arrived large-list edit, upserted per micro-batch."""
    t = Tables(spark, tables_dir)
    run = Run(spark, "stream_latest_edit")
    latest = live.latest_edit_stream(run.stream(EDIT), _large_list_names(t))
    q = live.start_foreach_batch(latest, store_changes(run.folder("latest")), run.folder("checkpoint"),
                                 "latest-edit", "update")
    run.feed(t.edits(), [q])
    run.stop([q])
    table = newest_rows(spark.read.parquet(run.folder("latest")), "user", "seq")
    return table.select("user", "seq", "created_at", "title", "channel", "summaries", "url")


def stream_channel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running edits and net bytes per channel, rewritten completely after each batch."""
    t = Tables(spark, tables_dir)
    run = Run(spark, "stream_channel_counts")
    table = SnapshotTable(spark, run.folder("counts"))
    counts = live.channel_count_stream(run.stream(EDIT))
    q = live.start_foreach_batch(counts, replace_all(table), run.folder("checkpoint"),
                                 "channel-counts", "complete")
    run.feed(t.edits(), [q])
    run.stop([q])
    return table.latest().select("channel", "edits", "bytes")


def stream_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode feed lines as a stream into an edits table, quarantining the rest."""
    t = Tables(spark, tables_dir)
    run = Run(spark, "stream_feed_ingest")
    edits_path, quarantine_path = run.folder("edits"), run.folder("quarantine")
    parsed = live.parsed_feed_stream(run.stream(FEED_LINE))
    q = live.start_foreach_batch(parsed, ingest_feed_batches(edits_path, quarantine_path),
                                 run.folder("checkpoint"), "feed-ingest", "append")
    run.feed(t.feed_lines(), [q])
    run.stop([q])
    return spark.read.parquet(edits_path).select(*fd.DECODED_COLUMNS)


def live_edit_monitor_job(spark: SparkSession, tables_dir: str, config: JobConfig = JobConfig()) -> DataFrame:
    """The whole live job: summaries and contents from one stream of edits, counted, with a quarantine.

    Returns every message written, with its topic.  An empty contents topic
    turns that output off.
    """
    t = Tables(spark, tables_dir)
    run = Run(spark, "live_edit_monitor")
    monitor = LiveMonitor(spark, run.stream(EDIT), config, run.folder("output"), channel_names=_large_list_names(t))
    run.feed(t.edits(), monitor.queries)
    monitor.stop()
    return written_messages(spark, monitor.output, config)


def stream_active_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who is editing now: a view of the open 60-minute sessions, renewed after every slice of edits."""
    t = Tables(spark, tables_dir)
    table = None

    def renew(run: Run) -> None:
        nonlocal table
        table = table or SnapshotTable(spark, run.folder("active"))
        last = max(b["batch_id"] for b in run.listener.batches if b["query"].startswith("summaries-"))
        table.write(live.open_sessions(spark, run.folder("checkpoint-summary"), 60, last), last)

    run, _ = _run_session_job(spark, tables_dir, "active_sessions", _large_list_names(t), 60, after_slice=renew)
    renew(run)
    return table.latest()


def stream_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and reason, the edits the live summary job sets aside, counted as they arrive."""
    t = Tables(spark, tables_dir)
    run = Run(spark, "stream_quarantine_report")
    table = SnapshotTable(spark, run.folder("report"))
    _, quarantined = live.accepted_edits(run.stream(EDIT), _large_list_names(t))
    q = live.start_foreach_batch(live.quarantine_count_stream(quarantined), replace_all(table), run.folder("checkpoint"),
                                 "quarantine-report", "complete")
    run.feed(t.edits(), [q])
    run.stop([q])
    return table.latest().select("channel", "reason", "edits")


def topic_summary_job(spark: SparkSession, messages: DataFrame, channel_names: Sequence[str], clock: Column | None = None,
                      config: JobConfig = JobConfig()) -> DataFrame:
    """The live summary job on edits that arrive as JSON messages without a receipt time.

    ``messages`` has ``seq``, the order of arrival, and ``value``.  Only the ``clock``, by
    default the current time, keeps future-dated edits from closing every open session.
    Messages that cannot be read go to the quarantine like edits without user or time.
    """
    prepare_session(spark)
    live.apply_state_store(spark, config)
    run = Run(spark, "topic_summary")
    edits = edits_from_json(run.stream("seq long, value string"))
    accepted, quarantined = live.accepted_edits(edits, channel_names, config.future_tolerance_ms, clock)
    sessions = live.session_stream(accepted, config.gap_minutes, config.watermark_delay)
    queries = [live.start_file_sink(live.summary_messages(sessions), run.folder("summary"),
                                    run.folder("checkpoint-summary"), "summaries-topic"),
               live.start_file_sink(quarantined, run.folder("quarantine"), run.folder("checkpoint-quarantine"),
                                    "quarantine-topic")]
    run.feed(messages.select("seq", "value"), queries)
    run.stop(queries)
    return spark.read.parquet(run.folder("summary")).select("user", "start_at", "count", "bytes")
