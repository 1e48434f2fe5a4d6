"""Per-edit records: reading, selecting, contents rows and the JSON messages.

These are row-to-row transforms with no shuffle, except where a row per
user (latest edit) or per session (summary messages) is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.config import run_folder
from editpulse.functions.channels import channel_list, channel_name, keep_channels
from editpulse.functions.encode import contents_value, session_record_time, summary_value
from editpulse.functions.time import millis_to_time, with_event_time
from editpulse.operators import sessions as ses
from editpulse.operators.contents import edit_contents as to_contents
from editpulse.operators.contents import latest_edit as latest_per_user
from editpulse.operators import select as sel
from editpulse.plans.common import Tables
from editpulse.schema import EDIT_COLUMNS
from editpulse.sinks import write_table


def read_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored edits read with the declared schema, plus ``event_time``.

    A missing or mistyped column fails the read with its name.
    """
    return with_event_time(Tables(spark, tables_dir).edits())


def select_channels(spark: SparkSession, tables_dir: str, codes=("en", "ko")) -> DataFrame:
    """Edits of the listed language codes, copies kept."""
    return sel.select_channels(Tables(spark, tables_dir).edits(), codes)


def union_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag union of the large-list channels' feeds, copies kept.

    When the stored edits are laid out by channel (``channel=`` folders),
    each feed is its own read of its own folder and the feeds are unioned.
    Otherwise every per-channel read would scan the whole table, so one
    scan with the same channel filter yields the same rows.
    """
    t = Tables(spark, tables_dir)
    path = t.path("edit_events")
    if is_partitioned_by(spark, path, "channel"):
        return sel.union_feeds(*sel.channel_feeds(t.edits(), channel_list(t.large_list()))).select(*EDIT_COLUMNS)
    return keep_channels(t.edits(), t.large_list()).select(*EDIT_COLUMNS)


def is_partitioned_by(spark: SparkSession, path: str, column: str) -> bool:
    """Whether the table at ``path`` has ``column=`` partition folders."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        return False
    return any(st.isDirectory() and st.getPath().getName().startswith(f"{column}=")
               for st in fs.listStatus(hpath))


def channel_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language code with its feed channel name and whether the lookup agrees."""
    channels = Tables(spark, tables_dir).channels()
    return channels.select(
        "code",
        channel_name("code").alias("channel_name"),
        (channel_name("code") == F.col("channel")).alias("matches"))


def guard_before_sessions(edits: DataFrame, folder: str, gap_minutes: int = 60) -> DataFrame:
    """Keep edits without a time and future-dated ones out of sessions; returns all edits, marked.

    Edits are stored under ``folder``/edits by outcome, so ``accepted=false``
    is the quarantine.  Sessions of the accepted ones go to ``folder``/sessions.
    """
    marked = sel.guard_future_events(edits)
    write_table(marked, f"{folder}/edits", partition_by="accepted")
    stored = edits.sparkSession.read.schema(marked.schema).parquet(f"{folder}/edits")
    accepted = sel.with_keys(stored.where(F.col("accepted")))
    write_table(ses.session_summary(accepted, gap_minutes), f"{folder}/sessions")
    return stored


def guard_future_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every edit marked accepted, or quarantined as ``no_time`` or ``future``."""
    edits = Tables(spark, tables_dir).edits()
    marked = guard_before_sessions(edits, run_folder(spark, "future_guard"))
    return marked.select("seq", "user", "ts_ms", "accepted", "reason")


def dedupe_redelivered_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits with redelivered copies removed: one row per ``seq``."""
    return sel.dedupe_by_seq(Tables(spark, tables_dir).edits()).select(*EDIT_COLUMNS)


def edit_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One contents record per large-list edit, copies and late rows included."""
    return to_contents(Tables(spark, tables_dir).large_list_edits())


def latest_edit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's last-arrived large-list edit as a contents record."""
    edits = Tables(spark, tables_dir).large_list_edits().where(F.col("user").isNotNull())
    return latest_per_user(edits)


def contents_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contents JSON message of every large-list edit, with its record time."""
    edits = Tables(spark, tables_dir).large_list_edits()
    return edits.select(
        contents_value(created_at=millis_to_time("ts_ms"), summaries="summary", url="diff_url")
        .alias("value"),
        millis_to_time("ts_ms").alias("record_time"))


def summary_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary JSON message of every 60-minute session, with its record time."""
    sessions = ses.session_summary(Tables(spark, tables_dir).session_edits(), 60)
    return sessions.select(
        "user", "start_at", summary_value().alias("value"),
        session_record_time().alias("record_time"))
