"""Jobs over captured feed lines: decoding, quarantine, sessions and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.config import run_folder
from editpulse.functions.channels import keep_channels
from editpulse.functions.encode import contents_value
from editpulse.functions.time import millis_to_time
from editpulse.operators import sessions as ses
from editpulse.plans.common import Tables
from editpulse.sinks import write_table
from editpulse.sources import feed as fd


def decode_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed edits from captured feed lines; undecodable lines are skipped."""
    return fd.decode_feed(Tables(spark, tables_dir).feed_lines())


def feed_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel, lines decoded (``ok``) and skipped by reason."""
    parsed = fd.parse_feed_lines(Tables(spark, tables_dir).feed_lines())
    return parsed.groupBy("channel", "outcome").agg(F.count(F.lit(1)).alias("lines"))


def feed_contents_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A contents JSON message straight from each decodable feed line."""
    edits = fd.decode_feed(Tables(spark, tables_dir).feed_lines())
    return edits.select(
        "seq",
        contents_value(created_at=millis_to_time("ts_ms"), summaries="summary", url="diff_url")
        .alias("value"),
        millis_to_time("ts_ms").alias("record_time"))


def feed_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """60-minute sessions straight from feed lines, capture time as event time.

    This is the original job's path: decode the live feed of the large-list
    channels, then sessionise by the decoded user.
    """
    t = Tables(spark, tables_dir)
    edits = keep_channels(fd.decode_feed(t.feed_lines()), t.large_list())
    return ses.session_summary(edits, 60).select("user", "start_at", "count", "bytes", "end_at")


def ingest_feed(lines: DataFrame, edits_path: str, quarantine_path: str,
                pattern: str = fd.FEED_LINE_PATTERN) -> None:
    """Write decoded edits and the quarantined lines (with reason) as two tables.

    Together the two tables hold every line once.  Re-running replaces both.
    """
    edits, quarantine = fd.split_feed(lines, pattern)
    write_table(edits, edits_path)
    write_table(quarantine, quarantine_path)


def feed_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest feed lines into an edits table and a quarantine table; return the edits."""
    t = Tables(spark, tables_dir)
    out = run_folder(spark, "feed_ingest")
    edits_path, quarantine_path = f"{out}/edits", f"{out}/quarantine"
    ingest_feed(t.feed_lines(), edits_path, quarantine_path)
    return spark.read.parquet(edits_path).select(*fd.DECODED_COLUMNS)
