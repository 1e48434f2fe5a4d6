"""Shared inputs of the jobs: the stored tables of one folder and the kept edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.config import prepare_session
from editpulse.functions.channels import channel_list, keep_channels, large_list_channels
from editpulse.operators.select import dedupe_by_seq, with_keys
from editpulse.sources import tables as src


#: Columns the session jobs read; deduplication keeps one row per ``seq`` of these.
SESSION_COLUMNS = ("seq", "ts_ms", "channel", "user", "byte_diff")


class Tables:
    """The stored tables under one folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = prepare_session(spark)
        self.dir = tables_dir

    def path(self, name: str) -> str:
        return src.table_path(self.dir, name)

    def edits(self) -> DataFrame:
        return src.read_edits(self.spark, self.path("edit_events"))

    def channels(self) -> DataFrame:
        return src.read_channels(self.spark, self.path("channels"))

    def feed_lines(self) -> DataFrame:
        return src.read_feed_lines(self.spark, self.path("feed_lines"))

    def session_parts(self) -> DataFrame:
        return src.read_session_parts(self.spark, self.path("session_parts"))

    def topic_records(self) -> DataFrame:
        return src.read_topic_records(self.spark, self.path("topic_records"))

    def large_list(self) -> DataFrame:
        """Channels of the large workload (``large_list`` true)."""
        return large_list_channels(self.channels())

    def large_list_names(self) -> list[str]:
        """Sorted names of the large-list channels."""
        return channel_list(self.large_list())

    def large_list_edits(self) -> DataFrame:
        """Edits of the large-list channels, all rows, copies included."""
        return keep_channels(self.edits(), self.large_list())

    def session_edits(self, dedupe: bool = False, accepted_only: bool = False,
                      columns=SESSION_COLUMNS) -> DataFrame:
        """Large-list edits with a user and an event time.

        ``dedupe`` keeps one row per ``seq`` of the projection ``columns``;
        ``accepted_only`` leaves out edits dated after their receipt time.
        """
        edits = with_keys(self.large_list_edits())
        if accepted_only:
            edits = edits.where(F.timestamp_millis("ts_ms") <= F.col("received_at"))
        if dedupe:
            edits = dedupe_by_seq(edits, columns)
        return edits
