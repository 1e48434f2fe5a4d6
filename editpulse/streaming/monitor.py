"""The live job with its counters and open sessions in view.

:class:`LiveMonitor` starts both outputs and the quarantine, and registers a
listener that keeps running totals of the messages written.  Totals go on
after a restart: a folder sink knows which batches it holds, so its messages
are counted once at the start and later batches are added.  The totals are
also written to ``counters.json`` after every batch, for dashboards and as
the starting point of topic sinks, which cannot be counted.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.config import JobConfig
from editpulse.streaming.jobs import open_sessions, start_monitor
from editpulse.streaming.metrics import CounterListener
from editpulse.streaming.tables import child_names, read_text, write_text

#: Counter and folder of each output.
OUTPUTS = {"summaries": "summary", "contents": "contents"}

MESSAGE_COLUMNS = ["topic", "value", "record_time"]


class RunningTotals(CounterListener):
    """Counters that are stored after every batch and count no batch twice."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__()
        self._spark = spark
        self._path = path
        self._last: dict[str, int] = {}
        for name, (total, batch_id) in json.loads(read_text(spark, path) or "{}").items():
            self.resume(name, total, batch_id)

    def resume(self, name: str, total: int, batch_id: int) -> None:
        """Start ``name`` at ``total``, which covers all batches up to ``batch_id``."""
        self.totals[name], self._last[name] = total, batch_id

    def add(self, name: str, batch_id: int, value: int) -> None:
        if batch_id > self._last.get(name, -1):
            super().add(name, batch_id, value)
            self._last[name] = batch_id
            write_text(self._spark, self._path, json.dumps({n: [self.totals[n], b] for n, b in self._last.items()}))


class LiveMonitor:
    """The running live job: its queries, its counters and its open sessions.

    Start it again with the same ``output`` and configuration to go on where
    it stopped or failed.
    """

    def __init__(self, spark: SparkSession, edits: DataFrame, config: JobConfig, output: str,
                 trigger: dict | None = None, channel_names: Sequence[str] | None = None):
        self.spark, self.config, self.output = spark, config, output
        self.totals = RunningTotals(spark, f"{output}/counters.json")
        if not config.kafka_bootstrap_servers:
            for name, folder in OUTPUTS.items():
                self.totals.resume(name, *self._written(f"{output}/{folder}"))
        spark.streams.addListener(self.totals)
        self.queries = start_monitor(spark, edits, config, output, trigger, channel_names)

    def _written(self, folder: str) -> tuple[int, int]:
        """Messages in a folder sink and the last batch among them; batches are files of its log, named by number."""
        batches = [int(name.split(".")[0]) for name in child_names(self.spark, f"{folder}/_spark_metadata")
                   if name.split(".")[0].isdigit()]
        return (self.spark.read.parquet(folder).count(), max(batches)) if batches else (0, -1)

    def counters(self) -> dict[str, int]:
        """Summary and contents messages written so far, earlier runs included."""
        return {name: self.totals.total(name) for name in OUTPUTS}

    def open_sessions(self) -> DataFrame:
        """Sessions still in progress: user, start_at, last_edit, count and bytes."""
        return open_sessions(self.spark, f"{self.output}/checkpoint-summary", self.config.gap_minutes)

    def stop(self) -> None:
        """Finish what has arrived, then stop all queries; the job can be started again."""
        for query in self.queries:
            query.processAllAvailable()
            self.totals.poll(query)
            query.stop()
        self.spark.streams.removeListener(self.totals)


def written_messages(spark: SparkSession, output: str, config: JobConfig) -> DataFrame:
    """All messages of the folder sinks, with the topic each belongs to."""
    topics = {"summary": config.topic_summary} | ({"contents": config.topic_contents} if config.topic_contents else {})
    written = [spark.read.schema("value string, record_time timestamp").parquet(f"{output}/{folder}")
               .withColumn("topic", F.lit(topic)).select(*MESSAGE_COLUMNS) for folder, topic in topics.items()]
    return written[0] if len(written) == 1 else written[0].unionByName(written[1])
