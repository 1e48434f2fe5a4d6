"""Output counters of the streaming jobs.

Each branch names its counter with ``DataFrame.observe``; Spark reports the
per-micro-batch value in the query's progress, and :class:`CounterListener`
adds them up across batches, as the original job's ``summaries`` and
``contents`` counters do.  Progress also carries, per stateful operator,
how many rows the watermark dropped.  Edits of one user are merged before
they reach that operator, so one such row can stand for several edits;
:func:`open_edits` serves to count the edits themselves.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener


def count_messages(df: DataFrame, name: str) -> DataFrame:
    """Pass rows through, counting them as metric ``name`` per micro-batch."""
    return df.observe(name, F.count(F.lit(1)).alias(name))


def count_summaries(df: DataFrame) -> DataFrame:
    """Count summary messages as they pass, as the ``summaries`` counter."""
    return count_messages(df, "summaries")


def count_contents(df: DataFrame) -> DataFrame:
    """Count contents messages as they pass, as the ``contents`` counter."""
    return count_messages(df, "contents")


def open_edits(spark: SparkSession, checkpoint: str, batch_id: int) -> int:
    """Edits in sessions that a session stream still holds open after a micro-batch."""
    state = spark.read.format("statestore").option("batchId", batch_id).load(checkpoint)
    return state.agg(F.sum("value.count")).first()[0] or 0


class CounterListener(StreamingQueryListener):
    """Totals observed counters and watermark drops of the queries it hears about."""

    def __init__(self):
        self._lock = threading.Lock()
        self.totals: dict[str, int] = {}
        self.batches: list[dict] = []
        self._seen: set = set()

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        self.record(event.progress)

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass

    def record(self, progress) -> None:
        """Add one progress report (from an event or ``query.recentProgress``).

        A report seen before (same run and batch) is ignored, so events and
        polled progress can be mixed.  So are reports of an idle query, which
        carry the number of a batch that has yet to run.
        """
        if "addBatch" not in (progress.durationMs or {}):
            return
        with self._lock:
            key = (str(progress.runId), int(progress.batchId))
            if key in self._seen:
                return
            self._seen.add(key)
            observed = {}
            for name, row in (progress.observedMetrics or {}).items():
                values = row.asDict()
                observed[name] = int(values.get(name, next(iter(values.values()), 0)) or 0)
                self.add(name, int(progress.batchId), observed[name])
            dropped = sum(int(op.numRowsDroppedByWatermark or 0) for op in progress.stateOperators)
            self.batches.append({
                "query": progress.name,
                "batch_id": int(progress.batchId),
                "input_rows": int(progress.numInputRows or 0),
                "dropped_rows": dropped,
                "observed": observed,
                "watermark": (progress.eventTime or {}).get("watermark"),
            })

    def add(self, name: str, batch_id: int, value: int) -> None:
        """Add what a batch counted to the total of ``name``."""
        self.totals[name] = self.totals.get(name, 0) + value

    def poll(self, query) -> None:
        """Record the progress reports a query still holds."""
        for progress in query.recentProgress:
            self.record(progress)

    def total(self, name: str) -> int:
        with self._lock:
            return self.totals.get(name, 0)
