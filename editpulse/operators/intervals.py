"""Merging partial session summaries whose intervals overlap or touch.

Daily backfills cut a session that crosses midnight into one piece per day,
and shards can summarise overlapping stretches.  Pieces of one user (and
one gap) whose ``[start, end]`` intervals overlap or touch belong to one
session; chains merge transitively.  Merging is associative, so it runs in
two passes: first within ``(keys, day of start)``, which splits a busy
user's pieces across many tasks and shrinks them to at most a few per day,
then across days per key over those few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _merge_pass(parts: DataFrame, keys: Sequence[str], start: str, end: str,
                sums: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(start, end)
    reach = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = (reach.isNull() | (F.col(start) > reach)).cast("int")
    numbered = (parts.withColumn("_opens", opens)
                .withColumn("_group", F.sum("_opens").over(
                    w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (numbered.groupBy(*keys, "_group")
            .agg(F.min(start).alias(start), F.max(end).alias(end),
                 *[F.sum(c).alias(c) for c in sums])
            .drop("_group"))


def merge_intervals(parts: DataFrame, keys: Sequence[str], start: str = "start_ms",
                    end: str = "end_ms", sums: Sequence[str] = ("count", "bytes", "parts"),
                    slice_by: Column | None = None) -> DataFrame:
    """Union of overlapping or touching ``[start, end]`` intervals per key.

    ``start`` and ``end`` are comparable columns; ``sums`` are added over
    each merged group.  With ``slice_by`` (such as the day of ``start``) a
    first pass merges within each key and slice.
    """
    keys = list(keys)
    if slice_by is not None:
        sliced = parts.withColumn("_slice", slice_by)
        parts = _merge_pass(sliced, keys + ["_slice"], start, end, sums)
    return _merge_pass(parts, keys, start, end, sums)


def merge_summaries(summaries: DataFrame, keys: Sequence[str] = ("user", "gap_minutes")) -> DataFrame:
    """Combine partial session summaries into whole sessions.

    Exact repeated rows (a day summarised twice) count once.  Output per
    merged group: keys, ``start_at``, ``end_at``, ``count``, ``bytes`` and
    ``parts``, the number of distinct input rows.
    """
    prepared = summaries.distinct().select(
        *keys, "start_at", "end_at",
        F.col("count").cast("long").alias("count"),
        F.col("bytes").cast("long").alias("bytes"),
        F.lit(1).cast("long").alias("parts"),
    )
    merged = merge_intervals(prepared, keys, "start_at", "end_at",
                             ("count", "bytes", "parts"), slice_by=F.to_date("start_at"))
    return merged.select(*keys, "start_at", "end_at", "count", "bytes", "parts")
