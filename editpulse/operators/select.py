"""Row selection: channels, feeds, redelivered copies, future dates, defects."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.functions.channels import names_for_codes
from editpulse.functions.time import millis_to_time


def select_channels(edits: DataFrame, codes) -> DataFrame:
    """Keep edits of the listed language codes (``en`` keeps ``#en.wikipedia``).

    The filter is an ``IN`` list that reaches the Parquet scan.  An empty
    list is an error; a repeated code has no extra effect.
    """
    return edits.where(F.col("channel").isin(names_for_codes(codes)))


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """Bag union of per-channel feeds by column name; duplicates are kept."""
    if not feeds:
        raise ValueError("no feeds to merge")
    return reduce(lambda a, b: a.unionByName(b), feeds)


def channel_feeds(edits: DataFrame, channel_names) -> list[DataFrame]:
    """One feed per channel name, each the edits of that channel."""
    return [edits.where(F.col("channel") == F.lit(name)) for name in channel_names]


def with_keys(edits: DataFrame) -> DataFrame:
    """Rows that can be sessionised: non-null user and event time."""
    return edits.where(F.col("user").isNotNull() & F.col("ts_ms").isNotNull())


def dedupe_by_seq(edits: DataFrame, columns=None) -> DataFrame:
    """One row per arrival number ``seq``; redelivered copies are identical.

    Because copies agree on every column, the distinct rows of a projection
    that includes ``seq`` hold each ``seq`` once.  ``distinct`` is a hash
    aggregate on the projected columns: copies meeting in one task collapse
    before the shuffle, and the shuffle hash includes ``seq``, so it spreads
    evenly whatever the user mix.  Pass the columns the caller needs.
    """
    cols = list(columns) if columns else list(edits.columns)
    if "seq" not in cols:
        cols = ["seq"] + cols
    return edits.select(*cols).distinct()


def is_future(tolerance_ms: int = 0) -> Column:
    """True when the event time lies after the receipt time plus a tolerance."""
    return millis_to_time(F.col("ts_ms") - F.lit(int(tolerance_ms))) > F.col("received_at")


def guard_future_events(edits: DataFrame, tolerance_ms: int = 0,
                        clock: Column | str = "received_at") -> DataFrame:
    """Mark each edit accepted or quarantined before it reaches event-time logic.

    A future-dated edit would otherwise push the watermark past the clock and
    make the stream drop every valid edit behind it.  Adds ``accepted`` and
    ``reason`` (null, ``no_time`` or ``future``).  ``clock`` is the receipt
    time column or an expression such as ``current_timestamp()``.
    """
    clock_col = F.col(clock) if isinstance(clock, str) else clock
    t = millis_to_time(F.col("ts_ms") - F.lit(int(tolerance_ms)))
    reason = (F.when(F.col("ts_ms").isNull(), F.lit("no_time"))
              .when(t > clock_col, F.lit("future")))
    return (edits.withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull()))


def validation_reason(known_channel: Column) -> Column:
    """First defect of an edit, in order: no_user, no_time, unknown_channel, future."""
    return (F.when(F.col("user").isNull(), F.lit("no_user"))
            .when(F.col("ts_ms").isNull(), F.lit("no_time"))
            .when(~known_channel, F.lit("unknown_channel"))
            .when(millis_to_time("ts_ms") > F.col("received_at"), F.lit("future")))
