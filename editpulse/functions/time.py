"""Event time: epoch milliseconds as UTC instants, days and clock hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def millis_to_time(ms) -> Column:
    """Epoch milliseconds to a UTC instant, exact to the millisecond."""
    return F.timestamp_millis(_c(ms))


def time_to_millis(ts) -> Column:
    """UTC instant to epoch milliseconds, truncating microseconds."""
    return F.unix_millis(_c(ts))


def floor_to(ms, width_ms: int) -> Column:
    """Start, in epoch ms, of the ``width_ms`` bucket holding ``ms`` (floor, also below zero)."""
    c = _c(ms)
    return c - F.pmod(c, F.lit(int(width_ms)))


def utc_day(ms) -> Column:
    """UTC date of an epoch-millisecond instant."""
    return F.to_date(millis_to_time(ms))


def utc_hour(ms) -> Column:
    """Start of the UTC clock hour of an epoch-millisecond instant."""
    return millis_to_time(floor_to(ms, MS_PER_HOUR))


def with_event_time(edits, ms_col: str = "ts_ms", out: str = "event_time"):
    """Add the event time column, ``ts_ms`` as a UTC instant (null stays null)."""
    return edits.withColumn(out, millis_to_time(ms_col))


def with_watermark(edits, delay: str = "1 second", time_col: str = "event_time"):
    """Declare event-time progress: the largest event time seen minus ``delay``.

    The default one second matches the original job; ten seconds suits a
    busy live feed.  Streams only; a batch frame is returned unchanged by Spark.
    """
    return edits.withWatermark(time_col, delay)
