"""Event-time progress in arrival order, and the edits it would drop.

A stream's watermark after a row is the largest event time seen so far
minus a delay.  Under the strictest schedule (the watermark advances after
every row), a row is too late for a session with gap ``g`` when its own
session window ``[t, t + g)`` is already closed: ``t + g <= W(r)``, where
``W(r)`` is the largest event time among rows that arrived earlier (smaller
``seq``) minus the delay.

That running maximum is a prefix scan over the whole table in ``seq``
order.  It is computed without a single-task window: rows are cut into
fixed ``seq`` ranges (chunks); a range window gives the maximum within the
chunk, and each chunk receives a carry, the maximum of all earlier chunks.
The carry is a running maximum over the table of chunks, which is cut into
chunks in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions.time import floor_to

#: Arrival numbers per chunk; a chunk is sorted within one task.
DEFAULT_CHUNK = 1 << 20


def with_prior_max(rows: DataFrame, order_col: str = "seq", time_col: str = "ts_ms",
                   out: str = "prior_max_ms", chunk: int = DEFAULT_CHUNK, levels: int = 2) -> DataFrame:
    """Add ``out``: the largest ``time_col`` among rows with a smaller ``order_col``.

    Null when no earlier row exists.  Rows sharing ``order_col`` do not see
    each other.  ``levels`` is how many times rows are cut into chunks, whose
    width is squared each time; what is left after two is one row for each
    ``chunk * chunk`` arrival numbers, few enough for one task.
    """
    if levels == 0:
        before = Window.orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
        return rows.withColumn(out, F.max(time_col).over(before))
    name, largest, inner, carry = (f"_{part}{levels}" for part in ("chunk", "largest", "inner", "carry"))
    with_chunk = rows.withColumn(name, floor_to(order_col, chunk))
    inside = Window.partitionBy(name).orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    local = with_chunk.withColumn(inner, F.max(time_col).over(inside))
    per_chunk = with_chunk.groupBy(name).agg(F.max(time_col).alias(largest))
    carried = with_prior_max(per_chunk, name, largest, carry, chunk * chunk, levels - 1).drop(largest)
    return (local.join(carried, on=name, how="left")
            .withColumn(out, F.greatest(inner, carry))
            .drop(name, inner, carry))


def late_rows(rows: DataFrame, gap_ms: int, delay_ms: int, prior_col: str = "prior_max_ms",
              time_col: str = "ts_ms") -> DataFrame:
    """Rows whose session window has closed before they arrive; adds ``watermark_ms``."""
    wm = F.col(prior_col) - F.lit(int(delay_ms))
    return (rows.withColumn("watermark_ms", wm)
            .where(F.col(prior_col).isNotNull()
                   & (F.col(time_col) + F.lit(int(gap_ms)) <= F.col("watermark_ms"))))
