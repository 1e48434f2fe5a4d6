"""Event-time sessions: a user's edits split at idle periods longer than a gap.

Two edits of a user belong to one session when a chain of that user's edits
connects them with no step longer than the gap (a step of exactly one gap
stays together).  Sessions span channels; the key is the exact user string.

How the work is cut, so that one user holding a large share of all edits
does not land in one task:

1. Edits are grouped into *cells*: ``(user, floor(t / width))`` with
   ``width <= gap``.  Any two edits in one cell are less than a gap apart,
   so a cell never straddles a session boundary and reduces to
   ``min(t), max(t), count, sum(bytes)``.  That is a plain hash aggregate,
   combined map-side before the shuffle, and the shuffle is spread by cell,
   not by user.
2. Cells of one user are ordered by cell start; a new session starts where
   a cell's first edit is more than a gap after the previous cell's last
   edit.  This per-user window sees at most ``time span / width`` rows per
   user however many edits the user made, so its size is bounded by the
   calendar, not by the data.
3. Session totals are sums over cells, on data already partitioned by user.

Batch backfills use this path; streams use :func:`pyspark.sql.functions.session_window`
with a watermark (see :mod:`editpulse.streaming.jobs`), which yields the same sessions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editpulse.functions.time import MS_PER_MINUTE, floor_to, millis_to_time

CELL = "_cell"


def gap_ms(gap_minutes: int) -> int:
    """Session gap in milliseconds; it must be positive."""
    if gap_minutes <= 0:
        raise ValueError("the session gap must be positive")
    return int(gap_minutes) * MS_PER_MINUTE


def session_cells(edits: DataFrame, width_ms: int, keys: Sequence[str] = ("user",),
                  time_col: str = "ts_ms", bytes_col: str | None = "byte_diff",
                  last_arrival: bool = False, order_col: str = "seq", by: Sequence[str] = ()) -> DataFrame:
    """Collapse edits to one row per key and time cell of ``width_ms``.

    Columns: keys, ``_cell``, ``first_ms``, ``last_ms``, ``edits``, and
    ``bytes`` unless ``bytes_col`` is None;
    with ``last_arrival`` also ``last_seq`` and ``last_seq_ms``, the largest
    ``seq`` in the cell and its event time.  Columns of ``by``, such as the
    channel, split a cell into one row for each of their values.  Rows with
    a null time are the caller's to remove.
    """
    aggs = [
        F.min(time_col).alias("first_ms"),
        F.max(time_col).alias("last_ms"),
        F.count(F.lit(1)).alias("edits"),
    ]
    if bytes_col is not None:
        aggs.append(F.sum(F.col(bytes_col).cast("long")).alias("bytes"))
    if last_arrival:
        aggs += [F.max(order_col).alias("last_seq"),
                 F.max_by(time_col, order_col).alias("last_seq_ms")]
    return (edits
            .withColumn(CELL, floor_to(time_col, width_ms))
            .groupBy(*keys, CELL, *by)
            .agg(*aggs))


def number_sessions(cells: DataFrame, gap: int, keys: Sequence[str] = ("user",)) -> DataFrame:
    """Add ``session_no`` to cells: a running count of session starts per key.

    ``gap`` is in milliseconds.  The cell width must not exceed the gap.
    Rows of a split cell may overlap, so each is held against the last edit
    of all rows before it.
    """
    w = Window.partitionBy(*keys).orderBy(CELL, "first_ms")
    reach = F.max("last_ms").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = (reach.isNull() | ((F.col("first_ms") - reach) > F.lit(gap))).cast("int")
    return (cells
            .withColumn("_opens", opens)
            .withColumn("session_no", F.sum("_opens").over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .drop("_opens"))


def session_totals(edits: DataFrame, gap_minutes: int, keys: Sequence[str] = ("user",),
                   time_col: str = "ts_ms", bytes_col: str = "byte_diff",
                   last_arrival: bool = False, order_col: str = "seq") -> DataFrame:
    """Per key and session: ``start_ms``, ``last_ms``, ``count``, ``bytes``.

    With ``last_arrival`` also ``last_seq_ms``, the event time of the
    session's edit with the largest ``seq``.
    """
    g = gap_ms(gap_minutes)
    cells = session_cells(edits, g, keys, time_col, bytes_col, last_arrival, order_col)
    aggs = [
        F.min("first_ms").alias("start_ms"),
        F.max("last_ms").alias("last_ms"),
        F.sum("edits").alias("count"),
        F.coalesce(F.sum("bytes"), F.lit(0).cast("long")).alias("bytes"),
    ]
    if last_arrival:
        aggs.append(F.max_by("last_seq_ms", "last_seq").alias("last_seq_ms"))
    return number_sessions(cells, g, keys).groupBy(*keys, "session_no").agg(*aggs)


def channel_stretches(edits: DataFrame, gap_minutes: int, keys: Sequence[str] = ("user",)) -> DataFrame:
    """Cells split by channel, with the number of the session each is in.

    Any number of channels takes the same path; a session has one row for
    each cell and channel with edits.
    """
    g = gap_ms(gap_minutes)
    return number_sessions(session_cells(edits, g, keys, by=("channel",)), g, keys)


def session_summary(edits: DataFrame, gap_minutes: int = 60, keys: Sequence[str] = ("user",),
                    time_col: str = "ts_ms", bytes_col: str = "byte_diff") -> DataFrame:
    """One row per session: user, start_at, count, bytes, end_at.

    ``start_at`` is the first edit time, ``count`` the number of edits,
    ``bytes`` the 64-bit net byte change and ``end_at`` the last edit plus
    the gap.  Input rows need a non-null key and time.
    """
    g = gap_ms(gap_minutes)
    t = session_totals(edits, gap_minutes, keys, time_col, bytes_col)
    return t.select(
        *keys,
        millis_to_time("start_ms").alias("start_at"),
        F.col("count"),
        F.col("bytes"),
        millis_to_time(F.col("last_ms") + F.lit(g)).alias("end_at"),
    )


def session_summary_compat(edits: DataFrame, gap_minutes: int = 60,
                           keys: Sequence[str] = ("user",), order_col: str = "seq") -> DataFrame:
    """Sessions with the values the original aggregate emits.

    Its fold resets the count to 1 and overwrites the start time with each
    incoming edit, so a closed session reports ``count`` 1 and, as
    ``start_at``, the time of its last-arrived edit (largest ``order_col``).
    ``bytes`` is still the running total and ``end_at`` the true end.
    """
    g = gap_ms(gap_minutes)
    t = session_totals(edits, gap_minutes, keys, last_arrival=True, order_col=order_col)
    return t.select(
        *keys,
        millis_to_time("last_seq_ms").alias("start_at"),
        F.lit(1).cast("long").alias("count"),
        F.col("bytes"),
        millis_to_time(F.col("last_ms") + F.lit(g)).alias("end_at"),
    )


def assign_sessions(edits: DataFrame, gap_minutes: int = 60,
                    keys: Sequence[str] = ("user",), time_col: str = "ts_ms") -> DataFrame:
    """Tag every edit with ``session_start_ms`` and ``session_last_ms`` of its session.

    Sessions are found on cells, then each edit is joined to its cell on
    ``(key, cell)``, a join spread by cell rather than by user.
    """
    g = gap_ms(gap_minutes)
    cells = session_cells(edits, g, keys, time_col, bytes_col=None)
    per_session = Window.partitionBy(*keys, "session_no")
    cell_sessions = number_sessions(cells, g, keys).select(
        *keys, CELL,
        F.min("first_ms").over(per_session).alias("session_start_ms"),
        F.max("last_ms").over(per_session).alias("session_last_ms"),
    )
    return (edits.withColumn(CELL, floor_to(time_col, g))
            .join(cell_sessions, on=[*keys, CELL], how="inner")
            .drop(CELL))


def session_counts_by_gap(edits: DataFrame, gaps_minutes: Sequence[int],
                          keys: Sequence[str] = ("user",), time_col: str = "ts_ms") -> DataFrame:
    """Sessions per gap from one pass of cells cut at the smallest gap.

    One row per gap: ``gap_minutes``, ``sessions``, ``single_edit_sessions``
    and ``edits``.  Cells of the smallest gap are valid for every larger gap.
    A session starts at each cell that is more than a gap after the one
    before, and a cell of one edit is a session of its own if the next cell
    is that far away too.  So the pauses around a cell are enough to count
    for all gaps, and each cell is sorted once.
    """
    gaps = sorted({int(x) for x in gaps_minutes})
    width = gap_ms(gaps[0])
    cells = session_cells(edits, width, keys, time_col, bytes_col=None)
    w = Window.partitionBy(*keys).orderBy(CELL)
    pauses = cells.select("edits", (F.col("first_ms") - F.lag("last_ms").over(w)).alias("_before"),
                          (F.lead("first_ms").over(w) - F.col("last_ms")).alias("_after"))

    def longer(pause: str, gap: int):
        return F.col(pause).isNull() | (F.col(pause) > F.lit(gap_ms(gap)))

    counts = pauses.agg(F.sum("edits").alias("edits"), *[c for g in gaps for c in (
        F.count_if(longer("_before", g)).alias(f"sessions_{g}"),
        F.count_if(longer("_before", g) & longer("_after", g) & (F.col("edits") == 1)).alias(f"single_{g}"))])
    rows = F.array(*[F.struct(F.lit(g).alias("gap_minutes"), F.col(f"sessions_{g}").alias("sessions"),
                              F.col(f"single_{g}").alias("single_edit_sessions"), F.col("edits")) for g in gaps])
    return counts.where(F.col("edits").isNotNull()).select(F.inline(rows))


def session_windows(edits: DataFrame, gap_minutes: int, keys: Sequence[str] = ("user",),
                    time_col: str = "event_time", bytes_col: str = "byte_diff") -> DataFrame:
    """Sessions with Spark's ``session_window``: the form streams need.

    Each edit opens ``[t, t + gap)`` and windows of one key that overlap or
    touch merge.  Output: keys, ``start_at``, ``count``, ``bytes``,
    ``end_at`` (last edit plus the gap).  With a watermark on ``time_col``
    a stream emits each session once its end passes the watermark.
    """
    gap_ms(gap_minutes)
    grouped = edits.groupBy(*keys, F.session_window(time_col, f"{int(gap_minutes)} minutes"))
    sessions = grouped.agg(F.min(time_col).alias("start_at"),
                           F.count(F.lit(1)).alias("count"),
                           F.sum(F.col(bytes_col).cast("long")).alias("bytes"))
    return sessions.select(*keys, "start_at", "count", "bytes",
                           F.col("session_window.end").alias("end_at"))
