"""What happens on single pages: who undoes whom, and stretches in which several people edit.

A page is a channel and an exact title.  One page may hold a large share of
all edits, so its edits are never put in order in one task.  They are cut
into hours; order inside an hour is found by page and hour, and only one row
for each hour is compared with the hours before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.functions.time import MS_PER_HOUR, floor_to, millis_to_time
from editpulse.operators.select import dedupe_by_seq
from editpulse.operators.sessions import CELL, gap_ms, number_sessions, session_cells
from editpulse.plans.common import Tables

PAGE = ["channel", "title"]

#: Comments that mark an edit as undoing the one before it.
REVERT_PATTERN = r"\A *(?i:rv |undid revision|reverted edits)"


def page_edits(edits: DataFrame, *columns: str) -> DataFrame:
    """Edits with a time that is not after their receipt, one for each ``seq``, with the named columns."""
    timed = edits.where(F.col("ts_ms").isNotNull() & (millis_to_time("ts_ms") <= F.col("received_at")))
    return dedupe_by_seq(timed, ["seq", "ts_ms", *PAGE, *columns])


def with_previous_user(edits: DataFrame, wanted: str) -> DataFrame:
    """Edits with ``wanted`` set, and ``previous_user``: who made the edit before, by time and then ``seq``, on the page.

    It is null if there is none.  Only hours with a wanted edit are put in order.
    """
    hour = edits.withColumn(CELL, floor_to("ts_ms", MS_PER_HOUR))
    order = F.struct("ts_ms", "seq")
    lasts = hour.groupBy(*PAGE, CELL).agg(F.max_by("user", order).alias("last"), F.bool_or(wanted).alias("_wanted"))
    earlier = Window.partitionBy(*PAGE).orderBy(CELL)
    carried = lasts.select(*PAGE, CELL, "_wanted", F.lag("last").over(earlier).alias("_carried")).where("_wanted")
    inside = Window.partitionBy(*PAGE, CELL).orderBy("ts_ms", "seq")
    previous = F.when(F.row_number().over(inside) == 1, F.col("_carried")).otherwise(F.lag("user").over(inside))
    return (hour.join(carried, [*PAGE, CELL]).withColumn("previous_user", previous).where(wanted)
            .drop("_carried", "_wanted", CELL))


def revert_pairs(edits: DataFrame) -> DataFrame:
    """Per user and undone user: reverts, distinct pages, and how often the other one reverted back."""
    marked = edits.withColumn("is_revert", F.coalesce(F.col("summary").rlike(REVERT_PATTERN), F.lit(False)))
    undone = with_previous_user(page_edits(marked, "user", "is_revert"), "is_revert").where(
        F.col("user") != F.col("previous_user"))
    by_page = undone.groupBy("user", "previous_user", *PAGE).agg(F.count("*").alias("n"))
    # both directions of a pair meet in one group
    forward = F.col("user") < F.col("previous_user")
    both = by_page.groupBy(F.least("user", "previous_user").alias("a"), F.greatest("user", "previous_user").alias("b")).agg(
        *[F.coalesce(F.sum(F.when(side, F.col("n"))), F.lit(0)).alias(f"n_{name}") for name, side in (("ab", forward), ("ba", ~forward))],
        *[F.count_if(side).alias(f"pages_{name}") for name, side in (("ab", forward), ("ba", ~forward))])

    def row(user: str, other: str, there: str, back: str):
        return F.struct(F.col(user).alias("user"), F.col(other).alias("undone_user"), F.col(f"n_{there}").alias("reverts"),
                        F.col(f"pages_{there}").alias("pages"), F.col(f"n_{back}").alias("returned"))

    return both.select(F.inline(F.array(row("a", "b", "ab", "ba"), row("b", "a", "ba", "ab")))).where("reverts > 0")


def revert_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who undoes whose edits, and who undoes them back, over all channels."""
    return revert_pairs(Tables(spark, tables_dir).edits())


def edit_bursts(edits: DataFrame, gap_minutes: int = 60, least_editors: int = 3) -> DataFrame:
    """Stretches of a page's edits without a longer pause than the gap, with enough different editors.

    Edits without a user count as edits but not as editors.
    """
    gap = gap_ms(gap_minutes)
    # one row for each page, hour and user; a second sum gives the hours, whose number the calendar bounds
    parts = session_cells(page_edits(edits, "user", "byte_diff"), gap, PAGE, by=("user",))
    hours = parts.groupBy(*PAGE, CELL).agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"),
                                           F.sum("edits").alias("edits"))
    numbered = number_sessions(hours, gap, PAGE)
    # a burst needs an edit for each editor, so most pages end here
    total = F.sum("edits").over(Window.partitionBy(*PAGE, "session_no"))
    numbered = numbered.withColumn("total", total).where(F.col("total") >= least_editors).select(*PAGE, CELL, "session_no")
    by_user = parts.join(numbered, [*PAGE, CELL]).groupBy(*PAGE, "session_no", "user").agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"), F.sum("edits").alias("edits"),
        F.sum("bytes").alias("bytes"))
    return by_user.groupBy(*PAGE, "session_no").agg(
        millis_to_time(F.min("first_ms")).alias("start_at"), millis_to_time(F.max("last_ms") + gap).alias("end_at"),
        F.sum("edits").alias("edits"), F.count("user").alias("editors"), F.sum("bytes").alias("bytes")).where(
            F.col("editors") >= least_editors).drop("session_no")


def page_edit_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that at least three people edit in one stretch, over all channels."""
    return edit_bursts(Tables(spark, tables_dir).edits())
