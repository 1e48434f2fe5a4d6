"""Contents records: each edit renamed as the contents output has it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.functions.time import millis_to_time

CONTENTS_COLUMNS = ["user", "created_at", "title", "channel", "summaries", "url"]


def edit_contents(edits: DataFrame) -> DataFrame:
    """One contents row per edit, with no waiting and no dropping.

    ``created_at`` is the event time, ``summaries`` the edit comment and
    ``url`` the diff link; the byte change and flags are dropped.  The
    original job fires a global window on every element, which amounts to
    this stateless projection.
    """
    return edits.select(
        "user",
        millis_to_time("ts_ms").alias("created_at"),
        "title",
        "channel",
        F.col("summary").alias("summaries"),
        F.col("diff_url").alias("url"),
    )


def latest_edit(edits: DataFrame, order_col: str = "seq") -> DataFrame:
    """Each user's edit with the largest ``order_col``, as a contents record with ``seq``.

    ``max_by`` over a struct is combined map-side, so a busy user's edits
    reduce to one candidate per task before the shuffle.
    """
    row = F.struct(
        F.col("seq"),
        millis_to_time("ts_ms").alias("created_at"),
        F.col("title"),
        F.col("channel"),
        F.col("summary").alias("summaries"),
        F.col("diff_url").alias("url"),
    )
    latest = edits.groupBy("user").agg(F.max_by(row, order_col).alias("_r"))
    return latest.select("user", "_r.seq", "_r.created_at", "_r.title", "_r.channel",
                         "_r.summaries", "_r.url")
