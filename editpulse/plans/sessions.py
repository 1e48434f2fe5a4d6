"""Session jobs over stored edits: summaries, tags, rankings and session reports.

Each function takes a Spark session and the folder holding the stored
tables and returns the result as a DataFrame.  Kept edits are those of the
eleven large-list channels with a user and an event time; users are exact
strings, so case, trailing spaces and Unicode form make different users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.functions.time import MS_PER_DAY, floor_to, millis_to_time, utc_day
from editpulse.functions.users import user_kind
from editpulse.operators import sessions as ses
from editpulse.operators.intervals import merge_intervals
from editpulse.operators.select import select_channels, with_keys
from editpulse.plans.common import Tables

SUMMARY_COLUMNS = ["user", "start_at", "count", "bytes", "end_at"]


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and 60-minute session: first edit time, edits, net bytes, end.

    Redelivered copies count like other edits and future-dated times stay,
    as in the live job.
    """
    edits = Tables(spark, tables_dir).session_edits()
    return ses.session_summary(edits, 60).select(*SUMMARY_COLUMNS)


def session_summary_en_ko_5min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The small documented workload: en and ko channels, 5-minute gap."""
    edits = with_keys(select_channels(Tables(spark, tables_dir).edits(), ["en", "ko"]))
    return ses.session_summary(edits, 5).select(*SUMMARY_COLUMNS)


def session_summary_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """60-minute sessions with the values the original job emits.

    ``count`` is always 1 and ``start_at`` is the time of the session's
    last-arrived edit; ``bytes`` and ``end_at`` are true totals.
    """
    edits = Tables(spark, tables_dir).session_edits()
    return ses.session_summary_compat(edits, 60).select(*SUMMARY_COLUMNS)


def session_summary_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """60-minute sessions after redelivered copies are removed."""
    edits = Tables(spark, tables_dir).session_edits(dedupe=True)
    return ses.session_summary(edits, 60).select(*SUMMARY_COLUMNS)


def session_summary_by_day_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions built per user and UTC day, then joined across midnight.

    The partial summaries per ``(user, day)`` run in parallel across days;
    pieces of one session on adjacent days touch (the next day's first edit
    is within a gap of the last edit before midnight), so merging pieces
    that overlap or touch gives exactly the undivided sessions.
    """
    gap = ses.gap_ms(60)
    edits = Tables(spark, tables_dir).session_edits().withColumn(
        "_day", floor_to("ts_ms", MS_PER_DAY))
    pieces = (ses.session_totals(edits, 60, keys=("user", "_day"))
              .select("user",
                      F.col("start_ms"),
                      (F.col("last_ms") + F.lit(gap)).alias("end_ms"),
                      "count", "bytes"))
    merged = merge_intervals(pieces, ["user"], "start_ms", "end_ms", ("count", "bytes"))
    return merged.select(
        "user",
        millis_to_time("start_ms").alias("start_at"),
        "count", "bytes",
        millis_to_time("end_ms").alias("end_at"))


def session_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept edit tagged with the start and end of its 60-minute session."""
    gap = ses.gap_ms(60)
    edits = Tables(spark, tables_dir).session_edits().select("seq", "user", "ts_ms")
    tagged = ses.assign_sessions(edits, 60)
    return tagged.select(
        "seq", "user",
        millis_to_time("ts_ms").alias("event_time"),
        millis_to_time("session_start_ms").alias("session_start"),
        millis_to_time(F.col("session_last_ms") + F.lit(gap)).alias("session_end"))


def _deduped_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ses.session_totals(Tables(spark, tables_dir).session_edits(dedupe=True), 60)


def _deduped_stretches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ses.channel_stretches(Tables(spark, tables_dir).session_edits(dedupe=True), 60)


def longest_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 sessions with the most edits (copies removed), ranked.

    A global top-k: each task keeps its best 100 before the final merge.
    """
    gap = ses.gap_ms(60)
    order = [F.col("count").desc(), F.col("start_ms").asc(), F.col("user").asc()]
    top = _deduped_sessions(spark, tables_dir).orderBy(*order).limit(100)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "user",
        millis_to_time("start_ms").alias("start_at"),
        millis_to_time(F.col("last_ms") + F.lit(gap)).alias("end_at"),
        "count", "bytes")


def user_activity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: sessions, edits, net bytes, first and last edit, channels used."""
    by_channel = _deduped_stretches(spark, tables_dir).groupBy("user", "channel").agg(
        F.max("session_no").alias("session_no"), F.sum("edits").alias("edits"), F.sum("bytes").alias("bytes"),
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))
    return (by_channel.groupBy("user")
            .agg(F.max("session_no").cast("long").alias("sessions"),
                 F.sum("edits").alias("edits"),
                 F.coalesce(F.sum("bytes"), F.lit(0).cast("long")).alias("bytes"),
                 millis_to_time(F.min("first_ms")).alias("first_edit"),
                 millis_to_time(F.max("last_ms")).alias("last_edit"),
                 F.count("*").alias("channels")))


def daily_session_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of session start: sessions, their edits and bytes, editors."""
    sessions = _deduped_sessions(spark, tables_dir)
    return (sessions.withColumn("day", utc_day("start_ms"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.sum("count").alias("edits"),
                 F.sum("bytes").alias("bytes"),
                 F.countDistinct("user").alias("users")))


def cross_channel_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions with edits in two or more channels, with those channels sorted."""
    sessions = _deduped_stretches(spark, tables_dir).groupBy("user", "session_no").agg(
        F.min("first_ms").alias("start_ms"), F.sum("edits").alias("count"),
        F.array_sort(F.collect_set("channel")).alias("channels"))
    return (sessions.where(F.size("channels") >= 2)
            .select("user", millis_to_time("start_ms").alias("start_at"), "count", "channels"))


def gap_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, single-edit sessions and mean size at gaps of 5 to 120 minutes."""
    edits = Tables(spark, tables_dir).session_edits(dedupe=True, columns=("seq", "ts_ms", "user"))
    counts = ses.session_counts_by_gap(edits, [5, 15, 30, 60, 120])
    return counts.select(
        F.col("gap_minutes").cast("int").alias("gap_minutes"),
        "sessions", "single_edit_sessions",
        (F.col("edits") / F.col("sessions")).cast("double").alias("mean_edits"))


def anonymous_vs_registered_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, sessions, edits and bytes of address editors versus accounts."""
    sessions = _deduped_sessions(spark, tables_dir).withColumn("kind", user_kind("user"))
    return (sessions.groupBy("kind")
            .agg(F.countDistinct("user").alias("users"),
                 F.count(F.lit(1)).alias("sessions"),
                 F.sum("count").alias("edits"),
                 F.sum("bytes").alias("bytes")))


#: Relative rank error of the approximate percentiles: 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def session_length_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90, p99 of session edits and duration in seconds."""
    sessions = _deduped_sessions(spark, tables_dir).select(
        F.col("count").alias("edits"),
        F.floor((F.col("last_ms") - F.col("start_ms")) / 1000).cast("long").alias("duration_s"))
    qs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    agg = sessions.agg(
        F.percentile_approx("edits", qs, PERCENTILE_ACCURACY).alias("edits"),
        F.percentile_approx("duration_s", qs, PERCENTILE_ACCURACY).alias("duration_s"))
    rows = agg.select(F.explode(F.array(
        F.struct(F.lit("edits").alias("measure"), F.col("edits").alias("p")),
        F.struct(F.lit("duration_s").alias("measure"), F.col("duration_s").alias("p")),
    )).alias("r"))
    return rows.select(
        F.col("r.measure").alias("measure"),
        F.col("r.p")[0].cast("long").alias("p50"),
        F.col("r.p")[1].cast("long").alias("p90"),
        F.col("r.p")[2].cast("long").alias("p99"))


def channel_mix(edits: DataFrame, gap_minutes: int) -> DataFrame:
    """Per session, the share of its edits made in each channel (channels with edits only)."""
    by_channel = (ses.channel_stretches(edits, gap_minutes)
                  .groupBy("user", "session_no", "channel")
                  .agg(F.min("first_ms").alias("first_ms"), F.sum("edits").alias("edits")))
    mixes = by_channel.groupBy("user", "session_no").agg(
        F.min("first_ms").alias("start_ms"), F.sum("edits").alias("count"),
        F.collect_list(F.struct("channel", "edits")).alias("channels"))
    shares = F.map_from_entries(F.transform(
        "channels", lambda c: F.struct(c["channel"], (c["edits"] / F.col("count")).alias("share"))))
    return mixes.select("user", millis_to_time("start_ms").alias("start_at"), "count",
                        shares.alias("channel_shares"))


def session_channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 60-minute session (copies removed), the share of edits in each large-list channel."""
    return channel_mix(Tables(spark, tables_dir).session_edits(dedupe=True), 60)
