"""Monitoring reports over stored edits: per channel, hour, day, title and user.

All are aggregations that Spark combines map-side before the shuffle, so a
busy channel or user adds rows to many tasks rather than one.  "One row per
distinct seq" inputs drop redelivered copies first, with a shuffle keyed by
``seq`` that spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.functions.channels import flag_known_channels
from editpulse.functions.time import MS_PER_HOUR, MS_PER_MINUTE, floor_to, millis_to_time, utc_day
from editpulse.functions.users import fold_name
from editpulse.operators import sessions as ses
from editpulse.operators.select import dedupe_by_seq, guard_future_events, validation_reason
from editpulse.config import run_folder
from editpulse.plans.common import Tables
from editpulse.sinks import write_table
from editpulse.sources import feed as fd

PERCENTILE_ACCURACY = 10_000


def _buckets(value: Column, bounds: list[tuple[str, int]], over: str) -> Column:
    """Label of the first bucket whose inclusive upper bound ``value`` does not exceed."""
    expr = None
    for label, bound in bounds:
        cond = value <= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(over))


def _one_row_per_label(df: DataFrame, keys: list[str], labels: list[str], label_col: str,
                       count_col: str) -> DataFrame:
    """Counts per key for every label, zeros included, from one aggregation.

    Each label becomes a conditional count; the counts are then turned into
    rows with ``explode``, so empty buckets appear without any join.
    """
    counts = df.groupBy(*keys).agg(
        *[F.sum((F.col(label_col) == F.lit(lb)).cast("long")).alias(f"_n{i}")
          for i, lb in enumerate(labels)])
    pairs = F.explode(F.array(*[
        F.struct(F.lit(lb).alias("label"), F.col(f"_n{i}").alias("n"))
        for i, lb in enumerate(labels)]))
    return counts.select(*keys, pairs.alias("_p")).select(
        *keys, F.col("_p.label").alias(label_col), F.col("_p.n").alias(count_col))


def channel_daily_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and UTC day: edits, distinct editors, net bytes (copies removed)."""
    edits = dedupe_by_seq(Tables(spark, tables_dir).edits().where(F.col("ts_ms").isNotNull()),
                          ["seq", "channel", "ts_ms", "user", "byte_diff"])
    return (edits.withColumn("day", utc_day("ts_ms"))
            .groupBy("channel", "day")
            .agg(F.count(F.lit(1)).alias("edits"),
                 F.countDistinct("user").alias("users"),
                 F.sum(F.col("byte_diff").cast("long")).alias("bytes")))


def bot_edit_share_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel, the share of edits flagged as made by bots."""
    edits = dedupe_by_seq(Tables(spark, tables_dir).edits(), ["seq", "channel", "is_bot"])
    return (edits.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("edits"),
                 F.sum(F.col("is_bot").cast("long")).alias("bot_edits"))
            .withColumn("bot_share", (F.col("bot_edits") / F.col("edits")).cast("double")))


#: Feed flags and the report column counting each.
FLAG_COLUMNS = [("is_minor", "minor"), ("is_new", "new_pages"), ("is_unpatrolled", "unpatrolled"),
                ("is_bot", "bot"), ("is_special", "special"), ("is_talk", "talk")]


def edit_flag_mix_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel, edits carrying each feed flag."""
    edits = dedupe_by_seq(Tables(spark, tables_dir).edits(),
                          ["seq", "channel"] + [flag for flag, _ in FLAG_COLUMNS])
    return (edits.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("edits"),
                 *[F.sum(F.col(flag).cast("long")).alias(name) for flag, name in FLAG_COLUMNS]))


def byte_diff_percentiles_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: exact edit count and approximate p01, p50, p99 of byte_diff."""
    edits = dedupe_by_seq(Tables(spark, tables_dir).edits(), ["seq", "channel", "byte_diff"])
    qs = F.array(F.lit(0.01), F.lit(0.5), F.lit(0.99))
    return (edits.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("edits"),
                 F.percentile_approx("byte_diff", qs, PERCENTILE_ACCURACY).alias("_p"))
            .select("channel", "edits",
                    F.col("_p")[0].cast("int").alias("p01"),
                    F.col("_p")[1].cast("int").alias("p50"),
                    F.col("_p")[2].cast("int").alias("p99")))


#: Delivery delay buckets by inclusive upper bound in ms; negative delays are 'future'.
DELAY_BUCKETS = [("<=1s", 1_000), ("<=10s", 10_000), ("<=1m", 60_000), ("<=1h", 3_600_000)]
DELAY_LABELS = ["future", "<=1s", "<=10s", "<=1m", "<=1h", ">1h"]


def arrival_delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel, receipt time minus event time in six buckets, with shares."""
    edits = dedupe_by_seq(Tables(spark, tables_dir).edits().where(F.col("ts_ms").isNotNull()),
                          ["seq", "channel", "ts_ms", "received_at"])
    delay = F.unix_millis("received_at") - F.col("ts_ms")
    labelled = edits.withColumn(
        "bucket", F.when(delay < 0, F.lit("future")).otherwise(_buckets(delay, DELAY_BUCKETS, ">1h")))
    per = _one_row_per_label(labelled, ["channel"], DELAY_LABELS, "bucket", "edits")
    total = F.sum("edits").over(Window.partitionBy("channel"))
    return per.withColumn("share", (F.col("edits") / total).cast("double"))


#: Relative standard deviation of the distinct-user sketch (HyperLogLog++).
ACTIVE_USERS_RSD = 0.01


def hourly_active_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and UTC hour, an estimate of distinct active editors.

    A HyperLogLog++ sketch per group is merged map-side, so the shuffle
    carries sketches, not user names.
    """
    edits = Tables(spark, tables_dir).edits().where(
        F.col("user").isNotNull() & F.col("ts_ms").isNotNull())
    return (edits.withColumn("hour", millis_to_time(floor_to("ts_ms", MS_PER_HOUR)))
            .groupBy("channel", "hour")
            .agg(F.approx_count_distinct("user", ACTIVE_USERS_RSD).alias("active_users")))


def channel_rate_spikes(spark: SparkSession, tables_dir: str, threshold_sd: float = 3.0,
                        min_edits: int = 10) -> DataFrame:
    """Channel hours whose edit count jumps above the previous 24 hours.

    Hours between a channel's first and last counted hour are filled with
    zero; an hour with 24 preceding hours is a spike when its count exceeds
    their mean plus three population standard deviations and is at least 10.
    The per-channel window holds one row per hour, bounded by the calendar.
    """
    edits = Tables(spark, tables_dir).edits().where(
        F.col("ts_ms").isNotNull() & (millis_to_time("ts_ms") <= F.col("received_at")))
    counts = (dedupe_by_seq(edits, ["seq", "channel", "ts_ms"])
              .withColumn("_h", floor_to("ts_ms", MS_PER_HOUR))
              .groupBy("channel", "_h").agg(F.count(F.lit(1)).alias("edits")))
    spans = counts.groupBy("channel").agg(F.min("_h").alias("_lo"), F.max("_h").alias("_hi"))
    hours = spans.select(
        "channel", F.explode(F.sequence("_lo", "_hi", F.lit(MS_PER_HOUR))).alias("_h"))
    filled = (hours.join(counts, ["channel", "_h"], "left")
              .withColumn("edits", F.coalesce("edits", F.lit(0).cast("long"))))
    w = Window.partitionBy("channel").orderBy("_h").rowsBetween(-24, -1)
    scored = (filled
              .withColumn("_n", F.count(F.lit(1)).over(w))
              .withColumn("baseline_mean", F.avg("edits").over(w))
              .withColumn("baseline_sd", F.stddev_pop("edits").over(w)))
    return (scored
            .where((F.col("_n") == 24)
                   & (F.col("edits") > F.col("baseline_mean") + threshold_sd * F.col("baseline_sd"))
                   & (F.col("edits") >= min_edits))
            .select("channel", millis_to_time("_h").alias("hour"), "edits",
                    F.col("baseline_mean").cast("double"), F.col("baseline_sd").cast("double")))


def hot_titles_by_channel(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per channel, the ten most edited titles with edit and editor counts.

    The rank filter lets Spark keep only each task's best titles per channel
    before the shuffle, so a channel with many titles is not sorted in one task.
    """
    edits = dedupe_by_seq(Tables(spark, tables_dir).edits(), ["seq", "channel", "title", "user"])
    per_title = (edits.groupBy("channel", "title")
                 .agg(F.count(F.lit(1)).alias("edits"), F.countDistinct("user").alias("editors")))
    w = Window.partitionBy("channel").orderBy(F.col("edits").desc(), F.col("title").asc())
    return (per_title.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("channel", F.col("rank").cast("int"), "title", "edits", "editors"))


def top_editors_by_bytes(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The 100 users with the most net bytes on the large-list channels."""
    t = Tables(spark, tables_dir)
    edits = dedupe_by_seq(t.large_list_edits().where(F.col("user").isNotNull()),
                          ["seq", "user", "byte_diff"])
    order = [F.col("bytes").desc(), F.col("user").asc()]
    top = (edits.groupBy("user")
           .agg(F.sum(F.col("byte_diff").cast("long")).alias("bytes"),
                F.count(F.lit(1)).alias("edits"))
           .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "user", "bytes", "edits")


def new_editors_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, users whose first (not future-dated) edit falls on it."""
    edits = Tables(spark, tables_dir).session_edits(accepted_only=True)
    first = edits.groupBy("user").agg(F.min("ts_ms").alias("_first"))
    return (first.groupBy(utc_day("_first").alias("day"))
            .agg(F.count(F.lit(1)).alias("new_users")))


def retention(edits: DataFrame) -> DataFrame:
    """Per week in which editors started and week since, how many of them edit; weeks begin on Monday.

    A user is reduced to the set of weeks with an edit, which the calendar bounds.
    """
    week = F.to_date(F.date_trunc("week", millis_to_time("ts_ms")))
    weeks = edits.select("user", week.alias("week")).groupBy("user").agg(
        F.min("week").alias("cohort"), F.collect_set("week").alias("weeks"))
    later = F.explode(F.transform("weeks", lambda w: (F.datediff(w, F.col("cohort")) / 7).cast("int")))
    counts = weeks.select("cohort", later.alias("weeks_later")).groupBy("cohort", "weeks_later").agg(F.count("*").alias("users"))
    everyone = F.max(F.when(F.col("weeks_later") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_users", everyone).withColumn("share", F.col("users") / F.col("cohort_users"))


def editor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the editors who started in a week, how many still edit in each later week."""
    return retention(Tables(spark, tables_dir).session_edits(accepted_only=True))


def hot_users(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Users holding at least 1% of kept edits: the keys that would overload one task."""
    edits = Tables(spark, tables_dir).session_edits()
    total = edits.agg(F.count(F.lit(1))).scalar()
    per_user = (edits.groupBy("user")
                .agg(F.count(F.lit(1)).alias("edits"),
                     F.countDistinct(utc_day("ts_ms")).alias("active_days")))
    return (per_user.withColumn("share", (F.col("edits") / total).cast("double"))
            .where(F.col("share") >= F.lit(min_share))
            .select("user", "edits", "share", "active_days"))


def user_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that differ only in case or surrounding spaces, grouped by folded form."""
    per_user = (Tables(spark, tables_dir).edits().where(F.col("user").isNotNull())
                .groupBy("user").agg(F.count(F.lit(1)).alias("rows")))
    return (per_user.withColumn("folded", fold_name("user"))
            .groupBy("folded")
            .agg(F.array_sort(F.collect_list("user")).alias("variants"),
                 F.sum("rows").alias("rows"))
            .where(F.size("variants") >= 2))


#: Gap buckets by inclusive upper bound in ms.
GAP_BUCKETS = [("<=1m", MS_PER_MINUTE), ("<=5m", 5 * MS_PER_MINUTE), ("<=15m", 15 * MS_PER_MINUTE),
               ("<=30m", 30 * MS_PER_MINUTE), ("<=60m", 60 * MS_PER_MINUTE),
               ("<=3h", 3 * MS_PER_HOUR), ("<=24h", 24 * MS_PER_HOUR)]
GAP_LABELS = [b for b, _ in GAP_BUCKETS] + [">24h"]


def inter_edit_gap_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time between a user's consecutive edits, in eight buckets with shares.

    Edits are collapsed to one-minute cells per user: every gap inside a
    cell is under a minute, so a cell of n edits adds n - 1 gaps to the
    first bucket, and only the gap from one cell to the next is measured.
    The per-user window then sees cells, at most one per minute.
    """
    edits = Tables(spark, tables_dir).session_edits(dedupe=True)
    cells = ses.session_cells(edits, MS_PER_MINUTE)
    w = Window.partitionBy("user").orderBy(ses.CELL)
    step = F.col("first_ms") - F.lag("last_ms").over(w)
    labelled = cells.select((F.col("edits") - 1).alias("_inside"), step.alias("_step"))
    bucket = F.when(F.col("_step").isNotNull(), _buckets(F.col("_step"), GAP_BUCKETS, ">24h"))
    sums = labelled.agg(
        *[(F.sum(F.when(bucket == F.lit(lb), 1).otherwise(0).cast("long"))
           + (F.sum("_inside") if lb == "<=1m" else F.lit(0))).alias(f"_n{i}")
          for i, lb in enumerate(GAP_LABELS)])
    pairs = F.explode(F.array(*[
        F.struct(F.lit(lb).alias("bucket"), F.coalesce(F.col(f"_n{i}"), F.lit(0)).cast("long").alias("gaps"))
        for i, lb in enumerate(GAP_LABELS)]))
    rows = sums.select(pairs.alias("_p")).select("_p.bucket", "_p.gaps")
    total = F.sum("gaps").over(Window.partitionBy())
    return rows.withColumn(
        "share", F.when(total > 0, F.col("gaps") / total).otherwise(F.lit(0.0)).cast("double"))


def classify_edits(edits: DataFrame, channels: DataFrame) -> DataFrame:
    """Every edit with ``reason``: its first defect, ``repeat`` for extra copies, else ``ok``.

    Copies of one ``seq`` share every checked field, so they share the
    defect; of copies that are otherwise valid, the first by arrival is
    ``ok`` and the rest ``repeat``.  The window is keyed by ``seq``, which
    spreads evenly.
    """
    marked = flag_known_channels(edits, channels).withColumn("_reason", validation_reason(F.col("_known")))
    copy_no = F.row_number().over(Window.partitionBy("seq").orderBy(F.lit(1)))
    return (marked.withColumn("reason", F.coalesce(
                F.col("_reason"), F.when(copy_no == 1, F.lit("ok")).otherwise(F.lit("repeat"))))
            .drop("_known", "_reason"))


def validate_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and outcome, rows classified by their first defect.

    Rows with a reason other than ``ok`` are written to a quarantine table
    with their reason; the result counts every row once.
    """
    t = Tables(spark, tables_dir)
    classified = classify_edits(t.edits(), t.channels())
    write_table(classified.where(F.col("reason") != F.lit("ok")),
                f"{run_folder(spark, 'validate_edits')}/quarantine", partition_by="reason")
    return classified.groupBy("channel", "reason").agg(F.count(F.lit(1)).alias("rows"))


def feed_edit_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and UTC day: decodable feed lines against stored edits.

    The collector turns feed lines into stored edits; a day where the two
    counts part shows lost or invented edits.  Lines are counted by capture
    day, edits (one per ``seq``) by the day they were received, so late and
    misdated edits do not look lost.  Both sides are aggregated
    before the full outer join, so the join sees one row per channel and day.
    """
    t = Tables(spark, tables_dir)
    lines = (fd.decode_feed(t.feed_lines())
             .groupBy("channel", utc_day("ts_ms").alias("day"))
             .agg(F.count(F.lit(1)).alias("feed_edits")))
    stored = (dedupe_by_seq(t.edits(), ["seq", "channel", "received_at"])
              .groupBy("channel", F.to_date("received_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("stored_edits")))
    joined = lines.join(stored, ["channel", "day"], "full_outer")
    return joined.select(
        "channel", "day",
        F.coalesce("feed_edits", F.lit(0).cast("long")).alias("feed_edits"),
        F.coalesce("stored_edits", F.lit(0).cast("long")).alias("stored_edits"),
        (F.coalesce("feed_edits", F.lit(0).cast("long"))
         - F.coalesce("stored_edits", F.lit(0).cast("long"))).alias("difference"))


def summary_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per large-list channel: rows the summary job accepts and sets aside, by reason.

    Reasons in order: ``no_user``, ``no_time``, ``future`` (event time after
    receipt); everything else is ``accepted``.  Copies count, as in the job.
    """
    edits = Tables(spark, tables_dir).large_list_edits()
    marked = guard_future_events(edits).withColumn(
        "reason", F.when(F.col("user").isNull(), F.lit("no_user"))
        .otherwise(F.coalesce(F.col("reason"), F.lit("accepted"))))
    return marked.groupBy("channel", "reason").agg(F.count(F.lit(1)).alias("rows"))
