"""Lateness reports: which edits a session stream would drop, and at which delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.time import MS_PER_SECOND, millis_to_time
from editpulse.operators.sessions import gap_ms
from editpulse.operators.watermark import DEFAULT_CHUNK, late_rows, with_prior_max
from editpulse.plans.common import Tables


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).session_edits(accepted_only=True)


def late_edits(spark: SparkSession, tables_dir: str, gap_minutes: int = 60, delay_seconds: int = 1,
               chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Accepted edits too late for their 60-minute session under a 1-second watermark.

    The watermark is taken after every row, the strictest schedule, so a
    stream that advances it less often drops a subset of these rows.
    """
    rows = with_prior_max(_accepted(spark, tables_dir).select("seq", "user", "ts_ms"), chunk=chunk)
    late = late_rows(rows, gap_ms(gap_minutes), delay_seconds * MS_PER_SECOND)
    return late.select(
        "seq", "user",
        millis_to_time("ts_ms").alias("event_time"),
        millis_to_time("watermark_ms").alias("watermark"),
        (F.col("watermark_ms") - F.col("ts_ms")).alias("behind_ms"))


def watermark_delay_sensitivity(spark: SparkSession, tables_dir: str, gap_minutes: int = 60,
                                delays_seconds=(1, 10, 60), chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Late rows and users at watermark delays of 1, 10 and 60 seconds.

    The running maximum is computed once and every delay is tested against it.
    """
    g = gap_ms(gap_minutes)
    rows = with_prior_max(_accepted(spark, tables_dir).select("seq", "user", "ts_ms"), chunk=chunk)
    tested = (rows.where(F.col("prior_max_ms").isNotNull())
              .withColumn("delay_seconds", F.explode(F.array(*[F.lit(int(d)) for d in delays_seconds])))
              .where(F.col("ts_ms") + F.lit(g)
                     <= F.col("prior_max_ms") - F.col("delay_seconds") * MS_PER_SECOND))
    counts = (tested.groupBy("delay_seconds")
              .agg(F.count(F.lit(1)).alias("late_rows"), F.countDistinct("user").alias("late_users")))
    delays = spark.createDataFrame([(int(d),) for d in delays_seconds], "delay_seconds int")
    return (delays.join(counts, "delay_seconds", "left")
            .select(F.col("delay_seconds").cast("int"),
                    F.coalesce("late_rows", F.lit(0).cast("long")).alias("late_rows"),
                    F.coalesce("late_users", F.lit(0).cast("long")).alias("late_users")))
