"""Reading the output topics back: parse, collapse redeliveries, quarantine.

Topics are at-least-once, so the same message can arrive several times;
identical value strings are one message.  Values are parsed as JSON into
Spark's VARIANT type, which lets each field's JSON type be checked (a
number is not a string) before the typed fields are extracted.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.config import run_folder
from editpulse.functions.decode import json_object, parse_once
from editpulse.plans.common import Tables
from editpulse.sinks import write_table

SUMMARY_TOPIC = "edits-summary"
CONTENTS_TOPIC = "edits-contents"

#: Message time format, such as 2024-03-01T12:00:00Z.
TIME_TEXT_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _field_type(obj: Column, field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(obj, f"$.{field}", "variant"))


def _is_string(obj: Column, field: str, nullable: bool = False) -> Column:
    t = _field_type(obj, field)
    ok = F.coalesce(t == F.lit("STRING"), F.lit(False))
    if nullable:
        ok = ok | F.coalesce(t == F.lit("VOID"), F.lit(False))
    return ok


def _is_integer(obj: Column, field: str) -> Column:
    return F.coalesce(_field_type(obj, field).isin(_INTEGER_TYPES), F.lit(False))


def _string(obj: Column, field: str) -> Column:
    return F.try_variant_get(obj, f"$.{field}", "string")


def _message_time(obj: Column, field: str) -> Column:
    text = _string(obj, field)
    return F.when(text.rlike(TIME_TEXT_PATTERN),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")))


def distinct_deliveries(records: DataFrame, topic: str) -> DataFrame:
    """One row per distinct non-null value of ``topic``: deliveries, first record time."""
    return (records.where((F.col("topic") == F.lit(topic)) & F.col("value").isNotNull())
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("record_ts").alias("first_record_ts")))


def parse_summary_messages(messages: DataFrame) -> DataFrame:
    """Add the summary fields and ``parsed``: whether the value fits the summary schema."""
    def build(obj):
        start_at = _message_time(obj, "start_at")
        ok = (obj.isNotNull() & _is_string(obj, "user") & start_at.isNotNull()
              & _is_integer(obj, "count") & _is_integer(obj, "bytes"))
        return F.struct(F.coalesce(ok, F.lit(False)).alias("parsed"),
                        _string(obj, "user").alias("user"),
                        start_at.alias("start_at"),
                        F.try_variant_get(obj, "$.count", "bigint").alias("count"),
                        F.try_variant_get(obj, "$.bytes", "bigint").alias("bytes"))
    fields = ["parsed", "user", "start_at", "count", "bytes"]
    return (messages.withColumn("_m", parse_once("value", build))
            .select("*", *[F.col(f"_m.{f}").alias(f) for f in fields]).drop("_m"))


CONTENTS_TEXT_FIELDS = ["title", "channel", "summaries", "url"]


def parse_contents_messages(messages: DataFrame) -> DataFrame:
    """Add the contents fields and ``parsed``: whether the value fits the contents schema."""
    def build(obj):
        created_at = _message_time(obj, "created_at")
        ok = obj.isNotNull() & _is_string(obj, "user") & created_at.isNotNull()
        for f in CONTENTS_TEXT_FIELDS:
            ok = ok & _is_string(obj, f, nullable=True)
        return F.struct(F.coalesce(ok, F.lit(False)).alias("parsed"),
                        _string(obj, "user").alias("user"),
                        created_at.alias("created_at"),
                        *[_string(obj, f).alias(f) for f in CONTENTS_TEXT_FIELDS])
    fields = ["parsed", "user", "created_at"] + CONTENTS_TEXT_FIELDS
    return (messages.withColumn("_m", parse_once("value", build))
            .select("*", *[F.col(f"_m.{f}").alias(f) for f in fields]).drop("_m"))


SUMMARY_MESSAGE_COLUMNS = ["value", "user", "start_at", "count", "bytes", "deliveries", "first_record_ts"]
CONTENTS_MESSAGE_COLUMNS = ["value", "user", "created_at", *CONTENTS_TEXT_FIELDS, "deliveries",
                            "first_record_ts"]


def ingest_topic(records: DataFrame, topic: str, messages_path: str, quarantine_path: str) -> None:
    """Write the distinct parsable messages of ``topic`` and quarantine the rest.

    The messages table has one row per distinct value with its delivery
    count; the quarantine table keeps every null or unparsable delivery
    with its position in the topic and a reason.  Each distinct value is
    parsed once: deliveries of broken values are found by a semi join on
    the (few) broken values rather than by parsing every delivery again.
    """
    parse = parse_summary_messages if topic == SUMMARY_TOPIC else parse_contents_messages
    columns = SUMMARY_MESSAGE_COLUMNS if topic == SUMMARY_TOPIC else CONTENTS_MESSAGE_COLUMNS
    parsed = parse(distinct_deliveries(records, topic)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(parsed.where("parsed").select(*columns), messages_path)
        broken = parsed.where(~F.col("parsed")).select("value")
        rows = records.where(F.col("topic") == F.lit(topic))
        position = ["topic", "partition", "offset", "record_ts", "value"]
        quarantine = (rows.join(broken, "value", "left_semi").select(*position, F.lit("unparsable").alias("reason"))
                      .unionByName(rows.where(F.col("value").isNull())
                                   .select(*position, F.lit("null_value").alias("reason"))))
        write_table(quarantine, quarantine_path)
    finally:
        parsed.unpersist()


def _ingest(spark: SparkSession, tables_dir: str, topic: str, columns) -> DataFrame:
    out = run_folder(spark, f"{topic}-ingest")
    ingest_topic(Tables(spark, tables_dir).topic_records(), topic, f"{out}/messages", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/messages").select(*columns)


def summary_topic_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct parsable summary messages with delivery counts; the rest is quarantined."""
    return _ingest(spark, tables_dir, SUMMARY_TOPIC, SUMMARY_MESSAGE_COLUMNS)


def contents_topic_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct parsable contents messages with delivery counts; the rest is quarantined."""
    return _ingest(spark, tables_dir, CONTENTS_TOPIC, CONTENTS_MESSAGE_COLUMNS)


def topic_quarantine(records: DataFrame, topic: str) -> DataFrame:
    """Deliveries of ``topic`` that are null or do not parse, with a reason."""
    parse = parse_summary_messages if topic == SUMMARY_TOPIC else parse_contents_messages
    rows = records.where(F.col("topic") == F.lit(topic))
    checked = parse(rows.where(F.col("value").isNotNull()))
    bad = checked.where(~F.col("parsed")).select(
        "topic", "partition", "offset", "record_ts", "value", F.lit("unparsable").alias("reason"))
    nulls = rows.where(F.col("value").isNull()).select(
        "topic", "partition", "offset", "record_ts", "value", F.lit("null_value").alias("reason"))
    return bad.unionByName(nulls)


def topic_delivery_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, null, distinct, repeated and broken values, offsets."""
    records = Tables(spark, tables_dir).topic_records()
    broken = F.col("value").isNotNull() & json_object("value").isNull()
    return (records.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(F.col("value").isNull().cast("long")).alias("null_values"),
                 F.countDistinct("value").alias("distinct_values"),
                 F.sum(broken.cast("long")).alias("broken"),
                 F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"))
            .withColumn("repeats", F.col("records") - F.col("null_values") - F.col("distinct_values"))
            .select("topic", "partition", "records", "null_values", "distinct_values", "repeats",
                    "broken", "first_offset", "last_offset"))


def topic_reconciliation_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: edits announced by summary messages against contents messages received.

    Each distinct message contributes to its user's two totals, and one
    aggregation sums them, so no join between the topics is needed.
    """
    records = Tables(spark, tables_dir).topic_records().where(
        F.col("topic").isin(SUMMARY_TOPIC, CONTENTS_TOPIC) & F.col("value").isNotNull())
    distinct = records.select("topic", "value").distinct()
    is_summary = F.col("topic") == F.lit(SUMMARY_TOPIC)

    def build(obj):
        usable = obj.isNotNull() & _is_string(obj, "user") & (~is_summary | _is_integer(obj, "count"))
        return F.struct(F.coalesce(usable, F.lit(False)).alias("usable"),
                        _string(obj, "user").alias("user"),
                        F.try_variant_get(obj, "$.count", "bigint").alias("count"))
    parsed = distinct.withColumn("_m", parse_once("value", build))
    contributions = parsed.where("_m.usable").select(
        F.col("_m.user").alias("user"),
        F.when(is_summary, F.col("_m.count")).otherwise(F.lit(0)).cast("long").alias("_announced"),
        F.when(is_summary, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("_received"))
    return (contributions.groupBy("user")
            .agg(F.sum("_announced").alias("summary_edits"),
                 F.sum("_received").alias("contents_messages"))
            .withColumn("difference", F.col("summary_edits") - F.col("contents_messages")))


def topic_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition, offsets missing between the first and last one read back.

    Repeated deliveries share an offset, so distinct offsets are counted;
    ``missing`` is the span minus the distinct offsets, the messages the
    read-back never saw.
    """
    records = Tables(spark, tables_dir).topic_records()
    per_partition = (records.groupBy("topic", "partition")
                     .agg(F.min("offset").alias("first_offset"),
                          F.max("offset").alias("last_offset"),
                          F.countDistinct("offset").alias("distinct_offsets")))
    return per_partition.withColumn(
        "missing", F.col("last_offset") - F.col("first_offset") + 1 - F.col("distinct_offsets"))
