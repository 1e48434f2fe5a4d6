"""Sinks: tables, message folders and Kafka topics, for batch and streams.

A message frame has a ``value`` column (the JSON text) and a
``record_time``.  Kafka's documented sink columns carry no record time, so
it travels as a header; folder sinks keep it as a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite",
                dynamic_partitions: bool = False) -> None:
    """Write ``df`` as Parquet at ``path``.

    With ``dynamic_partitions`` an overwrite replaces only the partitions
    present in ``df``, so re-running a backfill for some days leaves the
    other days untouched and never duplicates rows.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def kafka_frame(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """Messages in the Kafka sink layout: ``value``, record time as a header, topic.

    The header holds epoch milliseconds in decimal digits; a message without
    a record time has no header.  Records carry no key, as in the original
    job.  Without ``topic`` the frame must have a ``topic`` column, so one
    write can feed several topics.
    """
    millis = F.unix_millis("record_time").cast("string").cast("binary")
    header = F.when(F.col("record_time").isNotNull(),
                    F.array(F.struct(F.lit("record_time").alias("key"), millis.alias("value"))))
    return messages.select(F.col("value").cast("string").alias("value"), header.alias("headers"),
                           F.lit(topic).alias("topic") if topic else F.col("topic"))


def write_messages_to_kafka(messages: DataFrame, options: dict, topic: str | None = None) -> None:
    """Batch write of messages to Kafka with producer ``options`` (``kafka.*`` keys).

    Needs the Kafka connector on the classpath.
    """
    (kafka_frame(messages, topic).write.format("kafka")
     .options(**options).option("includeHeaders", "true").save())


def stream_messages_to_kafka(messages: DataFrame, options: dict, checkpoint: str,
                             topic: str | None = None, query_name: str | None = None,
                             trigger: dict | None = None):
    """Start a streaming write of messages to Kafka; returns the running query."""
    writer = (kafka_frame(messages, topic).writeStream.format("kafka")
              .options(**options).option("includeHeaders", "true")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
