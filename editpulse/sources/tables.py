"""Readers for stored tables, always with a declared schema.

A declared schema alone is not enough: Parquet fills a missing column with
nulls, and an unquoted ``user`` that is absent resolves to ``current_user()``.
So each reader first checks the stored schema (a footer read, no data scan)
and fails with the column's name when it is missing or of another type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editpulse import schema as S
from editpulse.functions.decode import edits_from_json


class SchemaMismatch(ValueError):
    """Stored data lacks a declared column or stores it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise :class:`SchemaMismatch` naming the first missing or mistyped column."""
    have = {f.name: f.dataType for f in found.fields}
    for f in declared.fields:
        if f.name not in have:
            raise SchemaMismatch(f"{what}: column {f.name!r} is missing")
        if have[f.name] != f.dataType:
            raise SchemaMismatch(
                f"{what}: column {f.name!r} has type {have[f.name].simpleString()}, "
                f"expected {f.dataType.simpleString()}")


def read_declared(spark: SparkSession, path: str, declared: T.StructType,
                  fmt: str = "parquet", streaming: bool = False,
                  options: dict | None = None) -> DataFrame:
    """Read ``path`` with ``declared`` after checking the stored schema.

    Parquet and ORC carry their own schema, which is checked; JSON and CSV
    are parsed with the declared schema directly.  ``streaming=True`` returns
    a streaming DataFrame over the same files.
    """
    options = dict(options or {})
    if fmt in ("parquet", "orc"):
        check_schema(spark.read.options(**options).format(fmt).load(path).schema, declared, path)
    reader = spark.readStream if streaming else spark.read
    df = reader.schema(declared).options(**options).format(fmt).load(path)
    return df.select(*[F.col(f"`{f.name}`") for f in declared.fields])


def read_edits(spark: SparkSession, path: str, fmt: str = "parquet",
               streaming: bool = False, options: dict | None = None) -> DataFrame:
    """Stored edits with the declared fifteen-column schema."""
    return read_declared(spark, path, S.EDIT, fmt, streaming, options)


def read_channels(spark: SparkSession, path: str) -> DataFrame:
    """The lookup of language feeds."""
    return read_declared(spark, path, S.CHANNEL)


def read_feed_lines(spark: SparkSession, path: str, streaming: bool = False,
                    options: dict | None = None) -> DataFrame:
    """Raw lines captured from the feeds."""
    return read_declared(spark, path, S.FEED_LINE, streaming=streaming, options=options)


def read_session_parts(spark: SparkSession, path: str) -> DataFrame:
    """Partial session summaries written by daily backfills."""
    return read_declared(spark, path, S.SESSION_PART)


def read_topic_records(spark: SparkSession, path: str) -> DataFrame:
    """Messages read back from the output topics."""
    return read_declared(spark, path, S.TOPIC_RECORD)


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                     streaming: bool = False, options: dict | None = None) -> DataFrame:
    """Read a topic with the Kafka source into the stored message layout.

    Needs the Kafka connector on the classpath; the result has the columns
    of the read-back table so the topic ingest jobs run on either.
    """
    reader = spark.readStream if streaming else spark.read
    raw = (reader.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .options(**(options or {}))
           .load())
    return raw.select(
        F.col("topic"), F.col("partition"), F.col("offset"),
        F.col("timestamp").alias("record_ts"),
        F.col("value").cast("string").alias("value"))


def read_edits_from_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
                          streaming: bool = True, options: dict | None = None) -> DataFrame:
    """Edits published as JSON objects on a topic, with ``value`` and ``readable``.

    Messages that are no edits stay in, marked as not readable, so the live
    job can quarantine them; needs the Kafka connector on the classpath.
    """
    return edits_from_json(read_kafka_topic(spark, bootstrap_servers, topic, streaming, options))
