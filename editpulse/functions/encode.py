"""JSON messages of the two outputs and the record time each message carries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Output time format: UTC ISO-8601 in whole seconds, such as 2024-01-01T00:08:19Z.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

#: to_json options: the time format above, in UTC, with null fields written as null.
JSON_OPTIONS = {
    "timestampFormat": JSON_TIME_FORMAT,
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}

#: Field order of the summary message.
SUMMARY_FIELDS = ("user", "start_at", "count", "bytes")

#: Field order of the contents message.
CONTENTS_FIELDS = ("user", "created_at", "title", "channel", "summaries", "url")


def to_message(*fields: Column) -> Column:
    """A JSON object of ``fields`` in the given order, in the output format."""
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def summary_value(user="user", start_at="start_at", count="count", bytes_="bytes") -> Column:
    """Summary message ``{user, start_at, count, bytes}``."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (user, start_at, count, bytes_)]
    return to_message(*[c.alias(n) for c, n in zip(cols, SUMMARY_FIELDS)])


def contents_value(user="user", created_at="created_at", title="title", channel="channel",
                   summaries="summaries", url="url") -> Column:
    """Contents message ``{user, created_at, title, channel, summaries, url}``."""
    cols = [F.col(c) if isinstance(c, str) else c
            for c in (user, created_at, title, channel, summaries, url)]
    return to_message(*[c.alias(n) for c, n in zip(cols, CONTENTS_FIELDS)])


def summary_json(summaries: DataFrame) -> DataFrame:
    """Add ``value``, the summary message, keeping the other columns."""
    return summaries.withColumn("value", summary_value())


def contents_json(contents: DataFrame) -> DataFrame:
    """Add ``value``, the contents message, keeping the other columns."""
    return contents.withColumn("value", contents_value())


def with_record_time(df: DataFrame, time: Column, out: str = "record_time") -> DataFrame:
    """Attach the record time a sink stamps on each message.

    For a session it is its end minus 1 ms (the last instant the session
    covers); for an edit its event time.
    """
    return df.withColumn(out, time)


def session_record_time(end_at: str = "end_at") -> Column:
    """Record time of a session message: ``end_at`` minus one millisecond."""
    return F.col(end_at) - F.expr("INTERVAL 1 MILLISECOND")
