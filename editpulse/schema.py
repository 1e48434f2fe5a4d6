"""Declared schemas of the stored tables and of the two output records.

Inputs are always read with these schemas; nothing is inferred.
"""

from pyspark.sql import types as T

#: One edit as the feed collector delivers it, in arrival order ``seq``.
EDIT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("byte_diff", T.IntegerType()),
    T.StructField("summary", T.StringType()),
    T.StructField("diff_url", T.StringType()),
    T.StructField("is_minor", T.BooleanType()),
    T.StructField("is_new", T.BooleanType()),
    T.StructField("is_unpatrolled", T.BooleanType()),
    T.StructField("is_bot", T.BooleanType()),
    T.StructField("is_special", T.BooleanType()),
    T.StructField("is_talk", T.BooleanType()),
    T.StructField("received_at", T.TimestampType()),
])

EDIT_COLUMNS = [f.name for f in EDIT.fields]

#: Typed edit decoded from a raw feed line (no flags, no receipt time).
DECODED_EDIT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("byte_diff", T.IntegerType()),
    T.StructField("summary", T.StringType()),
    T.StructField("diff_url", T.StringType()),
])

#: A raw line captured from one language feed.
FEED_LINE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("line", T.StringType()),
])

#: The fixed lookup of language feeds.
CHANNEL = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("large_list", T.BooleanType()),
])

#: A partial session summary written by a daily backfill.
SESSION_PART = T.StructType([
    T.StructField("backfill_day", T.DateType()),
    T.StructField("user", T.StringType()),
    T.StructField("start_at", T.TimestampType()),
    T.StructField("end_at", T.TimestampType()),
    T.StructField("count", T.LongType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("gap_minutes", T.IntegerType()),
])

#: A message read back from an output topic.
TOPIC_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

#: Session summary record; ``end_at`` (last edit + gap) stays out of the JSON.
SUMMARY = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("start_at", T.TimestampType()),
    T.StructField("count", T.LongType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("end_at", T.TimestampType()),
])

#: Per-edit contents record.  ``summaries`` is one string despite its name.
CONTENTS = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("title", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("summaries", T.StringType()),
    T.StructField("url", T.StringType()),
])

#: Message schemas used to parse the two topics when reading them back.
SUMMARY_MESSAGE = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("start_at", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("bytes", T.LongType()),
])

CONTENTS_MESSAGE = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("summaries", T.StringType()),
    T.StructField("url", T.StringType()),
])
