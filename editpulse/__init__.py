"""Edit-stream analytics on Spark.

The library turns a merged feed of encyclopedia edits into per-user editing
sessions and per-edit contents records, publishes both as JSON messages, and
offers the backfill, ingest and reporting jobs a data team runs around them.

Every transform is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so the same code serves batch backfills and
Structured Streaming.
"""

__all__ = ["config", "schema"]
