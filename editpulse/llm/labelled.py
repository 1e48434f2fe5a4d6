"""Labelled rows to learn from, with a fifth of all documents held out for measuring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is never learned from: one in five, by a hash of its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """At most ``most`` documents of each label that are not held out, as ``text`` and ``label`` (0.0 or 1.0).

    The choice is random but repeatable.  Rows without a label or an id are left out.
    """
    usable = labels.where(F.col(key).isNotNull() & ~held_out(key)).select(key, F.col(label).cast("double").alias("label"))
    chosen = [usable.where(F.col("label") == value).orderBy(F.xxhash64(key), key).limit(most) for value in (0.0, 1.0)]
    sample = chosen[0].union(chosen[1])  # bounded, so it can be broadcast
    return docs.select(key, F.col(text).alias("text")).join(F.broadcast(sample), key).select("text", "label")
