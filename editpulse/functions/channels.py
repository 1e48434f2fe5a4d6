"""Language codes, feed channel names and channel selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def channel_name(code: Column | str) -> Column:
    """Feed channel name of a language code: ``#<code>.wikipedia``."""
    c = F.col(code) if isinstance(code, str) else code
    return F.concat(F.lit("#"), c, F.lit(".wikipedia"))


def channel_name_str(code: str) -> str:
    """Python form of :func:`channel_name` for building literal filters."""
    return f"#{code}.wikipedia"


def names_for_codes(codes) -> list[str]:
    """Channel names for ``codes``; an empty list is an error, repeats are ignored."""
    codes = list(codes)
    if not codes:
        raise ValueError("the channel list is empty")
    seen = []
    for c in codes:
        name = channel_name_str(c)
        if name not in seen:
            seen.append(name)
    return seen


def large_list_channels(channels: DataFrame) -> DataFrame:
    """Channels of the large workload, one column ``channel``."""
    return channels.where(F.col("large_list")).select("channel")


def channel_list(channel_names: DataFrame) -> list[str]:
    """The distinct ``channel`` values, sorted, for jobs that are set up by channel name."""
    rows = channel_names.select("channel").where(F.col("channel").isNotNull()).distinct()
    return sorted(row[0] for row in rows.toLocalIterator())


def keep_channels(edits: DataFrame, channel_names: DataFrame) -> DataFrame:
    """Keep edits whose channel is one of ``channel_names.channel``; Spark sizes the join."""
    return edits.join(channel_names.select("channel"), on="channel", how="left_semi").select(*edits.columns)


def flag_known_channels(edits: DataFrame, channel_names: DataFrame, out: str = "_known") -> DataFrame:
    """Add boolean ``out``: whether the edit's channel appears in ``channel_names``."""
    known = channel_names.select("channel").distinct().withColumn(out, F.lit(True))
    return (edits.join(known, on="channel", how="left").select(*edits.columns, out)
            .withColumn(out, F.coalesce(F.col(out), F.lit(False))))
