"""Intermediate results kept as tables in the shared folder, so a lost executor costs no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from editpulse.config import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the session's shared folder and read it back."""
    path = run_folder(df.sparkSession, name) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_prefix(df: DataFrame) -> str:
    """Underscores with which no column of ``df`` begins, for helper columns that replace none of them."""
    prefix = "_"
    while any(name.startswith(prefix) for name in df.columns):
        prefix += "_"
    return prefix
