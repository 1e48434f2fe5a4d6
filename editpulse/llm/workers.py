"""The Python workers of the executors: this package's source for them, and the memory they hold."""

from __future__ import annotations

import ctypes
import shutil
import tempfile
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> SparkSession:
    """Send the package's source to the executors, once for each application."""
    context = spark.sparkContext
    if context.applicationId not in _SHIPPED:
        package = Path(__file__).resolve().parent.parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _SHIPPED.add(context.applicationId)
    return spark


def release_memory() -> None:
    """Give freed memory back to the system.

    Workers live on after a stage, and otherwise keep the most that any task has used.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)
