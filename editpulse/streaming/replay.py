"""Replaying a stored table through the streaming path in arrival order.

Reprocessing history with the live job's code means feeding stored rows to
a file-stream source as the collector would have: slice by slice in arrival
order, each slice a micro-batch.  Slice bounds are quantiles of the order
column, computed by a distributed approximate-quantile pass.  All slices are
then written in one pass, large ones to several files, and handed over one by
one, so the table is not read again for every slice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.streaming.tables import child_names, file_system

#: Bytes of a row group, so that several tasks can read the file of one slice.
ROW_GROUP_BYTES = 4 << 20
#: How a stream reads the folder of a replay: every slice is a folder in it.
READ_OPTIONS = {"recursiveFileLookup": "true"}


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` on the cluster file system if it does not exist."""
    fs, hpath = file_system(spark, path)
    if not fs.exists(hpath):
        fs.mkdirs(hpath)


def median(df: DataFrame, column: str) -> int:
    """Exact lower median of a whole-number column without nulls.

    Each pass counts the rows of a thousand equal ranges and goes on inside
    the one that holds the median, so the driver never sees more than that.
    """
    low, high, rows = df.agg(F.min(column), F.max(column), F.count("*")).first()
    rank = (rows - 1) // 2
    while rows and low < high:
        width = (high - low) // 1000 + 1
        part = F.floor((F.col(column) - low) / width)
        counts = df.where(F.col(column).between(low, high)).groupBy(part.alias("part")).count()
        for part_no, count in counts.orderBy("part").collect():
            if rank < count:
                break
            rank -= count
        low += part_no * width
        high = min(high, low + width - 1)
    return low


def slice_bounds(df: DataFrame, order_col: str, slices: int) -> list[tuple]:
    """Half-open ``[lo, hi)`` ranges of ``order_col`` covering every row in ``slices`` parts.

    The first range starts at None (no lower bound) and the last ends at
    None, so rows outside the sampled quantiles are never lost.
    """
    if slices <= 1:
        return [(None, None)]
    probs = [i / slices for i in range(1, slices)]
    cuts = sorted({int(c) for c in df.approxQuantile(order_col, probs, 0.001) if c is not None})
    edges = [None] + cuts + [None]
    return list(zip(edges[:-1], edges[1:]))


def slice_rows(df: DataFrame, order_col: str, lo, hi) -> DataFrame:
    """Rows of ``df`` with ``lo <= order_col < hi`` (open ends when None)."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(order_col) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(order_col) < F.lit(hi))
    return df.where(cond)


def write_slices(df: DataFrame, order_col: str, path: str, slices: int) -> None:
    """Write ``df`` to ``path`` in one pass, one file for each slice; file names follow the order of the slices."""
    inner = [lo for lo, _ in slice_bounds(df, order_col, slices)[1:]]
    number = F.lit(0)
    if inner:
        edges = [float("-inf"), *map(float, inner), float("inf")]
        df = Bucketizer(splits=edges, inputCol=order_col, outputCol="_slice", handleInvalid="keep").transform(df)
        number = F.col("_slice").cast("int")
    sliced = df.repartitionById(len(inner) + 1, number).drop("_slice")
    sliced.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)


def replay(df: DataFrame, order_col: str, input_dir: str, slices: int,
           after_slice: Callable[[int], None], files: int = 1) -> None:
    """Add ``df`` to ``input_dir`` slice by slice, calling ``after_slice(i)`` after each.

    ``after_slice`` typically waits for the running streams to process the
    new slice.  Each slice is a folder of up to ``files`` files that appears
    as a whole, so it becomes its own micro-batch; streams have to read
    ``input_dir`` with :data:`READ_OPTIONS`.
    """
    spark = df.sparkSession
    waiting = f"{input_dir.rstrip('/')}-{uuid.uuid4().hex}"
    write_slices(df, order_col, waiting, slices * files)
    fs, folder = file_system(spark, waiting)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def move(source, target) -> None:
        if not fs.rename(source, target):
            raise OSError(f"could not hand over {source} from {waiting}")

    names = sorted(name for name in child_names(spark, waiting) if name.startswith("part-"))
    for i, start in enumerate(range(0, len(names), files)):
        # named after the run too, so that a second replay into the same folder adds to the first
        whole = f"slice={folder.getName()}-{i}"
        fs.mkdirs(path(folder, whole))
        for name in names[start:start + files]:
            move(path(folder, name), path(path(folder, whole), name))
        move(path(folder, whole), path(input_dir, whole))
        after_slice(i)
