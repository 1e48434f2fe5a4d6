"""Tables kept up to date by streaming queries through ``foreachBatch``.

Each micro-batch writes a folder named after its batch id, and a retried
batch overwrites its own folder, so the write is idempotent.  Tables by key
store only the rows that a batch changed, and readers take the newest row
of each key.  Small tables that change as a whole are written as snapshots,
of which readers take the newest that was finished (it has Spark's
``_SUCCESS`` marker).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.sinks import write_table
from editpulse.sources import feed as fd

SNAPSHOT_PREFIX = "snapshot="


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    fs, root = file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small text file of the shared file system, or None."""
    fs, file = file_system(spark, path)
    if not fs.exists(file):
        return None
    stream = fs.open(file)
    try:
        return stream.readAllBytes().decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text file of the shared file system."""
    fs, file = file_system(spark, path)
    stream = fs.create(file, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


class SnapshotTable:
    """A table whose current state is its newest finished snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _snapshot_path(self, batch_id: int) -> str:
        return f"{self.path}/{SNAPSHOT_PREFIX}{int(batch_id):012d}"

    def finished_ids(self) -> list[int]:
        fs, root = file_system(self.spark, self.path)
        if not fs.exists(root):
            return []
        jvm = self.spark.sparkContext._jvm
        ids = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith(SNAPSHOT_PREFIX) and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name[len(SNAPSHOT_PREFIX):]))
        return sorted(ids)

    def latest(self) -> DataFrame | None:
        ids = self.finished_ids()
        return None if not ids else self.spark.read.parquet(self._snapshot_path(ids[-1]))

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_table(df, self._snapshot_path(batch_id))


def store_changes(path: str):
    """``foreachBatch`` function: add the batch's changed rows to the table at ``path``.

    Its cost follows the size of the batch, not of the table.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, f"{path}/batch_id={int(batch_id)}")
    return apply


def newest_rows(changes: DataFrame, key: str, order: str) -> DataFrame:
    """The table that ``changes`` add up to: per ``key``, the row with the largest ``order``."""
    cols = [c for c in changes.columns if c != key]
    newest = changes.groupBy(key).agg(F.max_by(F.struct(*cols), order).alias("_r"))
    return newest.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def replace_all(table: SnapshotTable):
    """``foreachBatch`` function for complete-mode results: each batch is the whole table."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)
    return apply


def ingest_feed_batches(edits_path: str, quarantine_path: str):
    """``foreachBatch`` function writing decoded edits and quarantined lines per batch.

    Each batch writes its own ``batch_id=`` folder in both tables, replacing
    it on a retry, so together the folders hold every line exactly once.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ok = F.col("outcome") == F.lit(fd.OK)
            write_table(parsed.where(ok).select(*fd.DECODED_COLUMNS),
                        f"{edits_path}/batch_id={int(batch_id)}")
            write_table(parsed.where(~ok).select("seq", "ts_ms", "channel",
                                                 F.col("outcome").alias("reason"), "line"),
                        f"{quarantine_path}/batch_id={int(batch_id)}")
        finally:
            parsed.unpersist()
    return apply
