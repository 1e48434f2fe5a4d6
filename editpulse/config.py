"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

#: Session settings every job relies on: UTC wall clock for day and hour
#: boundaries, adaptive execution for skewed joins and partition sizing, and
#: JSON objects with repeated keys, of which the last one counts.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach;
    jobs keep their tables, sinks and streaming checkpoints below it.  Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for job output"
            )
        root = tempfile.mkdtemp(prefix="editpulse-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, uniquely named folder for one run of ``job`` under the shared root."""
    root = checkpoint_root(spark)
    path = _join(root, "editpulse", job, uuid.uuid4().hex)
    if "://" not in path or path.startswith("file:"):
        os.makedirs(_local(path), exist_ok=True)
    return path


def _join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


@dataclass(frozen=True)
class JobConfig:
    """Options of the edit monitor: channels, session gap, topics and delays.

    ``codes`` are language codes such as ``en``; ``gap_minutes`` splits a
    user's edits into sessions; ``watermark_delay`` is how far event-time
    progress trails the newest edit; ``future_tolerance`` is how far an edit
    may lie ahead of its receipt time before it is quarantined.
    """

    codes: tuple[str, ...] = ()
    gap_minutes: int = 60
    watermark_delay: str = "1 second"
    future_tolerance_ms: int = 0
    topic_summary: str = "edits-summary"
    topic_contents: str = "edits-contents"
    kafka_bootstrap_servers: str = ""
    kafka_max_request_size: int = 1048576
    kafka_transaction_timeout_ms: int = 900000
    kafka_options: dict = field(default_factory=dict)
    state_store: str = "default"

    def __post_init__(self):
        if self.gap_minutes <= 0:
            raise ValueError("gap_minutes must be positive")
        if self.future_tolerance_ms < 0:
            raise ValueError("future_tolerance_ms must not be negative")
        if not self.topic_summary:
            raise ValueError("the summary topic must have a name")
        if min(self.kafka_max_request_size, self.kafka_transaction_timeout_ms) <= 0:
            raise ValueError("the largest request and the transaction timeout must be positive")

    def kafka_producer_options(self) -> dict:
        """Kafka sink options: brokers, request size, transaction timeout, extras."""
        if not self.kafka_bootstrap_servers:
            raise ValueError("a topic output needs a list of brokers")
        opts = {
            "kafka.bootstrap.servers": self.kafka_bootstrap_servers,
            "kafka.max.request.size": str(self.kafka_max_request_size),
            "kafka.transaction.timeout.ms": str(self.kafka_transaction_timeout_ms),
        }
        opts.update({k if k.startswith("kafka.") else f"kafka.{k}": str(v)
                     for k, v in self.kafka_options.items()})
        return opts


def state_store_conf(kind: str) -> dict:
    """Streaming state store settings for ``memory``/``fs``/``default`` or ``rocksdb``."""
    kind = (kind or "default").lower()
    if kind == "rocksdb":
        return {"spark.sql.streaming.stateStore.providerClass":
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
    if kind in ("default", "memory", "fs", "hdfs"):
        return {"spark.sql.streaming.stateStore.providerClass":
                "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"}
    raise ValueError(f"unknown state store {kind!r}")
