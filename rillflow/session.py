"""Spark session settings the jobs are written for."""

from __future__ import annotations

import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings every job relies on.  UTC keeps wall-clock output equal to the
# record instants; AQE re-plans joins and coalesces small shuffles at runtime
# and splits skewed join partitions (one key may hold a third of the rows).
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Large window and key states spill to RocksDB instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "rillflow",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and sink snapshots live under it, so
    it must be storage that every executor and a restarted driver can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def shared_scratch(spark: SparkSession) -> str:
    """:func:`checkpoint_root`, or a temporary folder where none is set and all tasks run on this machine."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        if not spark.sparkContext.master.startswith("local"):
            raise
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="rillflow-"))
        return checkpoint_root(spark)


def stream_id(spark: SparkSession) -> str:
    """Id of the stream whose batch is being written, or ``batch`` outside a stream.

    Spark keeps the id in the checkpoint: a restart on the same checkpoint has
    the same id, and one on a fresh checkpoint, whose batches are numbered from 0
    again, has another.
    """
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


def shuffle_partitions(spark: SparkSession) -> int:
    """Configured shuffle width, used to size range buckets and writers."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
