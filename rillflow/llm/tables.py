"""Helpers shared by the text operators: row selection, lineage cuts, text blocks."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ids up to this many are sent to every task (8 bytes each, about 50 MB as a
# hash table); more are joined by shuffle.
MAX_BROADCAST_IDS = 1_000_000
# Text handled at a time inside a task; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def with_ids(df: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """Rows of ``df`` whose ``column`` occurs in ``ids``."""
    return _matched(df, ids, column, "left_semi")


def without_ids(df: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """Rows of ``df`` whose ``column`` is null or does not occur in ``ids``."""
    return _matched(df, ids, column, "left_anti")


def _matched(df: DataFrame, ids: DataFrame, column: str, how: str) -> DataFrame:
    """Join that sends the ids to every task when a count shows that they are few, else by shuffle."""
    ids = ids.select(column)
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    return df.join(ids, column, how).select(*df.columns)


def bound_batches(spark: SparkSession) -> None:
    """Keep the batches that tasks exchange with Python small, unless the session sets their size.

    The default of 10,000 rows is meant for numbers; as many texts take
    hundreds of megabytes.
    """
    if spark.conf.get(BATCH_ROWS, "10000") == "10000":
        spark.conf.set(BATCH_ROWS, "1000")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Each query run inside removes its shuffle files when it ends.

    Else they stay on disk until the driver happens to collect garbage.  Run no
    DataFrame twice inside: the second run would have to shuffle again.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share.

    That is the one in ``spark.checkpoint.dir``; where neither that nor a
    folder of the context is set, as in tests, a temporary one is used.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(
            configured or os.path.join(tempfile.mkdtemp(prefix="rillflow-"), "checkpoints")
        )
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that lost executors lose nothing."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """A new folder in the shared checkpoint folder, removed at the end with what was stored in it."""
    folder = f"{shared_folder(spark)}/temporary-{uuid.uuid4()}"
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, within: str | None = None) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder, or to the folder ``within``.

    This is smaller than a checkpoint, and of known size.
    """
    folder = f"{within or shared_folder(df.sparkSession)}/table-{uuid.uuid4()}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes of consecutive whole texts with their bounds; null counts as empty.

    Yields ``(data, bounds)``: text ``i`` of the block is ``data[bounds[i]:bounds[i + 1]]``.
    """
    column = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        fits = np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, "right") - 1
        last = min(len(column), max(first + 1, int(fits)))
        yield data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last
