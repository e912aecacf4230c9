"""Memory of ids that an id-changing update removed, across micro-batches.

The fold applies the old id's ``-U`` of an id-changing update after that id's
own changes in other partitions.  Within one batch ``fold_changes`` does this; across
batches the old id's changes live in another topic partition, which a
consumer may read later than the update (partitions lag independently).
This memory keeps the ids removed that way, with the partition of the update,
and turns later outcomes from other partitions into deletes, so the replica is
the same however the topic is split into batches.  An id that is created again
in the partition that removed it stays.  It holds one row per id-changing update ever seen, written as
a small Parquet version per batch under the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.sinks.storage import StateFolder

MOVED_SCHEMA = "id bigint, partition int"
# Largest memory shipped to every task; beyond it the override is a shuffle join.
MOVED_BROADCAST_ROWS = 1_000_000


class MovedIds:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self._state = StateFolder(spark, state_dir)
        self._kept: set[str] = set()

    def _version(self, batch_id: int) -> tuple[str, int]:
        """(path, rows) of the newest version committed before ``batch_id``; ("", 0) if none."""
        last = self._state.committed(before=batch_id)
        if last is None:
            return "", 0
        path, _, rows = last[1].partition("\n")
        return path, int(rows or 0)

    def _read(self, path: str) -> DataFrame:
        if not path:
            return self.spark.createDataFrame([], MOVED_SCHEMA)
        return self.spark.read.schema(MOVED_SCHEMA).parquet(path)

    def before(self, batch_id: int) -> DataFrame:
        """Ids removed by id-changing updates in batches before ``batch_id``."""
        return self._read(self._version(batch_id)[0])

    def apply(self, changes: DataFrame, folded: DataFrame, batch_id: int) -> DataFrame:
        """Outcomes of ``folded`` with remembered and new moved ids turned into deletes."""
        new = changes.where(F.col("_foreign") & (F.col("kind") == "-U") & F.col("id").isNotNull()).select("id", "partition")
        path, rows = self._version(batch_id)
        previous = path
        if not new.isEmpty():
            # Only batches with an id-changing update write a new version.
            moved = self._read(path).unionByName(new).distinct()
            fresh = self._state.fresh(f"batch-{batch_id:012d}")
            moved.write.parquet(fresh)
            path, rows = fresh, self._read(fresh).count()
        if not self._state.commit(batch_id, f"{path}\n{rows}"):
            # A replayed batch: use the version committed the first time.
            path, rows = self._version(batch_id + 1)
        # A replay of the next batch after a restart reads ``path``; a replay of
        # this one reads ``previous``.  Both stay.
        self._kept = {path, previous}
        side = self._read(path).groupBy("id").agg(F.min("partition").alias("_first"), F.max("partition").alias("_last"))
        if rows <= MOVED_BROADCAST_ROWS:
            side = F.broadcast(side)
        marked = folded.join(side, "id", "left")
        elsewhere = (F.col("_first") != F.col("last_partition")) | (F.col("_last") != F.col("last_partition"))
        gone = F.coalesce(elsewhere, F.lit(False))
        return marked.select(
            "id",
            (F.col("deleted") | gone).alias("deleted"),
            *[F.when(~gone, F.col(c)).alias(c) for c in ("name", "email", "created_at")],
            "last_partition",
            "last_offset",
        )

    def forget_older(self) -> None:
        """Delete versions this object wrote in this run, except the two in use."""
        self._state.forget_except(self._kept)
