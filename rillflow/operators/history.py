"""How a replicated table changed: every version of every row, and the table after each batch.

Both work on the change rows of :func:`rillflow.operators.cdc.change_rows`.
An id's changes stand in one topic partition, in order of offset and step; an
update in another partition can only move the id away, and that removal counts
after all changes of the id's own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REMOVALS = ["-U", "-D"]
# Offsets whose changes of one id are put in order together; a busy id is spread over many such groups.
OFFSETS_PER_GROUP = 1_000_000


def row_versions(changes: DataFrame, offsets_per_group: int = OFFSETS_PER_GROUP) -> DataFrame:
    """One row per inserted or updated image, with the time that it was valid.

    ``changes`` must carry ``timestamp``.  Rows with a null id are dropped.  A
    version ends at the next change of its id, or where another partition moves
    the id away; ``valid_to`` is null and ``is_current`` true if neither exists.
    """
    removed = F.col("_foreign") & F.col("kind").isin(REMOVALS)
    group = Window.partitionBy("id", "partition", "_group")
    in_order = group.orderBy("offset", "step")
    rows = (
        changes.where("id is not null")
        .withColumn("_group", F.expr(f"offset div {int(offsets_per_group)}"))
        .withColumn("_at", F.struct("partition", "offset", "timestamp"))
        .withColumn("_next", F.lead("_at").over(in_order))
        .withColumn("_first", F.first("_at").over(in_order))
        .withColumn("_moved", F.min(F.when(removed, F.col("_at"))).over(group))
    )
    # The last change of a group ends in a later group or in another partition.
    groups = Window.partitionBy("id", "partition").orderBy("_group")
    partitions = Window.partitionBy("id").orderBy("partition")
    last = rows.where("_next is null").repartition("id").withColumn(
        "_next",
        F.coalesce(
            F.lead("_first").over(groups),
            F.min("_moved").over(partitions.rangeBetween(Window.unboundedPreceding, -1)),
            F.min("_moved").over(partitions.rangeBetween(1, Window.unboundedFollowing)),
        ),
    )
    return (
        rows.where("_next is not null").unionByName(last)
        .where(~F.col("kind").isin(REMOVALS))
        .select(
            "id", "name", "email", "created_at", "partition", "offset",
            F.col("timestamp").alias("valid_from"),
            F.col("_next.timestamp").alias("valid_to"),
            F.col("_next").isNull().alias("is_current"),
        )
    )


def table_after_batches(changes: DataFrame, size: int) -> DataFrame:
    """For each batch of ``size`` offsets, the outcome of every id that it changes.

    Output: ``batch_id, id, deleted, name, email, created_at``; the image is
    null where the table lacks the id after the batch.  Changes are folded per
    id, partition and batch first, so a busy id costs one row per batch.
    """
    folded = (
        changes.where("id is not null")
        .groupBy("id", "partition", F.expr(f"offset div {int(size)}").alias("batch_id"))
        .agg(
            F.max_by(F.struct("kind", "name", "email", "created_at"), F.struct("offset", "step")).alias("_last"),
            F.max("offset").alias("_offset"),
            F.bool_or(~F.col("_foreign")).alias("_own"),
        )
        .repartition("id")
    )
    # A partition that has only moved the id away so far keeps it absent.
    of_partition = Window.partitionBy("id", "partition").orderBy("batch_id")
    folded = folded.withColumn("_own", F.max("_own").over(of_partition))
    before = F.lag("_own").over(of_partition)
    folded = folded.withColumn(
        "_away", F.when(before.isNull() & ~F.col("_own"), 1).when(~before & F.col("_own"), -1).otherwise(0)
    )
    so_far = Window.partitionBy("id").orderBy("batch_id").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.when(F.col("_own"), F.struct("_offset", "partition", "_last"))
    state = (
        folded.withColumn("_state", F.max(own).over(so_far)["_last"])
        .withColumn("_moved", F.sum("_away").over(so_far) > 0)
        .dropDuplicates(["id", "batch_id"])
    )
    deleted = F.col("_moved") | F.col("_state").isNull() | F.col("_state.kind").isin(REMOVALS)
    return state.withColumn("deleted", deleted).select(
        "batch_id", "id", "deleted",
        *(F.when(~F.col("deleted"), F.col(f"_state.{c}")).alias(c) for c in ("name", "email", "created_at")),
    )
