"""What a job that starts at the latest offset reads, per topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.sources.tables import START_MARKS_BROADCAST_ROWS


def start_offset_report(records: DataFrame, marks: DataFrame) -> DataFrame:
    """One row per start mark: ``topic, partition, start_offset, records,
    first_offset, last_offset, backlog``.

    ``records`` counts offsets at or above the mark (with their smallest and
    largest offset), ``backlog`` those below.  Partitions without a mark are
    not counted; a mark without records gives zero counts.  Counting is a
    partial aggregate per task, so a hot partition adds no skew.
    """
    marks = marks.select("topic", "partition", "start_offset")
    small = marks.count() <= START_MARKS_BROADCAST_ROWS
    side = F.broadcast(marks) if small else marks
    joined = records.select("topic", "partition", "offset").join(side, ["topic", "partition"], "inner")
    read = F.col("offset") >= F.col("start_offset")
    per_partition = joined.groupBy("topic", "partition").agg(
        F.count_if(read).alias("records"),
        F.min(F.when(read, F.col("offset"))).alias("first_offset"),
        F.max(F.when(read, F.col("offset"))).alias("last_offset"),
        F.count_if(~read).alias("backlog"),
    )
    report = marks.join(per_partition, ["topic", "partition"], "left")
    return report.select(
        "topic",
        "partition",
        "start_offset",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        "first_offset",
        "last_offset",
        F.coalesce("backlog", F.lit(0)).cast("bigint").alias("backlog"),
    )


def redeliveries(records: DataFrame) -> DataFrame:
    """Records delivered more than once in a partition (same key and value).

    One row per repeated ``(topic, partition, key, value)``: ``copies`` and
    the first and last offset, with a SHA-256 of the value instead of the
    value itself.  Grouping on the digest keeps message bodies out of the
    shuffle; tombstones group by key.  The count is a partial aggregate, so a
    value repeated very often stays cheap.
    """
    digest = F.sha2(F.col("value"), 256)
    grouped = records.groupBy("topic", "partition", "key", digest.alias("value_sha256")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return grouped.where(F.col("copies") > 1).select(
        "topic", "partition", "key", "value_sha256", "copies", "first_offset", "last_offset"
    )
