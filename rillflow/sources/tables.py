"""Recorded tables: topic dumps, the behaviour log, the profile target, start marks.

A topic dump has the record shape of Spark's Kafka source (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``), so every
transform that runs on a dump runs unchanged on a live Kafka stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.timecols import ntz_to_instant

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]
RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
)
BEHAVIOR_SCHEMA = (
    "user_id bigint, item_id bigint, category_id bigint, behavior string, "
    "ts timestamp_ntz, arrived_at timestamp_ntz"
)
START_MARKS_SCHEMA = "topic string, partition int, start_offset bigint, marked_at timestamp"

# Largest start-mark table that is shipped to every task.  One row per topic
# partition stays far below it; beyond it the records are joined by shuffle.
START_MARKS_BROADCAST_ROWS = 200_000


TABLE_NAMES = (
    "activity_topic",
    "profile_topic",
    "cdc_topic",
    "behavior_log",
    "target_users",
    "start_marks",
)


def register_views(spark: SparkSession, tables_dir: str, names=TABLE_NAMES) -> list[str]:
    """Expose recorded tables as temporary views for ``spark.sql`` users."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return list(names)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One recorded table of ``tables_dir`` (``<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_records(spark: SparkSession, tables_dir: str, topic_table: str) -> DataFrame:
    """A topic dump in the record shape."""
    return read_table(spark, tables_dir, topic_table).select(*RECORD_COLUMNS)


def start_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per topic partition: the offset a live job starts from."""
    marks = read_table(spark, tables_dir, "start_marks")
    return marks.select("topic", "partition", "start_offset").dropDuplicates(["topic", "partition"])


def _with_marks(records: DataFrame, marks: DataFrame) -> DataFrame:
    """Records of marked partitions with their ``start_offset``; the marks are broadcast only after a count."""
    marks = marks.select("topic", "partition", "start_offset")
    if marks.count() <= START_MARKS_BROADCAST_ROWS:
        marks = F.broadcast(marks)
    return records.join(marks, ["topic", "partition"], "inner")


def from_start_marks(records: DataFrame, marks: DataFrame) -> DataFrame:
    """Records a job that starts at the latest offset reads: ``offset >= start_offset``.

    Partitions absent from the marks contribute nothing.
    """
    return _with_marks(records, marks).where(F.col("offset") >= F.col("start_offset")).drop("start_offset")


def before_start_marks(records: DataFrame, marks: DataFrame) -> DataFrame:
    """The backlog that such a job skips: ``offset < start_offset`` in the marked partitions."""
    return _with_marks(records, marks).where(F.col("offset") < F.col("start_offset")).drop("start_offset")


def marks_at_time(records: DataFrame, from_time: str) -> DataFrame:
    """Start marks at each partition's first record with a timestamp at or after ``from_time`` (UTC)."""
    since = ntz_to_instant(F.lit(from_time).cast("timestamp_ntz"))
    return records.where(F.col("timestamp") >= since).groupBy("topic", "partition").agg(F.min("offset").alias("start_offset"))
