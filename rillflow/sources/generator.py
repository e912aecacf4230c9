"""Repeatable stand-in behaviour rows, generated in parallel.

Row ``i`` is a pure function of ``i`` (md5 digests of short prefixes), so the
rows are the same on every run and every retry of a task, and any range of
``i`` can be produced by any executor: ``spark.range`` spreads the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.timecols import micros_to_ntz, ntz_to_micros

SECOND_US = 1_000_000

# Inclusive value ranges of the generated columns, and the behaviour length.
USER_RANGE = (1, 100)
ITEM_RANGE = (1, 1000)
CATEGORY_RANGE = (1, 10)
BEHAVIOR_LENGTH = 10


def digest_number(prefix: str, i: Column) -> Column:
    """First 8 hex digits of ``md5(prefix || i)`` as an unsigned number."""
    hex8 = F.substring(F.md5(F.concat(F.lit(prefix), i.cast("string"))), 1, 8)
    return F.conv(hex8, 16, 10).cast("bigint")


def bounded(prefix: str, i: Column, low: int, high: int) -> Column:
    """``low + digest mod (high - low + 1)``: inclusive of both bounds."""
    return F.lit(low) + F.pmod(digest_number(prefix, i), F.lit(high - low + 1))


def generate_behavior(spark: SparkSession, n: int, t0: str, num_partitions: int | None = None) -> DataFrame:
    """``n`` rows ``user_id, item_id, category_id, behavior, ts``, one per second from ``t0``."""
    ids = spark.range(0, n, 1, num_partitions) if num_partitions else spark.range(0, n)
    i = F.col("id")
    start_us = ntz_to_micros(F.lit(t0).cast("timestamp_ntz"))
    return ids.select(
        bounded("u", i, *USER_RANGE).alias("user_id"),
        bounded("i", i, *ITEM_RANGE).alias("item_id"),
        bounded("c", i, *CATEGORY_RANGE).alias("category_id"),
        F.substring(F.md5(F.concat(F.lit("b"), i.cast("string"))), 1, BEHAVIOR_LENGTH).alias("behavior"),
        micros_to_ntz(start_us + i * F.lit(SECOND_US)).alias("ts"),
    )


def rate_behavior(spark: SparkSession, rows_per_second: int = 1, num_partitions: int | None = None) -> DataFrame:
    """The same rows as an endless stream: Spark's ``rate`` source numbers the rows.

    ``ts`` is the generator's own clock (an instant), so the stream can carry a
    watermark directly.  It is declared nullable, like a topic's time column,
    so that a filter that mentions it stays above the watermark.
    """
    reader = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second)
    if num_partitions:
        reader = reader.option("numPartitions", num_partitions)
    i = F.col("value")
    return reader.load().select(
        bounded("u", i, *USER_RANGE).alias("user_id"),
        bounded("i", i, *ITEM_RANGE).alias("item_id"),
        bounded("c", i, *CATEGORY_RANGE).alias("category_id"),
        F.substring(F.md5(F.concat(F.lit("b"), i.cast("string"))), 1, BEHAVIOR_LENGTH).alias("behavior"),
        F.when(i >= 0, F.col("timestamp")).alias("ts"),
    )
