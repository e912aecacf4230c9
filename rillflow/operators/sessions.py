"""Visits: runs of a key's records without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillflow.functions.timecols import floor_micros


def sessions(rows: DataFrame, key: str, gap_us: int) -> DataFrame:
    """``key, session_start, session_end, records`` of each run of ``timestamp`` with pauses below the gap.

    Records in the same stretch of one gap's length always share a session, so
    they are combined first; a busy key then has one row per stretch, however
    many records it has.  Rows with a null key are dropped.
    """
    if gap_us <= 0:
        raise ValueError("the gap must be positive")
    stretch = floor_micros(F.unix_micros("timestamp"), gap_us)
    stretches = (
        rows.where(F.col(key).isNotNull())
        .groupBy(key, stretch.alias("_stretch"))
        .agg(F.min("timestamp").alias("_start"), F.max("timestamp").alias("_end"), F.count("*").alias("_records"))
        .repartition(key)
    )
    in_order = Window.partitionBy(key).orderBy("_stretch")
    pause = F.unix_micros("_start") - F.unix_micros(F.lag("_end").over(in_order))
    return (
        stretches.withColumn("_opens", F.coalesce(pause >= gap_us, F.lit(True)).cast("long"))
        .withColumn("_session", F.sum("_opens").over(in_order))
        .groupBy(key, "_session")
        .agg(F.min("_start").alias("session_start"), F.max("_end").alias("session_end"), F.sum("_records").alias("records"))
        .drop("_session")
    )
