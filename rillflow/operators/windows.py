"""Tumbling-window counts over event time and processing time.

Windows are epoch aligned, ``[start, start + size)``, and reported as zoneless
UTC wall times.  All grouping is declarative so Catalyst plans partial
(map-side) and final aggregation; exact distinct counts are planned by Spark
as a two-step aggregate keyed first by ``(window, value)``, which spreads a
busy window over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.functions.timecols import floor_micros, micros_to_ntz, ntz_to_micros
from rillflow.operators.scan import exclusive_running_max

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US

BEHAVIOR_KEYS = ["user_id", "item_id", "category_id", "behavior", "ts"]


def audit_time(now: str | None) -> Column:
    """The audit timestamp column: a given zoneless time, or the wall clock now (UTC, ms)."""
    if now is not None:
        return F.lit(now).cast("timestamp_ntz")
    return micros_to_ntz(floor_micros(F.unix_micros(F.current_timestamp()), 1000))


def _window_bounds(start_us: Column, size_us: int) -> list[Column]:
    return [
        micros_to_ntz(start_us).alias("window_start"),
        micros_to_ntz(start_us + F.lit(size_us)).alias("window_end"),
    ]


def traffic_per_window(
    decoded: DataFrame,
    clock: Column,
    now: str | None = None,
    size_us: int = MINUTE_US,
) -> DataFrame:
    """Rows and exact distinct non-null usernames per window of ``clock``.

    ``clock`` is an instant (``timestamp``).  Output: ``window_start,
    window_end, record_count, unique_users, created_at``; empty windows give
    no row.
    """
    start = floor_micros(F.unix_micros(clock), size_us)
    counted = decoded.select(start.alias("_w"), "username").groupBy("_w").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct("username").alias("unique_users"),
    )
    return counted.select(
        *_window_bounds(F.col("_w"), size_us),
        "record_count",
        "unique_users",
        audit_time(now).alias("created_at"),
    )


def drop_late_records(decoded: DataFrame, lateness_us: int, size_us: int = MINUTE_US) -> DataFrame:
    """Records whose window was still open when they were read, clocked by record timestamps.

    Each topic partition has its own clock: the largest timestamp of the
    records with lower offsets, minus the lateness.  A window is closed from
    the first offset whose timestamp reaches its end plus the lateness.  These
    offsets are found on one row per partition and window, never by putting a
    partition's records in order.
    """
    if lateness_us < 0:
        raise ValueError("the lateness must not be negative")
    at = F.unix_micros("timestamp")
    window = floor_micros(at, size_us)
    closes = F.struct((floor_micros(at - lateness_us, size_us) - size_us).alias("_w"), F.col("offset").alias("_closed"))
    asks = F.struct(window.alias("_w"), F.lit(None).cast("bigint").alias("_closed"))
    later_first = Window.partitionBy("partition").orderBy(F.desc("_w"))
    closed = (
        decoded.select("partition", F.explode(F.array(closes, asks)).alias("_point"))
        .groupBy("partition", "_point._w").agg(F.min("_point._closed").alias("_closed"))
        .withColumn("_closed", F.min("_closed").over(later_first))
    )
    joined = decoded.withColumn("_w", window).join(closed, ["partition", "_w"])
    return joined.where("_closed is null or offset <= _closed").select(*decoded.columns)


def behavior_windows(rows: DataFrame, size_us: int = 10 * SECOND_US) -> DataFrame:
    """Adds ``_ts_us`` and the epoch-aligned window start/end (microseconds)."""
    ts_us = ntz_to_micros("ts")
    return (
        rows.withColumn("_ts_us", ts_us)
        .withColumn("_ws_us", floor_micros(F.col("_ts_us"), size_us))
        .withColumn("_we_us", F.col("_ws_us") + F.lit(size_us))
    )


def category_filter(max_category: int = 5) -> Column:
    """``category_id <= max_category``; a null category fails."""
    return F.coalesce(F.col("category_id") <= F.lit(max_category), F.lit(False))


def arrival_watermarks(
    rows: DataFrame,
    delay_us: int,
    buckets: int,
) -> tuple[DataFrame, DataFrame]:
    """``(rows, watermarks)``: rows with ``_arr_us`` and ``_ts_us`` added, and
    ``_arr_us, _wm_us``, the watermark in force at each arrival instant.

    The watermark at a row's arrival is the largest ``ts`` among rows that
    arrived strictly earlier (by ``arrived_at``), minus ``delay_us``; every
    row moves it, whether or not a later filter keeps it.  Null before the
    first arrival.
    """
    timed = rows.withColumn("_arr_us", ntz_to_micros("arrived_at"))
    if "_ts_us" not in timed.columns:
        timed = timed.withColumn("_ts_us", ntz_to_micros("ts"))
    earlier = exclusive_running_max(timed, "_arr_us", "_ts_us", "_prev_max_us", buckets)
    return timed, earlier.select("_arr_us", (F.col("_prev_max_us") - F.lit(delay_us)).alias("_wm_us"))


# Largest per-window table shipped to every task.  Its row count is bounded
# by the event-time span divided by the window size (checked before use).
WINDOW_TABLE_BROADCAST_ROWS = 4_000_000
# Largest per-window table scanned by one task (about 115 days of 10 s
# windows, a few MB); larger spans use count-balanced buckets.
WINDOW_TABLE_SINGLE_TASK_ROWS = 1_000_000


def window_close_arrivals(
    rows: DataFrame,
    delay_us: int,
    window_us: int,
    buckets: int,
    span_windows: int | None = None,
) -> DataFrame:
    """``_wk, _close_us``: for each window index of ``rows``, the earliest arrival
    of any row whose event time closes that window.

    A row closes window ``k`` when ``ts - delay >= (k + 1) * window``, i.e.
    when its reach ``floor((ts - delay) / window)`` exceeds ``k``.  So the
    closing arrival is a minimum over strictly larger reaches: an exclusive
    running maximum over negated reaches and arrivals.  Each row gives two
    points, the reach it closes and the window it asks about.  They are first
    reduced to one per window index, so the running maximum works on a table
    bounded by the event-time span, not by the row count.
    """
    reach = F.floor((F.col("_ts_us") - F.lit(delay_us)) / F.lit(window_us)).cast("bigint")
    closes = F.struct((-reach).alias("_o"), (-F.col("_arr_us")).alias("_v"))
    asks = F.struct((-(F.col("_ws_us") / F.lit(window_us)).cast("bigint")).alias("_o"), F.lit(None).cast("bigint").alias("_v"))
    points = rows.where("_ts_us is not null").select(F.inline(F.array(closes, asks)))
    if span_windows is not None and span_windows <= WINDOW_TABLE_SINGLE_TASK_ROWS:
        buckets = 1
    scanned = exclusive_running_max(points, "_o", "_v", "_m", buckets)
    return scanned.select((-F.col("_o")).alias("_wk"), (-F.col("_m")).alias("_close_us"))


def late_by_window_close(kept: DataFrame, closes: DataFrame, window_us: int, span_windows: int | None) -> DataFrame:
    """Flags ``_late`` on kept rows: their window was closed by an earlier arrival.

    The per-window table is broadcast when ``span_windows`` (an upper bound on
    its rows) is small enough; otherwise it is joined by shuffle on the window.
    """
    side = closes
    if span_windows is not None and span_windows <= WINDOW_TABLE_BROADCAST_ROWS:
        side = F.broadcast(closes)
    keyed = kept.withColumn("_wk", (F.col("_ws_us") / F.lit(window_us)).cast("bigint"))
    joined = keyed.join(side, "_wk", "left")
    return joined.withColumn("_late", F.coalesce(F.col("_close_us") < F.col("_arr_us"), F.lit(False)))


def late_flags(kept: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Joins the arrival watermark onto kept rows and flags ``_late``.

    A row is late when its window end is at or below the watermark at its
    arrival.  The join is on the arrival instant; AQE splits an instant that
    holds many rows.
    """
    joined = kept.join(watermarks, "_arr_us", "left")
    return joined.withColumn("_late", F.coalesce(F.col("_we_us") <= F.col("_wm_us"), F.lit(False)))


def emitted_before(max_ts_us: Column, delay_us: int) -> Column:
    """Windows that have closed when event time reached ``max_ts_us``."""
    return F.col("_we_us") <= (max_ts_us - F.lit(delay_us))


def keyed_window_counts(kept: DataFrame) -> DataFrame:
    """``cnt`` per ``(user_id, item_id, category_id, behavior, ts)`` with its window."""
    counted = kept.groupBy(*BEHAVIOR_KEYS, "_ws_us", "_we_us").agg(F.count(F.lit(1)).alias("cnt"))
    return counted.select(
        *BEHAVIOR_KEYS,
        micros_to_ntz(F.col("_ws_us")).alias("window_start"),
        micros_to_ntz(F.col("_we_us")).alias("window_end"),
        "cnt",
    )


def category_window_counts(kept: DataFrame) -> DataFrame:
    """``cnt`` per ``(window, category_id)``."""
    counted = kept.groupBy("_ws_us", "_we_us", "category_id").agg(F.count(F.lit(1)).alias("cnt"))
    return counted.select(
        micros_to_ntz(F.col("_ws_us")).alias("window_start"),
        micros_to_ntz(F.col("_we_us")).alias("window_end"),
        "category_id",
        "cnt",
    )
