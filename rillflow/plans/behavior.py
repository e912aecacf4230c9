"""Plans over the behaviour log: live window counts, late rows, backfills, the generator demo.

The live plans reproduce the stream's lateness rule exactly on the recorded
log: the watermark at a row's arrival is the largest event time of all rows
that arrived strictly earlier, minus the delay, and a row is dropped when its
window has ended at or before that watermark.

Counting only needs to know whether a row is late, which is decided per
window: a row is late when a row whose event time closes its window arrived
strictly before it.  That works on one point per 10 s window, so the rows
themselves are shuffled once, by the count.  Listing late rows also needs
the watermark each one missed, a running maximum over arrival instants
(:mod:`rillflow.operators.scan`) joined to the late rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillflow.functions.timecols import floor_micros, micros_to_ntz, ntz_to_micros
from rillflow.operators.windows import (
    BEHAVIOR_KEYS,
    SECOND_US,
    arrival_watermarks,
    behavior_windows,
    category_filter,
    category_window_counts,
    emitted_before,
    keyed_window_counts,
    late_by_window_close,
    late_flags,
    window_close_arrivals,
)
from rillflow.session import shuffle_partitions
from rillflow.sources.generator import generate_behavior
from rillflow.sources.tables import read_table

WINDOW_US = 10 * SECOND_US
DELAY_US = 5 * SECOND_US
HOUR_US = 3600 * SECOND_US
BEHAVIOR_INPUT = ["user_id", "item_id", "category_id", "behavior", "ts", "arrived_at"]


def _behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "behavior_log").select(*BEHAVIOR_INPUT)


def _event_span(rows: DataFrame) -> tuple[int | None, int | None]:
    """Smallest and largest event time, in epoch microseconds."""
    span = rows.agg(F.min(ntz_to_micros("ts")).alias("lo"), F.max(ntz_to_micros("ts")).alias("hi")).first()
    return span["lo"], span["hi"]


def flag_late_rows(spark: SparkSession, rows: DataFrame, span: tuple[int | None, int | None]) -> DataFrame:
    """Kept rows (category filter) with their window columns and ``_late``.

    The per-window table is bounded by the event-time span, so it is
    broadcast or scanned in one task when small; rows are not shuffled here.
    """
    timed = behavior_windows(rows, WINDOW_US).withColumn("_arr_us", ntz_to_micros("arrived_at"))
    kept = timed.where(category_filter())
    lo, hi = span
    span_windows = 0 if lo is None else (hi - lo) // WINDOW_US + 2
    closes = window_close_arrivals(timed, DELAY_US, WINDOW_US, shuffle_partitions(spark), span_windows)
    return late_by_window_close(kept, closes, WINDOW_US, span_windows)


def _closed_on_time(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """On-time kept rows of the windows that the final watermark has closed."""
    span = _event_span(rows)
    on_time = flag_late_rows(spark, rows, span).where(~F.col("_late"))
    if span[1] is None:
        return on_time.where(F.lit(False))
    return on_time.where(emitted_before(F.lit(span[1]), DELAY_US))


def behavior_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live count per 10 s window and ``(user, item, category, behaviour, ts)``, late rows dropped.

    Only windows closed by the final watermark are emitted.
    """
    return keyed_window_counts(_closed_on_time(spark, _behavior(spark, tables_dir)))


def behavior_counts_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live count per 10 s window and category, with the same watermark and lateness rule."""
    return category_window_counts(_closed_on_time(spark, _behavior(spark, tables_dir)))


def late_behavior_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the live count drops as late, with their window and the watermark they missed."""
    rows = _behavior(spark, tables_dir)
    late = flag_late_rows(spark, rows, _event_span(rows)).where(F.col("_late")).drop("_ts_us")
    _, watermarks = arrival_watermarks(behavior_windows(rows, WINDOW_US), DELAY_US, shuffle_partitions(spark))
    late = late_flags(late, watermarks)
    return late.select(
        *BEHAVIOR_INPUT,
        micros_to_ntz(F.col("_ws_us")).alias("window_start"),
        micros_to_ntz(F.col("_we_us")).alias("window_end"),
        micros_to_ntz(F.col("_wm_us")).alias("watermark"),
    )


def behavior_stream_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of arrival: rows read, filtered out, dropped as late and counted, and the watermark reached."""
    rows = _behavior(spark, tables_dir)
    hour = floor_micros(ntz_to_micros("arrived_at"), HOUR_US).alias("_hour")
    read = rows.groupBy(hour).agg(F.count(F.lit(1)).alias("rows_read"), F.max(ntz_to_micros("ts")).alias("_newest"))
    passed = flag_late_rows(spark, rows, _event_span(rows)).groupBy(hour).agg(
        F.count_if("_late").alias("rows_late"), F.count_if(~F.col("_late")).alias("rows_counted")
    )
    late, counted = (F.coalesce(c, F.lit(0)) for c in ("rows_late", "rows_counted"))
    # One row per hour by now, so one task can put them in order.
    newest = F.max("_newest").over(Window.orderBy("_hour"))
    return read.join(passed, "_hour", "left").select(
        micros_to_ntz(F.col("_hour")).alias("hour_start"),
        "rows_read",
        (F.col("rows_read") - late - counted).alias("rows_filtered"),
        late.alias("rows_late"),
        counted.alias("rows_counted"),
        micros_to_ntz(newest - DELAY_US).alias("watermark"),
    )


def item_conversions(spark: SparkSession, tables_dir: str, within_us: int = 24 * HOUR_US) -> DataFrame:
    """Views and purchases per item, the purchases led by a view of the same user, and how soon they follow.

    A purchase looks back by ``within_us`` at most, so its view is in the same
    stretch of that length or in the one before.  A busy user and item are put in
    order stretch by stretch, with the last view of each handed to the next.
    """
    at = ntz_to_micros("ts")
    rows = (
        read_table(spark, tables_dir, "behavior_log").where(F.col("behavior").isin("pv", "buy"))
        .select("user_id", "item_id", at.alias("at"), (F.col("behavior") == "buy").alias("buy"))
        .withColumn("stretch", floor_micros(F.col("at"), within_us))
    )
    keys = ["user_id", "item_id", "stretch"]
    handed = rows.where("not buy").groupBy(*keys).agg(F.max("at").alias("at")).select(
        "user_id", "item_id", (F.col("stretch") + within_us).alias("stretch"), "at", F.lit(None).cast("boolean").alias("buy")
    )
    so_far = Window.partitionBy(*keys).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    viewed = F.max(F.when(~F.coalesce("buy", F.lit(False)), F.col("at"))).over(so_far)
    wait = F.when(F.col("buy") & (F.col("at") - F.col("viewed") <= within_us), F.col("at") - F.col("viewed"))
    return (
        rows.unionByName(handed).withColumn("viewed", viewed).where("buy is not null")
        .groupBy("item_id").agg(
            F.count_if(~F.col("buy")).alias("views"),
            F.count_if("buy").alias("purchases"),
            F.count(wait).alias("led_purchases"),
            (F.sum(wait) / F.nullif(F.count(wait), F.lit(0)) / SECOND_US).alias("mean_wait"),
        )
    )


def behavior_window_counts_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch recount per 10 s window and key: every kept row counts, every window is emitted."""
    kept = behavior_windows(_behavior(spark, tables_dir), WINDOW_US).where(category_filter())
    return keyed_window_counts(kept)


def _generator_defaults(spark: SparkSession, tables_dir: str, n: int | None, t0: str | None) -> tuple[int, str]:
    if n is not None and t0 is not None:
        return n, t0
    stats = (
        _behavior(spark, tables_dir)
        .agg(F.count(F.lit(1)).alias("n"), F.date_format(F.date_trunc("second", F.min("ts")), "yyyy-MM-dd HH:mm:ss").alias("t0"))
        .first()
    )
    return (n if n is not None else int(stats["n"])), (t0 if t0 is not None else stats["t0"])


def generate_events(spark: SparkSession, tables_dir: str, n: int | None = None, t0: str | None = None) -> DataFrame:
    """Stand-in behaviour rows sized from the log: ``n`` rows one second apart from ``t0``.

    ``n`` defaults to the log's row count and ``t0`` to its earliest event
    time floored to the second.
    """
    n, t0 = _generator_defaults(spark, tables_dir, n, t0)
    return generate_behavior(spark, n, t0)


def generated_behavior_counts(
    spark: SparkSession, tables_dir: str, n: int | None = None, t0: str | None = None
) -> DataFrame:
    """The window count of the demo job over generated rows.

    Generated rows arrive in event-time order one second apart, so no row is
    ever behind the watermark; a window is emitted once the last row's event
    time minus the delay has passed its end.
    """
    n, t0 = _generator_defaults(spark, tables_dir, n, t0)
    rows = behavior_windows(generate_behavior(spark, n, t0), WINDOW_US)
    last_us = ntz_to_micros(F.lit(t0).cast("timestamp_ntz")) + F.lit((n - 1) * SECOND_US)
    kept = rows.where(category_filter()).where(emitted_before(last_us, DELAY_US))
    return keyed_window_counts(kept)


__all__ = [
    "BEHAVIOR_KEYS",
    "behavior_counts_by_category",
    "behavior_window_counts",
    "behavior_stream_health",
    "behavior_window_counts_backfill",
    "flag_late_rows",
    "generate_events",
    "generated_behavior_counts",
    "item_conversions",
    "late_behavior_rows",
]


# Statements of the results in DuckDB SQL over the recorded tables, checked by the tests.
# The watermark at a row's arrival: the largest ts among rows that arrived
# strictly earlier (EXCLUDE GROUP drops the row and its arrival peers), minus 5 s.
_ARRIVAL_WATERMARK_SQL = """
WITH timed AS (
  SELECT *,
         max(ts) OVER (ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
           - INTERVAL 5 SECOND AS watermark,
         time_bucket(INTERVAL 10 SECOND, ts) AS window_start
  FROM behavior_log
), kept AS (
  SELECT *, window_start + INTERVAL 10 SECOND AS window_end
  FROM timed
  WHERE category_id <= 5
)
"""

BEHAVIOR_WINDOW_COUNTS_SQL = _ARRIVAL_WATERMARK_SQL + """
SELECT user_id, item_id, category_id, behavior, ts, window_start, window_end, count(*) AS cnt
FROM kept
WHERE (watermark IS NULL OR window_end > watermark)
  AND window_end <= (SELECT max(ts) FROM behavior_log) - INTERVAL 5 SECOND
GROUP BY user_id, item_id, category_id, behavior, ts, window_start, window_end
"""

BEHAVIOR_COUNTS_BY_CATEGORY_SQL = _ARRIVAL_WATERMARK_SQL + """
SELECT window_start, window_end, category_id, count(*) AS cnt
FROM kept
WHERE (watermark IS NULL OR window_end > watermark)
  AND window_end <= (SELECT max(ts) FROM behavior_log) - INTERVAL 5 SECOND
GROUP BY window_start, window_end, category_id
"""

LATE_BEHAVIOR_ROWS_SQL = _ARRIVAL_WATERMARK_SQL + """
SELECT user_id, item_id, category_id, behavior, ts, arrived_at, window_start, window_end, watermark
FROM kept
WHERE window_end <= watermark
"""

BEHAVIOR_WINDOW_COUNTS_BACKFILL_SQL = """
SELECT user_id, item_id, category_id, behavior, ts,
       time_bucket(INTERVAL 10 SECOND, ts) AS window_start,
       time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 10 SECOND AS window_end,
       count(*) AS cnt
FROM behavior_log
WHERE category_id <= 5
GROUP BY ALL
"""

_GENERATED_ROWS_SQL = """
WITH params AS (
  SELECT count(*) AS n, date_trunc('second', min(ts)) AS t0 FROM behavior_log
), ids AS (
  SELECT unnest(range(0, n)) AS i, n, t0 FROM params
), generated AS (
  SELECT CAST(1 + ('0x' || substr(md5('u' || i::VARCHAR), 1, 8))::UBIGINT % 100 AS BIGINT) AS user_id,
         CAST(1 + ('0x' || substr(md5('i' || i::VARCHAR), 1, 8))::UBIGINT % 1000 AS BIGINT) AS item_id,
         CAST(1 + ('0x' || substr(md5('c' || i::VARCHAR), 1, 8))::UBIGINT % 10 AS BIGINT) AS category_id,
         substr(md5('b' || i::VARCHAR), 1, 10) AS behavior,
         t0 + i * INTERVAL 1 SECOND AS ts,
         n, t0
  FROM ids
)
"""

GENERATE_EVENTS_SQL = _GENERATED_ROWS_SQL + """
SELECT user_id, item_id, category_id, behavior, ts FROM generated
"""

GENERATED_BEHAVIOR_COUNTS_SQL = _GENERATED_ROWS_SQL + """
SELECT user_id, item_id, category_id, behavior, ts,
       time_bucket(INTERVAL 10 SECOND, ts) AS window_start,
       time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 10 SECOND AS window_end,
       count(*) AS cnt
FROM generated
WHERE category_id <= 5
  AND time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 10 SECOND
      <= t0 + (n - 1) * INTERVAL 1 SECOND - INTERVAL 5 SECOND
GROUP BY ALL
"""

BEHAVIOR_STREAM_HEALTH_SQL = _ARRIVAL_WATERMARK_SQL + """
, judged AS (
  SELECT date_trunc('hour', arrived_at) AS hour_start, ts,
         coalesce(category_id <= 5, false) AS passes,
         coalesce(window_start + INTERVAL 10 SECOND <= watermark, false) AS late
  FROM timed
), hourly AS (
  SELECT hour_start, count(*) AS rows_read,
         count(*) FILTER (WHERE NOT passes) AS rows_filtered,
         count(*) FILTER (WHERE passes AND late) AS rows_late,
         count(*) FILTER (WHERE passes AND NOT late) AS rows_counted,
         max(ts) AS newest
  FROM judged
  GROUP BY hour_start
)
SELECT hour_start, rows_read, rows_filtered, rows_late, rows_counted,
       max(newest) OVER (ORDER BY hour_start) - INTERVAL 5 SECOND AS watermark
FROM hourly
"""

ITEM_CONVERSIONS_SQL = """
WITH acts AS (
  SELECT row_number() OVER () AS n, user_id, item_id, behavior, ts
  FROM behavior_log
  WHERE behavior IN ('pv', 'buy')
), waits AS (
  SELECT p.n, epoch_us(p.ts) - max(epoch_us(v.ts)) AS wait
  FROM acts p
  JOIN acts v ON v.behavior = 'pv' AND v.user_id = p.user_id AND v.item_id = p.item_id
             AND v.ts BETWEEN p.ts - INTERVAL 24 HOUR AND p.ts
  WHERE p.behavior = 'buy'
  GROUP BY p.n, p.ts
)
SELECT item_id,
       count(*) FILTER (WHERE behavior = 'pv') AS views,
       count(*) FILTER (WHERE behavior = 'buy') AS purchases,
       count(wait) AS led_purchases,
       sum(wait)::DOUBLE / count(wait) / 1000000 AS mean_wait
FROM acts
LEFT JOIN waits USING (n)
GROUP BY item_id
"""
