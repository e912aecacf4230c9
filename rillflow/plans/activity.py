"""Plans over the activity and profile topics: decoding, rejects, traffic minutes."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.functions.timecols import floor_micros, utc_date
from rillflow.operators import decode
from rillflow.operators.merge import latest_per_key, require_keys, upsert
from rillflow.operators.offsets import redeliveries, start_offset_report
from rillflow.operators.sessions import sessions
from rillflow.operators.windows import MINUTE_US, SECOND_US, audit_time, drop_late_records, traffic_per_window
from rillflow.session import shared_scratch
from rillflow.sinks.upkeep import write_daily_files
from rillflow.sources.tables import (
    RECORD_COLUMNS,
    before_start_marks,
    from_start_marks,
    marks_at_time,
    read_records,
    read_table,
    start_marks,
)

ACTIVITY = "activity_topic"
PROFILES = "profile_topic"
CDC = "cdc_topic"
PROFILE_COLUMNS = ["id", "username", "email", "created_at"]


def activity_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ``(id, username)`` rows of every decodable activity record."""
    return decode.decode_activity(read_records(spark, tables_dir, ACTIVITY))


def profile_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ``(id, username, email, created_at)`` rows of every decodable profile record."""
    return decode.decode_profiles(read_records(spark, tables_dir, PROFILES))


def json_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity and profile records that decode to no row, with the reason."""
    records = read_records(spark, tables_dir, ACTIVITY).unionByName(read_records(spark, tables_dir, PROFILES))
    return decode.json_rejects(records)


def latest_profiles(decoded: DataFrame, on_null_key: str = "drop") -> DataFrame:
    """Last decoded profile per id (highest offset), nulls included."""
    keyed = require_keys(decoded, ["id"], on_null_key)
    return latest_per_key(
        keyed,
        ["id"],
        ["username", "email", "created_at"],
        F.struct(F.col("offset"), F.col("partition")),
    )


def profile_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed profile table rebuilt from the whole profile topic."""
    return latest_profiles(decode.decode_profiles(read_records(spark, tables_dir, PROFILES)))


def profile_upsert(
    spark: SparkSession,
    tables_dir: str,
    now: str | None = None,
    on_null_key: str = "drop",
) -> DataFrame:
    """The profile target table after a live job applied the topic from its start marks.

    Each id's latest record replaces its target row whole, stamped
    ``updated_at = now``; other target rows stay.  Nothing is deleted.
    """
    records = from_start_marks(read_records(spark, tables_dir, PROFILES), start_marks(spark, tables_dir))
    latest = latest_profiles(decode.decode_profiles(records), on_null_key)
    updates = latest.withColumn("updated_at", audit_time(now))
    target = read_table(spark, tables_dir, "target_users").select(*PROFILE_COLUMNS, "updated_at")
    return upsert(target, updates, ["id"])


def traffic_minutes(spark: SparkSession, tables_dir: str, now: str | None = None) -> DataFrame:
    """Per-minute records and exact distinct usernames read from the start marks.

    The clock is the record timestamp, which is what a replay of the topic
    sees as processing time.
    """
    records = from_start_marks(read_records(spark, tables_dir, ACTIVITY), start_marks(spark, tables_dir))
    return traffic_per_window(decode.decode_activity(records), F.col("timestamp"), now)


def traffic_minutes_backfill(spark: SparkSession, tables_dir: str, now: str | None = None) -> DataFrame:
    """Per-minute records and exact distinct usernames over the whole topic."""
    decoded = decode.decode_activity(read_records(spark, tables_dir, ACTIVITY))
    return traffic_per_window(decoded, F.col("timestamp"), now)


def traffic_minutes_live_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct usernames per minute of the job's own clock.

    Run as a batch, every record read from the start marks is handled in the
    same processing minute, so the result is that minute's totals.
    """
    records = from_start_marks(read_records(spark, tables_dir, ACTIVITY), start_marks(spark, tables_dir))
    return traffic_per_window(decode.decode_activity(records), F.current_timestamp(), None)


def traffic_minutes_stream_replay(
    spark: SparkSession, tables_dir: str, now: str | None = None, lateness_us: int = 5 * SECOND_US
) -> DataFrame:
    """Per-minute traffic as a stream clocked by record timestamps counts it, without its late records."""
    decoded = decode.decode_activity(read_records(spark, tables_dir, ACTIVITY))
    return traffic_per_window(drop_late_records(decoded, lateness_us), F.col("timestamp"), now)


def traffic_open_minutes(spark: SparkSession, tables_dir: str, lateness_us: int = 5 * SECOND_US) -> DataFrame:
    """Minutes that a replay stopped at the start marks still holds open, with their counts so far.

    A minute is open until every marked partition's clock has passed its end;
    a partition without decoded records keeps all minutes open.
    """
    records = read_records(spark, tables_dir, ACTIVITY)
    marks = start_marks(spark, tables_dir)
    decoded = decode.decode_activity(before_start_marks(records, marks))
    clocks = decoded.groupBy("partition").agg(F.max(F.unix_micros("timestamp")).alias("newest"))
    own = marks.join(records.select("topic").distinct(), "topic", "left_semi").join(clocks, "partition", "left")
    slowest = own.agg(F.min("newest"), F.count_if(F.col("newest").isNull())).first()
    kept = drop_late_records(decoded, lateness_us)
    if slowest[0] is not None and not slowest[1]:
        minute = floor_micros(F.unix_micros("timestamp"), MINUTE_US)
        kept = kept.where(minute + MINUTE_US > slowest[0] - lateness_us)
    return traffic_per_window(kept, F.col("timestamp")).drop("created_at")


def traffic_after_restart(spark: SparkSession, tables_dir: str, first_now: str, second_now: str) -> DataFrame:
    """What a folder holds after one run up to the start marks, and one from there on a fresh checkpoint.

    A minute that both runs reach has a row from each, told apart by ``created_at``.
    """
    records, marks = read_records(spark, tables_dir, ACTIVITY), start_marks(spark, tables_dir)
    runs = ((before_start_marks(records, marks), first_now), (from_start_marks(records, marks), second_now))
    first, second = (traffic_per_window(decode.decode_activity(rows), F.col("timestamp"), now) for rows, now in runs)
    return first.unionByName(second)


def traffic_daily_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes, records and data files per UTC day of the traffic table after upkeep.

    The table is written to a new folder in shared storage.
    """
    minutes = traffic_minutes(spark, tables_dir, now="1970-01-01 00:00:00")
    kept = write_daily_files(minutes, "window_start", f"{shared_scratch(spark)}/traffic-by-day-{uuid4()}")
    return kept.select("day", "record_count", F.col("_metadata.file_path").alias("file")).groupBy("day").agg(
        F.count(F.lit(1)).alias("minutes"),
        F.sum("record_count").alias("record_count"),
        F.count_distinct("file").alias("data_files"),
    )


def activity_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users per day of their first activity and day on which they were active."""
    decoded = decode.decode_activity(read_records(spark, tables_dir, ACTIVITY))
    # A user's days are few, also for one who sends a large share of the records.
    days = (
        decoded.where("username is not null")
        .groupBy("username").agg(F.collect_set(utc_date("timestamp")).alias("days"))
        .select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    )
    return days.groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("users"))


def activity_sessions(spark: SparkSession, tables_dir: str, gap_us: int = 30 * MINUTE_US) -> DataFrame:
    """Visits of each user: runs of activity without a pause of the gap or longer."""
    return sessions(decode.decode_activity(read_records(spark, tables_dir, ACTIVITY)), "username", gap_us)


def profile_table_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on which the keyed profile table and the whole profile topic disagree.

    ``status`` is ``missing`` (not in the table), ``different`` or
    ``untracked`` (not in the topic).
    """

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("id", F.struct(*PROFILE_COLUMNS[1:]).alias(name))

    table = side(read_table(spark, tables_dir, "target_users"), "table")
    both = side(profile_snapshot(spark, tables_dir), "topic").join(table, "id", "full_outer")
    status = (
        F.when(F.col("table").isNull(), "missing")
        .when(F.col("topic").isNull(), "untracked")
        .when(~F.col("topic").eqNullSafe(F.col("table")), "different")
    )
    values = [F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in ("topic", "table") for c in PROFILE_COLUMNS[1:]]
    return both.select("id", status.alias("status"), *values).where("status is not null")


def topic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw activity records, unchanged: the mirror table's content."""
    return read_table(spark, tables_dir, ACTIVITY).select(*RECORD_COLUMNS)


def topic_replay_from_time(spark: SparkSession, tables_dir: str, from_time: str) -> DataFrame:
    """Records of all three topics from each partition's first one at or after ``from_time`` (UTC)."""
    records = _all_records(spark, tables_dir)
    return from_start_marks(records, marks_at_time(records, from_time)).select(
        "topic", "partition", "offset", "timestamp", "key", "value"
    )


def _all_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    topics = [read_records(spark, tables_dir, topic) for topic in (ACTIVITY, PROFILES, CDC)]
    return topics[0].unionByName(topics[1]).unionByName(topics[2])


def topic_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that reached a topic partition more than once, for all three topics."""
    return redeliveries(_all_records(spark, tables_dir))


def topic_start_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per start mark: records read from it, their offset range and the skipped backlog."""
    return start_offset_report(_all_records(spark, tables_dir), start_marks(spark, tables_dir))



# Statements of the results in DuckDB SQL over the recorded tables, checked by the tests.
TOPIC_REDELIVERIES_SQL = """
WITH recs AS (
  SELECT topic, "partition", "key", "value", "offset" FROM activity_topic
  UNION ALL SELECT topic, "partition", "key", "value", "offset" FROM profile_topic
  UNION ALL SELECT topic, "partition", "key", "value", "offset" FROM cdc_topic
)
SELECT topic, "partition", "key", CASE WHEN "value" IS NULL THEN NULL ELSE sha256("value") END AS value_sha256,
       count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset
FROM recs
GROUP BY topic, "partition", "key", "value"
HAVING count(*) > 1
"""

TOPIC_SCAN_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" FROM activity_topic
"""

TOPIC_START_OFFSETS_SQL = """
WITH marks AS (
  SELECT DISTINCT topic, "partition", start_offset FROM start_marks
), recs AS (
  SELECT topic, "partition", "offset" FROM activity_topic
  UNION ALL SELECT topic, "partition", "offset" FROM profile_topic
  UNION ALL SELECT topic, "partition", "offset" FROM cdc_topic
)
SELECT m.topic, m."partition", m.start_offset,
       count(r."offset") FILTER (WHERE r."offset" >= m.start_offset) AS records,
       min(r."offset") FILTER (WHERE r."offset" >= m.start_offset) AS first_offset,
       max(r."offset") FILTER (WHERE r."offset" >= m.start_offset) AS last_offset,
       count(r."offset") FILTER (WHERE r."offset" < m.start_offset) AS backlog
FROM marks m
LEFT JOIN recs r ON r.topic = m.topic AND r."partition" = m."partition"
GROUP BY m.topic, m."partition", m.start_offset
"""

# Bound to the instant 2026-03-05 12:00:00 UTC.
TOPIC_REPLAY_FROM_TIME_SQL = """
WITH recs AS (
  SELECT topic, "partition", "offset", "timestamp", "key", "value" FROM activity_topic
  UNION ALL SELECT topic, "partition", "offset", "timestamp", "key", "value" FROM profile_topic
  UNION ALL SELECT topic, "partition", "offset", "timestamp", "key", "value" FROM cdc_topic
), starts AS (
  SELECT topic, "partition", min("offset") AS first_offset
  FROM recs
  WHERE "timestamp" >= TIMESTAMPTZ '2026-03-05 12:00:00+00'
  GROUP BY topic, "partition"
)
SELECT r.*
FROM recs r
JOIN starts s ON r.topic = s.topic AND r."partition" = s."partition" AND r."offset" >= s.first_offset
"""
