"""The live pipelines, each a Structured Streaming query.

=============================  ==============================================
job                            source -> transforms -> sink
=============================  ==============================================
behaviour window counts        behaviour rows -> 5 s watermark -> category
                               filter -> 10 s windows per key -> console
traffic minutes to files       activity topic -> decode -> clock -> 1 min
                               windows, exact distinct users -> JSON files
traffic minutes to lake        as above -> partitioned lake table
profile upsert to JDBC         profile topic -> decode -> latest per id ->
                               staged upsert into a database table
CDC replica to JDBC/lake/Doris change topic -> change rows -> fold per batch
                               -> delete/update/insert by id
topic mirror                   any topic -> raw record table
=============================  ==============================================

Every job takes its source stream as an argument (``kafka_stream`` in
production, ``replay_stream`` offline) and a checkpoint folder, by default
``<spark.checkpoint.dir>/<job name>``.  Restarting on the same checkpoint
resumes after the last committed batch.  A replayed batch changes nothing: files
and merges are told by stream and batch, other writes are keyed.  A fresh
checkpoint adds to what earlier runs wrote.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType

from rillflow.functions.timecols import instant_to_utc_ntz, micros_to_ntz
from rillflow.operators import cdc
from rillflow.operators.conform import conform
from rillflow.operators.decode import annotate_activity, decode_profiles
from rillflow.operators.merge import require_keys
from rillflow.operators.windows import audit_time, category_filter
from rillflow.plans.activity import PROFILE_COLUMNS, latest_profiles
from rillflow.session import checkpoint_root, stream_id
from rillflow.sinks import doris as doris_sink
from rillflow.sinks import jdbc as jdbc_sink
from rillflow.sinks.files import json_files, parquet_files
from rillflow.sinks.lake import MergedTable, OutcomeFolder
from rillflow.sources.tables import RECORD_SCHEMA
from rillflow.streaming.arrival import ArrivalWindowCounter, print_rows

log = logging.getLogger(__name__)

REPLICA_COLUMNS = ["id", "name", "email", "created_at"]
PROFILE_TARGET_COLUMNS = [*PROFILE_COLUMNS, "updated_at"]
Trigger = str | dict
# Time of the record that closes every window of a finished replay.
END_OF_TIME = datetime(9000, 1, 1, tzinfo=timezone.utc)


def checkpoint_for(spark: SparkSession, job: str, checkpoint: str | None = None) -> str:
    return checkpoint or f"{checkpoint_root(spark)}/{job}"


def with_trigger(writer, trigger: Trigger):
    """A processing-time interval such as ``"10 seconds"``, or trigger keywords
    such as ``{"availableNow": True}`` for a run that drains the source and stops."""
    if isinstance(trigger, dict):
        return writer.trigger(**trigger)
    return writer.trigger(processingTime=trigger)


def run_until_stopped(query: StreamingQuery) -> None:
    """Block until the query ends; a failed query exits the process with status 1."""
    try:
        query.awaitTermination()
    except Exception:
        log.exception("streaming query %s failed", query.name)
        sys.exit(1)
    if query.exception() is not None:
        sys.exit(1)


# --- behaviour window counts -------------------------------------------------


def behavior_counts_stream(
    rows: DataFrame,
    delay: str = "5 seconds",
    window: str = "10 seconds",
    max_category: int = 5,
) -> DataFrame:
    """Window counts per ``(user_id, item_id, category_id, behavior, ts)`` of a behaviour stream.

    ``ts`` must be an instant.  The watermark is declared at the source; the
    category filter mentions ``ts`` so that Catalyst keeps it above the
    watermark and rejected rows still move event time.  Grouping uses the
    event time in microseconds because a query may group by only one event
    time column (the window).
    """
    watermarked = rows.withWatermark("ts", delay)
    kept = watermarked.where(category_filter(max_category) | F.col("ts").isNull())
    grouped = kept.groupBy(
        F.window("ts", window).alias("w"),
        "user_id",
        "item_id",
        "category_id",
        "behavior",
        F.unix_micros("ts").alias("_ts_us"),
    ).agg(F.count(F.lit(1)).alias("cnt"))
    return grouped.select(
        "user_id",
        "item_id",
        "category_id",
        "behavior",
        micros_to_ntz(F.col("_ts_us")).alias("ts"),
        instant_to_utc_ntz(F.col("w.start")).alias("window_start"),
        instant_to_utc_ntz(F.col("w.end")).alias("window_end"),
        "cnt",
    )


def start_behavior_window_job(
    spark: SparkSession,
    rows: DataFrame,
    checkpoint: str | None = None,
    trigger: Trigger = "1 second",
    sink: Callable[[DataFrame, int], None] | None = None,
    query_name: str = "behavior_window_counts",
) -> StreamingQuery:
    """Start the window count; prints every emitted row unless ``sink`` is given."""
    counts = behavior_counts_stream(rows)
    writer = with_trigger(
        counts.writeStream.queryName(query_name)
        .outputMode("append")
        .option("checkpointLocation", checkpoint_for(spark, query_name, checkpoint)),
        trigger,
    )
    return writer.foreachBatch(sink or print_rows).start()


def start_exact_behavior_window_job(
    spark: SparkSession,
    rows: DataFrame,
    checkpoint: str | None = None,
    trigger: Trigger = "1 second",
    emit: Callable[[DataFrame, int], None] | None = None,
    query_name: str = "behavior_window_counts_exact",
) -> StreamingQuery:
    """The window count with the per-arrival lateness rule (needs an ``arrived_at`` column).

    Rows must reach the stream in ``arrived_at`` order across batches; within
    a batch the order is rebuilt from ``arrived_at``.  Emitted windows are
    printed unless ``emit`` is given.
    """
    location = checkpoint_for(spark, query_name, checkpoint)
    counter = ArrivalWindowCounter(spark, f"{location}/window_state", emit or print_rows)
    writer = (
        rows.writeStream.queryName(query_name)
        .option("checkpointLocation", f"{location}/query")
        .foreachBatch(counter)
    )
    return with_trigger(writer, trigger).start()


# --- traffic minutes ----------------------------------------------------------


def heartbeat_records(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """Empty records, one per second, that keep a processing-time clock moving on an idle topic."""
    beats = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return beats.select(
        F.lit(None).cast("binary").alias("key"),
        F.lit(None).cast("binary").alias("value"),
        F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.col("timestamp").alias("timestamp"),
    )


def _with_heartbeat(spark: SparkSession, records: DataFrame, clock: Column | None, heartbeat: bool) -> DataFrame:
    if clock is None and heartbeat:
        return records.unionByName(heartbeat_records(spark))
    return records


def traffic_counts_stream(
    records: DataFrame,
    clock: Column | None = None,
    delay: str = "0 seconds",
    window: str = "1 minute",
    now: str | None = None,
) -> DataFrame:
    """Records and exact distinct usernames per window of ``clock`` (default: processing time).

    No filter runs before the aggregation: undecodable records and heartbeats
    count as zero, so every record moves the watermark, and windows that hold
    no decoded record are dropped after aggregation.  The exact distinct count
    is two chained aggregations: per ``(window, username)``, then per window.
    """
    clock = clock if clock is not None else F.current_timestamp()
    rows = annotate_activity(records).withColumn("_clock", clock)
    watermarked = rows.withWatermark("_clock", delay)
    per_user = watermarked.groupBy(F.window("_clock", window).alias("w"), "username").agg(
        F.count_if(F.col("_decoded")).alias("n")
    )
    per_window = per_user.groupBy(F.window(F.window_time("w"), window).alias("w")).agg(
        F.sum("n").alias("record_count"),
        F.count("username").alias("unique_users"),
    )
    return per_window.where(F.col("record_count") > 0).select(
        instant_to_utc_ntz(F.col("w.start")).alias("window_start"),
        instant_to_utc_ntz(F.col("w.end")).alias("window_end"),
        F.col("record_count").cast("bigint").alias("record_count"),
        F.col("unique_users").cast("bigint").alias("unique_users"),
        audit_time(now).alias("created_at"),
    )


def start_traffic_to_files(
    spark: SparkSession,
    records: DataFrame,
    output: str,
    checkpoint: str | None = None,
    clock: Column | None = None,
    delay: str = "0 seconds",
    trigger: Trigger = "30 seconds",
    now: str | None = None,
    query_name: str = "traffic_minutes_to_files",
    heartbeat: bool = True,
) -> StreamingQuery:
    """Append per-minute traffic to JSON-lines files under ``output``.

    On the processing clock (no ``clock``) a heartbeat stream is added so the
    last minute is written even when no further record arrives.
    """
    records = _with_heartbeat(spark, records, clock, heartbeat)
    counts = traffic_counts_stream(records, clock, delay, now=now)
    writer = (
        counts.writeStream.queryName(query_name)
        .outputMode("append")
        .option("checkpointLocation", checkpoint_for(spark, query_name, checkpoint))
        .foreachBatch(json_files(output))
    )
    return with_trigger(writer, trigger).start()


def start_traffic_to_lake(
    spark: SparkSession,
    records: DataFrame,
    table: str | None = None,
    path: str | None = None,
    checkpoint: str | None = None,
    clock: Column | None = None,
    delay: str = "0 seconds",
    trigger: Trigger = "60 seconds",
    now: str | None = None,
    query_name: str = "traffic_minutes_to_lake",
    heartbeat: bool = True,
) -> StreamingQuery:
    """Append per-minute traffic to a table partitioned by ``window_start``.

    With ``table`` the rows go to that (Iceberg) table, one snapshot per
    batch; with ``path`` they go to zstd Parquet files partitioned the same
    way.  On the processing clock a heartbeat closes the last minute.
    """
    records = _with_heartbeat(spark, records, clock, heartbeat)
    counts = traffic_counts_stream(records, clock, delay, now=now)
    writer = (
        counts.writeStream.queryName(query_name)
        .outputMode("append")
        .option("checkpointLocation", checkpoint_for(spark, query_name, checkpoint))
    )
    if path:
        return with_trigger(writer.foreachBatch(parquet_files(path, ["window_start"])), trigger).start()
    return with_trigger(writer.format("iceberg").option("fanout-enabled", "true"), trigger).toTable(table)


def replay_to_the_end(
    start: Callable[[DataFrame], StreamingQuery], records: DataFrame, closing_folder: str
) -> StreamingQuery:
    """Drain recorded ``records``, then write the minutes that are still open.

    ``start`` runs a traffic job on the record clock until its source is
    drained; it is called twice and must use the same checkpoint.  Between the
    runs an empty record far in the future goes to ``closing_folder``, a second
    source of the job.  Records added to the source after that are too late.
    """
    spark = records.sparkSession
    closing = spark.createDataFrame([(None, None, None, None, None, END_OF_TIME)], RECORD_SCHEMA)
    closing.limit(0).write.mode("append").parquet(closing_folder)
    both = records.unionByName(spark.readStream.schema(RECORD_SCHEMA).parquet(closing_folder))
    start(both).awaitTermination()
    closing.write.mode("append").parquet(closing_folder)
    return start(both)


# --- keyed targets ------------------------------------------------------------


def start_profile_upsert_to_jdbc(
    spark: SparkSession,
    records: DataFrame,
    target: jdbc_sink.JdbcTarget,
    checkpoint: str | None = None,
    on_null_key: str = "fail",
    trigger: Trigger = "10 seconds",
    now: str | None = None,
    query_name: str = "profile_upsert_to_jdbc",
) -> StreamingQuery:
    """Upsert the latest profile per id of each batch, stamped ``updated_at``."""
    decoded = decode_profiles(records)

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = latest_profiles(batch, on_null_key).withColumn("updated_at", audit_time(now))
        jdbc_sink.write_outcomes(latest.withColumn("deleted", F.lit(False)), target, PROFILE_TARGET_COLUMNS)

    writer = (
        decoded.writeStream.queryName(query_name)
        .option("checkpointLocation", checkpoint_for(spark, query_name, checkpoint))
        .foreachBatch(write)
    )
    return with_trigger(writer, trigger).start()


def _changes(records: DataFrame, on_null_key: str) -> DataFrame:
    rows = cdc.change_rows(records)
    return require_keys(rows, ["id"], on_null_key) if on_null_key == "fail" else rows


def start_cdc_replica(
    spark: SparkSession,
    records: DataFrame,
    apply: Callable[[DataFrame, int], None],
    checkpoint: str | None = None,
    on_null_key: str = "fail",
    trigger: Trigger = "10 seconds",
    query_name: str = "cdc_replica",
) -> StreamingQuery:
    """Fold each batch of change rows to one outcome per id and hand it to ``apply``.

    Ids removed by an id-changing update stay removed when their own earlier
    changes arrive in a later batch (see :mod:`rillflow.streaming.moved_ids`).
    """
    from rillflow.streaming.moved_ids import MovedIds

    location = checkpoint_for(spark, query_name, checkpoint)
    moved = MovedIds(spark, f"{location}/moved_ids")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            apply(moved.apply(batch, cdc.fold_changes(batch), batch_id), batch_id)
            moved.forget_older()
        finally:
            batch.unpersist()

    writer = (
        _changes(records, on_null_key)
        .writeStream.queryName(query_name)
        .option("checkpointLocation", f"{location}/query")
        .foreachBatch(write)
    )
    return with_trigger(writer, trigger).start()


def jdbc_replica_writer(target: jdbc_sink.JdbcTarget) -> Callable[[DataFrame, int], None]:
    """Deletes and upserts of one batch, staged and applied in one transaction."""

    def apply(folded: DataFrame, batch_id: int) -> None:
        jdbc_sink.write_outcomes(folded, target, REPLICA_COLUMNS)

    return apply


def lake_replica_writer(
    table: OutcomeFolder | str, schema: StructType | None = None
) -> Callable[[DataFrame, int], None]:
    """``MERGE INTO`` an Iceberg table by name, or add the outcomes to a Parquet folder.

    For a table name, rows are conformed to ``schema``, the table's columns in order, id first.
    """
    if isinstance(table, OutcomeFolder):
        return lambda folded, batch_id: table.apply(folded, batch_id)
    columns = schema.names if schema else REPLICA_COLUMNS
    merged = MergedTable(table, columns[:1], columns)

    def apply(folded: DataFrame, batch_id: int) -> None:
        if schema:
            flagged = StructType([StructField("deleted", BooleanType()), *schema.fields])
            folded = conform(folded.select("deleted", *REPLICA_COLUMNS), flagged)
        merged.apply(folded, batch_id)

    return apply


def doris_replica_writer(
    target: doris_sink.StreamLoadTarget,
    label_prefix: str,
    report_path: str,
    load_partitions: int | None = None,
    transport: doris_sink.Transport = doris_sink.http_transport,
) -> Callable[[DataFrame, int], None]:
    """Labelled loads per batch; ids over the target limits are reported, not loaded.

    ``report_path`` becomes a Parquet table of these ids with their batch.
    """
    reports = parquet_files(report_path)

    def apply(folded: DataFrame, batch_id: int) -> None:
        stream = stream_id(folded.sparkSession)
        folded = folded.persist()
        try:
            reports.write(doris_sink.oversized_ids(folded).withColumn("batch_id", F.lit(batch_id)), batch_id)
            doris_sink.load_batch(folded, target, label_prefix, stream, batch_id, load_partitions, transport)
        finally:
            folded.unpersist()

    return apply


# --- topic mirror -------------------------------------------------------------


def start_topic_mirror(
    spark: SparkSession,
    records: DataFrame,
    path: str,
    checkpoint: str | None = None,
    trigger: Trigger = "10 seconds",
    query_name: str = "topic_mirror",
) -> StreamingQuery:
    """Copy every record unchanged into a Parquet record table (exactly once)."""
    writer = (
        records.writeStream.queryName(query_name)
        .option("checkpointLocation", checkpoint_for(spark, query_name, checkpoint))
        .foreachBatch(parquet_files(path))
    )
    return with_trigger(writer, trigger).start()
