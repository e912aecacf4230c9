"""Command line: start one live job and block until it stops.

    python -m rillflow.streaming.cli --conf spark.sql.shuffle.partitions=64 traffic-to-files --bootstrap b1:9092 --topic web.activity.v2 --output s3a://bucket/traffic/
    python -m rillflow.streaming.cli cdc-to-jdbc --bootstrap b1:9092 --topic cdc.crmdb.users --url jdbc:mysql://db:3306/crm --table users_replica --user u --password-env DB_PASSWORD

``--replay DIR`` reads recorded record files instead of Kafka.  The
checkpoint folder defaults to ``<spark.checkpoint.dir>/<job>``.
``--trigger`` takes an interval (``"10 seconds"``) or ``available-now`` to
drain the source and stop.  A failed query exits with status 1.
"""

from __future__ import annotations

import argparse
import logging
import os
from functools import partial

from pyspark.sql import functions as F

from rillflow.session import build_session
from rillflow.sinks import doris as doris_sink
from rillflow.sinks import jdbc as jdbc_sink
from rillflow.sinks.files import json_files
from rillflow.sinks.lake import (
    KEYED_TABLE_PROPERTIES,
    TRAFFIC_TABLE_PROPERTIES,
    MergedTable,
    OutcomeFolder,
    ensure_table,
    iceberg_glue_catalog_conf,
)
from rillflow.sinks.upkeep import keep_table, partition_by_day_sql
from rillflow.sources.generator import rate_behavior
from rillflow.sources.tables import BEHAVIOR_SCHEMA, RECORD_SCHEMA, from_start_marks, marks_at_time
from rillflow.sources.topics import kafka_options, kafka_stream, replay_stream
from rillflow.streaming import jobs
from rillflow.streaming.health import StreamHealth
from rillflow.streaming.partition_clock import open_minutes, start_partition_clock_traffic
from rillflow.streaming.row_versions import HISTORY_DDL, HISTORY_KEYS, start_row_versions

log = logging.getLogger(__name__)

TRAFFIC_DDL = "window_start timestamp_ntz, window_end timestamp_ntz, record_count bigint, unique_users bigint, created_at timestamp_ntz"
REPLICA_DDL = "id bigint, name string, email string, created_at string"


def _source(spark, args, starting: str):
    if args.replay:
        records = replay_stream(spark, args.replay)
        if args.from_time:
            recorded = spark.read.schema(RECORD_SCHEMA).parquet(args.replay)
            return from_start_marks(records, marks_at_time(recorded, args.from_time))
        if args.start_marks and starting == "latest":
            marks = spark.read.parquet(args.start_marks).select("topic", "partition", "start_offset")
            records = from_start_marks(records, marks.dropDuplicates(["topic", "partition"]))
        return records
    options = kafka_options(args.bootstrap, args.topic, starting, group_id_prefix=args.group, from_time=args.from_time)
    return kafka_stream(spark, options)


def session_conf(args) -> dict[str, str]:
    """Settings given by ``--conf``, and with ``--warehouse`` those of the catalog that ``--table`` names first."""
    catalog = {}
    if getattr(args, "warehouse", None):
        catalog = iceberg_glue_catalog_conf(args.table.split(".")[0], args.warehouse, args.region)
    return catalog | dict(item.split("=", 1) for item in args.conf)


def log_progress(name: str, batch: int, read: int, dropped: int) -> None:
    log.log(logging.WARNING if dropped else logging.INFO, "%s batch %d: %d rows read, %d dropped as late", name, batch, read, dropped)


def _password(args) -> str | None:
    return os.environ.get(args.password_env) if args.password_env else None


def _traffic(spark, args, job: str, start):
    """Start a traffic job; a replay on the record clock that drains its source also writes its last minutes."""
    records = _source(spark, args, "latest")
    if args.clock != "record":
        return start(spark, records)

    def on_record_clock(rows):
        return start(spark, rows, clock=F.col("timestamp"), delay=args.lateness)

    if args.trigger != "available-now":
        return on_record_clock(records)
    closing = jobs.checkpoint_for(spark, job, args.checkpoint) + "/closing_records"
    return jobs.replay_to_the_end(on_record_clock, records, closing)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rillflow")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE", help="Spark setting, repeatable")
    sub = parser.add_subparsers(dest="job", required=True)

    def add(name: str, **kw):
        p = sub.add_parser(name, **kw)
        p.add_argument("--checkpoint")
        p.add_argument("--trigger")
        if name != "behavior-demo":
            p.add_argument("--bootstrap")
            p.add_argument("--topic")
            p.add_argument("--group")
            p.add_argument("--replay", help="folder of recorded record files instead of Kafka")
            p.add_argument("--from-time", metavar="TIME", help="first start reads from this UTC time, yyyy-MM-dd HH:mm:ss")
            p.add_argument("--start-marks", help="start-mark table for a replay that starts at the latest offset")
        return p

    add("behavior-demo", help="generated behaviour rows -> 10 s window counts -> console")
    p = sub.add_parser("behavior-counts", help="behaviour rows in arrival order -> exact 10 s window counts -> console")
    p.add_argument("--replay", required=True, help="folder of behaviour row files, written in arrival order")
    p.add_argument("--checkpoint")
    p.add_argument("--trigger")
    def clock_options(p):
        p.add_argument("--clock", choices=["processing", "record"], default="processing",
                       help="minutes of the job's clock, or of the record timestamps (replays)")
        p.add_argument("--lateness", help="how long a minute stays open for late records; needed with --clock record")

    def catalog_options(p):
        p.add_argument("--warehouse", help="warehouse folder of the Iceberg catalog to attach, the first part of --table")
        p.add_argument("--region", help="cloud region of that catalog")

    p = add("traffic-to-files", help="activity topic -> per-minute traffic -> JSON files")
    p.add_argument("--output", required=True)
    clock_options(p)
    p = add("traffic-to-lake", help="activity topic -> per-minute traffic -> partitioned lake table")
    clock_options(p)
    catalog_options(p)
    p.add_argument("--table", help="catalog table, e.g. glue.analytics.traffic (Iceberg)")
    p.add_argument("--path", help="Parquet folder when no Iceberg catalog is attached")
    for name in ("profiles-to-jdbc", "cdc-to-jdbc"):
        p = add(name, help="keyed JDBC target")
        p.add_argument("--url", required=True)
        p.add_argument("--table", required=True)
        p.add_argument("--user")
        p.add_argument("--password-env")
        p.add_argument("--dialect", default="mysql", choices=["mysql", "merge"])
        p.add_argument("--drop-null-keys", action="store_true")
    p = add("cdc-to-lake", help="change topic -> keyed lake table")
    p.add_argument("--drop-null-keys", action="store_true")
    catalog_options(p)
    p.add_argument("--table", help="Iceberg table for MERGE INTO")
    p.add_argument("--path", help="Parquet folder when no Iceberg catalog is attached")
    p = add("cdc-to-doris", help="change topic -> Doris unique-key table")
    p.add_argument("--drop-null-keys", action="store_true")
    p.add_argument("--fenodes", required=True)
    p.add_argument("--database", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--user", required=True)
    p.add_argument("--password-env")
    p.add_argument("--label-prefix", required=True)
    p.add_argument("--report-path", required=True, help="folder that lists the ids over the column limits, which are not loaded")
    p = add("traffic-by-partition-clock", help="activity topic -> per-minute traffic, each topic partition on its own clock -> JSON files")
    p.add_argument("--output", required=True)
    p.add_argument("--partitions", type=int, required=True, help="number of topic partitions read")
    p = sub.add_parser("open-minutes", help="print the minutes that a stopped traffic-by-partition-clock job holds open")
    p.add_argument("--checkpoint", required=True)
    p = add("cdc-history-to-lake", help="change topic -> every version of every row")
    catalog_options(p)
    p.add_argument("--table", help="Iceberg table")
    p.add_argument("--path", help="Parquet folder when no Iceberg catalog is attached")
    p = sub.add_parser("lake-upkeep", help="join a traffic table's small files by day and expire old snapshots; run it daily")
    p.add_argument("--table", required=True)
    catalog_options(p)
    p.add_argument("--expire-before", required=True, metavar="TIME", help="drop snapshots older than this UTC time")
    p.add_argument("--by-day", action="store_true", help="first let the table's partitions hold whole days; needed once")
    p = add("mirror", help="any topic -> raw record table")
    p.add_argument("--path", required=True)

    args = parser.parse_args(argv)
    if getattr(args, "clock", None) == "record" and args.lateness is None:
        parser.error("--clock record needs --lateness: records behind it are dropped")
    if getattr(args, "warehouse", None) and not args.table:
        parser.error("--warehouse needs --table, whose first part names the catalog")
    spark = build_session(f"rillflow-{args.job}", conf=session_conf(args))
    if args.job == "open-minutes":
        for row in open_minutes(spark, args.checkpoint).orderBy("window_start").toLocalIterator():
            print(row.window_start, row.record_count, row.unique_users)
        return
    if args.job == "lake-upkeep":
        if args.by_day:
            spark.sql(partition_by_day_sql(args.table, "window_start"))
        return keep_table(spark, args.table, "window_start", args.expire_before)
    spark.streams.addListener(StreamHealth(log_progress))
    kw = {"checkpoint": args.checkpoint}
    if args.trigger == "available-now":
        kw["trigger"] = {"availableNow": True}
    elif args.trigger:
        kw["trigger"] = args.trigger

    if args.job == "behavior-demo":
        query = jobs.start_behavior_window_job(spark, rate_behavior(spark), **kw)
    elif args.job == "behavior-counts":
        rows = spark.readStream.schema(BEHAVIOR_SCHEMA).option("maxFilesPerTrigger", 1).parquet(args.replay)
        query = jobs.start_exact_behavior_window_job(spark, rows, **kw)
    elif args.job == "traffic-to-files":
        query = _traffic(spark, args, "traffic_minutes_to_files", partial(jobs.start_traffic_to_files, output=args.output, **kw))
    elif args.job == "traffic-to-lake":
        if args.table:
            ensure_table(spark, args.table, TRAFFIC_DDL, "iceberg", ["window_start"], TRAFFIC_TABLE_PROPERTIES)
        start = partial(jobs.start_traffic_to_lake, table=args.table, path=args.path, **kw)
        query = _traffic(spark, args, "traffic_minutes_to_lake", start)
    elif args.job == "profiles-to-jdbc":
        target = jdbc_sink.JdbcTarget(args.url, args.table, user=args.user, password=_password(args), dialect=args.dialect)
        query = jobs.start_profile_upsert_to_jdbc(
            spark, _source(spark, args, "latest"), target, on_null_key="drop" if args.drop_null_keys else "fail", **kw
        )
    elif args.job == "cdc-to-jdbc":
        target = jdbc_sink.JdbcTarget(args.url, args.table, user=args.user, password=_password(args), dialect=args.dialect)
        query = jobs.start_cdc_replica(
            spark, _source(spark, args, "earliest"), jobs.jdbc_replica_writer(target),
            on_null_key="drop" if args.drop_null_keys else "fail", query_name="cdc_replica_to_jdbc", **kw,
        )
    elif args.job == "cdc-to-lake":
        if args.table:
            ensure_table(spark, args.table, REPLICA_DDL, "iceberg", (), KEYED_TABLE_PROPERTIES)
            writer = jobs.lake_replica_writer(args.table, spark.table(args.table).schema)
        else:
            writer = jobs.lake_replica_writer(OutcomeFolder(spark, args.path, REPLICA_DDL))
        query = jobs.start_cdc_replica(
            spark, _source(spark, args, "earliest"), writer,
            on_null_key="drop" if args.drop_null_keys else "fail", query_name="cdc_replica_to_lake", **kw,
        )
    elif args.job == "cdc-to-doris":
        target = doris_sink.StreamLoadTarget(args.fenodes, args.database, args.table, args.user, _password(args) or "")
        writer = jobs.doris_replica_writer(target, args.label_prefix, args.report_path)
        query = jobs.start_cdc_replica(
            spark, _source(spark, args, "earliest"), writer,
            on_null_key="drop" if args.drop_null_keys else "fail", query_name="cdc_replica_to_doris", **kw,
        )
    elif args.job == "traffic-by-partition-clock":
        kw["checkpoint"] = jobs.checkpoint_for(spark, "traffic_by_partition_clock", args.checkpoint)
        query = start_partition_clock_traffic(_source(spark, args, "latest"), args.partitions, json_files(args.output), **kw)
    elif args.job == "cdc-history-to-lake":
        kw["checkpoint"] = jobs.checkpoint_for(spark, "cdc_history_to_lake", args.checkpoint)
        if args.table:
            ensure_table(spark, args.table, HISTORY_DDL, "iceberg", (), KEYED_TABLE_PROPERTIES)
            table = MergedTable(args.table, HISTORY_KEYS, spark.table(args.table).columns)
        else:
            table = OutcomeFolder(spark, args.path, HISTORY_DDL, HISTORY_KEYS)
        query = start_row_versions(_source(spark, args, "earliest"), table.apply, **kw)
    else:
        query = jobs.start_topic_mirror(spark, _source(spark, args, "earliest"), args.path, **kw)
    jobs.run_until_stopped(query)


if __name__ == "__main__":
    main()
