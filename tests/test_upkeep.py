from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, tables_dir
from replay import BEHAVIOR_ARROW, write_batches
from rillflow.plans import activity
from rillflow.sinks import upkeep
from rillflow.streaming import jobs
from rillflow.streaming.health import StreamHealth


def test_each_day_becomes_one_file_and_keeps_its_rows(spark):
    folder = tables_dir("sf0.001")
    days = {}
    for row in activity.traffic_minutes(spark, folder).collect():
        minutes, records = days.get(row.window_start.date(), (0, 0))
        days[row.window_start.date()] = minutes + 1, records + row.record_count
    assert_same_rows(activity.traffic_daily_files(spark, folder), [(day, *counts, 1) for day, counts in days.items()])


def test_upkeep_joins_later_rows_and_splits_only_large_days(spark, scratch_dir):
    start = dt.datetime(2026, 3, 2)
    minutes = spark.range(3_000).select(
        (F.lit(start) + F.make_dt_interval(mins=F.col("id").cast("int"))).cast("timestamp_ntz").alias("window_start"), "id"
    ).repartition(20)
    first = upkeep.write_daily_files(minutes.where("id < 2000"), "window_start", os.path.join(scratch_dir, "a"))
    more = first.drop("day").unionByName(minutes.where("id >= 2000"))
    second = upkeep.write_daily_files(more, "window_start", os.path.join(scratch_dir, "b"))
    assert upkeep.content(second.drop("day")) == upkeep.content(minutes)
    assert [len(glob.glob(os.path.join(scratch_dir, f"b/day=2026-03-0{d}/*.parquet"))) for d in (2, 3, 4)] == [1, 1, 1]
    upkeep.write_daily_files(minutes, "window_start", os.path.join(scratch_dir, "c"), target_bytes=1_000 * upkeep.ROW_BYTES)
    assert len(glob.glob(os.path.join(scratch_dir, "c/day=2026-03-02/*.parquet"))) == 2


@pytest.mark.parametrize("harmful", [False, True])
def test_snapshots_are_dropped_only_when_no_row_changed(spark, monkeypatch, harmful):
    rows, statements = [spark.range(5)], []

    def run(self, statement):
        statements.append(statement)
        if harmful:
            rows[0] = spark.range(4)

    monkeypatch.setattr(type(spark), "sql", run)
    monkeypatch.setattr(type(spark), "table", lambda self, name: rows[0])
    try:
        upkeep.keep_table(spark, "glue.analytics.traffic", "window_start", "2026-03-01 00:00:00")
    except RuntimeError:
        assert harmful
    assert [s.split("(")[0] for s in statements] == [
        f"CALL `glue`.system.{name}" for name in ("rewrite_data_files", "expire_snapshots")[: 1 if harmful else 2]
    ]
    assert "table => 'analytics.traffic'" in statements[0]


def test_late_rows_are_counted_while_the_stream_runs(spark, scratch_dir):
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

    def rows(*seconds):
        return [{"user_id": n, "item_id": 1, "category_id": 1, "behavior": "pv", "ts": epoch + dt.timedelta(seconds=s)}
                for n, s in enumerate(seconds)]

    # A batch's late rows are told by the watermark that the batch before it began with.
    folder = os.path.join(scratch_dir, "behavior")
    write_batches(folder, [rows(1), rows(40), rows(40), rows(2, 3, 41), rows(5, 90)], BEHAVIOR_ARROW)
    stream = (
        spark.readStream.schema("user_id bigint, item_id bigint, category_id bigint, behavior string, ts timestamp")
        .option("maxFilesPerTrigger", 1).parquet(folder)
    )
    seen = []
    health = StreamHealth(lambda *progress: seen.append(progress))
    spark.streams.addListener(health)
    try:
        query = jobs.start_behavior_window_job(
            spark, stream, os.path.join(scratch_dir, "cp"), {"availableNow": True}, lambda batch, _: batch.collect(), "counted"
        )
        query.awaitTermination()
        spark._jsc.sc().listenerBus().waitUntilEmpty()
    finally:
        spark.streams.removeListener(health)
    assert (health.read["counted"], health.dropped["counted"]) == (8, 3)
    assert sum(dropped for *_, dropped in seen) == 3
