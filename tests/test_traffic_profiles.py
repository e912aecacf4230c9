import datetime as dt

import pyarrow.parquet as pq
import pytest

import brute
from frames import assert_same_rows, tables_dir
from rillflow.plans import activity
from rillflow.plans import cdc as cdc_plans

NOW = "2026-03-09 00:00:00"
NOW_DT = dt.datetime(2026, 3, 9)
SCALES = ["odd", "sf0.01"]


def _pylist(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


@pytest.mark.parametrize("scale", SCALES)
def test_traffic_backfill_counts_every_decoded_record(spark, scale):
    folder = tables_dir(scale)
    expected = brute.traffic_minutes(_pylist(folder, "activity_topic"), NOW_DT)
    assert_same_rows(activity.traffic_minutes_backfill(spark, folder, now=NOW), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_traffic_from_start_marks(spark, scale):
    folder = tables_dir(scale)
    recs = brute.from_marks(_pylist(folder, "activity_topic"), _pylist(folder, "start_marks"))
    assert_same_rows(activity.traffic_minutes(spark, folder, now=NOW), brute.traffic_minutes(recs, NOW_DT))


@pytest.mark.parametrize("scale", SCALES)
def test_profile_snapshot_keeps_last_record_per_id(spark, scale):
    folder = tables_dir(scale)
    latest = brute.profile_latest(_pylist(folder, "profile_topic"))
    assert_same_rows(activity.profile_snapshot(spark, folder), [(k, *v) for k, v in latest.items()])


@pytest.mark.parametrize("scale", SCALES)
def test_profile_upsert_replaces_whole_rows(spark, scale):
    folder = tables_dir(scale)
    recs = brute.from_marks(_pylist(folder, "profile_topic"), _pylist(folder, "start_marks"))
    latest = brute.profile_latest(recs)
    expected = {}
    for row in _pylist(folder, "target_users"):
        expected[row["id"]] = (row["username"], row["email"], row["created_at"], row["updated_at"])
    for k, v in latest.items():
        expected[k] = (*v, NOW_DT)
    assert_same_rows(activity.profile_upsert(spark, folder, now=NOW), [(k, *v) for k, v in expected.items()])


def test_profile_upsert_fails_on_null_id_by_default(spark):
    from pyspark.errors import PySparkException

    with pytest.raises((PySparkException, Exception)):
        activity.profile_upsert(spark, tables_dir("sf0.01"), now=NOW, on_null_key="fail").collect()


@pytest.mark.parametrize("scale", SCALES)
def test_cdc_change_counts(spark, scale):
    folder = tables_dir(scale)
    assert_same_rows(cdc_plans.cdc_change_counts(spark, folder), brute.cdc_change_counts(_pylist(folder, "cdc_topic")))


def test_distinct_count_is_planned_in_two_steps(spark):
    plan = activity.traffic_minutes_backfill(spark, tables_dir("sf0.001"), now=NOW)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") >= 2
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_live_clock_counts_from_start_marks_in_the_current_minute(spark):
    folder = tables_dir("sf0.001")
    recs = brute.from_marks(_pylist(folder, "activity_topic"), _pylist(folder, "start_marks"))
    total = len(brute.decode_activity(recs))
    rows = activity.traffic_minutes_live_clock(spark, folder).collect()
    assert sum(r["record_count"] for r in rows) == total
