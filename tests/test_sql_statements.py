"""Plans whose results DuckDB can state directly, compared with those statements."""

import pytest

from frames import assert_same_rows, duckdb_rows, tables_dir
from rillflow.plans import activity, behavior

FROM_TIME = "2026-03-05 12:00:00"


def topic_replay_from_time(spark, folder):
    return activity.topic_replay_from_time(spark, folder, FROM_TIME)


CASES = [
    (behavior.behavior_stream_health, behavior.BEHAVIOR_STREAM_HEALTH_SQL),
    (behavior.item_conversions, behavior.ITEM_CONVERSIONS_SQL),
    (topic_replay_from_time, activity.TOPIC_REPLAY_FROM_TIME_SQL),
    (behavior.behavior_window_counts, behavior.BEHAVIOR_WINDOW_COUNTS_SQL),
    (behavior.behavior_counts_by_category, behavior.BEHAVIOR_COUNTS_BY_CATEGORY_SQL),
    (behavior.late_behavior_rows, behavior.LATE_BEHAVIOR_ROWS_SQL),
    (behavior.behavior_window_counts_backfill, behavior.BEHAVIOR_WINDOW_COUNTS_BACKFILL_SQL),
    (behavior.generate_events, behavior.GENERATE_EVENTS_SQL),
    (behavior.generated_behavior_counts, behavior.GENERATED_BEHAVIOR_COUNTS_SQL),
    (activity.topic_scan, activity.TOPIC_SCAN_SQL),
    (activity.topic_start_offsets, activity.TOPIC_START_OFFSETS_SQL),
    (activity.topic_redeliveries, activity.TOPIC_REDELIVERIES_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_equals_statement(spark, scale, plan, sql):
    folder = tables_dir(scale)
    assert_same_rows(plan(spark, folder), duckdb_rows(sql, folder))


def test_generator_bounds_are_inclusive(spark):
    from pyspark.sql import functions as F

    from rillflow.sources.generator import generate_behavior

    stats = generate_behavior(spark, 20000, "2026-03-02 00:00:00").agg(
        F.min("user_id"), F.max("user_id"), F.min("category_id"), F.max("category_id"), F.min("item_id"), F.max("item_id")
    ).first()
    assert tuple(stats) == (1, 100, 1, 10, 1, 1000)


def test_running_max_handles_ties_and_skew(spark):
    from pyspark.sql import functions as F

    from rillflow.operators.scan import exclusive_running_max

    # One order value holds a third of the rows; ties must not see each other.
    rows = [(t, t * 10) for t in range(300)] + [(150, 99999)] * 150
    df = spark.createDataFrame(rows, "o long, v long")
    got = dict(exclusive_running_max(df, "o", "v", "m", buckets=7).collect())
    running, expected = None, {}
    for o in sorted(set(r[0] for r in rows)):
        expected[o] = running
        top = max(v for oo, v in rows if oo == o)
        running = top if running is None else max(running, top)
    assert got == expected
    assert df.where(F.col("o") == 150).count() == 151


def test_live_counts_read_the_log_once_for_windows_and_once_for_rows(spark):
    plan = behavior.behavior_window_counts(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_bucketed_and_single_task_window_scans_agree(spark, monkeypatch):
    from rillflow.operators import windows

    folder = tables_dir("odd")
    single = behavior.behavior_window_counts(spark, folder).collect()
    monkeypatch.setattr(windows, "WINDOW_TABLE_SINGLE_TASK_ROWS", 0)
    bucketed = behavior.behavior_window_counts(spark, folder).collect()
    assert sorted(map(tuple, single), key=str) == sorted(map(tuple, bucketed), key=str)
