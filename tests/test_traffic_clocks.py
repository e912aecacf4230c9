"""Traffic on partition clocks, live and recorded, and what depends on where a run starts or stops."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest

import brute
from frames import assert_same_rows, spark_rows, tables_dir
from replay import RECORD_ARROW, write_batches
from rillflow.plans import activity
from rillflow.sources.topics import kafka_options, replay_stream
from rillflow.streaming.partition_clock import open_minutes, start_partition_clock_traffic

NOW = "2026-03-09 00:00:00"
MINUTE = dt.timedelta(minutes=1)


def _rows(folder, name="activity_topic"):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _marks(folder):
    return {(r["topic"], r["partition"]): r["start_offset"] for r in _rows(folder, "start_marks")}


def _decoded(records):
    return [(r, d[3]) for r in records for d in brute.decode_activity([r])]


@pytest.mark.parametrize("seed", [1, 2])
def test_live_minutes_equal_the_recorded_rule_for_any_batches(spark, scratch_dir, seed):
    folder = tables_dir("sf0.001")
    draw = random.Random(seed)
    parts = {}
    for row in sorted(_rows(folder), key=lambda r: r["offset"]):
        parts.setdefault(row["partition"], []).append(row)
    batches = [[] for _ in range(3)]
    for rows in parts.values():  # partitions lag each other by days
        cuts = sorted(draw.randint(0, len(rows)) for _ in range(2))
        for batch, start, stop in zip(batches, [0, *cuts], [*cuts, len(rows)], strict=True):
            batch += draw.sample(rows[start:stop], stop - start)
    source, cp = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "cp")
    written = []

    def run():
        start_partition_clock_traffic(
            replay_stream(spark, source), len(parts), lambda rows, _: written.extend(rows.collect()), cp,
            trigger={"availableNow": True}, now=NOW,
        ).awaitTermination()

    write_batches(source, batches[:2], RECORD_ARROW)
    run()
    write_batches(source, batches[2:], RECORD_ARROW, start=2)
    run()
    still_open = [(*row, dt.datetime.fromisoformat(NOW)) for row in open_minutes(spark, cp).collect()]
    assert written and still_open
    assert_same_rows(activity.traffic_minutes_stream_replay(spark, folder, NOW), [tuple(r) for r in written] + still_open)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("seconds", [5, 86_400])
def test_open_minutes_at_the_start_marks(spark, scale, seconds):
    folder, lateness = tables_dir(scale), dt.timedelta(seconds=seconds)
    marks, records = _marks(folder), _rows(folder)
    read = [r for r in records if r["offset"] < marks.get((r["topic"], r["partition"]), -1)]
    clocks = dict.fromkeys(p for t, p in marks if t == records[0]["topic"])
    kept = []
    for r, name in sorted(_decoded(read), key=lambda x: (x[0]["partition"], x[0]["offset"])):
        end, seen = brute.minute_floor(r["timestamp"]) + MINUTE, clocks[r["partition"]]
        clocks[r["partition"]] = max(r["timestamp"], seen or r["timestamp"])
        if seen is None or end > _wall(seen - lateness):
            kept.append((end, name))
    ends = {end for end, _ in kept if any(c is None or end > _wall(c - lateness) for c in clocks.values())}
    expected = [
        (end - MINUTE, end, sum(e == end for e, _ in kept), len({n for e, n in kept if e == end} - {None})) for end in ends
    ]
    assert_same_rows(activity.traffic_open_minutes(spark, folder, seconds * 1_000_000), expected)


def _wall(instant):
    return instant.astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_a_restart_leaves_the_rows_of_both_runs(spark, scale):
    folder = tables_dir(scale)
    marks, first, second = _marks(folder), dt.datetime(2026, 3, 8), dt.datetime(2026, 3, 9)
    runs = ([], [])
    for r in _rows(folder):
        if (r["topic"], r["partition"]) in marks:
            runs[r["offset"] >= marks[r["topic"], r["partition"]]].append(r)
    expected = [*brute.traffic_minutes(runs[0], first), *brute.traffic_minutes(runs[1], second)]
    assert_same_rows(activity.traffic_after_restart(spark, folder, "2026-03-08 00:00:00", NOW), expected)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_retention_counts_each_user_once_a_day(spark, scale):
    days = {}
    for r, name in _decoded(_rows(tables_dir(scale))):
        if name is not None:
            days.setdefault(name, set()).add(_wall(r["timestamp"]).date())
    expected = {}
    for active in days.values():
        for day in active:
            expected[min(active), day] = expected.get((min(active), day), 0) + 1
    got = spark_rows(activity.activity_retention(spark, tables_dir(scale)))
    assert sorted(got) == sorted((*k, n) for k, n in expected.items())


def test_live_topics_start_at_a_time():
    options = kafka_options("b:9092", "t", "earliest", from_time="2026-03-05 12:00:00")
    assert options["startingTimestamp"] == "1772712000000"
