"""Sessions, replays, row versions and batch outcomes, compared with row-by-row rules."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

import brute
from frames import assert_same_rows, tables_dir
from records import records
from rillflow.operators import cdc, history
from rillflow.plans import activity
from rillflow.plans import cdc as cdc_plans

SCALES = ["odd", "sf0.001"]
NOW = "2026-03-09 00:00:00"


def _rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _decoded(folder):
    for r in _rows(folder, "activity_topic"):
        reason, message = brute.parse_message(r["value"])
        if reason is None:
            yield r, brute.text_rule(message.get("username"))


def _micros(t):
    return (t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


@pytest.mark.parametrize("scale", SCALES)
def test_sessions_split_at_long_pauses(spark, scale):
    folder, gap = tables_dir(scale), dt.timedelta(minutes=30)
    times = {}
    for r, name in _decoded(folder):
        if name is not None:
            times.setdefault(name, []).append(r["timestamp"])
    expected = []
    for name, stamps in times.items():
        runs = []
        for t in sorted(stamps):
            if runs and t - runs[-1][-1] < gap:
                runs[-1].append(t)
            else:
                runs.append([t])
        expected += [(name, run[0], run[-1], len(run)) for run in runs]
    got = activity.activity_sessions(spark, folder)
    # Times are compared as numbers, free of any time zone.
    got = got.selectExpr("username", "unix_micros(session_start)", "unix_micros(session_end)", "records")
    assert_same_rows(got, [(n, _micros(a), _micros(b), k) for n, a, b, k in expected])


def test_a_pause_of_exactly_the_gap_starts_a_session(spark):
    from rillflow.operators.sessions import sessions

    rows = records(spark, [(0, i, "", "u", s) for i, s in enumerate([0, 59, 118, 178, 178])])
    got = sessions(rows.selectExpr("string(key) AS name", "timestamp"), "name", 60_000_000)
    assert sorted(r.records for r in got.collect()) == [2, 3]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("seconds", [0, 5, 3600])
def test_replay_drops_what_its_partition_clock_has_closed(spark, scale, seconds):
    folder, minute = tables_dir(scale), dt.timedelta(minutes=1)
    latest, counts, users = {}, {}, {}
    for r, name in sorted(_decoded(folder), key=lambda x: (x[0]["partition"], x[0]["offset"])):
        start, seen = r["timestamp"].replace(second=0, microsecond=0), latest.get(r["partition"])
        latest[r["partition"]] = max(r["timestamp"], seen or r["timestamp"])
        if seen is None or start + minute > seen - dt.timedelta(seconds=seconds):
            counts[start] = counts.get(start, 0) + 1
            users.setdefault(start, set()).add(name)
    now = dt.datetime(2026, 3, 9)
    expected = [(m, m + minute, n, len(users[m] - {None}), now) for m, n in counts.items()]
    got = activity.traffic_minutes_stream_replay(spark, folder, NOW, seconds * 1_000_000)
    assert_same_rows(got, expected)


@pytest.mark.parametrize("scale", SCALES)
def test_audit_lists_each_disagreement(spark, scale):
    folder = tables_dir(scale)
    topic = brute.profile_latest(_rows(folder, "profile_topic"))
    table = {r["id"]: (r["username"], r["email"], r["created_at"]) for r in _rows(folder, "target_users")}
    expected = []
    for i in topic.keys() | table.keys():
        if topic.get(i) != table.get(i):
            status = "missing" if i not in table else "different" if i in topic else "untracked"
            expected.append((i, status, *topic.get(i, (None,) * 3), *table.get(i, (None,) * 3)))
    assert_same_rows(activity.profile_table_audit(spark, folder), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_replicated_users_replace_profile_rows(spark, scale):
    folder = tables_dir(scale)
    users, _ = brute.cdc_fold(_rows(folder, "cdc_topic"))
    table = {r["id"]: tuple(r[c] for c in ("username", "email", "created_at", "updated_at")) for r in _rows(folder, "target_users")}
    table |= {i: (n, e, brute.time_rule(c), dt.datetime(2026, 3, 9)) for i, (n, e, c) in users.items()}
    assert_same_rows(cdc_plans.replica_to_profile_table(spark, folder, NOW), [(i, *v) for i, v in table.items()])
    misfits = [(i, c) for i, (_, _, c) in users.items() if c is not None and brute.time_rule(c) is None]
    assert_same_rows(cdc_plans.replica_load_misfits(spark, folder), misfits)


def _versions(topic):
    """Each version with the end that the next change, or a move in another partition, gives it."""
    times = {(r["partition"], r["offset"]): r["timestamp"] for r in topic}
    by_id = {}
    for row in brute.cdc_changes(topic):
        if row[5] is not None:
            by_id.setdefault(row[5], []).append(row)
    for i, rows in by_id.items():
        rows.sort(key=lambda r: r[:3])
        for row in rows:
            if row[3] in ("+I", "+U"):
                after = [r for r in rows if r[0] == row[0] and r[1:3] > row[1:3]]
                moves = [r for r in rows if r[0] != row[0] and r[9]]
                end = (after or moves or [None])[0]
                yield i, *row[6:9], *row[:2], times[row[:2]], end and times[end[:2]], end is None


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("offsets_per_group", [7, 1_000_000])
def test_versions_end_at_the_next_change(spark, scale, offsets_per_group):
    folder = tables_dir(scale)
    topic = _rows(folder, "cdc_topic")
    changes = cdc.change_rows(spark.read.parquet(f"{folder}/cdc_topic.parquet"), keep=("timestamp",))
    got = history.row_versions(changes, offsets_per_group)
    assert_same_rows(got, list(_versions(topic)))
    current = got.where("is_current").select("id", "name", "email", "created_at")
    assert_same_rows(current, [(i, *v) for i, v in brute.cdc_fold(topic)[0].items()])


def _outcomes(topic, size):
    for batch in sorted({r["offset"] // size for r in topic}):
        table, _ = brute.cdc_fold([r for r in topic if r["offset"] // size <= batch])
        changed = {row[5] for row in brute.cdc_changes([r for r in topic if r["offset"] // size == batch])}
        for i in changed - {None}:
            yield batch, i, i not in table, *table.get(i, (None,) * 3)


@pytest.mark.parametrize("scale", SCALES)
def test_batches_leave_the_snapshot_of_all_so_far(spark, scale):
    folder = tables_dir(scale)
    topic = _rows(folder, "cdc_topic")
    span = max(r["offset"] for r in topic) + 1
    for size in (max(1, span // 9), span):
        assert_same_rows(cdc_plans.cdc_replica_batches(spark, folder, size), list(_outcomes(topic, size)))


# Made-up changes: id 3 moves to 4 in another partition, and its own partition then goes on.
MOVED = [
    (0, 0, '{"after":{"id":3,"name":"a"},"op":"c"}', '{"id":3}'),
    (1, 5, '{"before":{"id":3,"name":"a"},"after":{"id":4,"name":"a"},"op":"u"}', '{"id":4}'),
    (0, 12, '{"before":{"id":3,"name":"a"},"after":{"id":3,"name":"b"},"op":"u"}', '{"id":3}'),
]


def test_a_moved_id_stays_absent(spark):
    changes = cdc.change_rows(records(spark, MOVED), keep=("timestamp",))
    outcomes = history.table_after_batches(changes, 5).select("batch_id", "id", "deleted", "name")
    assert sorted(map(tuple, outcomes.collect())) == [(0, 3, False, "a"), (1, 3, True, None), (1, 4, False, "a"), (2, 3, True, None)]
    current = history.row_versions(changes).where("is_current").select("id", "name")
    assert current.collect() == [(4, "a")]
