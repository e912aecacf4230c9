import datetime as dt
import json
import os
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import brute
from frames import assert_same_rows, tables_dir
from records import records
from rillflow.operators import cdc
from rillflow.plans import cdc as cdc_plans

SCALES = ["odd", "sf0.001", "sf0.01"]


def _pylist(folder):
    return pq.read_table(f"{folder}/cdc_topic.parquet").to_pylist()


@pytest.mark.parametrize("scale", SCALES)
def test_changelog_matches_row_by_row_rules(spark, scale):
    folder = tables_dir(scale)
    expected = [row[:9] for row in brute.cdc_changes(_pylist(folder))]
    assert_same_rows(cdc_plans.cdc_changelog(spark, folder), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_rejects_match_row_by_row_rules(spark, scale):
    folder = tables_dir(scale)
    assert_same_rows(cdc_plans.cdc_rejects(spark, folder), brute.cdc_rejects(_pylist(folder)))


@pytest.mark.parametrize("scale", SCALES)
def test_snapshot_and_latest_match_sequential_fold(spark, scale):
    folder = tables_dir(scale)
    table, last = brute.cdc_fold(_pylist(folder))
    assert_same_rows(cdc_plans.cdc_snapshot(spark, folder), [(k, *v) for k, v in table.items()])
    latest = [(k, k not in table, *(table.get(k) or (None, None, None)), *last[k]) for k in last]
    assert_same_rows(cdc_plans.latest_by_key(spark, folder), latest)
    assert_same_rows(cdc_plans.cdc_replica(spark, folder), [(k, *v) for k, v in table.items()])


def test_state_as_of_uses_only_earlier_records(spark):
    import datetime as dt

    folder = tables_dir("sf0.01")
    bound = dt.datetime(2026, 3, 5, 12, 0, tzinfo=dt.timezone.utc)
    rows = [r for r in _pylist(folder) if r["timestamp"] <= bound]
    table, _ = brute.cdc_fold(rows)
    got = cdc_plans.cdc_state_as_of(spark, folder, "2026-03-05 12:00:00")
    assert_same_rows(got, [(k, *v) for k, v in table.items()])
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(timestamp), LessThanOrEqual(timestamp" in plan


def _img(i, name):
    return '{"id":%d,"name":%s,"email":null,"created_at":null}' % (i, "null" if name is None else '"%s"' % name)


def _env(op, before=None, after=None, ts_ms=0):
    return '{"before":%s,"after":%s,"op":"%s","ts_ms":%d}' % (before or "null", after or "null", op, ts_ms)


# A change sequence of one partition, with keys, made up for the test.
HAND_WRITTEN = [
    (0, 0, _env("r", after=_img(1, "a"), ts_ms=100), '{"id":1}'),
    (0, 1, _env("c", after=_img(2, "b"), ts_ms=200), '{"id":2}'),
    (0, 2, _env("u", before=_img(1, "a"), after=_img(1, "a2"), ts_ms=50), '{"id":1}'),
    (0, 3, _env("d", before=_img(2, "b"), ts_ms=300), '{"id":2}'),
    (0, 4, None, '{"id":2}'),
    (0, 5, _env("c", after=_img(2, "b2"), ts_ms=400), '{"id":2}'),
    (0, 6, _env("d", before=_img(9, "z"), ts_ms=500), '{"id":9}'),
    (0, 7, _env("c", after=_img(3, "c"), ts_ms=600), '{"id":3}'),
    (0, 8, _env("u", before=_img(3, "c"), after=_img(4, "c"), ts_ms=700), '{"id":4}'),
    (0, 9, _env("u", after=_img(1, "lost"), ts_ms=800), '{"id":1}'),
    (0, 10, '{"before":null,"after":%s,"op":"x"}' % _img(5, "e"), '{"id":5}'),
    (0, 11, _env("u", before=_img(2, "b2"), after=_img(2, None), ts_ms=900), '{"id":2}'),
]
FINAL = [(1, "a2", None, None), (2, None, None, None), (4, "c", None, None)]


def test_hand_written_rejects(spark):
    got = dict(cdc.cdc_rejects(records(spark, HAND_WRITTEN)).select("offset", "reason").collect())
    assert got == {4: "tombstone", 9: "missing_image", 10: "unknown_op"}


def test_sample_message_with_username_gives_null_name(spark):
    # A made-up message in the upstream sample's shape: the image says username.
    msg = (
        '{"before":null,"after":{"id":1,"username":"alice","email":"a@example.com"},'
        '"source":{"db":"crm","table":"users"},"op":"c","ts_ms":1}'
    )
    rows = cdc.changelog(records(spark, [(0, 0, msg, '{"id":1}')])).collect()
    assert [(r["id"], r["name"], r["email"], r["created_at"]) for r in rows] == [(1, None, "a@example.com", None)]


def test_fold_is_map_side_combined(spark):
    plan = cdc_plans.latest_by_key(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan


@pytest.mark.parametrize("scale", SCALES)
def test_key_changes_match_row_by_row_rules(spark, scale):
    folder = tables_dir(scale)
    changes = brute.cdc_changes(_pylist(folder))
    by_record = {}
    for row in changes:
        by_record.setdefault((row[0], row[1]), {})[row[3]] = row[5]
    expected = [
        (p, o, ids["-U"], ids["+U"])
        for (p, o), ids in by_record.items()
        if "-U" in ids and ids["-U"] is not None and ids["+U"] is not None and ids["-U"] != ids["+U"]
    ]
    assert_same_rows(cdc_plans.cdc_key_changes(spark, folder), expected)
    assert expected, "the tables contain id-changing updates"


@settings(max_examples=4, deadline=None)
@given(data=st.data())
def test_lagging_partitions_give_the_same_replica(spark, data, tmp_path_factory):
    """Each partition's records stay in offset order, but partitions may lag
    each other by whole batches; the live replica must still equal the fold."""
    import os

    from rillflow.sinks.lake import OutcomeFolder
    from rillflow.streaming.moved_ids import MovedIds
    from rillflow.sources.tables import RECORD_SCHEMA

    folder = tables_dir("sf0.001")
    rows = _pylist(folder)
    by_partition = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        by_partition.setdefault(r["partition"], []).append(r)
    n_batches = 3
    batches = [[] for _ in range(n_batches)]
    for part, recs in sorted(by_partition.items()):
        cuts = sorted(data.draw(st.lists(st.integers(0, len(recs)), min_size=n_batches - 1, max_size=n_batches - 1)))
        bounds = [0, *cuts, len(recs)]
        for b in range(n_batches):
            batches[b].extend(recs[bounds[b] : bounds[b + 1]])
    scratch = str(tmp_path_factory.mktemp("lag"))
    table = OutcomeFolder(spark, os.path.join(scratch, "replica"), "id bigint, name string, email string, created_at string")
    moved = MovedIds(spark, os.path.join(scratch, "moved"))
    for batch_id, batch in enumerate(batches):
        if not batch:
            continue
        changes = cdc.change_rows(spark.createDataFrame([tuple(r[c] for c in ("key", "value", "topic", "partition", "offset", "timestamp")) for r in batch], RECORD_SCHEMA))
        table.apply(moved.apply(changes, cdc.fold_changes(changes), batch_id), batch_id)
    table_expected, _ = brute.cdc_fold(rows)
    assert_same_rows(table.read(), [(k, *v) for k, v in table_expected.items()])


def test_moved_ids_replay_after_restart(spark, tmp_path_factory):
    import os

    from rillflow.streaming.moved_ids import MovedIds

    folder = str(tmp_path_factory.mktemp("moved"))
    batches = [HAND_WRITTEN[:3], HAND_WRITTEN[3:9], HAND_WRITTEN[9:]]

    def run(memory, batch_id):
        changes = cdc.change_rows(records(spark, batches[batch_id]))
        out = memory.apply(changes, cdc.fold_changes(changes), batch_id)
        memory.forget_older()
        return sorted(tuple(r) for r in out.collect())

    first = MovedIds(spark, os.path.join(folder, "m"))
    results = [run(first, b) for b in range(3)]
    # A restart replays the last batch with a new memory object.
    again = MovedIds(spark, os.path.join(folder, "m"))
    assert run(again, 2) == results[2]
    assert sorted(r[0] for r in again.before(3).collect()) == [3]


def _moved_and_created_again():
    """Id 3 becomes 4, then 3 is created again in the same partition; made up for the test."""
    def row(i):
        return {"id": i, "name": f"n{i}", "email": None, "created_at": None}

    events = [("c", None, row(3), 3), ("u", row(3), row(4), 4), ("c", None, row(3) | {"name": "again"}, 3)]
    return [
        {"key": json.dumps({"id": key}).encode(), "value": json.dumps({"op": op, "before": before, "after": after}).encode(),
         "topic": "cdc.crmdb.users", "partition": 0, "offset": at, "timestamp": dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)}
        for at, (op, before, after, key) in enumerate(events)
    ]


def test_id_created_again_after_a_move_stays(spark, scratch_dir):
    from rillflow.streaming.moved_ids import MovedIds

    rows = _moved_and_created_again()
    expected = {(3, "again"), (4, "n4")}
    assert {(i, v[0]) for i, v in brute.cdc_fold(rows)[0].items()} == expected
    tuples = [(r["partition"], r["offset"], r["value"], r["key"]) for r in rows]
    whole = cdc.live_rows(cdc.fold_changes(cdc.change_rows(records(spark, tuples))))
    assert {(r.id, r.name) for r in whole.collect()} == expected
    moved, table = MovedIds(spark, os.path.join(scratch_dir, "moved")), {}
    for batch, part in enumerate((tuples[:2], tuples[2:])):
        changes = cdc.change_rows(records(spark, part))
        for r in moved.apply(changes, cdc.fold_changes(changes), batch).collect():
            table[r.id] = None if r.deleted else r.name
    assert set(table.items()) == expected


def test_image_whose_id_repeats_keys_keeps_its_record(spark):
    # Made-up change events.
    messages = [
        (0, 0, '{"op":"u","before":{"id":{"a":1,"a":2},"name":"x"},"after":{"id":7,"name":"y"}}', '{"id":7}'),
        (0, 1, '{"op":"c","after":{"id":{"a":1,"a":2},"id":"8","name":"z"}}', '{"id":8}'),
        (0, 2, '{"op":"c","after":{"id":9.7,"name":"9.7"}}', '{"id":9}'),
        (0, 3, '{"op":"c","after":{"id":"9.7","name":"t"}}', '{"id":9}'),
    ]
    rows = cdc.changelog(records(spark, messages)).orderBy("offset", "step").collect()
    assert [(r.kind, r.id, r.name) for r in rows] == [
        ("-U", None, "x"), ("+U", 7, "y"), ("+I", 8, "z"), ("+I", 9, "9.7"), ("+I", None, "t"),
    ]
