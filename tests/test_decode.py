import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from frames import assert_same_rows, tables_dir
from records import records
from rillflow.operators import decode
from rillflow.operators.windows import traffic_per_window
from rillflow.plans import activity

SCALES = ["odd", "sf0.001", "sf0.01"]


def _pylist(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


@pytest.mark.parametrize("scale", SCALES)
def test_activity_decode_matches_row_by_row_rules(spark, scale):
    folder = tables_dir(scale)
    got = activity.activity_decode(spark, folder).select("partition", "offset", "id", "username")
    assert_same_rows(got, brute.decode_activity(_pylist(folder, "activity_topic")))


@pytest.mark.parametrize("scale", SCALES)
def test_profile_decode_matches_row_by_row_rules(spark, scale):
    folder = tables_dir(scale)
    got = activity.profile_decode(spark, folder).select("partition", "offset", "id", "username", "email", "created_at")
    assert_same_rows(got, brute.decode_profiles(_pylist(folder, "profile_topic")))


@pytest.mark.parametrize("scale", SCALES)
def test_json_rejects_match_row_by_row_rules(spark, scale):
    folder = tables_dir(scale)
    expected = brute.json_rejects(_pylist(folder, "activity_topic") + _pylist(folder, "profile_topic"))
    assert_same_rows(activity.json_rejects(spark, folder), expected)


def test_decode_keeps_record_position_columns(spark):
    df = activity.activity_decode(spark, tables_dir("sf0.001"))
    assert df.columns == ["partition", "offset", "timestamp", "id", "username"]
    assert dict(df.dtypes) == {
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
        "id": "bigint",
        "username": "string",
    }


# Messages made up for the test, broken ones included on purpose.
HAND_WRITTEN = [
    (0, 0, '{"id":1,"username":"a"}'),
    (0, 1, '{"id":2}'),
    (0, 2, '{"id":"3","username":"b"}'),
    (0, 3, '{"id":"x","username":"c"}'),
    (0, 4, '{"id":5,"username":77}'),
    (0, 5, '{"id":1,"username":"a","extra":true}'),
    (0, 6, "{}"),
    (0, 7, '{"id":6,"username":'),
    (0, 8, '[{"id":9}]'),
    (0, 9, "null"),
    (0, 10, ""),
    (0, 11, None),
]


def test_hand_written_activity_messages(spark):
    df = decode.decode_activity(records(spark, HAND_WRITTEN)).select("offset", "id", "username")
    assert sorted(df.collect()) == sorted(
        [(0, 1, "a"), (1, 2, None), (2, 3, "b"), (3, None, "c"), (4, 5, "77"), (5, 1, "a"), (6, None, None)]
    )


def test_hand_written_messages_in_one_window(spark):
    decoded = decode.decode_activity(records(spark, HAND_WRITTEN))
    row = traffic_per_window(decoded, F.col("timestamp"), "2026-03-09 00:00:00").first()
    assert (row["record_count"], row["unique_users"]) == (7, 4)


def test_hand_written_reject_reasons(spark):
    rejected = decode.json_rejects(records(spark, HAND_WRITTEN)).select("offset", "reason")
    assert sorted(rejected.collect()) == [(7, "unparsable"), (8, "not_object"), (9, "not_object"), (10, "empty"), (11, "tombstone")]


# Made-up messages that probe single rules: big ids, fractions, spaces,
# repeated fields, escapes, invalid UTF-8 and strict JSON.
EDGE_CASES = [
    (0, 0, '{"id":18446744073709551615}', None),
    (0, 1, '{"id":9007199254740993}', 9007199254740993),
    (0, 2, '{"id":-7.9}', -7),
    (0, 3, '{"id":" 12 "}', 12),
    (0, 4, '{"id":"12.5"}', None),
    (0, 5, '{"id":1,"id":2}', 2),
    (0, 6, '{"id":true}', None),
    (0, 7, '{"id":"+8"}', 8),
    (0, 8, '{"id":1e3}', 1000),
    (0, 9, '{"id":"0x1f"}', None),
    (0, 10, '{"id":""}', None),
]


def test_integer_rule_edge_cases(spark):
    rows = decode.decode_activity(records(spark, [r[:3] for r in EDGE_CASES])).select("offset", "id").collect()
    assert dict(rows) == {r[1]: r[3] for r in EDGE_CASES}


def test_text_rule_keeps_strings_and_compacts_json(spark):
    msgs = [
        (0, 0, '{"username":"  Ünïcode \\u00e9 "}'),
        (0, 1, '{"username":{"b":1, "a":[1, 2]}}'),
        (0, 2, '{"username":{"first":"\\ud83e\\udd8afox"}}'),
        (0, 3, '{"username":true}'),
        (0, 4, '{"UserName":"wrong case"}'),
    ]
    rows = dict(decode.decode_activity(records(spark, msgs)).select("offset", "username").collect())
    assert rows == {0: "  Ünïcode é ", 1: '{"b":1,"a":[1,2]}', 2: '{"first":"\U0001f98afox"}', 3: "true", 4: None}


def test_invalid_utf8_and_non_standard_json_are_unparsable(spark):
    # Deliberately corrupted messages, made up for the test.
    msgs = [
        (0, 0, b'{"username":"\xff\xfe"}'),
        (0, 1, "{'id':1}"),
        (0, 2, '{"id":NaN}'),
        (0, 3, '{"id":1} tail'),
        (0, 4, '{"id":1}{"id":2}'),
        (0, 5, '{"id":1},{"id":2}'),
        (0, 6, '{"id":1}}'),
        (0, 7, '{"id":1} x}'),
    ]
    rejected = dict(decode.json_rejects(records(spark, msgs)).select("offset", "reason").collect())
    assert rejected == {n: "unparsable" for n in range(8)}
    kept = decode.decode_activity(records(spark, [(0, 0, ' {"id":{"b":[1,2]},"username":"}{"} \n')])).collect()
    assert [(r["id"], r["username"]) for r in kept] == [(None, "}{")]


def test_created_at_rule(spark):
    cases = {
        "2026-03-01 10:00:00": "2026-03-01 10:00:00",
        "2026-03-01 10:00:00.5": "2026-03-01 10:00:00.500",
        "2026-03-01 10:00:00.123456789": "2026-03-01 10:00:00.123",
        "2026-03-01T10:00:00Z": None,
        "2026-02-30 10:00:00": None,
        "0000-00-00 00:00:00": None,
        "yesterday": None,
    }
    msgs = [(0, i, '{"id":1,"created_at":"%s"}' % text) for i, text in enumerate(cases)]
    msgs.append((0, len(cases), '{"id":1,"created_at":1709251200000}'))
    got = decode.decode_profiles(records(spark, msgs)).select(
        "offset", F.date_format("created_at", "yyyy-MM-dd HH:mm:ss.SSS").alias("c")
    )
    got = dict(got.collect())
    expected = {}
    for i, value in enumerate(cases.values()):
        expected[i] = None if value is None else (value if "." in value else value + ".000")
    expected[len(cases)] = None
    assert got == expected


def test_decoding_adds_no_keyed_shuffle(spark):
    # A dump stored as one row group is only spread round-robin over the cores.
    plan = activity.activity_decode(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_read_schema_prunes_to_used_columns(spark):
    plan = activity.activity_decode(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "key:binary" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_strings_that_look_nested_and_repeated_ids(spark):
    # Made-up messages.
    messages = [
        (r'{"id":1,"username":"{\"a\":\"\\u001F\"}"}', 1, r'{"a":"\u001F"}'),
        (r'{"id":2,"username":"[\uD83E\uDD8A \\uD83E\\uDD8A"}', 2, "[\U0001f98a \\uD83E\\uDD8A"),
        (r'{"id":3,"username":{"a":1,"a":2}}', 3, '{"a":1,"a":2}'),
        ('{"id":{"a":1,"a":2},"id":5}', 5, None),
    ]
    rows = decode.decode_activity(records(spark, [(0, i, m[0]) for i, m in enumerate(messages)])).collect()
    assert [(r.id, r.username) for r in sorted(rows, key=lambda r: r.offset)] == [m[1:] for m in messages]
