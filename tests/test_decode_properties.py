"""Generated messages: the Spark decoder must agree with the row-by-row rules."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from frames import assert_same_rows
from records import records
from rillflow.operators import decode


class Raw(str):
    """JSON text inserted as written, for values json.dumps cannot make (repeated keys)."""


_scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.text(max_size=12),
)
_nested = st.recursive(
    _scalars,
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=4), inner, max_size=3)),
    max_leaves=6,
)
_ids = st.one_of(
    _scalars,
    st.integers(min_value=-(2**63), max_value=2**63 - 1),
    st.decimals(min_value=-10**6, max_value=10**6, places=2).map(float),
    st.from_regex(r"[ ]{0,2}[+-]?[0-9]{1,20}[ ]{0,2}", fullmatch=True),
    _nested,
)
# Ids whose value Spark's variant reader refuses: objects with repeated keys.
_refused_ids = st.sampled_from(['{"a":1,"a":2}', '[{"k":1,"k":"x"}]']).map(Raw)
_fields = st.lists(
    st.one_of(
        st.tuples(st.just("id"), st.one_of(_ids, _refused_ids)),
        st.tuples(st.sampled_from(["username", "UserName", "extra"]), st.one_of(_ids, _nested)),
    ),
    max_size=5,
)


def _dump(v, ascii_only):
    return str(v) if isinstance(v, Raw) else json.dumps(v, ensure_ascii=ascii_only)


def _text(pairs, ascii_only, spaced):
    # After a refused id a number with a fraction can't be told from a string.
    last_id = next((v for k, v in reversed(pairs) if k == "id"), None)
    if isinstance(last_id, float) or (isinstance(last_id, str) and "." in last_id):
        pairs = [(k, v) for k, v in pairs if not isinstance(v, Raw) or v is last_id]
    sep = ", " if spaced else ","
    body = sep.join(f"{json.dumps(k)}:{_dump(v, ascii_only)}" for k, v in pairs)
    return "{" + body + "}"


_messages = st.one_of(
    st.builds(_text, _fields, st.booleans(), st.booleans()),
    st.sampled_from(["", "[]", "null", "42", '"x"', "{", '{"id":', '{"id":1}{"id":2}', '{"id":1} x', "{}"]),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(_messages, min_size=1, max_size=80))
def test_generated_activity_messages(spark, messages):
    # Messages made up by the generator, broken ones included.
    rows = [(0, n, m) for n, m in enumerate(messages)]
    recs = [{"partition": 0, "offset": n, "value": m.encode("utf-8"), "topic": "t"} for n, m in enumerate(messages)]
    got = decode.decode_activity(records(spark, rows)).select("partition", "offset", "id", "username")
    assert_same_rows(got, brute.decode_activity(recs))
    assert_same_rows(decode.json_rejects(records(spark, rows)), [
        (r[0], r[1], r[2], r[3]) for r in brute.json_rejects(recs)
    ])


_image_values = st.one_of(_scalars, st.integers(min_value=-(2**63), max_value=2**63 - 1), _nested)
_image_pairs = st.lists(
    st.one_of(
        st.tuples(st.sampled_from(["id", "name", "email", "created_at", "username"]), _image_values),
        st.tuples(st.just("id"), _refused_ids),
    ),
    max_size=6,
)
_images = st.one_of(
    st.none(),
    _image_pairs.map(lambda pairs: ("raw", _text(pairs, False, False))),
    st.sampled_from(['"x"', "5", "[1]", "true"]).map(lambda t: ("raw", t)),
)


def _envelope(op, before, after, extra_op):
    parts = []
    for key, image in (("before", before), ("after", after)):
        if image is None:
            continue
        parts.append(f'"{key}":{image[1]}')
    if op is not None:
        parts.append(f'"op":{json.dumps(op)}')
    if extra_op is not None:
        parts.append(f'"op":{json.dumps(extra_op)}')
    return "{" + ",".join(parts) + "}"


_envelopes = st.one_of(
    st.builds(
        _envelope,
        st.one_of(st.none(), st.sampled_from(["c", "r", "u", "d", "t", "x", "U"]), st.integers(0, 3)),
        _images,
        _images,
        st.one_of(st.none(), st.sampled_from(["c", "u", "d"])),
    ),
    st.sampled_from(['{"schema":{},"payload":{"op":"c","after":{"id":1}}}', '{"op":"c","after":', "", "null"]),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(st.tuples(_envelopes, st.integers(0, 3)), min_size=1, max_size=60))
def test_generated_change_events(spark, events):
    # Change events made up by the generator, broken ones included.
    rows = [(n % 2, n, text, json.dumps({"id": key})) for n, (text, key) in enumerate(events)]
    recs = [
        {"partition": p, "offset": o, "value": v.encode("utf-8"), "key": k.encode("utf-8"), "topic": "t"}
        for p, o, v, k in rows
    ]
    from rillflow.operators import cdc

    assert_same_rows(cdc.changelog(records(spark, rows)), [r[:9] for r in brute.cdc_changes(recs)])
    assert_same_rows(cdc.cdc_rejects(records(spark, rows)), brute.cdc_rejects(recs))
