"""Plain-Python statements of what the jobs compute, row by row.

These are deliberately naive (sequential folds, Python's strict ``json``
module) so that the Spark plans can be checked against an independent
implementation on small inputs.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone

DIGITS = re.compile(r"[ \t\n\r\f]*[+-]?[0-9]+[ \t\n\r\f]*")
ZONELESS = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,9}))?")
INT64 = (-(2**63), 2**63 - 1)


def _pairs_last(pairs):
    out = {}
    for k, v in pairs:
        out[k] = v
    return out


def parse_message(value: bytes | None):
    """(reason, object): reason is None when the value is a JSON object."""
    if value is None:
        return "tombstone", None
    if len(value) == 0:
        return "empty", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "unparsable", None
    try:
        obj = json.loads(text, object_pairs_hook=_pairs_last, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "unparsable", None
    if not isinstance(obj, dict):
        return "not_object", None
    return None, obj


def _reject_constant(name):
    raise ValueError(name)


def long_rule(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v if INT64[0] <= v <= INT64[1] else None
    if isinstance(v, float):
        if v != v or v in (float("inf"), float("-inf")):
            return None
        t = int(v)
        return t if INT64[0] <= t <= INT64[1] else None
    if isinstance(v, str) and DIGITS.fullmatch(v):
        t = int(v.strip(" \t\n\r\f"))
        return t if INT64[0] <= t <= INT64[1] else None
    return None


def text_rule(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def time_rule(v):
    if not isinstance(v, str):
        return None
    m = ZONELESS.fullmatch(v)
    if not m:
        return None
    try:
        base = datetime.strptime(v[:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    frac = (m.group(8) or "")[:3].ljust(3, "0")
    return base + timedelta(milliseconds=int(frac))


def decode_activity(records):
    out = []
    for r in records:
        reason, obj = parse_message(r["value"])
        if reason:
            continue
        out.append((r["partition"], r["offset"], long_rule(obj.get("id")), text_rule(obj.get("username"))))
    return out


def decode_profiles(records):
    out = []
    for r in records:
        reason, obj = parse_message(r["value"])
        if reason:
            continue
        out.append(
            (
                r["partition"],
                r["offset"],
                long_rule(obj.get("id")),
                text_rule(obj.get("username")),
                text_rule(obj.get("email")),
                time_rule(obj.get("created_at")),
            )
        )
    return out


def json_rejects(records):
    out = []
    for r in records:
        reason, _ = parse_message(r["value"])
        if reason:
            out.append((r["topic"], r["partition"], r["offset"], reason))
    return out


def _image(v):
    if not isinstance(v, dict):
        return None
    return (long_rule(v.get("id")), text_rule(v.get("name")), text_rule(v.get("email")), text_rule(v.get("created_at")))


def cdc_changes(records):
    """(partition, offset, step, kind, op, id, name, email, created_at, moved); moved: the update gives the row another id."""
    out = []
    for r in records:
        reason, obj = parse_message(r["value"])
        if reason:
            continue
        op = obj.get("op")
        if not isinstance(op, str) or op not in ("c", "r", "u", "d"):
            continue
        before, after = _image(obj.get("before")), _image(obj.get("after"))
        if op in ("c", "r"):
            if after is None:
                continue
            rows = [(1, "+I", after)]
        elif op == "u":
            if before is None or after is None:
                continue
            rows = [(0, "-U", before), (1, "+U", after)]
        else:
            if before is None:
                continue
            rows = [(0, "-D", before)]
        for step, kind, img in rows:
            moved = kind == "-U" and before[0] != after[0]
            out.append((r["partition"], r["offset"], step, kind, op, *img, moved))
    return out


def cdc_rejects(records):
    out = []
    for r in records:
        if r["value"] is None:
            out.append((r["topic"], r["partition"], r["offset"], "tombstone"))
            continue
        reason, obj = parse_message(r["value"])
        if reason:
            out.append((r["topic"], r["partition"], r["offset"], "unparsable"))
            continue
        op = obj.get("op")
        if not isinstance(op, str) or op not in ("c", "r", "u", "d"):
            out.append((r["topic"], r["partition"], r["offset"], "unknown_op"))
            continue
        before, after = _image(obj.get("before")), _image(obj.get("after"))
        need = {"c": (after,), "r": (after,), "u": (before, after), "d": (before,)}[op]
        if any(x is None for x in need):
            out.append((r["topic"], r["partition"], r["offset"], "missing_image"))
    return out


def cdc_fold(records):
    """Sequential fold of each id: its partitions in offset and step order, those that only move it away last."""
    by_id = {}
    for row in cdc_changes(records):
        if row[5] is not None:
            by_id.setdefault(row[5], {}).setdefault(row[0], []).append(row)
    table, last = {}, {}
    for rid, partitions in by_id.items():
        only_moved = {p: all(r[9] for r in rows) for p, rows in partitions.items()}
        ends = {p: max((r[1], r[2]) for r in rows) for p, rows in partitions.items()}
        for p in sorted(partitions, key=lambda p: (only_moved[p], ends[p][0], p)):
            for row in sorted(partitions[p], key=lambda r: (r[1], r[2])):
                _apply(table, last, row)
    return table, last


def _apply(table, last, row):
    partition, offset, step, kind, op, rid, name, email, created_at, _ = row
    if kind in ("-D", "-U"):
        table.pop(rid, None)
    else:
        table[rid] = (name, email, created_at)
    last[rid] = (partition, offset)


def minute_floor(t):
    """UTC wall minute of an instant or naive UTC time."""
    if t.tzinfo is not None:
        t = t.astimezone(timezone.utc).replace(tzinfo=None)
    return t.replace(second=0, microsecond=0)


def traffic_minutes(records, now):
    counts, users = {}, {}
    for r in records:
        reason, obj = parse_message(r["value"])
        if reason:
            continue
        m = minute_floor(r["timestamp"])
        counts[m] = counts.get(m, 0) + 1
        name = text_rule(obj.get("username"))
        users.setdefault(m, set())
        if name is not None:
            users[m].add(name)
    return [(m, m + timedelta(minutes=1), counts[m], len(users[m]), now) for m in counts]


def from_marks(records, marks):
    starts = {(m["topic"], m["partition"]): m["start_offset"] for m in marks}
    return [r for r in records if (r["topic"], r["partition"]) in starts and r["offset"] >= starts[(r["topic"], r["partition"])]]


def profile_latest(records):
    best = {}
    for row in decode_profiles(records):
        partition, offset, rid = row[0], row[1], row[2]
        if rid is None:
            continue
        if rid not in best or (offset, partition) > best[rid][0]:
            best[rid] = ((offset, partition), row[3:])
    return {rid: v for rid, (_, v) in best.items()}


def cdc_change_counts(records):
    counts = {}
    by_position = {(r["partition"], r["offset"]): r["timestamp"] for r in records}
    for row in cdc_changes(records):
        m = minute_floor(by_position[(row[0], row[1])])
        counts[(m, row[3])] = counts.get((m, row[3]), 0) + 1
    return [(m, m + timedelta(minutes=1), kind, n) for (m, kind), n in counts.items()]
