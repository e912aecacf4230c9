from __future__ import annotations

import random
from hashlib import sha256
from itertools import groupby

import pytest

from rillflow.llm import turn_repair

SPACE = " \t\n\v\f\r"


def faults_of(turns):
    seen, found = set(), []
    for _, role, text in turns:
        content = text.rstrip(SPACE)
        fault = "blank" if not content else "duplicate" if (role, text) in seen else "truncated" if content[-1] not in ".!?" else None
        seen.add((role, text))
        found.append(fault)
    return found


def plain_repair(turns):
    """Cheapest edits by trying all: the whole text of edits and turns is carried along each way."""
    ways = {"": (0, "", ())}  # roles at the end so far -> cost, initials, repaired lines

    def better(found, roles, way):
        found[roles] = min(found.get(roles, way), way)

    def follow(roles, role):
        if role == "s":
            return "s" if roles == "" else None
        if role == "u":
            return "u" if roles in ("", "s", "a") else None
        return "a" if role == "a" and roles == "u" else None

    def inserted(ways):
        found = dict(ways)
        for _ in range(3):
            for roles, (cost, edits, lines) in list(found.items()):
                for role in ("user", "assistant"):
                    if (after := follow(roles, role[0])) is not None:
                        better(found, after, (cost + 2, edits + "I", (*lines, role + ":")))
        return found

    for (_, role, text), fault in zip(turns, faults_of(turns), strict=True):
        found = {}
        for start, way in ways.items():
            better(found, start, (way[0] + 3, way[1] + "D", way[2]))
            if fault in ("blank", "duplicate"):
                continue
            for roles, (cost, edits, lines) in inserted({start: way}).items():
                cost += fault == "truncated"
                if (after := follow(roles, role[:1])) is not None:
                    better(found, after, (cost, edits + "K", (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    if (after := follow(roles, new[0])) is not None:
                        better(found, after, (cost + 2, edits + "R", (*lines, f"{new}:{text}")))
        ways = found
    return min(way for roles, way in inserted(ways).items() if roles in ("", "a"))


def plain_report(turns):
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    cost, audit, lines = plain_repair(turns)
    numbers = {t for t, *_ in turns if t is not None}
    faults = faults_of(turns)
    initials = [r[:1] for _, r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest())


def made_up_turns(seed, conversations=400):
    """Invented turns: roles, gaps and endings at random, so that every kind of damage occurs."""
    draw = random.Random(seed)
    rows = []
    for i in range(conversations):
        for turn in range(draw.choice((1, 2, 5, 9))):
            role = draw.choice(("system", "user", "user", "assistant", "assistant", "tool", None, "", "umpire"))
            text = draw.choice(("Yes.", "No", "", " \n", None, "Why? ", f"{i}!", f"{turn}.", "one\ntwo."))
            rows.append((i, draw.choice((None, turn, turn, turn, turn + 3)), role, text))
    return rows


def by_conversation(rows):
    return {i: [r[1:] for r in turns] for i, turns in groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[0])}


def test_reports_equal_trying_all_edits(spark):
    rows = made_up_turns(12)
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, fault string")
    edited = turn_repair.repair(table.repartition(7))
    found = {r.conv_id: tuple(r)[1:] for r in turn_repair.reports(edited).collect()}
    assert found == {i: plain_report(turns) for i, turns in by_conversation(rows).items()}


@pytest.mark.parametrize("held_bytes", [0, 1 << 20])
def test_long_conversation_over_many_batches(spark, held_bytes):
    rows = [(1, t, r, x) for t, (_, _, r, x) in enumerate(made_up_turns(3, 60))]
    rows = [(0, 0, "user", "Hi."), *rows, (2, 5, "assistant", "Bye.")]
    columns = "conv_id long, turn long, role string, text string"
    kept = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        edited = turn_repair.repair(spark.createDataFrame(rows, columns), held_bytes)
        found = {r.conv_id: tuple(r)[1:] for r in turn_repair.reports(edited).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", kept)
    assert found == {i: plain_report(turns) for i, turns in by_conversation(rows).items()}


def test_edited_turns(spark):
    rows = [
        (7, 0, "system", "Be kind."), (7, 1, "assistant", "Hello."), (7, 2, "user", "Hi"), (7, 3, "user", "  "), (7, 4, "assistant", "Bye."),
    ]
    edited = turn_repair.repair(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    assert [(r.turn, r.edit, r.new_role, r.text, r.fault) for r in edited] == [
        (0, "Keep", "system", "Be kind.", None),
        (None, "Insert", "user", "", None),
        (1, "Keep", "assistant", "Hello.", None),
        (2, "Keep", "user", "Hi", "truncated"),
        (3, "Delete", None, "  ", "blank"),
        (4, "Keep", "assistant", "Bye.", None),
    ]


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_repair.reports(turn_repair.repair(none)).collect() == []
