"""Repair of conversations whose turns are lost, repeated, cut off or under the wrong role.

Each conversation is read once, in the order of its turns, while a table of a
few states holds the cheapest edits so far.  Only one small number is kept for
each turn to find the way back, and turns that wait for the end of a very long
conversation wait in a file of the task.  A conversation needs one task, but
little of its memory.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.llm.tables import bound_batches

WHITE_SPACE = " \t\n\v\f\r"
COSTS = {"Keep": 0, "Rerole": 2, "Delete": 3, "Insert": 2, "truncated": 1}
ROLES = ("system", "user", "assistant")
EDITS = ("Keep", "Rerole", "Delete")
# Waiting turns that stay in memory.
HELD_BYTES = 64 << 20

# Where a repaired conversation stands: before its first turn, or after a turn of a role.
START, SYSTEM, USER, ASSISTANT = range(4)
# The roles that may follow, as the place after them.
FOLLOWING = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
# Places after inserting none, one or two turns, and inserts missing at the end of a conversation.
INSERTED = {START: (START, USER, ASSISTANT), SYSTEM: (SYSTEM, USER, ASSISTANT), USER: (USER, ASSISTANT, USER), ASSISTANT: (ASSISTANT, USER, ASSISTANT)}
MISSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
# Two inserts lead from any place to one after an assistant's turn, and from there one more
# deletion does for whatever could follow: a place dearer than the cheapest by more is given up.
HOPELESS = 2 * COSTS["Insert"] + COSTS["Delete"]


class Steps(dict):
    """What a turn does to the cheapest edits: ``(state, turn) -> (next state, number of the step)``.

    A state lists, for each place that can still win, the place, its cost above
    the cheapest and its rank among the edits so far in alphabetical order.
    None of these is the beginning of another, because all end with the edit of
    the same turn, so ranks decide between equal costs for good.  States
    repeat soon, so the table stays small.

    A turn is ``4 * fault + role``: the place after its role (0 for any other
    role), and as fault 0 for none, 1 for cut off, 2 for one that must go.
    """

    first = ((START, 0, 0),)

    def __init__(self):
        super().__init__()
        self.ways: list[dict[int, tuple[int, int, int, int]]] = []

    def __missing__(self, key: tuple[tuple, int]) -> tuple[tuple, int]:
        state, turn = key
        best: dict[int, tuple] = {}
        for place, cost, rank in state:
            for added, letters, way in self._edits(place, *divmod(turn, 4)):
                choice = (cost + added, rank, letters, place, *way)
                best[way[-1]] = min(best.get(way[-1], choice), choice)
        least = min(choice[0] for choice in best.values())
        best = {place: choice for place, choice in best.items() if choice[0] <= least + HOPELESS}
        ranks = sorted({choice[1:3] for choice in best.values()})
        after = tuple((place, c[0] - least, ranks.index(c[1:3])) for place, c in sorted(best.items()))
        self.ways.append({place: choice[3:] for place, choice in best.items()})
        self[key] = after, len(self.ways) - 1
        return self[key]

    @staticmethod
    def _edits(place: int, fault: int, role: int) -> Iterator[tuple[int, str, tuple[int, int, int]]]:
        """Cost, initials, and (inserts before, edit, place after) of every edit of a turn."""
        yield COSTS["Delete"], "D", (0, 2, place)
        if fault == 2:
            return
        for inserts, reached in enumerate(INSERTED[place]):
            cost = inserts * COSTS["Insert"] + fault * COSTS["truncated"]
            for after in FOLLOWING[reached]:
                if after == role:
                    yield cost, inserts * "I" + "K", (inserts, 0, after)
                if after != SYSTEM:
                    yield cost + COSTS["Rerole"], inserts * "I" + "R", (inserts, 1, after)

    def walk(self, state: tuple, turns: list[int]) -> tuple[tuple, np.ndarray]:
        """The state after ``turns``, and the number of each step."""
        steps = np.empty(len(turns), np.uint16)
        for i, turn in enumerate(turns):
            state, steps[i] = self[state, turn]
        return state, steps

    @staticmethod
    def end(state: tuple) -> int:
        """The place where the cheapest edits end."""
        return min((cost + MISSING[p] * COSTS["Insert"], rank, MISSING[p], p) for p, cost, rank in state)[-1]

    def back(self, place: int, steps: np.ndarray) -> tuple[int, np.ndarray]:
        """The place before ``steps`` that lead to ``place``, and (inserts before, edit, place after) of each."""
        edits = np.empty((len(steps), 3), np.uint8)
        for i in range(len(steps) - 1, -1, -1):
            place, *edits[i] = self.ways[steps[i]][place]
        return place, edits


class HeldTurns:
    """Turns of a conversation whose end hasn't been read, with their steps."""

    def __init__(self, held_bytes: int):
        self.state = Steps.first
        self.held_bytes = held_bytes
        self.parts: list[pa.RecordBatch] = []
        self.size = 0
        self.file = self.writer = None

    def add(self, turns: pa.RecordBatch, steps: np.ndarray) -> None:
        self.parts.append(turns.append_column("step", pa.array(steps)))
        self.size += turns.nbytes
        if self.size > self.held_bytes:
            if not self.writer:
                self.file = tempfile.NamedTemporaryFile(prefix="turns-")
                self.writer = pa.ipc.new_file(self.file.name, self.parts[0].schema)
            for part in self.parts:
                self.writer.write_batch(part)
            self.parts, self.size = [], 0

    def edited(self, table: Steps) -> Iterator[pa.RecordBatch]:
        """The conversation with its edits, once its last turn is added."""
        parts: list = [lambda part=part: part for part in self.parts]
        if self.writer:
            self.writer.close()
            file = pa.ipc.open_file(pa.memory_map(self.file.name))
            parts = [lambda i=i: file.get_batch(i) for i in range(file.num_record_batches)] + parts
        place = last = table.end(self.state)
        edits = []
        for part in reversed(parts):
            place, found = table.back(place, part()["step"].to_numpy())
            edits.append(found)
        for part in parts:
            found = edits.pop()
            after = np.zeros(len(found), np.uint8)
            after[-1:] = 0 if edits else MISSING[last]
            yield with_edits(part(), found, after)


def with_edits(turns: pa.RecordBatch, edits: np.ndarray, after: np.ndarray) -> pa.RecordBatch:
    """Turns with their edits and the inserted turns between them.

    ``edits`` holds inserts before, edit and place after of each turn, ``after`` the inserts behind it.
    """
    before, edit, place = edits.astype(np.int64).T
    size = before + 1 + after
    row = np.repeat(np.arange(len(size)), size)
    at = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    own = at == before[row]
    # Roles alternate towards the turn that follows; those behind the last one end with an assistant's.
    ahead = np.where(at < before[row], before[row] - at, size[row] - 1 - at)
    towards = np.where(at < before[row], place[row], ASSISTANT)
    role = np.where(own, place[row], np.where(ahead % 2 == 0, towards, USER + ASSISTANT - towards))

    found = turns.take(pa.array(row))
    inserted = pa.array(~own)
    kept = own & (edit[row] == 0)
    deleted = own & (edit[row] == 2)
    given = pa.array(ROLES).take(pa.array(np.maximum(role, SYSTEM) - 1))
    new_role = pc.if_else(pa.array(kept), found["role"], pc.if_else(pa.array(deleted), None, given))
    return pa.RecordBatch.from_pydict(
        {
            "conv_id": found["conv_id"],
            "turn": pc.if_else(inserted, None, found["turn"]),
            "role": pc.if_else(inserted, None, found["role"]),
            "text": pc.if_else(inserted, "", found["text"]),
            "fault": pc.if_else(inserted, None, found["fault"]),
            "edit": pa.array([*EDITS, "Insert"]).take(pa.array(np.where(own, edit[row], 3))),
            "new_role": new_role,
        }
    )


def _runs(ids: pa.Array) -> list[int]:
    """Positions where another conversation begins, and the end."""
    codes = ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
    return [0, *(np.flatnonzero(np.diff(codes)) + 1).tolist(), len(codes)]


def edit_turns(batches: Iterator[pa.RecordBatch], held_bytes: int = HELD_BYTES) -> Iterator[pa.RecordBatch]:
    """Edits of conversations that come one after another, their turns in order."""
    table = Steps()
    held, held_id = None, None
    for batch in batches:
        if not len(batch):
            continue
        codes = batch["code"].to_pylist()
        bounds = _runs(batch["conv_id"])
        done = 0
        if held and batch["conv_id"][0] == held_id:
            done = bounds[1]
            held.state, steps = table.walk(held.state, codes[:done])
            held.add(batch.slice(0, done), steps)
            if done == len(batch):
                continue
        if held:
            yield from held.edited(table)
        # Conversations that end in this batch are written together.
        last = bounds[-2]
        edits, after = np.empty((last - done, 3), np.uint8), np.zeros(last - done, np.uint8)
        for start, stop in zip(bounds, bounds[1:-1], strict=False):
            if start >= done:
                state, steps = table.walk(Steps.first, codes[start:stop])
                place = table.end(state)
                after[stop - done - 1] = MISSING[place]
                edits[start - done : stop - done] = table.back(place, steps)[1]
        if last > done:
            yield with_edits(batch.slice(done, last - done), edits, after)
        held, held_id = HeldTurns(held_bytes), batch["conv_id"][last]
        held.state, steps = table.walk(held.state, codes[last:])
        held.add(batch.slice(last), steps)
    if held:
        yield from held.edited(table)


def repair(turns: DataFrame, held_bytes: int = HELD_BYTES) -> DataFrame:
    """The cheapest edits that let each conversation alternate between user and assistant.

    ``turns`` has conv_id, turn, role and text.  Turns are taken in order of
    ``turn`` (nulls first), then role and text.  A repaired conversation is
    empty, or has pairs of user and assistant, after one system turn at most;
    roles go by their first letter.  Blank turns and repeated ones (role and
    text as before) are deleted; a turn whose text doesn't end with ``.``,
    ``!`` or ``?`` is cut off and costs more to keep.  Of equally cheap edits
    the alphabetically first win.  Null roles and texts count as empty, and
    rows with a null conv_id as one conversation.  A task keeps ``held_bytes``
    of a conversation's turns in memory, and the rest in a file.

    Returns conv_id, turn, role, text, fault (blank, duplicate, truncated or
    null), edit (Keep, Rerole, Delete or Insert) and new_role.  The rows of a
    conversation follow each other in one partition; inserted turns have no
    turn, role or fault, and deleted ones no new_role.
    """
    bound_batches(turns.sparkSession)
    content = F.rtrim("text", F.lit(WHITE_SPACE))
    first = F.substring("role", 1, 1)
    same = Window.partitionBy("conv_id", "role", F.md5("text")).orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(content == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.right(content, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    place = F.when(first == "s", SYSTEM).when(first == "u", USER).when(first == "a", ASSISTANT).otherwise(START)
    weight = F.when(F.col("fault") == "truncated", 4).when(F.col("fault").isNotNull(), 8).otherwise(0)
    ordered = (
        turns.select(
            "conv_id", F.col("turn").cast("long").alias("turn"),
            *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")),
        )
        .repartition("conv_id")
        .withColumn("fault", fault)
        .withColumn("code", place + weight)
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    )
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, turn long, role string, text string, fault string, edit string, new_role string"
    return ordered.mapInArrow(lambda batches: edit_turns(batches, held_bytes), schema)


class Report:
    """Counts, edits and digest of one conversation, read turn by turn."""

    def __init__(self):
        self.digest = sha256()
        self.audit = bytearray()
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.least = self.turn = self.role = None
        self.turns = self.illegal = self.cost = self.lines = 0

    def add(self, turn: int | None, role: str | None, fault: str | None, edit: str, line: str | None) -> None:
        self.audit += edit[0].encode()
        self.cost += COSTS[edit] + (COSTS["truncated"] if fault == "truncated" and line is not None else 0)
        if fault:
            self.faults[fault] += 1
        if role is not None:
            self.illegal += self.role is not None and self.role + role not in ("su", "ua", "au")
            self.role = role
        if turn is not None:
            self.turns += turn != self.turn
            self.least, self.turn = turn if self.least is None else self.least, turn
        if line is not None:
            self.digest.update(("\n" if self.lines else "").encode() + line.encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = 0 if self.turn is None else self.turn - self.least + 1 - self.turns
        return gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest()


REPORT_COLUMNS = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def reports(edited: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair`: its faults, what the edits cost, and a digest.

    ``gaps`` counts the turn numbers that are missing, ``illegal`` the
    neighbours whose roles can't follow each other, both before the repair.
    ``audit`` has the initials of the edits; the digest is the SHA-256 of the
    repaired ``role:text`` lines.
    """
    id_type = edited.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", *(column.split()[0] for column in REPORT_COLUMNS.split(", "))]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.schema([])
        report, own = None, None
        for batch in batches:
            types = pa.schema([batch.schema.field("conv_id"), *((n, pa.int64()) for n in names[1:-2]), *((n, pa.string()) for n in names[-2:])])
            done = []
            for conversation, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if report is None or conversation != own:
                    done += [(own, *report.row())] if report else []
                    report, own = Report(), conversation
                report.add(*turn)
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in done], types)
        if report:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (own, *report.row()), strict=True))], types)

    line: Column = F.concat("new_role", F.lit(":"), "text")
    return edited.select("conv_id", "turn", F.substring("role", 1, 1), "fault", "edit", line).mapInArrow(
        of, f"conv_id {id_type}, {REPORT_COLUMNS}"
    )
