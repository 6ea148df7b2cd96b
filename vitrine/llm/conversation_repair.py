"""Damaged conversations mended with the fewest edits.

A conversation is sound if it is empty, or if an optional system turn is followed by user
and assistant turns that alternate and end with the assistant.  Each row is kept, given
another role or deleted, and turns without text may be inserted; every edit has a cost.  The
cheapest edits are found by dynamic programming over what stands last in the mended part:
nothing, a system, a user or an assistant turn.

Rows stream through in order.  The best edits for each of the four states form a tree of
back pointers, whose nodes count their references.  As soon as one node is left for a row,
all survivors descend from it, and its edit is final and leaves memory.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: The state after a user or assistant turn is added to each state.
ADDED = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: States after a kept row, by the initial of its role and the state before.
KEPT = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Inserts that end a conversation soundly.
CLOSING = {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
#: SPARE[s][t]: how much more than t's the rest of a conversation can cost from state s.
SPARE = ((0, 0, 2, 0), (4, 0, 2, 4), (5, 2, 0, 2), (3, 0, 2, 0))

FAULTS = ("blank", "duplicate", "truncated")
EDITS = "conv_id {id}, step bigint, edit string, turn {turn}, role_before string, role string, text string, fault string, cost bigint"
NAMES = [column.split()[0] for column in EDITS.split(", ")]


def _moves(state: int, initial: str, deletable_only: bool, cut: int) -> Iterator[tuple[int, int, str]]:
    """(state after, cost, edits) of all that can be done with a row.  Two inserts in a row
    never pay before a kept one, nor does an insert before a deletion that may follow it."""
    yield state, DELETE, "D"
    if deletable_only:
        return
    for edits, at, cost in (("", state, cut), ("I", ADDED[state], cut + INSERT)):
        after = KEPT.get(initial, {}).get(at)
        if after is not None and (after != SYSTEM or not edits):
            yield after, cost, edits + "K"
        yield ADDED[at], cost + REROLE, edits + "R"


MOVES = {(s, i, d, c): tuple(_moves(s, i, d, c)) for s in range(4) for i in ("s", "u", "a", "") for d in (False, True) for c in (0, TRUNCATED)}


class _Node:
    """The edits of one row on the way to one state."""

    __slots__ = ("parent", "references", "state", "before", "edits", "cost", "rank", "row")

    def __init__(self, parent, state, before, edits, cost, row):
        self.parent, self.references, self.state, self.before = parent, 0, state, before
        self.edits, self.cost, self.rank, self.row = edits, cost, 0, row


class _Trellis:
    """The survivors of one conversation and its rows whose edit is not final yet."""

    def __init__(self):
        self.survivors = [_Node(None, NOTHING, NOTHING, "", 0, None)]
        self.pending: deque = deque()

    def add(self, row: tuple, role: str | None, fault: str | None) -> None:
        initial = (role or "")[:1]
        key = (initial if initial in KEPT else "", fault in ("blank", "duplicate"), TRUNCATED if fault == "truncated" else 0)
        best: dict = {}
        for node in self.survivors:
            for state, cost, edits in MOVES[(node.state, *key)]:
                # Ways of the same number of rows never begin each other, so the order of
                # their unresolved edits so far, and then this row's, decides between ties.
                way = (node.cost + cost, node.rank, edits)
                if state not in best or way < best[state][0]:
                    best[state] = (way, node)
        nodes = [_Node(node, state, node.state, way[2], way[0], row) for state, (way, node) in best.items()
                 if all(other[0] + SPARE[s][state] >= way[0] for s, (other, _) in best.items())]
        nodes.sort(key=lambda n: (n.parent.rank, n.edits))
        for rank, node in enumerate(nodes):
            node.rank = rank
            node.parent.references += 1
        old, self.survivors = self.survivors, nodes
        self.pending.append([len(nodes), nodes])
        for node in old:
            if not node.references:
                self._drop(node, len(self.pending) - 2)

    def _drop(self, node: _Node, at: int) -> None:
        while node.parent is not None and at >= 0:
            self.pending[at][0] -= 1
            node.references = -1
            node, at = node.parent, at - 1
            node.references -= 1
            if node.references:
                return

    def settled(self) -> Iterator[_Node]:
        """Edits that all survivors share, oldest first."""
        while self.pending and self.pending[0][0] == 1:
            alive = next(n for n in self.pending.popleft()[1] if n.references >= 0)
            alive.parent = None
            yield alive

    def close(self) -> tuple[Iterator[_Node], int, int]:
        """The remaining edits, the state they end in, and how many turns to insert there."""
        last = min(self.survivors, key=lambda n: (n.cost + INSERT * CLOSING[n.state], n.rank))
        way, node = [], last
        while len(way) < len(self.pending):
            way.append(node)
            node = node.parent
        return reversed(way), last.state, CLOSING[last.state]


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trellis, conv, step, previous, out = None, None, 0, None, []

    def write(edit, state, turn=None, before=None, text="", fault=None, cost=INSERT):
        nonlocal step
        role = ROLES.get(state, before) if edit in "RI" else before if edit == "K" else None
        out.append((conv, step, edit, turn, before, role, text, fault, cost))
        step += 1

    def write_nodes(nodes):
        for node in nodes:
            state = node.before
            for edit in node.edits:
                if edit == "I":
                    state = ADDED[state]
                    write("I", state)
                else:
                    turn, role, text, fault = node.row
                    cut = TRUNCATED if fault == "truncated" else 0
                    write(edit, node.state, turn, role, text, fault, {"K": cut, "R": REROLE + cut, "D": DELETE}[edit])

    def finish():
        nodes, state, missing = trellis.close()
        write_nodes(nodes)
        for _ in range(missing):
            state = ADDED[state]
            write("I", state)

    def batch():
        done = pa.RecordBatch.from_arrays([pa.array(c, kinds.get(name, pa.string())) for c, name in zip(zip(*out), NAMES)], NAMES)
        out.clear()
        return done

    for rows in batches:
        kinds = {c: rows.schema.field(c).type for c in ("conv_id", "turn")} | {"step": pa.int64(), "cost": pa.int64()}
        for of, turn, role, text, blank, seen, cut in zip(*(c.to_pylist() for c in rows.columns)):
            if trellis is None or of != conv:
                if trellis is not None:
                    finish()
                trellis, conv, step, previous = _Trellis(), of, 0, None
            seen = seen or previous == (turn, role, text)
            previous = (turn, role, text)
            fault = "blank" if blank else "duplicate" if seen else "truncated" if cut else None
            trellis.add((turn, role, text, fault), role, fault)
            write_nodes(trellis.settled())
        if out:
            yield batch()
    if trellis is not None:
        finish()
        if out:
            yield batch()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation of ``turns`` (conv_id, turn, role, text) sound.

    Returns, in order within each conversation, a row per edit: ``edit`` is K (keep), R (other
    role), D (delete) or I (insert), ``role`` and ``text`` are those of the mended turn (a
    deleted one has no role), ``role_before`` that of the row, and ``fault`` its first fault:

    * blank: null, empty or white space only; must be deleted;
    * duplicate: role and text as in an earlier row of the conversation; must be deleted;
    * truncated: does not end in ``.``, ``!`` or ``?``; costs 1 unless deleted.

    Another role costs 2, a deletion 3, an insertion 2.  Of equally cheap edits those whose
    letters come first in the alphabet count.  Rows stand by turn, nulls first, then by role
    and text.  Roles go by their initial; a null or unknown one cannot stay.  A null conv_id is
    a conversation of its own; further columns are left out; an empty table gives none.

    One task reads a conversation, row by row; it holds only rows whose edit depends on later
    ones, which are few unless one role repeats for long.
    """
    rows = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    first = F.min(F.struct("turn")).over(Window.partitionBy("conv_id", "role", "text"))
    end = F.rtrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    marked = rows.select("*", (end == "").alias("blank"), (first < F.struct("turn")).alias("seen"),
                         (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("cut"))
    types = dict(turns.dtypes)
    return (marked.sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_repair, EDITS.format(id=types["conv_id"], turn=types["turn"])))


DIGESTS = ("conv_id {id}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
           "audit string, repaired_sha256 string")
LEGAL = {"su", "ua", "au"}


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in DIGESTS.split(", ")]
    conv, audit, done = None, None, []

    def finish():
        gaps = turns[-1] - turns[0] + 1 - distinct if turns else 0
        done.append((conv, gaps, *(faults[f] for f in FAULTS), illegal, cost, "".join(audit), digest.hexdigest()))

    for rows in batches:
        for of, _, edit, turn, before, role, text, fault, price in zip(*(c.to_pylist() for c in rows.columns)):
            if audit is None or of != conv:
                if audit is not None:
                    finish()
                conv, audit, digest, last, empty = of, [], hashlib.sha256(), None, True
                turns, distinct, illegal, cost, faults = [], 0, 0, 0, dict.fromkeys(FAULTS, 0)
            audit.append(edit)
            cost += price
            if edit != "D":
                digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                empty = False
            if edit != "I":
                initial = (before or "")[:1]
                illegal += last is not None and last + initial not in LEGAL
                last = initial
                if fault:
                    faults[fault] += 1
                if turn is not None:
                    distinct += not turns or turn != turns[-1]
                    turns = [turns[0] if turns else turn, turn]
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
            done.clear()
    if audit is not None:
        finish()
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)


def repair_digests(edits: DataFrame) -> DataFrame:
    """Per conversation of ``repair_conversations``: missing turn numbers, faults, neighbours
    whose roles may not follow each other, the edits with their cost, and the SHA-256 of the
    mended ``role:text`` lines.  Takes the edits as returned, in their order."""
    return edits.mapInArrow(_digests, DIGESTS.format(id=dict(edits.dtypes)["conv_id"]))
