"""Repairs against a search of all edits.  The conversations are made up for the test."""

from __future__ import annotations

import itertools
import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from vitrine.llm.conversation_repair import repair_conversations, repair_digests

TURNS = "conv_id long, turn int, role string, text string"
AFTER = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def cheapest(rows: list[tuple[str, str | None]]) -> tuple[int, str, tuple]:
    """(cost, edits, mended roles) for rows (initial, fault), by trying everything from the end."""
    @cache
    def rest(i: int, last: str, inserts: int):
        ways = []
        if i == len(rows) and last in ("", "a"):
            ways.append((0, "", ()))
        if inserts < 3:
            for r, after in AFTER[last].items():
                if r != "s":
                    cost, edits, roles = rest(i, after, inserts + 1)
                    ways.append((cost + 2, "I" + edits, (r, *roles)))
        if i < len(rows):
            initial, fault = rows[i]
            cost, edits, roles = rest(i + 1, last, 0)
            ways.append((cost + 3, "D" + edits, roles))
            if fault not in ("blank", "duplicate"):
                cut = fault == "truncated"
                for r, after in AFTER[last].items():
                    cost, edits, roles = rest(i + 1, after, 0)
                    if r == initial:
                        ways.append((cost + cut, "K" + edits, (r, *roles)))
                    if r != "s":
                        ways.append((cost + cut + 2, "R" + edits, (r, *roles)))
        return min(ways, default=(10**9, "", ()))
    return rest(0, "", 0)


def test_equals_search_of_all_edits(spark):
    rng = random.Random(4)
    short = [p for n in range(1, 5) for p in itertools.product("suat", repeat=n)]
    long = [tuple(rng.choices("suat", (1, 8, 4, 1), k=rng.randrange(5, 40))) for _ in range(400)]
    same = [("u",) * 60, ("a",) * 31, ("s",) * 9, ("u", "a") * 40]
    rows, want = [], {}
    for conv, roles in enumerate(short + long + same):
        faults = [rng.choices((None, "blank", "duplicate", "truncated"), (8, 1, 1, 2))[0] if conv >= len(short) else None for _ in roles]
        faults[0] = None if faults[0] == "duplicate" else faults[0]
        seen = set()
        for turn, (r, fault) in enumerate(zip(roles, faults)):
            role = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}[r]
            text = {None: f"{turn}.", "blank": " \n", "truncated": f"{turn}"}.get(fault)
            if fault == "duplicate":
                if role not in seen:
                    faults[turn], text = None, "same!"
                else:
                    text = "same!"
            if text == "same!" or (role not in seen and fault is None and rng.random() < 0.5):
                seen.add(role)
                text = "same!"
            rows.append((conv, turn, role, text))
        want[conv] = cheapest(list(zip(roles, faults)))
    edits = repair_conversations(spark.createDataFrame(rows, TURNS).repartition(5))
    got = {r.conv_id: r for r in repair_digests(edits).collect()}
    assert {c: (r.cost, r.audit) for c, r in got.items()} == {c: w[:2] for c, w in want.items()}
    roles = {c: [] for c in want}
    for r in sorted(edits.where("edit != 'D'").collect(), key=lambda r: (r.conv_id, r.step)):
        roles[r.conv_id].append(r.role[0])
    assert {c: tuple(r) for c, r in roles.items()} == {c: w[2] for c, w in want.items()}


def test_rows_in_and_out(spark):
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "assistant", "Yes"), (2, None, None, None), (2, 5, "user", "A?"),
            (2, 7, "user", "A?"), (3, 1, "assistant", "B. ")]
    df = spark.createDataFrame(rows, TURNS).withColumn("step", F.lit("clash"))
    edits = repair_conversations(df)
    got = [tuple(r)[1:-1] for r in sorted(edits.collect(), key=lambda r: (r.conv_id, r.step))]
    assert got == [(0, "K", 0, "user", "user", "Hi.", None), (1, "D", 0, "user", None, "Hi.", "duplicate"), (2, "K", 3, "assistant", "assistant", "Yes", "truncated"),
                   (0, "D", None, None, None, None, "blank"), (1, "K", 5, "user", "user", "A?", None), (2, "D", 7, "user", None, "A?", "duplicate"),
                   (3, "I", None, None, "assistant", "", None), (0, "I", None, None, "user", "", None), (1, "K", 1, "assistant", "assistant", "B. ", None)]
    figures = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) for r in repair_digests(edits).collect()}
    assert figures == {1: (2, 0, 1, 1, 1), 2: (1, 1, 1, 0, 2), 3: (0, 0, 0, 0, 0)}
    assert repair_conversations(df.limit(0)).collect() == [] == repair_digests(repair_conversations(df.limit(0))).collect()


@pytest.mark.parametrize("roles", ["u" * 20_000, "ua" * 10_000])
def test_long_conversations(spark, roles):
    df = spark.range(len(roles)).select(F.lit(1).cast("long").alias("conv_id"), F.col("id").cast("int").alias("turn"),
                                        F.when(F.substr(F.lit(roles), F.col("id") + 1, F.lit(1)) == "u", "user").otherwise("assistant").alias("role"),
                                        F.concat("id", F.lit("!")).alias("text"))
    [r] = repair_digests(repair_conversations(df)).collect()
    assert r.cost == (20_000 if "a" not in roles else 0) and len(r.audit) >= 20_000
