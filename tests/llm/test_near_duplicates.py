"""The near-duplicate join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from vitrine.llm import near_duplicates as nd
from vitrine.llm.near_duplicates import near_duplicates


def brute_force(rows):
    def shingles(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        if len(words) < 5:
            return {tuple(words)} if words else set()
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return {(i, len(sets[i]), label[i]) for i in sets}


def made_up_texts(seed: int) -> list[tuple[int, str | None]]:
    """Invented texts: families of edited copies, shared passages, short and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    passage = rng.choices(words, k=30)
    texts: list[str | None] = [None, "", " \n ", "one two", "One  TWO", "a b c d", "a b c d e", "ÄB ä Äb ä x"]
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([6, 12, 40, 90]))
        if rng.random() < 0.4:
            base = base[:5] + passage + base[5:]
        for _ in range(rng.choice([1, 2, 5, 9])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n"]).join(copy))
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


def test_equals_comparison_of_all_pairs(spark):
    for seed in (1, 2):
        rows = made_up_texts(seed)
        df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
        got = {tuple(r) for r in near_duplicates(df.repartition(3)).collect()}
        assert got == brute_force(rows)


def test_empty_table_and_rows_without_id(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).collect() == []
    df = spark.createDataFrame([(None, "a b"), (4, "a b"), (2, "a b")], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates(df).collect()), key=str) == [(2, 1, 2), (4, 1, 2), (None, 1, None)]


def test_blocks_of_many_tasks_are_combined_few_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(nd, "FAN_IN", 4)
    steps = [0]

    def add(total, cells):
        # A group starts with a block as it was read, which cannot be written to.
        steps[0] = steps[0] + 1 if total.flags.writeable else 1
        assert steps[0] < 4
        return total + cells

    rows = [(chunk, part, np.array([part]).tobytes()) for chunk in (0, 1) for part in range(200)]
    blocks = spark.createDataFrame(rows, "chunk int, part int, cells binary")
    assert {k: v.tolist() for k, v in nd.combined(blocks, "int64", add).items()} == {0: [19900], 1: [19900]}
