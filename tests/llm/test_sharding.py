"""Shards of near-equal bytes: least capacity, equal texts together, gapless slots."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from vitrine.llm.sharding import balanced_cuts, with_slots, write_shards


def least_capacity(sizes: list[int], shards: int) -> int:
    """Smallest possible largest part of a contiguous partition, by dynamic programming."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    best = ends.astype(float)
    for _ in range(shards - 1):
        best = np.array([min(max(best[i], ends[j] - ends[i]) for i in range(j + 1)) for j in range(len(ends))])
    return int(best[-1])


@pytest.mark.parametrize("case", range(6))
def test_largest_shard_is_as_small_as_can_be(spark, case):
    rng = random.Random(case)
    # Hashes that differ in their low bits only need all passes.
    spread = [1, 1 << 20, 1 << 44, 1 << 52, 1 << 55, 3][case]
    hashes = sorted({(rng.randrange(-200, 200)) * spread for _ in range([3, 40, 90, 120, 150, 200][case])})
    sizes = {h: rng.choice([1, 5, 30, 1000 if case % 2 else 40]) for h in hashes}
    rows = [(h, 1) for h in hashes] + [(h, sizes[h] - 1) for h in hashes if sizes[h] > 1]
    shards = [8, 8, 5, 8, 1, 13][case]
    cuts = balanced_cuts(spark.createDataFrame(rows, "hash long, size long").repartition(3), shards)
    assert len(cuts) < shards and cuts == sorted(set(cuts))
    held = defaultdict(int)
    for h, size in sizes.items():
        held[sum(h > c for c in cuts)] += size
    assert max(held.values()) == least_capacity([sizes[h] for h in hashes], shards)


def test_shards_hold_every_document_once(spark, tmp_path):
    texts = [None, "", "é" * 50] + ["copy " * 40] * 700 + [f"text {i} " * (i % 30) for i in range(2000)]
    rows = [(i, t, "x", i % 3) for i, t in enumerate(texts)] + [(5, "copy " * 40, "x", 1)] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string, place int").repartition(7)
    got = with_slots(write_shards(df, f"{tmp_path}/a b")).collect()
    assert sorted(map(str, (tuple(r.doc) for r in got))) == sorted(map(str, rows))
    slots, size, where = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        size[r.shard] += len((r.doc.text or "").encode()) + 1
        where[r.doc.text or ""].add(r.shard)
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(shards) == 1 for shards in where.values())
    # 702 copies cannot be parted; the other shards share the rest evenly.
    copies = max(size, key=size.get)
    rest = [size[s] for s in size if s != copies]
    assert max(rest) < size[copies] <= 702 * 201 + 1000 and max(rest) < 1.2 * min(rest)


def test_few_or_no_texts(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "doc_id long, text string")
    got = {r.doc.doc_id: (r.shard, r.slot) for r in with_slots(write_shards(df, f"{tmp_path}/few")).collect()}
    assert {got[1], got[2]} in ({(0, 0), (0, 1)}, {(1, 0), (1, 1)}) and got[3] == (1 - got[1][0], 0)
    assert with_slots(write_shards(df.limit(0), f"{tmp_path}/none")).collect() == []
