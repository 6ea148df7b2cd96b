"""Periodic runs against a search of all periods.  The texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from vitrine.llm.periodic_runs import periodic_runs, word_runs
from vitrine.llm.recompression import Grammar
from vitrine.llm.words import mix


def all_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(12, 2 * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def loops(rng: random.Random) -> list[int]:
    words = [rng.randrange(rng.choice([1, 2, 3, 20])) for _ in range(rng.choice([0, 1, 5, 30, 80, 200]))]
    for _ in range(rng.randrange(3) if len(words) > 3 else 0):
        a, p = rng.randrange(len(words)), rng.randrange(1, max(2, len(words) // 3))
        for i in range(a + p, rng.randrange(a, len(words))):
            words[i] = words[i - p]
    return words


def test_equals_search_of_all_periods():
    rng = random.Random(1)
    for _ in range(300):
        texts = [loops(rng) for _ in range(rng.randrange(1, 6))]
        first = np.cumsum([0] + [len(t) for t in texts])
        hashes = mix(np.array(sum(texts, []), dtype=np.uint64) + np.uint64(7))
        want = [(t, *run) for t, words in enumerate(texts) for run in all_runs(words)]
        assert [tuple(r) for r in word_runs(hashes, first).tolist()] == want


def test_grammar_tells_how_far_places_agree():
    rng = np.random.default_rng(2)
    symbols = np.append(rng.integers(0, 2, 400), 99).astype(np.uint64)
    symbols[100:200] = symbols[0:100]
    a, b = rng.integers(0, 400, (2, 2000))
    a, b = a[a != b], b[a != b]

    def plain(i, j):
        n = 0
        while max(i, j) + n < 401 and symbols[i + n] == symbols[j + n]:
            n += 1
        return n
    assert Grammar(symbols).agreement(a, b).tolist() == [plain(i, j) for i, j in zip(a, b)]


def test_texts(spark):
    loop = "Buy now\tcheap " * 5
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a b c"), (5, "first " + loop + "last"), (5, "first " + loop + "last"),
            (6, "A a " * 6), (7, "a " * 40_000), (8, "é\u00a0é " * 12)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("kept"))
    got = sorted(((r.doc_id, r.f.n_words, [tuple(x) for x in r.f.runs], r.f.collapsed, r.runs)
                  for r in df.withColumn("f", periodic_runs(F.col("text"))).collect()))
    looped = (5, 17, [(1, 15, 3)], "first Buy now cheap last", "kept")
    assert got == [(1, 0, [], "", "kept"), (2, 0, [], "", "kept"), (3, 0, [], "", "kept"), (4, 3, [], "a b c", "kept"), looped, looped,
                   (6, 12, [(0, 12, 2)], "A a", "kept"), (7, 40_000, [(0, 40_000, 1)], "a", "kept"), (8, 12, [(0, 12, 1)], "é\u00a0é", "kept")]
    assert df.limit(0).select(periodic_runs(F.col("text"))).collect() == []
