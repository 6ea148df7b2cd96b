"""Exact search against a comparison of every pair."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from vitrine.llm.exact_search import exact_scores, exact_top_k


def test_equals_comparison_of_every_pair(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([-0.5, 0.1, 0.25, 0.3]) for _ in range(3)]) for i in range(1, 120)]
    rows += [(200, None), (201, [0.1, None, 0.2]), (202, [0.1, float("nan"), 0.2]), (203, [float("inf"), 0.0, 0.0]),
             (204, []), (205, [1.0]), (None, [0.1, 0.1, 0.1])]
    df = spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, embedding array<double>, score int")
    good = {i: [math.floor(256 * x) for x in v] for i, v in rows if i and i < 200}
    good[205] = [256]
    want = set()
    for i in [i for i in good if i % 5 == 0]:
        near = sorted((-sum(a * b for a, b in zip(good[i], good[j])), j) for j in good
                      if j != i and len(good[i]) == len(good[j]))[:4]
        want |= {(i, r, j, -s) for r, (s, j) in enumerate(near, 1)}
    got = exact_top_k(df.where("vec_id % 5 = 0"), df, k=4, query_group=10, candidate_group=30)
    assert {tuple(r) for r in got.collect()} == want


def test_empty_sides(spark):
    df = spark.createDataFrame([(1, [0.5]), (2, [0.5])], "vec_id long, embedding array<float>")
    assert exact_top_k(df.limit(0), df).collect() == []
    assert exact_top_k(df, df.where("vec_id = 1")).collect() == [(2, 1, 1, 16384)]


def test_large_components_stay_exact(spark):
    rows = [(1, [1.1e7, 1.0]), (2, [1.1e7, 2.0]), (3, [-1.1e7, 0.5]), (4, [0.0, 1e12]), (5, [0.5, 0.25])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    want = set()
    for i in whole:
        near = sorted((-sum(a * b for a, b in zip(whole[i], whole[j])), j) for j in whole if j != i)
        want |= {(i, r, j, -s) for r, (s, j) in enumerate(near, 1)}
    assert {tuple(r) for r in exact_top_k(df, df).collect()} == want


def test_scores_beyond_64_bits_are_an_error():
    big = np.array([[1 << 40, 1 << 40]])
    with pytest.raises(OverflowError):
        exact_scores(big, big, np.array([[False]]))
    assert exact_scores(big, -big // (1 << 19), np.array([[False]])).tolist() == [[-(1 << 62)]]
