"""Forests against trees grown by plain recursion.  The rows are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from vitrine.operators import forest, modeling
from vitrine.sources.scratch import Scratch

NUMBERS = 3  # the fourth predictor is a category


def made_up(n):
    rng = np.random.default_rng(5)
    x = np.c_[rng.integers(0, 9, n) / 4, rng.integers(0, 300, n), rng.integers(0, 2, n), rng.integers(0, 5, n)].astype(float)
    return x, (100 * x[:, 0] + x[:, 1] + 90 * (x[:, 3] == 2) + rng.integers(0, 40, n)).astype(int)


def by_recursion(x, y, w, row):
    """What a full-depth tree over the rows says about one more row."""
    best = None
    if len(set(y)) > 1:
        for i in range(x.shape[1]):
            for v in np.unique(x[:, i]):
                left = x[:, i] <= v if i < NUMBERS else x[:, i] == v
                if not left.all():
                    gain = sum((w[s] * y[s]).sum() ** 2 / w[s].sum() for s in (left, ~left))
                    if best is None or gain > best[0]:
                        best = gain, i, v, left
    if best is None:
        return np.average(y, weights=w)
    _, i, v, left = best
    side = left if (row[i] <= v if i < NUMBERS else row[i] == v) else ~left
    return by_recursion(x[side], y[side], w[side], row)


def test_branch_is_grown_to_full_depth():
    x, y = made_up(150)
    w = np.random.default_rng(1).integers(1, 4, 150)
    codes = np.array([np.unique(c, return_inverse=True)[1] for c in x.T])
    got = forest.grow(codes[:, :120], w[:120], y[:120], codes[:, 120:], NUMBERS)
    assert got == pytest.approx([by_recursion(codes.T[:120], y[:120], w[:120], row) for row in codes.T[120:]])


def test_forest_is_the_same_however_large_its_branches(spark):
    """Trees that are dealt out in many small branches equal those that each fit in a task."""
    x, y = made_up(600)
    x[:150], y[:100] = x[0], np.arange(100)  # more equal rows than a branch may hold
    rows = spark.createDataFrame([(int(b), i % 3 == 0, a.tolist()) for i, (a, b) in enumerate(zip(x, y))],
                                 "label long, sought boolean, predictors array<double>").repartition(3).localCheckpoint()
    whole, dealt = (sorted(map(tuple, forest.forest_predictions(rows, NUMBERS, Scratch(spark, "test-forest"), trees=5, branch_rows=n).collect()))
                    for n in (1000, 40))
    assert len(whole) == 200 and np.array(dealt) == pytest.approx(np.array(whole))


def test_one_tree_takes_every_row_once(spark):
    """A single tree, dealt out in branches, says what plain recursion says."""
    x, y = made_up(200)
    x[:, 1] %= 9
    rows = spark.createDataFrame([(int(b), i >= 170, a.tolist()) for i, (a, b) in enumerate(zip(x, y))],
                                 "label long, sought boolean, predictors array<double>")
    got = forest.forest_predictions(rows, NUMBERS, Scratch(spark, "test-forest"), trees=1, branch_rows=40, weights=forest.every_row_once)
    want = [(b, by_recursion(x[:170], y[:170], np.ones(170), row)) for row, b in zip(x[170:], y[170:])]
    assert np.array(sorted(map(tuple, got.collect()))) == pytest.approx(np.array(sorted(want)))


@pytest.mark.parametrize("model", ["decision_tree", "random_forest"])
def test_scored_models_of_full_depth_are_not_gathered(spark, monkeypatch, model):
    monkeypatch.delitem(modeling.MODELS, model)  # what grows whole trees in the driver
    x, y = made_up(90)
    split = spark.createDataFrame([(int(b), i % 3 == 0, [*map(float, range(12)), *a.tolist()]) for i, (a, b) in enumerate(zip(x, y))],
                                  "price long, is_test boolean, predictors array<double>")
    found, predicted = modeling.fit_and_score(split, model)
    assert (found["n_train"], found["n_test"], predicted.count()) == (60, 30, 30) and found["r2"] > 0.5


def test_no_tree_passes_through_the_driver(spark, monkeypatch):
    """Only the few upper nodes are planned in one place: about two for each branch."""
    planned, plan = [], forest._planned
    monkeypatch.setattr(forest, "_planned", lambda *a: planned.append(plan(*a)) or planned[0])
    x, y = made_up(600)
    rows = spark.createDataFrame([(int(b), i % 3 == 0, a.tolist()) for i, (a, b) in enumerate(zip(x, y))],
                                 "label long, sought boolean, predictors array<double>")
    forest.forest_predictions(rows, NUMBERS, Scratch(spark, "test-forest"), trees=4, branch_rows=100)
    assert 4 < len(planned[0].feature) < 4 * 40
