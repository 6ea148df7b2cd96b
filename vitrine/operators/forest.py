"""Regression trees, one or a forest, whose rows and nodes never have to be in one place.

A tree of full depth has about as many nodes as there are training rows.  So only
the upper part of each tree, down to branches of ``branch_rows`` rows, is planned from sums that
Spark adds up over all rows.  Each branch is then grown to its full depth in a task of its own,
which applies it at once to the rows that are to be predicted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import Scratch

#: Different values of a number that trees tell apart; beyond it neighbouring values are joined.
MOST_VALUES = 1024
#: Rows that a task deals to the branches of all trees at once.
PORTION = 1 << 17
#: How likely a bootstrap sample takes a row at most 0, 1, 2 ... times.
TIMES = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 16)]))
#: How often a tree takes each row, from the rows' random numbers and the tree's number.
Weights = Callable[[np.ndarray, int], np.ndarray]


def sample_weights(draws: np.ndarray, tree: int) -> np.ndarray:
    """How often the bootstrap sample of a tree takes each row, from the row's random number."""
    a, b = np.random.default_rng(tree).integers(1 << 63, size=2, dtype=np.uint64) | np.uint64(1)
    x = draws.view(np.uint64) * a
    x = (x ^ x >> np.uint64(32)) * b
    x = (x ^ x >> np.uint64(29)) * a
    return np.searchsorted(TIMES, (x >> np.uint64(11)) / 2.0**53, side="right")


def every_row_once(draws: np.ndarray, tree: int) -> np.ndarray:
    """The weights of a tree that is grown on the training rows themselves."""
    return np.ones(len(draws), np.int64)


def best_splits(node: np.ndarray, feature: np.ndarray, code: np.ndarray, rows: np.ndarray, total: np.ndarray, numbers: int
                ) -> tuple[np.ndarray, ...]:
    """(node, feature, code, rows on the left, gain) of the best split of every node that has one.

    The arguments are sums of rows and labels per node, feature and code, in this order.  The
    first ``numbers`` features split into codes up to one and beyond, the others, which are
    categories, into one code and the rest.  Sums are whole, so the choice is repeatable.
    """
    if not len(node):
        return node, feature, code, rows, np.zeros(0)
    start = np.flatnonzero(np.r_[True, (node[1:] != node[:-1]) | (feature[1:] != feature[:-1])])
    size = np.diff(np.r_[start, len(node)])
    all_rows, all_total = (np.repeat(np.add.reduceat(x, start), size) for x in (rows, total))
    upto_rows, upto_total = (np.cumsum(x) - np.repeat((np.cumsum(x) - x)[start], size) for x in (rows, total))
    left, left_total = np.where(feature < numbers, (upto_rows, upto_total), (rows, total))
    fair = np.flatnonzero(left < all_rows)
    right, right_total = (all_rows - left)[fair], (all_total - left_total)[fair]
    node, feature, code, left, left_total = (x[fair] for x in (node, feature, code, left, left_total))
    gain = left_total.astype(float) ** 2 / left + right_total.astype(float) ** 2 / right
    order = np.lexsort((-gain, node))
    best = order[np.flatnonzero(np.r_[True, np.diff(node[order]) != 0])] if len(order) else order
    return node[best], feature[best], code[best], left[best], gain[best]


def sums_by_code(node: np.ndarray, nodes: int, codes: np.ndarray, weight: np.ndarray, label: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(node, code, rows, labels) for each feature: what its codes add up to in each node."""
    for values in codes:
        width = int(values.max()) + 1
        key = node * width + values
        if nodes * width > 4 * len(key):
            key, place = np.unique(key, return_inverse=True)
            rows, total = np.bincount(place, weight), np.bincount(place, weight * label)
        else:
            rows, total = np.bincount(key, weight), np.bincount(key, weight * label)
            key = np.flatnonzero(rows)
            rows, total = rows[key], total[key]
        yield key // width, key % width, rows.astype(np.int64), total.astype(np.int64)


def goes_left(codes: np.ndarray, feature: np.ndarray, code: np.ndarray, numbers: int) -> np.ndarray:
    own = codes[feature, np.arange(codes.shape[1])]
    return np.where(feature < numbers, own <= code, own == code)


def grow(codes: np.ndarray, weight: np.ndarray, label: np.ndarray, sought: np.ndarray, numbers: int) -> np.ndarray:
    """Predictions for the rows ``sought`` by a tree grown to full depth, level by level: until
    the labels of a node are equal or its rows can't be told apart."""
    out, place = np.zeros(sought.shape[1]), np.arange(sought.shape[1])
    node, at, nodes = np.zeros(len(label), np.int64), np.zeros(len(place), np.int64), 1
    while nodes:
        mean = np.bincount(node, weight * label, nodes) / np.bincount(node, weight, nodes)
        some = np.zeros(nodes, np.int64)
        some[node] = label
        mixed = (np.bincount(node, label != some[node], nodes) > 0)[node]
        codes, weight, label, node = codes[:, mixed], weight[mixed], label[mixed], node[mixed]
        gain, feature, code = np.full(nodes, -1.0), np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
        for i, (of, *sums) in enumerate(sums_by_code(node, nodes, codes, weight, label) if len(node) else ()):
            of, _, border, _, found = best_splits(of, np.full(len(of), i), *sums, numbers)
            better = found > gain[of]
            of = of[better]
            gain[of], feature[of], code[of] = found[better], i, border[better]
        inner = gain >= 0
        ends = ~inner[at]
        out[place[ends]] = mean[at[ends]]
        number, stay, go = np.cumsum(inner) - 1, inner[node], ~ends
        codes, weight, label, node = codes[:, stay], weight[stay], label[stay], node[stay]
        sought, place, at = sought[:, go], place[go], at[go]
        node = 2 * number[node] + ~goes_left(codes, feature[node], code[node], numbers)
        at = 2 * number[at] + ~goes_left(sought, feature[at], code[at], numbers)
        nodes = 2 * int(inner.sum())
    return out


class Tops:
    """The upper parts of all trees; node ``t`` is the root of tree ``t``."""

    def __init__(self, trees: int):
        self.feature, self.code, self.left = np.full(trees, -1), np.zeros(trees, np.int64), np.zeros(trees, np.int64)
        self.answer = np.full(trees, np.nan)  # of large nodes whose rows can't be told apart

    def split(self, node: np.ndarray, feature: np.ndarray, code: np.ndarray) -> np.ndarray:
        """Split nodes and return their left children; the right ones follow them."""
        left = len(self.feature) + 2 * np.arange(len(node))
        self.feature[node], self.code[node], self.left[node] = feature, code, left
        more = 2 * len(node)
        self.feature = np.r_[self.feature, np.full(more, -1)]
        self.code, self.left = (np.r_[x, np.zeros(more, np.int64)] for x in (self.code, self.left))
        self.answer = np.r_[self.answer, np.full(more, np.nan)]
        return left

    def reached(self, tree: int, codes: np.ndarray, numbers: int) -> np.ndarray:
        """The undivided node of a tree that each row comes to."""
        node = np.full(codes.shape[1], tree)
        while len(inner := np.flatnonzero(self.feature[node] >= 0)):
            at = node[inner]
            node[inner] = self.left[at] + ~goes_left(codes[:, inner], self.feature[at], self.code[at], numbers)
        return node


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """(codes by feature, label, draw, id, whether it is sought) of many rows at once."""
    held, size = [], 0

    def columns():
        table = pa.Table.from_batches(held).combine_chunks()
        codes = table["codes"].combine_chunks().flatten().to_numpy().reshape(len(table), -1).T
        return codes, *(table[c].to_numpy() for c in ("label", "draw", "id", "sought"))

    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= PORTION:
            yield columns()
            held, size = [], 0
    if size:
        yield columns()


def _coded(rows: DataFrame, numbers: int) -> DataFrame:
    """Adds ``codes``: for a number the rank of its value among those in training, for a
    category its own code."""
    values = rows.where("not sought").select(F.posexplode("predictors").alias("feature", "value")).where(F.col("feature") < numbers).distinct()
    ranks = [i / MOST_VALUES for i in range(MOST_VALUES + 1)]
    found = values.groupBy("feature").agg(F.percentile_approx("value", ranks, 100 * MOST_VALUES).alias("v")).collect()
    borders = {r.feature: (v[1:] + v[:-1]) / 2 for r in found for v in [np.unique(r.v)]}

    @F.arrow_udf("array<int>")
    def codes(predictors: pa.Array) -> pa.Array:
        table = predictors.flatten().to_numpy().reshape(len(predictors), -1)
        out = np.array([np.searchsorted(borders[i], x) if i in borders else x for i, x in enumerate(table.T)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]), pa.array(out.T.ravel()))

    return rows.withColumn("codes", codes("predictors")).drop("predictors")


def _planned(train: DataFrame, numbers: int, trees: int, branch_rows: int, weights: Weights) -> Tops:
    """Split the nodes of all trees, a level at a time, until none has more than ``branch_rows`` rows."""
    tops = Tops(trees)
    count = train.count()
    if not count:
        raise ValueError("no rows to grow a forest on")
    large = np.arange(trees if count > branch_rows else 0)
    while len(large):
        def add_up(batches):
            for codes, label, draw, *_ in _portions(batches):
                for tree in range(trees):
                    weight, node = weights(draw, tree), tops.reached(tree, codes, numbers)
                    mine = np.flatnonzero((weight > 0) & np.isin(node, large))
                    if len(mine):
                        own, node = np.unique(node[mine], return_inverse=True)
                        for i, (of, *sums) in enumerate(sums_by_code(node, len(own), codes[:, mine], weight[mine], label[mine])):
                            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (own[of], np.full(len(of), i), *sums)],
                                                             names=["node", "feature", "code", "rows", "total"])

        def choose(table: pa.Table) -> pa.Table:
            node, feature, code, rows, total = (table[c].to_numpy() for c in ("node", "feature", "code", "rows", "total"))
            order = np.lexsort((code, feature))
            best = best_splits(*(x[order] for x in (node, feature, code, rows, total)), numbers)[1:4]
            first = feature == 0
            all_rows, all_total = rows[first].sum(), total[first].sum()
            feature, code, left = (int(x[0]) if len(x) else -1 for x in best)
            return pa.table({"node": node[:1], "feature": [feature], "code": [code], "left": [left], "rows": [all_rows], "mean": [all_total / all_rows]})

        sums = train.mapInArrow(add_up, "node long, feature long, code long, rows long, total long")
        found = (sums.groupBy("node", "feature", "code").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total")).groupBy("node")
                 .applyInArrow(choose, "node long, feature long, code long, left long, rows long, mean double").toPandas().sort_values("node"))
        ends, found = found[found.feature < 0], found[found.feature >= 0]
        tops.answer[ends.node] = ends["mean"]
        left = tops.split(*(found[c].to_numpy() for c in ("node", "feature", "code")))
        large = np.r_[left[found.left > branch_rows], left[found.rows - found.left > branch_rows] + 1]
    return tops


def forest_predictions(rows: DataFrame, numbers: int, scratch: Scratch, trees: int = 100, branch_rows: int = 1 << 15,
                       weights: Weights = sample_weights) -> DataFrame:
    """(label, prediction) of every row that is ``sought``, by a forest grown on all others.

    ``rows`` holds ``label`` (a whole number), ``sought`` and ``predictors``, equally long arrays
    of ``numbers`` numbers and then codes of categories.  Each tree is grown to full depth on a
    bootstrap sample, or on what else ``weights`` says, with every predictor considered at each
    split.  The forest is the same whatever ``branch_rows`` is, and follows from the rows and
    their order.
    """
    numbered = rows.select(F.monotonically_increasing_id().alias("id"), F.col("label").cast("long").alias("label"), "sought", "predictors")
    rows = scratch.save(_coded(numbered.withColumn("draw", F.xxhash64("id")), numbers), "rows")
    tops = _planned(rows.where("not sought"), numbers, trees, branch_rows, weights)

    def deal(batches):
        for codes, label, draw, ids, sought in _portions(batches):
            for tree in range(trees):
                # Rows that are sought have weight 0, and their id in place of the label.
                weight, node = np.where(sought, 0, weights(draw, tree)), tops.reached(tree, codes, numbers)
                settled = ~np.isnan(tops.answer[node])
                mine = np.flatnonzero(sought | (weight > 0) & ~settled)
                mine = mine[np.argsort(node[mine], kind="stable")]
                for part in np.split(mine, np.flatnonzero(np.diff(node[mine])) + 1) if len(mine) else ():
                    at = node[part[0]]
                    data = codes[:, part].tobytes() + np.where(sought, ids, label)[part].tobytes() + weight[part].astype(np.int64).tobytes()
                    # What is settled needs no training rows, so any task can answer a share of it.
                    yield pa.RecordBatch.from_pydict({"node": [at], "share": [ids[0] if settled[part[0]] else 0], "data": [data]})

    def answer(table: pa.Table) -> pa.Table:
        parts = []
        for data in table["data"]:
            data = data.as_buffer()
            count = data.size // (4 * features + 16)
            values = np.frombuffer(data, np.uint8)[4 * features * count:].copy().view(np.int64).reshape(2, -1)
            parts.append((np.frombuffer(data, np.int32, features * count).reshape(features, -1), values))
        codes, (value, weight) = (np.concatenate(x, axis=1) for x in zip(*parts))
        sought, known = weight == 0, tops.answer[table["node"][0].as_py()]
        found = np.full(sought.sum(), known)
        if np.isnan(known) and (~sought).any():
            found = grow(codes[:, ~sought], weight[~sought], value[~sought], codes[:, sought], numbers)
        return pa.table({"id": value[sought], "prediction": found})

    first = rows.select(F.size("codes")).first()
    features = first[0] if first else 0
    branches = int((tops.feature < 0).sum())
    found = (rows.mapInArrow(deal, "node long, share long, data binary").repartition(min(branches, 2000), "node", "share")
             .groupBy("node", "share").applyInArrow(answer, "id long, prediction double"))
    # A tree whose sample is empty, as can happen with very few rows, has no say.
    mean = found.groupBy("id").agg(F.avg(F.when(~F.isnan("prediction"), F.col("prediction"))).alias("prediction"))
    return scratch.save(rows.where("sought").select("id", "label").join(mean, "id").select("label", "prediction"), "predictions")
