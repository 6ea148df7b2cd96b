"""Ranks and quartiles over sorted stretches equal those over the whole group."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from vitrine.operators import profile, stats


def test_column_quartiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    rows = [(float(rng.integers(0, 9)), float(rng.normal()) if i % 4 else None, None) for i in range(501)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {r["column_name"]: r for r in profile.column_quartiles(df, ["a", "b", "c"]).collect()}
    assert set(got) == {"a", "b"}
    for i, c in enumerate("ab"):
        values = [r[i] for r in rows if r[i] is not None]
        want = np.quantile(values, [0.25, 0.5, 0.75])
        assert np.allclose([got[c]["q1"], got[c]["median"], got[c]["q3"]], want)


def test_profiles_of_an_empty_table(spark):
    df = spark.createDataFrame([], "a double, b string")
    row = profile.numeric_profile(df, ["a"]).first()
    assert row["column_name"] == "a" and all(v is None for v in row[1:])
    assert profile.value_counts(df, ["a", "b"]).count() == 0
    assert profile.categorical_profile(df, ["b"]).count() == 0


def test_categorical_profile_by_hand(spark):
    df = spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "b string")
    got = {r["value"]: tuple(r)[2:] for r in profile.categorical_profile(df, ["b"]).collect()}
    assert got == {"x": (2, 66.7, 25.0, 2), "y": (1, 33.3, 25.0, 2)}


def test_identical_rows_by_fingerprint(spark):
    schema = "a int, b int, c array<double>, d string, e struct<x:int>"
    rows = [(1, None, [1.0, None], "ab", (1,)), (None, 1, [1.0, None], "ab", (1,)), (1, None, [None, 1.0], "ab", (1,)), (1, None, [1.0], "ab", (1,)),
            (1, None, None, "ab", (1,)), (1, None, [], "ab", (1,)), (1, None, [1.0], "", (1,)), (1, None, [1.0], None, (1,)),
            (1, None, [1.0], None, None), (1, None, [1.0], None, (None,)), (1, None, [0.0], None, None), (1, None, [0.0], "Ab", None)]
    df = spark.createDataFrame(rows + rows[:5] + rows[:2], schema).repartition(3)
    assert tuple(profile.duplicate_count(df).first()) == (19, 12, 7)
    assert tuple(profile.duplicate_count(df.limit(0)).first()) == (0, 0, 0)


def test_duplicates_of_the_variant_table(spark, odd):
    df = spark.read.parquet(f"{odd}/phone_variants.parquet")
    assert tuple(profile.duplicate_count(df).first())[:2] == (df.count(), df.distinct().count())


def test_density_of_a_long_tail(spark):
    """Equal to the full sum over all values and grid points, from far fewer rows."""
    x = np.append(np.random.default_rng(7).normal(size=5000).round(3), 2000.0)
    long = spark.createDataFrame([("v", float(v)) for v in x], "variable string, x double")
    got = stats.density_curves(long).toPandas().sort_values("point")
    h = x.std(ddof=1) * len(x) ** -0.2
    grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 200)
    want = np.exp(-0.5 * ((grid[:, None] - x) / h) ** 2).sum(axis=1) / (len(x) * h * np.sqrt(2 * np.pi))
    assert len(got) == 200 and np.allclose(got["x"], grid) and np.abs(got["density"] - want).max() < 1e-12
    grids = spark.createDataFrame([("v", float(h), float(grid[0]), float(grid[1] - grid[0]))], "variable string, h double, g0 double, step double")
    weights = long.groupBy("variable", "x").agg(F.count("*").alias("w"))
    assert stats.reached_points(weights, grids, 200).count() < 0.2 * 200 * weights.count()
