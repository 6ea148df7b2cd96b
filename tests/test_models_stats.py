"""Price models, splits, profiles and statistics checked by their laws and by NumPy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from vitrine.operators import modeling
from vitrine.operators import profile, stats
from vitrine.plans import analysis, variant_reports
from vitrine.schema import NUMERIC_COLUMNS


def test_split_is_repeatable_and_fair(spark, sf01):
    a = analysis.train_test_split(spark, sf01)
    b = analysis.train_test_split(spark, sf01).repartition(3)
    key = [c for c in a.columns if c != "is_test"]
    ja = sorted(tuple(r) for r in a.select(F.xxhash64(*key), "is_test").collect())
    jb = sorted(tuple(r) for r in b.select(F.xxhash64(*key), "is_test").collect())
    assert ja == jb
    n = len(ja)
    tests = sum(1 for _, t in ja if t)
    assert abs(tests - n / 3) <= 3 * math.sqrt(n * (1 / 3) * (2 / 3))


def test_product_split_keeps_products_together(spark, sf01):
    df = analysis.product_holdout_split(spark, sf01)
    per = df.groupBy(F.coalesce("url", "name")).agg(F.countDistinct("is_test").alias("k"))
    assert per.filter("k > 1").count() == 0


def test_decision_tree_beats_mean_and_floors(spark, sf01):
    split = modeling.split_inputs(variant_reports.variants(spark, sf01)).persist()
    m, pred = modeling.fit_and_score(split, "decision_tree")
    rows = pred.collect()
    assert len(rows) == m["n_test"] and all(r["predicted"] >= 0 for r in rows)
    y = np.array([r["actual"] for r in rows], dtype=float)
    p = np.array([r["predicted"] for r in rows])
    assert math.isclose(m["mse"], float(np.mean((y - p) ** 2)), rel_tol=1e-9)
    train_mean = split.filter(~F.col("is_test")).agg(F.avg("price")).first()[0]
    assert m["mse"] < float(np.mean((y - train_mean) ** 2))
    assert m["r2"] > 0


def test_forest_ignores_how_rows_are_partitioned(spark, sf01, monkeypatch):
    monkeypatch.setitem(modeling.MODELS, "random_forest", lambda: RandomForestRegressor(numTrees=5, maxDepth=6, seed=1))
    rows = variant_reports.variants(spark, sf01)
    a, b = (modeling.fit_and_score(modeling.split_inputs(df).persist(), "random_forest")[0]
            for df in (rows.coalesce(1), rows.repartition(7)))
    assert a["n_train"] == b["n_train"] and math.isclose(a["mae"], b["mae"], rel_tol=1e-9)


def test_training_takes_brands_that_differ_only_in_accents(spark, sf01):
    rows = variant_reports.variants(spark, sf01)
    renamed = rows.withColumn("brand", F.when(F.length("name") % 2 == 0, "Mộ").otherwise("Mạ"))
    m, pred = modeling.fit_and_score(modeling.split_inputs(renamed), "decision_tree", max_train_rows=50)
    assert m["n_train"] == 50 and pred.count() == m["n_test"] > 0


def test_approx_profile_within_rank_tolerance(spark, sf01):
    approx = {r["column_name"]: r for r in variant_reports.numeric_profile_approx(spark, sf01).collect()}
    pdf = pd.read_parquet(f"{sf01}/phone_variants.parquet", columns=NUMERIC_COLUMNS)
    for c in NUMERIC_COLUMNS:
        v = np.sort(pdf[c].dropna().to_numpy(dtype=float))
        n = len(v)
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            q = approx[c][name]
            assert q in set(v)
            lo, hi = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right") - 1
            target = (n - 1) * p
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (c, name)


def test_distinct_count_approx(spark, sf01):
    est = {r[0]: r[1] for r in variant_reports.distinct_count_approx(spark, sf01).collect()}
    pdf = pd.read_parquet(f"{sf01}/phone_variants.parquet")
    for c in pdf.columns:
        s = pdf[c].dropna()
        exact = s.map(lambda x: tuple(x) if isinstance(x, np.ndarray) else x).nunique()
        if exact <= 100:
            assert est[c] == exact, c
        else:
            assert abs(est[c] - exact) <= 0.05 * exact, c


def test_density_integrates_to_one(spark, sf01):
    dens = analysis.density_curves(spark, sf01).toPandas()
    for var, g in dens.groupby("variable"):
        g = g.sort_values("point")
        x, y = g["x"].to_numpy(), g["density"].to_numpy()
        area = float(np.sum((y[1:] + y[:-1]) * np.diff(x)) / 2)
        assert abs(area - 1) < 0.02, var


def test_density_matches_numpy(spark):
    xs = [1.0, 2.0, 2.0, 5.0, 9.5]
    long = spark.createDataFrame([("v", x) for x in xs], "variable string, x double")
    got = stats.density_curves(long, 200).orderBy("point").toPandas()
    a = np.array(xs)
    h = a.std(ddof=1) * len(a) ** -0.2
    grid = np.linspace(a.min() - 3 * h, a.max() + 3 * h, 200)
    want = np.exp(-0.5 * ((grid[:, None] - a[None, :]) / h) ** 2).sum(1) / (len(a) * h * math.sqrt(2 * math.pi))
    assert np.allclose(got["x"], grid) and np.allclose(got["density"], want)


def test_histogram_and_pairwise_counts_sum(spark, sf01):
    hist = analysis.histograms(spark, sf01)
    per = {r[0]: r[1] for r in hist.groupBy("variable").agg(F.sum("count")).collect()}
    pdf = pd.read_parquet(f"{sf01}/phone_variants.parquet")
    assert per["battery_mah"] == pdf["battery_mah"].notna().sum()
    assert set(hist.groupBy("variable").count().toPandas()["count"]) == {30}
    scores = analysis.spec_scores(spark, sf01)
    n = scores.count()
    pair = analysis.pairwise_density(spark, sf01).groupBy("x", "y").agg(F.sum("count").alias("s"))
    assert {r["s"] for r in pair.collect()} == {n}
    assert pair.count() == 15 * 14 // 2


def test_spec_scores_have_no_nulls(spark, sf01):
    df = analysis.spec_scores(spark, sf01)
    assert df.count() == pd.read_parquet(f"{sf01}/phone_variants.parquet")["price"].notna().sum()
    for c in df.columns:
        assert df.filter(F.col(c).isNull()).count() == 0, c


def test_value_frequency_plan_aggregates_map_side(spark, sf01):
    df = profile.top_k_values(variant_reports.variants(spark, sf01), {"color": 5})
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan
