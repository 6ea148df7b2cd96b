"""Encodings, cleaning steps and reports with values worked out by hand.  All phones are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitrine.functions.derived import os_version_for
from vitrine.operators import clean, insights, modeling, profile
from vitrine.plans import analysis
from vitrine.schema import VARIANT_SCHEMA

PHONE = {"name": "A", "category": "Phone", "warranty_months": 12, "rating": 4.0, "review_count": 1, "url": "u", "color": "Red", "price": 100,
         "old_price": None, "os": "Android 14", "cpu": "Chip (4 nm) 2x3.0 GHz", "ram_gb": 8.0, "storage_gb": 128.0, "battery_mah": 5000.0,
         "design": None, "brand": "X", "is_used": False, "screen_inches": 6.0, "refresh_hz": 120.0, "brightness_nits": 1000.0,
         "panel_type": "OLED", "sim_count": 2, "battery_type": "Li-Po", "charging_watts": 30.0, "rear_camera_mp": [50.0, 8.0], "front_camera_mp": [10.0]}


def phones(spark, *changes: dict):
    return spark.createDataFrame([tuple((PHONE | c)[f.name] for f in VARIANT_SCHEMA.fields) for c in changes], VARIANT_SCHEMA)


def test_os_versions_by_family(spark):
    df = spark.createDataFrame([("Android 14",), ("iOS 17",), ("Khác",), (None,)], "os string")
    got = [tuple(r) for r in df.select(os_version_for("os", "Android"), os_version_for("os", "iOS")).collect()]
    assert got == [(14, 0), (0, 17), (0, 0), (0, 0)]


def test_schema_summary(spark):
    df = spark.createDataFrame([(1, None), (None, None), (2, ["x"])], "a int, b array<string>")
    assert [tuple(r) for r in profile.schema_summary(df).orderBy("position").collect()] == [("a", 1, "int", 2, 3), ("b", 2, "array<string>", 1, 3)]


def test_sparse_columns_go_beyond_half(spark):
    df = spark.createDataFrame([(1, None, None), (1, 2, None), (None, None, 3), (1, 2, None)], "a int, half int, sparse int")
    report, cleaned = clean.drop_sparse_columns(df)
    assert [tuple(r) for r in report.collect()] == [("a", 25.0, False), ("half", 50.0, False), ("sparse", 75.0, True)]
    assert cleaned.columns == ["a", "half"]


def test_rare_brands_by_count_then_share(spark):
    sizes = {"big": 180, "Big ": 10, "ten": 10, "nine": 9, "one": 1}
    df = spark.createDataFrame([(b,) for b, n in sizes.items() for _ in range(n)] + [(None,)], "brand string")
    got = {r.canonical_brand: tuple(r)[1:] for r in clean.lump_rare_brands(df).collect()}
    # 210 branded rows: ten has 4.8 percent, and so has what was grouped.
    assert got == {"Big": (190, "Big", "Big"), "Ten": (10, "Ten", "Other"), "Nine": (9, "Other", "Other"), "One": (1, "Other", "Other")}


def test_cleaned_table_by_hand(spark):
    rows = [{"color": None, "old_price": 120, "ram_gb": None, "brand": "x y"}, {"price": None, "old_price": 90, "brand": "x y"}] + [
        {"name": f"n{i}", "old_price": 100, "brand": "x y"} for i in range(8)] + [{"brand": "rare", "price": None, "refresh_hz": 60.0}] * 2
    out = clean.clean_variant_table(phones(spark, *rows)).collect()
    assert len(out) == 11  # one row was there twice
    first = next(r for r in out if r.old_price == 120)
    assert first.color == clean.FILL_LABELS["color"] and first.ram_gb == 8.0
    assert next(r for r in out if r.old_price == 90).price == 90
    rare = next(r for r in out if r.refresh_hz == 60.0)
    assert (rare.brand, rare.price, rare.old_price) == ("Other", -1, -1)
    assert sum(r.brand == "X_Y" for r in out) == 10


def test_sample_is_repeatable_and_from_the_table(spark):
    df = spark.range(500).withColumn("x", F.col("id") % 7)
    picked = [tuple(r) for r in insights.preview_sample(df, 20).collect()]
    assert len(set(picked)) == 20 and all(x == i % 7 for i, x in picked)
    assert sorted(picked) == sorted(tuple(r) for r in insights.preview_sample(df.repartition(9), 20).collect())
    assert sorted(picked) != sorted(tuple(r) for r in insights.preview_sample(df, 20, seed=1).collect())


@pytest.fixture
def priced_by_ram(spark, tmp_path) -> str:
    """Price follows RAM exactly, falls with battery, and nothing else varies but the name."""
    rows = [{"name": f"n{i}", "url": f"u{i}", "ram_gb": float(i % 8), "battery_mah": 5000.0 - 10 * (i % 8), "price": 1000 * (i % 8 + 1)} for i in range(160)]
    phones(spark, *rows).write.parquet(f"{tmp_path}/phone_variants.parquet")
    return str(tmp_path)


def test_price_drivers_in_order(spark, priced_by_ram):
    got = {r["feature"]: (r.r, r["rank"]) for r in analysis.price_drivers(spark, priced_by_ram).collect()}
    assert got["ram_gb"] == (pytest.approx(1), 1) and got["battery_mah"] == (pytest.approx(-1), 2)
    assert all(r is None for f, (r, _) in got.items() if f not in ("ram_gb", "battery_mah"))


def test_models_are_compared_on_one_split(spark, priced_by_ram, monkeypatch):
    monkeypatch.setitem(modeling.MODELS, "boosted_trees", lambda: modeling.GBTRegressor(maxIter=3, maxDepth=3, seed=1))
    monkeypatch.setitem(modeling.MODELS, "random_forest", lambda: modeling.RandomForestRegressor(numTrees=3, maxDepth=4, featureSubsetStrategy="all", seed=1))
    got = {r.model: r for r in analysis.model_comparison(spark, priced_by_ram).collect()}
    assert set(got) == {"boosted_trees", "decision_tree", "random_forest"} and len({r.n_test for r in got.values()}) == 1
    # A full-depth tree learns a price that depends on one column without error.
    assert (got["decision_tree"].mae, got["decision_tree"].mse, got["decision_tree"].r2) == (0.0, 0.0, 1.0)
    assert all(r.r2 > 0.8 for r in got.values())


def test_predictions_outlive_models_and_cached_rows(spark, priced_by_ram, monkeypatch):
    monkeypatch.setitem(modeling.MODELS, "boosted_trees", lambda: modeling.GBTRegressor(maxIter=3, maxDepth=3, seed=1))
    held = set(spark.sparkContext._jsc.getPersistentRDDs())
    predicted = analysis.predict_price(spark, priced_by_ram)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= held
    plan = predicted._jdf.queryExecution().optimizedPlan().toString()
    assert "UDF" not in plan and "InMemoryRelation" not in plan  # nothing is scored again when read
    assert {r["model"] for r in predicted.collect()} == set(modeling.MODELS)


def test_training_partitions_follow_the_rows():
    assert [modeling.training_partitions(n) for n in (0, 2048, 2049, 10**5, 10**8)] == [1, 1, 2, 8, 500]
