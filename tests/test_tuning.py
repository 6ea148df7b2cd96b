"""Tuning of the price model: parts that share no phone, an honest choice, a saved model."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from vitrine.operators import modeling
from vitrine.plans.variant_reports import variants


def test_names_are_dealt_whole_and_evenly(spark):
    rows = spark.range(9000).select((F.col("id") % 3000).cast("string").alias("name"), "id")
    dealt = modeling.dealt_by_name(rows)
    again = modeling.dealt_by_name(rows.repartition(5))
    assert dealt.exceptAll(again).isEmpty()
    parts = dealt.groupBy("part").agg(F.countDistinct("name").alias("names"), F.count("*").alias("rows")).collect()
    assert {r["part"] for r in parts} == set(modeling.PARTS)
    assert sum(r["names"] for r in parts) == 3000
    assert all(abs(r["names"] - 1000) <= 3 * math.sqrt(2 * 3000 / 9) for r in parts)


def test_best_depth_is_trained_again_and_saved(spark, sf01, tmp_path, monkeypatch):
    monkeypatch.setitem(modeling.MODELS, "boosted_trees", lambda: GBTRegressor(maxIter=3, seed=1))
    df, path = variants(spark, sf01), f"{tmp_path}/model"
    found = modeling.tune_price_model(df, path, depths=(3, 1))
    assert [r["max_depth"] for r in found] == [1, 3]
    best, = (r for r in found if r["chosen"])
    assert best["validation_mae"] == min(r["validation_mae"] for r in found)
    assert all((r["test_mae"] is None) != r["chosen"] for r in found)

    rows = modeling.dealt_by_name(modeling.model_inputs(df))
    test = PipelineModel.load(path).transform(rows.where("part = 'test'")).select("price", "prediction").collect()
    assert len(test) == best["n_test"] and best["n_training"] + best["n_validation"] + best["n_test"] == rows.count()
    assert best["test_mae"] == pytest.approx(sum(abs(r.price - max(r.prediction, 0)) for r in test) / len(test))
    # The choice is made by models that have seen the training part only.
    train = modeling.encoder().fit(rows.where("part != 'test'")).transform(rows)
    alone = modeling.regressor(spark, "boosted_trees").setMaxDepth(best["max_depth"]).fit(train.where("part = 'training'"))
    assert modeling.errors(alone, train.where("part = 'validation'"))["mae"] == pytest.approx(best["validation_mae"])


def test_nothing_to_train_on(spark, sf01, tmp_path):
    with pytest.raises(ValueError, match="no complete rows"):
        modeling.tune_price_model(variants(spark, sf01).limit(0), f"{tmp_path}/model")
