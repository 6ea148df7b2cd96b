"""Price models with Spark MLlib: split, fit, predict, score and compare.

Training is MLlib's distributed tree induction (per-node split statistics are
aggregated across partitions); only the fitted trees reach the driver.  A tree of full
depth is as large as its training rows, so to be scored such trees are grown in ``forest``,
which gathers them nowhere.
"""

from __future__ import annotations

import time
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor,
                                   RandomForestRegressor)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from ..sources.scratch import Scratch
from .features import NUMERIC_PREDICTORS, ONE_HOT, modelling_rows, numeric_predictors
from .forest import every_row_once, forest_predictions

TEST_FRACTION = 1.0 / 3.0
SEED = 42
# MLlib's deepest allowed tree stands in for "grow to full depth".
MAX_TREE_DEPTH = 30
# Session settings: memory for split statistics in each running task (more of it grows more
# nodes per pass, so deep trees need fewer passes), and the partitions of the training rows.
TREE_MEMORY_CONF, TREE_MEMORY_MB = "vitrine.training.memory.mb", 512
TRAINING_PARTITIONS_CONF = "vitrine.training.partitions"


def training_partitions(rows: int) -> int:
    """How many partitions so many training rows take: up to 8 for a small table, so that each
    has work, and one per 200,000 rows of a large one."""
    return max(1, min(8, -(-rows // 2048)), -(-rows // 200_000))


def unit_hash(columns: list[str], seed: int) -> Column:
    """A number in [0, 1) fixed by the given values and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / F.lit(9.223372036854775807e18)


def train_test_split(df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED,
                     columns: list[str] | None = None) -> DataFrame:
    """Adds ``is_test``: a seeded hash of the row's values below ``test_fraction``.

    The split depends only on values and seed, not on partitioning or order.
    """
    cols = columns or df.columns
    return df.withColumn("is_test", unit_hash(cols, seed) < F.lit(test_fraction))


def product_holdout_split(df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
                          ) -> DataFrame:
    """Adds ``is_test`` per product (url, else name), so no product straddles the split."""
    product = F.coalesce(F.concat(F.lit("u:"), F.col("url")), F.concat(F.lit("n:"), F.col("name")))
    h = F.xxhash64(F.lit(seed), product).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double")
    return df.withColumn("is_test", h / F.lit(9.223372036854775807e18) < F.lit(test_fraction))


MODELS = {
    # Squared-error boosting: 100 trees of depth 6, learning rate 0.3.
    "boosted_trees": lambda: GBTRegressor(maxIter=100, maxDepth=6, stepSize=0.3, lossType="squared",
                                          maxBins=64, seed=SEED),
    # One tree grown as deep as MLlib allows, to be saved.
    "decision_tree": lambda: DecisionTreeRegressor(maxDepth=MAX_TREE_DEPTH, maxBins=64, seed=SEED, cacheNodeIds=True),
    # 100 bootstrapped full-depth trees, every feature considered at each split, to be saved:
    # all their nodes pass through the driver.
    "random_forest": lambda: RandomForestRegressor(numTrees=100, maxDepth=MAX_TREE_DEPTH, maxBins=64,
                                                   featureSubsetStrategy="all", bootstrap=True,
                                                   subsamplingRate=1.0, seed=SEED, cacheNodeIds=True),
}


# How the models of full depth are grown where they are only scored.
FULL_DEPTH = {"decision_tree": {"trees": 1, "weights": every_row_once}, "random_forest": {"trees": 100}}


def regressor(spark: SparkSession, model: str):
    return MODELS[model]().setLabelCol("price").setFeaturesCol("features").setMaxMemoryInMB(
        int(spark.conf.get(TREE_MEMORY_CONF, str(TREE_MEMORY_MB))))


def encoder() -> Pipeline:
    """Numeric predictors and one-hot categories as one sparse vector, however many brands
    there are.  A missing or unknown category has no mark."""
    codes, marks = [f"{c}_code" for c in ONE_HOT], [f"{c}_marks" for c in ONE_HOT]
    return Pipeline(stages=[
        StringIndexer(inputCols=ONE_HOT, outputCols=codes, stringOrderType="alphabetAsc", handleInvalid="keep"),
        OneHotEncoder(inputCols=codes, outputCols=marks),
        VectorAssembler(inputCols=[*NUMERIC_PREDICTORS, *marks], outputCol="features")])


def in_fixed_order(rows: DataFrame) -> DataFrame:
    """The rows in partitions and an order that follow from their values alone.

    Bootstrap samples are drawn by position, so a forest is repeatable only if positions
    are.  The number of partitions follows from the number of rows, not from the cores;
    ``vitrine.training.partitions`` sets another.
    """
    partitions = rows.sparkSession.conf.get(TRAINING_PARTITIONS_CONF, None) or training_partitions(rows.count())
    return rows.repartition(int(partitions), *rows.columns).sortWithinPartitions(*rows.columns)


def model_inputs(variants: DataFrame) -> DataFrame:
    """Price, predictors and categories of every complete row, in a fixed order."""
    return in_fixed_order(numeric_predictors(modelling_rows(variants), "name", "price", *ONE_HOT))


def fit_and_score(split: DataFrame, model: str, max_train_rows: int | None = None) -> tuple[dict, DataFrame]:
    """Train one model on the training rows of ``split`` (encoded, with ``is_test``); score
    floored predictions on the test rows.

    ``max_train_rows`` bounds the training rows to those with the smallest hashes; without
    it all are used.  Returns the metrics row (as a dict) and the (model, actual,
    predicted) rows.
    """
    train = split.filter(~F.col("is_test"))
    if max_train_rows is not None:
        picked = [c for c in train.columns if c not in ("features", "predictors")]
        train = train.orderBy(F.xxhash64(*picked), *picked).limit(max_train_rows)
    start = time.perf_counter()
    if model in FULL_DEPTH:
        # Branches are applied where they grow, so this time includes the predictions.
        rows = train.unionByName(split.filter("is_test")).select(F.col("price").alias("label"), F.col("is_test").alias("sought"), "predictors")
        scored = forest_predictions(rows, len(NUMERIC_PREDICTORS), Scratch(split.sparkSession, model), **FULL_DEPTH[model]).withColumnRenamed("label", "price")
    else:
        scored = regressor(split.sparkSession, model).fit(train).transform(split.filter("is_test"))
    fit_seconds = time.perf_counter() - start
    pred = scored.select(
        F.lit(model).alias("model"), F.col("price").cast("bigint").alias("actual"),
        F.greatest(F.coalesce(F.col("prediction"), F.lit(0.0)), F.lit(0.0)).alias("predicted"))
    if model not in FULL_DEPTH:
        # Written like the others' predictions, so that the model needn't be kept for them.
        pred = Scratch(split.sparkSession, model).save(pred, "predictions")
    m = metrics(pred).first().asDict()
    m.update(model=model, n_train=train.count(), fit_seconds=fit_seconds)
    return m, pred


def split_inputs(variants: DataFrame) -> DataFrame:
    """Encoded modelling rows with ``is_test``, ready for ``fit_and_score``."""
    rows = train_test_split(model_inputs(variants))
    predictors = F.array(*[F.col(c).cast("double") for c in [*NUMERIC_PREDICTORS, *(f"{c}_code" for c in ONE_HOT)]])
    return encoder().fit(rows).transform(rows).select("name", "price", "is_test", "features", predictors.alias("predictors"))


#: Values a listing must have to be priced; the model has seen no row without them.
NEEDED_TO_PRICE = ["rating", "review_count", "ram_gb", "storage_gb", "battery_mah", "brand", "screen_inches",
                   "refresh_hz", "panel_type", "sim_count", "battery_type", "charging_watts"]


def save_price_model(variants: DataFrame, path: str, model: str = "boosted_trees") -> None:
    """Train a price model on all modelling rows and save it with its encoding to ``path``."""
    rows = model_inputs(variants).persist()
    encoding = encoder().fit(rows)
    fitted = regressor(variants.sparkSession, model).fit(encoding.transform(rows))
    PipelineModel(stages=[*encoding.stages, fitted]).write().overwrite().save(path)
    rows.unpersist()


PARTS = ["training", "validation", "test"]


def dealt_by_name(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Adds ``part``: training, validation or test, about a third of the names each.

    All rows of a name share its part, which follows from the name and the seed alone.
    """
    part = F.pmod(F.xxhash64(F.lit(seed), "name"), F.lit(len(PARTS))).cast("int")
    return rows.withColumn("part", F.array(*map(F.lit, PARTS))[part])


def errors(fitted, rows: DataFrame) -> dict:
    """n_test, MAE, MSE and R^2 of a fitted model's floored predictions."""
    return metrics(fitted.transform(rows).select(
        F.col("price").alias("actual"), F.greatest("prediction", F.lit(0.0)).alias("predicted"))).first().asDict()


def tune_price_model(variants: DataFrame, path: str, depths: tuple[int, ...] = (4, 6, 8)) -> list[dict]:
    """Choose the depth of the boosted trees on phones they haven't seen, and save the best
    model with its encoding to ``path``, where ``price_listings`` finds it.

    One model per depth is trained on the training part, all at the same time, and scored on
    the validation part.  The best depth, at a tie the smallest, is trained again on both
    parts and scored on the test part, which had no say in the choice.  Without validation
    rows the smallest depth is taken; without training rows there is an error.
    """
    spark = variants.sparkSession
    rows = dealt_by_name(model_inputs(variants)).persist()
    try:
        sizes = {r["part"]: r["count"] for r in rows.groupBy("part").count().collect()}
        if not sizes.get("training"):
            raise ValueError("no complete rows to train a price model on")
        encoding = encoder().fit(rows.where("part != 'test'"))
        encoded = encoding.transform(rows)
        training, validation, test = (encoded.where(F.col("part") == part) for part in PARTS)

        def fit(depth: int, train: DataFrame):
            return regressor(spark, "boosted_trees").setMaxDepth(depth).fit(train)

        depths = tuple(sorted(depths))
        with ThreadPool(len(depths)) as pool:
            found = pool.map(inheritable_thread_target(spark)(lambda depth: errors(fit(depth, training), validation)["mae"]), depths)
        best = min(zip(depths, found), key=lambda x: float("inf") if x[1] is None else x[1])[0]
        final = fit(best, encoded.where("part != 'test'"))
        PipelineModel(stages=[*encoding.stages, final]).write().overwrite().save(path)
        unseen = errors(final, test)
    finally:
        rows.unpersist()
    return [{"max_depth": depth, **{f"n_{part}": sizes.get(part, 0) for part in PARTS}, "validation_mae": mae,
             "chosen": depth == best, "test_mae": unseen["mae"] if depth == best else None,
             "test_r2": unseen["r2"] if depth == best else None} for depth, mae in zip(depths, found)]


def price_listings(listings: DataFrame, path: str) -> DataFrame:
    """Predicted price, at least 0, of every variant row by the model saved at ``path``.

    Rows that lack a value the model needs get null.
    """
    keys = ("msg_id", "variant_index", "url", "price")
    complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in NEEDED_TO_PRICE])
    rows = numeric_predictors(listings, *keys, *ONE_HOT, complete.alias("complete"))
    # The encoder takes no nulls; what stands in for them is never reported.
    scored = PipelineModel.load(path).transform(rows.fillna(0, subset=NUMERIC_PREDICTORS))
    return scored.select(*keys, F.when(F.col("complete"), F.greatest("prediction", F.lit(0.0))).alias("predicted_price"))


def metrics(pred: DataFrame) -> DataFrame:
    """n_test, MAE, MSE and R^2 (SST around the test mean) of predicted vs actual."""
    y, p = F.col("actual").cast("double"), F.col("predicted")
    agg = pred.agg(F.count(F.lit(1)).alias("n_test"), F.avg(F.abs(y - p)).alias("mae"),
                   F.avg((y - p) * (y - p)).alias("mse"), F.var_pop(y).alias("vy"))
    return agg.select("n_test", "mae", "mse",
                      F.when(F.col("vy") > 0, 1 - F.col("mse") / F.col("vy")).alias("r2"))
