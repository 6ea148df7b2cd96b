"""Statistics, price drivers and price models over the variant table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.derived import camera_total, value_text
from ..operators import features as FT
from ..operators import insights, modeling, stats
from ..operators.neighbours import nearest_points
from ..operators.profile import deduplicate
from ..session import output_path
from ..sources.files import publish_table
from .listing_jobs import current_catalog, folder_key
from .variant_reports import variants


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson matrix of price, battery, RAM, storage and screen size (pairwise complete)."""
    return stats.correlation_matrix(variants(spark, folder),
                                    ["price", "battery_mah", "ram_gb", "storage_gb", "screen_inches"])


def discount_review_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of discount amount and review count."""
    return stats.pair_correlation(insights.with_discount(variants(spark, folder)), "discount", "review_count")


def warranty_rating_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of warranty length and rating."""
    return stats.pair_correlation(variants(spark, folder), "warranty_months", "rating")


FITS = ["price~ram_gb", "price~storage_gb", "rating~warranty_months", "review_count~discount"]


def _fit_table(spark: SparkSession, folder: str) -> DataFrame:
    """(fit, x, y): the points of every regression line, named 'y~x'; only positive discounts."""
    discount = F.col("old_price") - F.col("price")
    x_of = {"discount": F.when(discount > 0, discount)}
    points = []
    for fit in FITS:
        y, x = fit.split("~")
        points.append(F.struct(F.lit(fit).alias("fit"), x_of.get(x, F.col(x)).cast("double").alias("x"),
                               F.col(y).cast("double").alias("y")))
    return variants(spark, folder).select(F.inline(F.array(*points)))


def linear_fits(spark: SparkSession, folder: str) -> DataFrame:
    """Regression lines: price on RAM and storage, reviews on discount, rating on warranty."""
    return stats.linear_fits(_fit_table(spark, folder), FITS)


def regression_bands(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of ``linear_fits`` with their 95% confidence bands, 100 points each."""
    return stats.regression_bands(_fit_table(spark, folder))


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers: price by RAM, price by storage, reviews by discount flag."""
    def value(plot: str, group: str, dtype: str, y: str):
        return F.struct(F.lit(plot).alias("plot"), value_text(group, dtype).alias("grp"), F.col(y).cast("double").alias("value"))

    v = variants(spark, folder).withColumn("has_discount", F.col("old_price") > F.col("price"))
    return stats.box_stats(v.select(F.inline(F.array(
        value("price_by_ram", "ram_gb", "double", "price"),
        value("price_by_storage", "storage_gb", "double", "price"),
        value("reviews_by_discount", "has_discount", "boolean", "review_count")))))


HIST_VARIABLES = ["warranty_months", "rating", "review_count", "battery_mah", "screen_inches",
                  "brightness_nits"]


def _variable_table(v: DataFrame, names: list[str], with_cameras: bool) -> DataFrame:
    cols = [F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("x")) for c in names]
    if with_cameras:
        cols += [F.struct(F.lit("rear_total").alias("variable"), camera_total("rear_camera_mp").alias("x")),
                 F.struct(F.lit("front_total").alias("variable"), camera_total("front_camera_mp").alias("x"))]
    main = v.select(F.inline(F.array(*cols)))
    disc = insights.with_discount(v).select(F.lit("discount").alias("variable"),
                                            F.col("discount").cast("double").alias("x"))
    return main.unionByName(disc)


def histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty-bin histograms of the main numeric attributes, camera totals and discount."""
    return stats.histograms(_variable_table(variants(spark, folder), HIST_VARIABLES, True), 30)


def density_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian density curves of warranty, battery, screen size and discount."""
    long = _variable_table(variants(spark, folder), ["warranty_months", "battery_mah", "screen_inches"],
                           False)
    return stats.density_curves(long, 200)


def cpu_score(spark: SparkSession, folder: str) -> DataFrame:
    """Processor score (total clock over process size) per distinct CPU of priced rows."""
    return FT.cpu_score(variants(spark, folder))


def spec_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fourteen specifications of every priced variant encoded as numbers."""
    return FT.spec_scores(variants(spark, folder))


def price_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Specifications ranked by signed correlation with price."""
    scores = FT.spec_scores(variants(spark, folder))
    r = stats.correlations_with(scores, "price", FT.SPEC_FEATURES).select(
        F.col("x").alias("feature"), "r")
    # Fourteen rows: ranking them in one partition is free.
    w = Window.orderBy(F.col("r").desc_nulls_last(), F.col("feature"))
    return r.select("feature", "r", F.row_number().over(w).alias("rank"))


def similar_phones(spark: SparkSession, folder: str) -> DataFrame:
    """For every phone the five others with the most similar specifications."""
    near = nearest_points(FT.spec_positions(variants(spark, folder)), 5)
    return near.select(F.col("id").alias("url"), F.col("rank").alias("similarity_rank"), F.col("other").alias("similar_url"), "distance")


def pairwise_density(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """2-D bin counts of every pair of encoded specifications and price."""
    scores = FT.spec_scores(variants(spark, folder))
    return stats.pairwise_density(scores, ["price", *FT.SPEC_FEATURES], bins)


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The price-modelling table with numeric predictors and indicator columns."""
    return FT.feature_table(variants(spark, folder))


def save_feature_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Save the price-modelling table for later training runs, replacing the earlier one,
    and read it back with its boolean columns gathered into ``indicators``."""
    target = target or output_path(spark, "feature_table", folder_key(folder))
    publish_table(FT.feature_table(variants(spark, folder)), target)
    return FT.gathered_indicators(spark.read.parquet(target)).withColumnsRenamed(
        {"rear_total": "rear_camera_total", "front_total": "front_camera_total", "Android": "android", "iOS": "ios"})


def price_current_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated price of every variant now in the shop, by the saved boosted-trees model."""
    path = output_path(spark, "price_model", folder_key(folder))
    modeling.save_price_model(variants(spark, folder), path)
    return modeling.price_listings(current_catalog(spark, folder), path)


def tune_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of boosted price models of three depths on unseen phones; the best one is saved."""
    found = modeling.tune_price_model(variants(spark, folder), output_path(spark, "tuned_price_model", folder_key(folder)))
    return spark.createDataFrame(
        [tuple(row.values()) for row in found],
        "max_depth int, n_training bigint, n_validation bigint, n_test bigint, validation_mae double, chosen boolean, "
        "test_mae double, test_r2 double").withColumnRenamed("n_training", "n_train")


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated variants with a seeded one-third test flag."""
    return modeling.train_test_split(deduplicate(variants(spark, folder)))


def product_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated variants split one third / two thirds by product."""
    return modeling.product_holdout_split(deduplicate(variants(spark, folder)))


def _fit(spark: SparkSession, folder: str, model: str) -> DataFrame:
    split = modeling.split_inputs(variants(spark, folder)).persist()
    m, _ = modeling.fit_and_score(split, model)
    split.unpersist()
    return spark.createDataFrame(
        [(m["model"], int(m["n_train"]), int(m["n_test"]), m["mae"], m["mse"], m["r2"], m["fit_seconds"])],
        "model string, n_train bigint, n_test bigint, mae double, mse double, r2 double, fit_seconds double")


def fit_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-boosted trees for price, scored on the held-out third."""
    return _fit(spark, folder, "boosted_trees")


def fit_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """One full-depth regression tree for price, scored on the held-out third."""
    return _fit(spark, folder, "decision_tree")


def fit_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """A 100-tree random forest for price, scored on the held-out third."""
    return _fit(spark, folder, "random_forest")


def _all_models(spark: SparkSession, folder: str) -> tuple[list[dict], list[DataFrame]]:
    split = modeling.split_inputs(variants(spark, folder)).persist()
    out = [modeling.fit_and_score(split, m) for m in modeling.MODELS]
    split.unpersist()
    return [m for m, _ in out], [p for _, p in out]


def predict_price(spark: SparkSession, folder: str) -> DataFrame:
    """Actual and floored predicted price of every held-out variant, per model."""
    _, preds = _all_models(spark, folder)
    return reduce(DataFrame.unionByName, preds)


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Fit time, MAE, MSE and R^2 of the three models on one shared split."""
    ms, _ = _all_models(spark, folder)
    return spark.createDataFrame(
        [(m["model"], int(m["n_test"]), m["fit_seconds"], m["mae"], m["mse"], m["r2"]) for m in ms],
        "model string, n_test bigint, fit_seconds double, mae double, mse double, r2 double")
