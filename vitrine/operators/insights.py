"""Market questions over the variant table: rankings, shares and group means.

Rankings use ``row_number`` over a window with a bounded rank filter, which Spark
plans as a partial ``WindowGroupLimit`` inside every map task, so even a brand
holding a third of all rows ships only its top few candidates through the
shuffle.  Small lookup sides (ten brands) are joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.derived import (brand_canonical, color_family, cpu_family, design_tokens,
                                 os_family, os_version)
from .clean import fill_price_pair

# Lower-case marker of a used phone in a name (compared case-sensitively).
USED_NAME_MARKER = "cũ"


def review_rows(df: DataFrame) -> DataFrame:
    """Rows per (brand, name, review_count): all that the brand and model rankings need."""
    return df.groupBy("brand", "name", "review_count").agg(F.count(F.lit(1)).alias("rows"))


def top_brands_by_reviews(df: DataFrame, k: int = 10) -> DataFrame:
    """The k brands with the largest summed review count (ties by brand).

    A product's count is added once per variant row, or ``rows`` times in a table of
    ``review_rows``.  Aggregation is partial
    (map-side), so a dominant brand costs one row per task in the shuffle.
    """
    reviews = F.col("review_count") * F.col("rows") if "rows" in df.columns else F.col("review_count")
    totals = (df.filter(F.col("brand").isNotNull() & F.col("review_count").isNotNull())
              .groupBy("brand").agg(F.sum(reviews).cast("bigint").alias("total_reviews")))
    top = totals.orderBy(F.col("total_reviews").desc(), F.col("brand")).limit(k)
    # At most k rows remain, so a global ordering window is bounded.
    rank = F.row_number().over(Window.orderBy(F.col("total_reviews").desc(), F.col("brand")))
    return top.select(rank.cast("int").alias("brand_rank"), "brand", "total_reviews")


def review_triples(df: DataFrame) -> DataFrame:
    """Distinct (brand, name, review_count) with all three present."""
    return (df.select("brand", "name", "review_count")
            .dropna(subset=["brand", "name", "review_count"]).distinct())


def top_models_per_brand(df: DataFrame, k: int = 3) -> DataFrame:
    """The k most-reviewed models per brand: review count then name, both descending."""
    w = Window.partitionBy("brand").orderBy(F.col("review_count").desc(), F.col("name").desc())
    return (review_triples(df).withColumn("model_rank", F.row_number().over(w))
            .filter(F.col("model_rank") <= k)
            .select("brand", F.col("model_rank").cast("int"), "name", "review_count"))


def top_models_of_top_brands(df: DataFrame, brands: int = 10, models: int = 3) -> DataFrame:
    """Three most-reviewed models of each of the ten most-reviewed brands.

    The ten-row brand ranking is broadcast to prune candidates before the window.
    """
    top = top_brands_by_reviews(df, brands).select("brand_rank", "brand")
    cand = review_triples(df).join(F.broadcast(top), "brand", "inner")
    w = Window.partitionBy("brand").orderBy(F.col("review_count").desc(), F.col("name").desc())
    return (cand.withColumn("model_rank", F.row_number().over(w))
            .filter(F.col("model_rank") <= models)
            .select("brand_rank", "brand", F.col("model_rank").cast("int"), "name", "review_count")
            .orderBy("brand_rank", "model_rank"))


def price_status_counts(df: DataFrame) -> DataFrame:
    """Total, discounted (old > current) and negotiable (-1) rows after the pair fill."""
    filled = fill_price_pair(df.select("price", "old_price"))
    return filled.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("old_price") > F.col("price")).alias("discounted"),
        F.count_if(F.col("old_price") == -1).alias("negotiable"),
    )


def os_breakdown(df: DataFrame) -> DataFrame:
    """Rows per OS family and version with family totals, shares and version counts."""
    pairs = (df.filter(F.col("os").isNotNull())
             .groupBy(os_family("os").alias("family"), os_version("os").alias("version"))
             .agg(F.count(F.lit(1)).alias("rows")))
    # The aggregated table has one row per (family, version): tiny.
    fam = Window.partitionBy("family")
    allw = Window.partitionBy()
    return pairs.select(
        "family", "version", "rows",
        F.sum("rows").over(fam).cast("bigint").alias("family_rows"),
        F.count(F.lit(1)).over(fam).cast("bigint").alias("family_versions"),
        (F.sum("rows").over(fam) * 100.0 / F.sum("rows").over(allw)).alias("family_pct"),
    )


def used_share(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count_if(F.col("is_used")).alias("used"),
        F.count_if(~F.col("is_used")).alias("other"),
    ).select("used", "other",
             F.when((F.col("used") + F.col("other")) > 0,
                    F.col("used") * 100.0 / (F.col("used") + F.col("other"))).alias("used_pct"))


def _share(df: DataFrame, key, name: str) -> DataFrame:
    counts = df.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(name, "rows",
                         (F.col("rows") * 100.0 / F.sum("rows").over(Window.partitionBy())).alias("pct"))


def cpu_family_share(df: DataFrame) -> DataFrame:
    return _share(df, cpu_family("cpu"), "cpu_family")


def color_family_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(color_family("color").alias("color_family")).agg(F.count(F.lit(1)).alias("rows"))


def brand_canonical_counts(df: DataFrame) -> DataFrame:
    return (df.filter(F.col("brand").isNotNull()).groupBy("brand")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("brand", brand_canonical("brand").alias("canonical_brand"), "rows"))


def with_discount(df: DataFrame) -> DataFrame:
    """Rows with both prices and a review count, with discount and has_discount."""
    return (df.filter(F.col("price").isNotNull() & F.col("old_price").isNotNull()
                      & F.col("review_count").isNotNull())
            .withColumn("discount", F.col("old_price") - F.col("price"))
            .withColumn("has_discount", F.col("discount") > 0))


def reviews_by_discount(df: DataFrame) -> DataFrame:
    return with_discount(df).groupBy("has_discount").agg(
        F.avg("review_count").alias("mean_reviews"), F.count(F.lit(1)).alias("rows"))


def rating_by_warranty(df: DataFrame) -> DataFrame:
    return (df.filter(F.col("warranty_months").isNotNull() & F.col("rating").isNotNull())
            .groupBy("warranty_months")
            .agg(F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("rows")))


def design_token_counts(df: DataFrame) -> DataFrame:
    """Occurrences of each design feature token over all rows (repeats counted)."""
    return (df.filter(F.col("design").isNotNull())
            .select(F.explode(design_tokens("design")).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("occurrences")))


def brand_price(df: DataFrame, min_rows: int = 10, use_flag: bool = False) -> DataFrame:
    """Mean price per brand among phones not named used, for brands with > min_rows rows.

    By default a row is "used" when its name contains 'cũ' exactly (as the shop
    names used phones); ``use_flag`` uses ``is_used`` instead.
    """
    if use_flag:
        keep = ~F.coalesce(F.col("is_used"), F.lit(False))
    else:
        keep = ~F.coalesce(F.col("name").contains(USED_NAME_MARKER), F.lit(False))
    per = (df.filter(keep & F.col("brand").isNotNull() & F.col("price").isNotNull())
           .groupBy("brand").agg(F.avg("price").alias("mean_price"), F.count(F.lit(1)).alias("rows"))
           .filter(F.col("rows") > min_rows))
    # One row per brand: small.
    rank = F.row_number().over(Window.orderBy(F.col("mean_price").desc(), F.col("brand")))
    return per.select(rank.cast("int").alias("rank"), "brand", "mean_price", "rows")


def brand_reviews_per_product(df: DataFrame) -> DataFrame:
    """Brands by summed review count, every product counted once with its largest count.

    A product is its url, or its name where there is no url.
    """
    product = [F.col("url").isNull().alias("unlisted"), F.coalesce("url", "name").alias("product")]
    products = (df.filter(F.col("review_count").isNotNull()).groupBy("brand", *product)
                .agg(F.max("review_count").alias("reviews")))
    brands = products.groupBy("brand").agg(F.count(F.lit(1)).alias("products"),
                                           F.sum("reviews").alias("total_reviews"))
    # One row per brand: small.
    rank = F.row_number().over(Window.orderBy(F.col("total_reviews").desc(), F.col("brand")))
    return brands.select(rank.alias("brand_rank"), "brand", "products", "total_reviews")


def price_by_memory_tier(df: DataFrame) -> DataFrame:
    """Rows, mean and exact median price per brand, RAM and storage size.

    Equal prices are counted first, so a tier's median is found among its distinct prices.
    """
    tier = ["brand", "ram_gb", "storage_gb"]
    prices = df.dropna(subset=["price", "ram_gb", "storage_gb"]).groupBy(*tier, "price").agg(
        F.count(F.lit(1)).alias("rows"))
    total = F.sum(F.col("price").cast("decimal(38,0)") * F.col("rows")).cast("double")
    return prices.groupBy(*tier).agg(
        F.sum("rows").alias("variants"), (total / F.sum("rows")).alias("mean_price"),
        F.percentile("price", 0.5, F.col("rows")).alias("median_price"))


def discount_depth_by_brand(df: DataFrame) -> DataFrame:
    """Per brand: rows, discounted rows, their share and their mean discount in percent.

    Discounts off a price of zero or less have no percentage and stay out of the mean.
    """
    price, old = F.col("price"), F.col("old_price")
    depth = F.when((old > price) & (old > 0), 100.0 * (old - price) / old)
    return df.groupBy("brand").agg(
        F.count(F.lit(1)).alias("variants"), F.count_if(old > price).alias("discounted"),
        (100.0 * F.count_if(old > price) / F.count(F.lit(1))).alias("discounted_pct"),
        F.avg(depth).alias("mean_discount_pct"))


def preview_sample(df: DataFrame, n: int = 5, seed: int = 42) -> DataFrame:
    """A repeatable sample of n rows: the n smallest seeded hashes of whole rows.

    The top-n selection runs per task before one small merge (no full sort), and
    the choice depends only on row values and the seed.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return df.withColumn("_h", h).orderBy("_h").limit(n).drop("_h")
