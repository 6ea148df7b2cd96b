"""Reports over the typed variant table (``phone_variants``): profile, clean, rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import clean, insights, profile
from ..schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, VARIANT_COLUMNS
from ..sources.tables import read_table

VARIANTS = "phone_variants"


def variants(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, VARIANTS).select(*VARIANT_COLUMNS)


def top_brands_by_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The ten brands with the most reviews summed over variant rows."""
    return insights.top_brands_by_reviews(variants(spark, folder))


def top_models_per_brand(spark: SparkSession, folder: str) -> DataFrame:
    """The three most-reviewed models of every brand."""
    return insights.top_models_per_brand(variants(spark, folder))


def top_models_of_top_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Three most-reviewed models of each of the ten most-reviewed brands."""
    return insights.top_models_of_top_brands(variants(spark, folder))


def price_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Total, discounted and negotiable-price variants after filling prices."""
    return insights.price_status_counts(variants(spark, folder))


def os_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per OS family and version with family totals and shares."""
    return insights.os_breakdown(variants(spark, folder))


def used_share(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of used phones."""
    return insights.used_share(variants(spark, folder))


def cpu_family_share(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and share per processor vendor family."""
    return insights.cpu_family_share(variants(spark, folder))


# How many of the most frequent values each key attribute reports.
TOP_K_LISTS = {"color": 5, "ram_gb": 5, "storage_gb": 5, "charging_watts": 10,
               "refresh_hz": 4, "design": 20}


def top_k_values(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent colours, memory sizes, chargers, refresh rates and designs."""
    return profile.top_k_values(variants(spark, folder), TOP_K_LISTS, lower_case=("design",))


def preview_sample(spark: SparkSession, folder: str, n: int = 5, seed: int = 42) -> DataFrame:
    """A repeatable sample of n variant rows."""
    return insights.preview_sample(variants(spark, folder), n, seed)


def color_family(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per colour family (first word of the colour, capitalized)."""
    return insights.color_family_counts(variants(spark, folder))


def brand_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical spelling and row count of every brand."""
    return insights.brand_canonical_counts(variants(spark, folder))


def lump_rare_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Brands grouped into Other by a 10-row floor, then a 5% share floor."""
    return clean.lump_rare_brands(variants(spark, folder))


def drop_sparse_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of the deduplicated table are more than half missing."""
    report, _ = clean.drop_sparse_columns(profile.deduplicate(variants(spark, folder)), 50.0)
    return report


def fill_constant_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Missing colour, CPU, panel and battery type filled with fixed labels."""
    return clean.fill_constant(variants(spark, folder))


def fill_price_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Each missing price filled from the other; both missing become -1."""
    return clean.fill_price_pair(variants(spark, folder))


def fill_memory_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Missing RAM and storage filled with each column's most frequent value."""
    return clean.fill_mode_independent(variants(spark, folder), ["ram_gb", "storage_gb"])


def fill_battery_top_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Missing battery capacity filled with the mean of its ten most frequent values."""
    return clean.fill_top_values_mean(variants(spark, folder), "battery_mah", 10)


def fill_charging_rarest(spark: SparkSession, folder: str) -> DataFrame:
    """Missing charging power filled with the least frequent charging value."""
    return clean.fill_rarest(variants(spark, folder), "charging_watts")


def fill_display_means(spark: SparkSession, folder: str) -> DataFrame:
    """Missing brightness and refresh rate filled with rounded means."""
    return clean.fill_mean(variants(spark, folder), {"brightness_nits": 2, "refresh_hz": 0})


def clean_variant_table(spark: SparkSession, folder: str) -> DataFrame:
    """The whole cleaning chain: deduplicate, drop sparse columns, fill, normalize."""
    return clean.clean_variant_table(variants(spark, folder))


def shape_check(spark: SparkSession, folder: str) -> DataFrame:
    """Size gate: at least 1,000 rows and 10 columns."""
    return profile.shape_check(variants(spark, folder))


def schema_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each column's position, type and present-value count."""
    return profile.schema_summary(variants(spark, folder))


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows and whole-row duplicates."""
    return profile.duplicate_count(variants(spark, folder))


def deduplicate_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct variant row once."""
    return profile.deduplicate(variants(spark, folder))


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and share per column, most missing first."""
    return profile.missing_profile(variants(spark, folder))


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing share, min, exact quartiles and max per numeric column."""
    return profile.numeric_profile(variants(spark, folder), NUMERIC_COLUMNS)


def numeric_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric profile with approximate quartiles of bounded memory."""
    return profile.numeric_profile(variants(spark, folder), NUMERIC_COLUMNS, approx=True, digits=None)


def categorical_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per categorical column and value: rows and share, missing share, distinct count."""
    return profile.categorical_profile(variants(spark, folder), CATEGORICAL_COLUMNS)


SCALAR_COLUMNS = [c for c in VARIANT_COLUMNS if c not in ("rear_camera_mp", "front_camera_mp")]


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency and rank of every present value of every scalar column."""
    return profile.value_counts(variants(spark, folder), SCALAR_COLUMNS)


def distinct_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values per column."""
    return profile.distinct_count_approx(variants(spark, folder))


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rows per brand and per panel type."""
    return profile.category_share(variants(spark, folder), ["brand", "panel_type"])


def center_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, median and quartiles of battery capacity and screen size."""
    return profile.center_stats(variants(spark, folder), ["battery_mah", "screen_inches"])


def reviews_by_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Mean review count of discounted and undiscounted variants."""
    return insights.reviews_by_discount(variants(spark, folder))


def rating_by_warranty(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per warranty length."""
    return insights.rating_by_warranty(variants(spark, folder))


def design_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each design feature token."""
    return insights.design_token_counts(variants(spark, folder))


def brand_price(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price per brand among phones not named used, brands above ten rows."""
    return insights.brand_price(variants(spark, folder))


def brand_reviews_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """All brands by review count, each product counted once."""
    return insights.brand_reviews_per_product(variants(spark, folder))


def price_by_memory_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and median price per brand, RAM and storage size."""
    return insights.price_by_memory_tier(variants(spark, folder))


def discount_depth_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """How often and how deeply each brand is discounted."""
    return insights.discount_depth_by_brand(variants(spark, folder))
