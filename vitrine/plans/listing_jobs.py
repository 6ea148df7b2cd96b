"""Jobs over the listing topic (``listing_messages``): decode, parse, normalize."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog, insights
from ..operators import normalize as N
from ..session import output_path
from ..sources import messages as M
from ..sources.scratch import Scratch
from ..sources.tables import read_table, spread

MESSAGES = "listing_messages"


def folder_key(folder: str) -> str:
    """A short stable name for an input folder, used to keep outputs apart."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MESSAGES)


def messages_for_parsing(spark: SparkSession, folder: str) -> DataFrame:
    """The message log, spread over the cores when the scan is narrow."""
    return spread(messages(spark, folder))


def decode_listing_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message decoded into the eight raw listing fields (copies kept)."""
    return M.decode_listing_messages(messages(spark, folder))


def decoded_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages whose value is a JSON object."""
    dec = M.decode_listing_messages(messages_for_parsing(spark, folder), keep=("msg_id",), with_flag=True)
    return dec.filter("is_object").drop("is_object")


def _per_message(spark: SparkSession, folder: str, group: str, columns: list[str]) -> DataFrame:
    # Parse first, then drop redelivered copies by msg_id: the shuffle carries
    # only the few parsed columns, not the raw JSON text.
    parsed = N.parse_listing_fields(decoded_objects(spark, folder), groups=(group,))
    return parsed.select("msg_id", *columns).dropDuplicates(["msg_id"])


def listing_header_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Brand, used flag, warranty months, rating and review count per message."""
    return _per_message(spark, folder, "header",
                        ["brand", "is_used", "warranty_months", "rating", "review_count"])


def listing_display_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Screen size, refresh rate, brightness and panel type per message."""
    return _per_message(spark, folder, "display",
                        ["screen_inches", "refresh_hz", "brightness_nits", "panel_type"])


def listing_battery_specs(spark: SparkSession, folder: str) -> DataFrame:
    """SIM count, battery chemistry, capacity and charging power per message."""
    return _per_message(spark, folder, "battery",
                        ["sim_count", "battery_type", "battery_mah", "charging_watts"])


def listing_camera_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Rear and front camera megapixels per message."""
    return _per_message(spark, folder, "camera", ["rear_camera_mp", "front_camera_mp"])


def listing_platform_specs(spark: SparkSession, folder: str) -> DataFrame:
    """OS, CPU, design and spec-sheet memory sizes per message."""
    return _per_message(spark, folder, "platform",
                        ["os", "cpu", "design", "spec_ram_gb", "spec_storage_gb"])


def listing_variant_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per message and variant option: colour, prices and memory sizes."""
    parsed = N.parse_listing_fields(decoded_objects(spark, folder), groups=("platform",))
    rows = N.explode_variants(parsed)
    return rows.select("msg_id", "variant_index", "color", "price", "old_price", "ram_gb",
                       "storage_gb").dropDuplicates(["msg_id", "variant_index"])


def normalized_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Variant rows of every message (lazy; not written)."""
    dec = M.decode_listing_messages(messages_for_parsing(spark, folder), keep=("msg_id",))
    return N.normalize_listings(dec)


def normalize_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The core job: every listing message -> typed variant rows, written as Parquet.

    The result is read back from the written table, which also cuts the lineage
    for whatever runs on it next.
    """
    out = output_path(spark, "variant_table", folder_key(folder))
    normalized_variants(spark, folder).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def top_models_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the raw messages, then rank the top models of the top brands.

    Both rankings read one small written table, so the messages are decoded once.
    """
    out = output_path(spark, "review_rows", folder_key(folder))
    insights.review_rows(normalized_variants(spark, folder)).write.mode("overwrite").parquet(out)
    return insights.top_models_of_top_brands(spark.read.parquet(out))


def current_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The shop's catalogue now: variant rows of each product's newest listing, written as
    a table that replaces the earlier one."""
    out = output_path(spark, "current_catalog", folder_key(folder))
    decoded = M.decode_listing_messages(messages_for_parsing(spark, folder))
    catalog.current_catalog(decoded).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def listing_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every price change of each product option, in order of publication."""
    return catalog.price_history(M.decode_listing_messages(messages_for_parsing(spark, folder)))


def _kept_listings(spark: SparkSession, folder: str) -> DataFrame:
    """What the reports on prices over time need of every message, decoded once."""
    decoded = M.decode_listing_messages(messages_for_parsing(spark, folder))
    return Scratch(spark, "price-reports").save(decoded.select("msg_id", "published_at", "name", "category", "url", "variants"), "listings")


def check_discounts(spark: SparkSession, folder: str) -> DataFrame:
    """Is each advertised discount a good price, compared with the 30 days before?"""
    return catalog.discount_checks(_kept_listings(spark, folder))


def brand_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """How each brand's prices move from week to week, like for like."""
    return catalog.brand_price_index(_kept_listings(spark, folder))
