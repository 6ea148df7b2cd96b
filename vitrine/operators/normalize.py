"""The core job: raw listings -> typed variant table.

Product-level fields (header text and the spec sheet) are parsed once per
listing, and the variant list is exploded last, so each parser runs once per
product rather than once per variant.  Everything is a native expression: the
plan holds no Python UDF, and the whole chain is one map-only stage with no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import attributes as A
from ..sources.messages import strict_object
from ..schema import (SPEC_BATTERY, SPEC_CPU, SPEC_DESIGN, SPEC_FRONT_CAMERA, SPEC_OS,
                      SPEC_RAM, SPEC_REAR_CAMERA, SPEC_SCREEN, SPEC_SIM, SPEC_STORAGE,
                      VARIANT_COLUMNS)

# Listings that are not phones: an electric car sold under a phone name and two
# non-phone categories.
EXCLUDED_NAMES = ["Điện thoại Xiaomi SU7 (Ô tô điện chạy 800km/1 lần sạc)"]
EXCLUDED_CATEGORIES = ["Apple Watch", "Máy Chơi Game PC"]

# The spec-sheet keys the normalizer reads, with the field each one feeds.
SPEC_FIELDS = {
    SPEC_SCREEN: "screen",
    SPEC_OS: "os",
    SPEC_REAR_CAMERA: "rear_camera",
    SPEC_FRONT_CAMERA: "front_camera",
    SPEC_CPU: "cpu",
    SPEC_RAM: "ram",
    SPEC_STORAGE: "storage",
    SPEC_SIM: "sim",
    SPEC_BATTERY: "battery",
    SPEC_DESIGN: "design",
}

# Decoding only these keys into a struct (rather than the whole sheet into a map)
# keeps the work per row small; a repeated key keeps its last value.
SPEC_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in SPEC_FIELDS])


def spec_values(specs: Column | str) -> Column:
    """Struct of the ten spec-sheet values read from the spec JSON text.

    Unreadable text or an absent key gives null for that value.
    """
    s = F.col(specs) if isinstance(specs, str) else specs
    return F.get(strict_object(s, SPEC_SCHEMA), 0)["data"]


def spec(key: str) -> Column:
    """One spec value from the ``_spec`` struct added by ``with_specs``."""
    return F.col("_spec").getField(key)


def with_specs(listings: DataFrame) -> DataFrame:
    return listings.withColumn("_spec", spec_values("specs"))


def exclude_non_phones(listings: DataFrame) -> DataFrame:
    """Keep listings with a name and category that are not on the exclusion lists."""
    return listings.filter(
        F.col("name").isNotNull()
        & F.col("category").isNotNull()
        & ~F.col("name").isin(EXCLUDED_NAMES)
        & ~F.col("category").isin(EXCLUDED_CATEGORIES)
    )


def header_columns() -> dict[str, Column]:
    """Brand, used flag, warranty, rating and review count from the header text."""
    return {
        "brand": A.parse_brand("name"),
        "is_used": A.parse_used_flag("name", "category"),
        "warranty_months": F.coalesce(A.parse_warranty("warranty"), F.lit(0)),
        "rating": A.parse_rating("rating"),
        "review_count": A.parse_review_count("review_count"),
    }


def display_columns() -> dict[str, Column]:
    s = spec(SPEC_SCREEN)
    return {
        "screen_inches": A.parse_screen_inches(s),
        "refresh_hz": A.parse_refresh_rate(s),
        "brightness_nits": A.parse_brightness(s),
        "panel_type": A.parse_panel_type(s),
    }


def battery_columns() -> dict[str, Column]:
    sim, bat = spec(SPEC_SIM), spec(SPEC_BATTERY)
    return {
        "sim_count": A.parse_sim_count(sim),
        "battery_type": A.parse_battery_type(bat),
        "battery_mah": A.parse_battery_capacity(bat),
        "charging_watts": A.parse_charging_power(bat),
    }


def camera_columns() -> dict[str, Column]:
    return {
        "rear_camera_mp": A.parse_camera_mp(spec(SPEC_REAR_CAMERA)),
        "front_camera_mp": A.parse_camera_mp(spec(SPEC_FRONT_CAMERA)),
    }


def platform_columns() -> dict[str, Column]:
    return {
        "os": A.parse_os(spec(SPEC_OS)),
        "cpu": spec(SPEC_CPU),
        "design": spec(SPEC_DESIGN),
        "spec_ram_gb": A.parse_ram(spec(SPEC_RAM)),
        "spec_storage_gb": A.parse_storage(spec(SPEC_STORAGE)),
    }


def parse_listing_fields(listings: DataFrame, groups: tuple[str, ...] = (
        "header", "display", "battery", "camera", "platform")) -> DataFrame:
    """Add the parsed product-level attribute groups to decoded listings."""
    builders = {
        "header": header_columns, "display": display_columns, "battery": battery_columns,
        "camera": camera_columns, "platform": platform_columns,
    }
    cols: dict[str, Column] = {}
    for g in groups:
        cols.update(builders[g]())
    return with_specs(listings).withColumns(cols).drop("_spec")


def explode_variants(listings: DataFrame, prefer_variant: bool = False) -> DataFrame:
    """One row per element of the variant list, with colour, prices and memory.

    Needs ``spec_ram_gb`` and ``spec_storage_gb`` (from the platform group).  A null
    or empty list gives no rows.  Spec-sheet memory wins over the option label
    unless ``prefer_variant`` is set.
    """
    exploded = listings.select("*", F.posexplode("variants").alias("variant_index", "_v"))
    v = F.col("_v")
    label = A.parse_memory_variant(F.get(v, 1))
    if prefer_variant:
        ram = F.coalesce(label.getField("ram_gb"), F.col("spec_ram_gb"))
        storage = F.coalesce(label.getField("storage_gb"), F.col("spec_storage_gb"))
    else:
        ram = F.coalesce(F.col("spec_ram_gb"), label.getField("ram_gb"))
        storage = F.coalesce(F.col("spec_storage_gb"), label.getField("storage_gb"))
    return exploded.withColumns({
        "variant_index": F.col("variant_index").cast("int"),
        "color": F.nullif(F.get(v, 0), F.lit("")),
        "price": A.parse_price(F.get(v, 2)),
        "old_price": A.parse_price(F.get(v, 3)),
        "ram_gb": ram,
        "storage_gb": storage,
    }).drop("_v")


def normalize_listings(decoded: DataFrame, key_columns: tuple[str, ...] = ("msg_id",),
                       prefer_variant: bool = False) -> DataFrame:
    """Decoded listings -> variant rows: key columns, ``variant_index`` and the 26 columns.

    Non-phones and listings without name or category are dropped; each kept
    listing gives one row per element of its variant list.
    """
    parsed = parse_listing_fields(exclude_non_phones(decoded))
    rows = explode_variants(parsed, prefer_variant=prefer_variant)
    return rows.select(*key_columns, "variant_index", *VARIANT_COLUMNS)
