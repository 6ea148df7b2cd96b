"""Column layouts shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Keys of one listing object on the wire (shop field names, in Vietnamese), with
# the short column name each one is decoded into.
WIRE_KEYS = {
    "Tên sản phẩm": "name",
    "Loại điện thoại": "category",
    "Màu sắc - Phiên bản bộ nhớ - Giá tương ứng": "variants",
    "Thời gian bảo hành": "warranty",
    "Thông số kỹ thuật": "specs",
    "Đánh giá": "rating",
    "Số lượt đánh giá và hỏi đáp": "review_count",
    "Đường dẫn": "url",
}

RAW_LISTING_FIELDS = list(WIRE_KEYS.values())

# The wire schema: every field is text except the variant list, a list of
# [colour, memory label, price text, old price text] lists.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField(
            key,
            T.ArrayType(T.ArrayType(T.StringType()))
            if short == "variants"
            else T.StringType(),
        )
        for key, short in WIRE_KEYS.items()
    ]
)

RAW_LISTING_SCHEMA = T.StructType(
    [
        T.StructField(
            short,
            T.ArrayType(T.ArrayType(T.StringType()))
            if short == "variants"
            else T.StringType(),
        )
        for short in RAW_LISTING_FIELDS
    ]
)

# Spec-sheet keys read by the normalizer (each carries its trailing colon).
SPEC_SCREEN = "Màn hình:"
SPEC_OS = "Hệ điều hành:"
SPEC_REAR_CAMERA = "Camera sau:"
SPEC_FRONT_CAMERA = "Camera trước:"
SPEC_CPU = "CPU:"
SPEC_RAM = "RAM:"
SPEC_STORAGE = "Bộ nhớ trong:"
SPEC_SIM = "Thẻ SIM:"
SPEC_BATTERY = "Dung lượng pin:"
SPEC_DESIGN = "Thiết kế:"

VARIANT_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("warranty_months", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("old_price", T.LongType()),
        T.StructField("os", T.StringType()),
        T.StructField("cpu", T.StringType()),
        T.StructField("ram_gb", T.DoubleType()),
        T.StructField("storage_gb", T.DoubleType()),
        T.StructField("battery_mah", T.DoubleType()),
        T.StructField("design", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("is_used", T.BooleanType()),
        T.StructField("screen_inches", T.DoubleType()),
        T.StructField("refresh_hz", T.DoubleType()),
        T.StructField("brightness_nits", T.DoubleType()),
        T.StructField("panel_type", T.StringType()),
        T.StructField("sim_count", T.IntegerType()),
        T.StructField("battery_type", T.StringType()),
        T.StructField("charging_watts", T.DoubleType()),
        T.StructField("rear_camera_mp", T.ArrayType(T.DoubleType())),
        T.StructField("front_camera_mp", T.ArrayType(T.DoubleType())),
    ]
)

VARIANT_COLUMNS = [f.name for f in VARIANT_SCHEMA.fields]

# Columns the analysis treats as categories (booleans as text).
CATEGORICAL_COLUMNS = [
    "category", "color", "os", "cpu", "design", "brand", "panel_type",
    "battery_type", "is_used",
]

NUMERIC_COLUMNS = [
    "warranty_months", "rating", "review_count", "price", "old_price", "ram_gb",
    "storage_gb", "battery_mah", "screen_inches", "refresh_hz", "brightness_nits",
    "sim_count", "charging_watts",
]

CAMERA_COLUMNS = ["rear_camera_mp", "front_camera_mp"]

# Message log layout: the columns a listing topic delivers.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)
