"""Parsers that turn free-text listing fields into typed attributes.

Each function maps a text Column to a typed Column.  Null text gives null (or the
documented default), and text without a match gives null: parsing never fails a
row.  Matching is on exact code points; no Unicode normalization is applied, so
decomposed (NFD) spellings do not match their composed forms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import DEC, INT, NUM, WS, all_matches, col_of, contains_text, first_match, \
    first_number, strip_leading_zeros, strip_ws

# Brand spellings the shop uses that differ from the brand's name: an upper-case
# spelling, a product line standing for its maker, and a two-word brand whose
# first word alone would be kept.
PHONE_PREFIX = "Điện thoại"
BRAND_EXACT_ALIASES = {"OPPO": "Oppo", "Thành": "Thành Hưng"}
BRAND_CONTAINS_ALIASES = {"Bkav": "Bphone"}

# Marker of a used ("cũ") phone in names and categories, compared lower-cased.
USED_MARKER = "cũ"

# Warranty spellings: a lone "30" means 30 days, i.e. one month; "6 + 12" is a
# 12-month plan; "12 + 12" is 24 months.
WARRANTY_DAYS_30 = "30"


def parse_brand(name: Column | str) -> Column:
    """Brand from a product name: the first word after removing the phone prefix.

    'Điện thoại Xiaomi Redmi 12C' -> 'Xiaomi'; 'OPPO Z9' -> 'Oppo'.
    """
    s = strip_ws(F.replace(col_of(name), F.lit(PHONE_PREFIX), F.lit("")))
    first = strip_ws(F.substring_index(s, " ", 1))
    out = F.when(first == F.lit("OPPO"), F.lit(BRAND_EXACT_ALIASES["OPPO"]))
    out = out.when(contains_text(first, "Bkav"), F.lit(BRAND_CONTAINS_ALIASES["Bkav"]))
    out = out.when(first == F.lit("Thành"), F.lit(BRAND_EXACT_ALIASES["Thành"]))
    return out.otherwise(first)


def is_used_text(c: Column | str) -> Column:
    """True when the lower-cased text contains the used marker; null for null."""
    return contains_text(F.lower(col_of(c)), USED_MARKER)


def parse_used_flag(name: Column | str, category: Column | str) -> Column:
    """Used phone when either the name or the category says so (three-valued OR)."""
    return is_used_text(name) | is_used_text(category)


def parse_price(c: Column | str) -> Column:
    """'4.250.000 ₫' -> 4250000: drop the dots, read the first digit run."""
    return first_number(F.replace(col_of(c), F.lit("."), F.lit("")), INT, "bigint")


def parse_warranty(c: Column | str) -> Column:
    """Warranty in months from text such as 'BH 12 tháng' or '6 + 12 tháng'.

    No digits gives null (callers default it to 0).
    """
    runs = all_matches(c, f"({INT})")
    n = F.size(runs)
    r0 = F.get(runs, 0)
    r1 = F.get(runs, 1)
    return (
        F.when(col_of(c).isNull() | (n == 0), F.lit(None).cast("int"))
        .when((n == 1) & (r0 == F.lit(WARRANTY_DAYS_30)), F.lit(1))
        .when((n >= 2) & (r0 == F.lit("6")) & (r1 == F.lit("12")), F.lit(12))
        .when((n >= 2) & (r0 == F.lit("12")) & (r1 == F.lit("12")), F.lit(24))
        .otherwise(r0.try_cast("int"))
    )


def parse_rating(c: Column | str) -> Column:
    """First signed decimal: '4.5/5' -> 4.5, '4,5/5' -> 4.0."""
    return first_number(c, NUM, "double")


def parse_review_count(c: Column | str) -> Column:
    """The trimmed text as a whole decimal integer, else null."""
    s = strip_ws(c)
    return F.when(s.rlike(r"^[+-]?\d+$"), s.try_cast("bigint"))


# First and second signed decimals of a text, as a left-to-right scan finds them.
# Possessive quantifiers keep the first number whole, so the second can only
# start after it ends.
_NUM_WHOLE = r"-?\d++(?:\.\d++)?+"
FIRST_NUM = f"({_NUM_WHOLE})"
SECOND_NUM = f"{_NUM_WHOLE}.*?({_NUM_WHOLE})"


def parse_memory_variant(c: Column | str) -> Column:
    """(ram, storage) in GB from a memory option label.

    Absolute values of the signed decimals: one number is storage, two or more give
    RAM then storage; storage below 4 is in TB.  '12-1TB' -> (12, 1024);
    '256GB' -> (null, 256); no number -> (null, null).
    """
    s = col_of(c)
    n1 = F.abs(first_match(s, FIRST_NUM).try_cast("double"))
    n2 = F.abs(F.nullif(F.regexp_extract(s, f"(?s){SECOND_NUM}", 1), F.lit("")).try_cast("double"))
    storage_raw = F.coalesce(n2, n1)
    storage = F.when(storage_raw < 4, storage_raw * 1024).otherwise(storage_raw)
    ram = F.when(n2.isNotNull(), n1)
    return F.struct(ram.cast("double").alias("ram_gb"), storage.cast("double").alias("storage_gb"))


def parse_ram(c: Column | str) -> Column:
    """RAM in GB from the spec sheet: first number, 100 or more read as MB."""
    v = first_number(c, NUM, "double")
    return F.when(v < 100, v).otherwise(v / 1024)


def parse_storage(c: Column | str) -> Column:
    """Storage in GB from the spec sheet: first number, below 2 read as TB."""
    v = first_number(c, NUM, "double")
    return F.when(v < 2, v * 1024).otherwise(v)


def parse_screen_inches(c: Column | str) -> Column:
    """'6,7 Inches' -> 6.7; the singular 'inch' does not match."""
    m = first_match(F.lower(col_of(c)), rf"(\d+[.,]?\d*){WS}*inches")
    return F.translate(m, ",", ".").try_cast("double")


def _number_before(c: Column | str, unit: str) -> Column:
    return first_match(F.lower(col_of(c)), rf"({DEC}){WS}*{unit}").try_cast("double")


def parse_refresh_rate(c: Column | str) -> Column:
    """'1-120 Hz' -> 120."""
    return _number_before(c, "hz")


def parse_brightness(c: Column | str) -> Column:
    """'500 nits' -> 500; a value in (0, 50) is a thousands figure: '1.200 nits' -> 1200."""
    v = _number_before(c, "nits")
    return F.when((v > 0) & (v < 50), v * 1000).otherwise(v)


# Panel technologies, checked in this order (AMOLED also contains OLED).
PANEL_TYPES = ["AMOLED", "OLED", "LCD"]


def parse_panel_type(c: Column | str) -> Column:
    up = F.upper(col_of(c))
    out = None
    for p in PANEL_TYPES:
        cond = contains_text(up, p)
        out = F.when(cond, F.lit(p)) if out is None else out.when(cond, F.lit(p))
    return out


def parse_sim_count(c: Column | str) -> Column:
    """2 for dual SIM ('2', 'dual', 'kép'), 0 for 'không', else 1; null stays null."""
    low = F.lower(col_of(c))
    two = contains_text(low, "2") | contains_text(low, "dual") | contains_text(low, "kép")
    return (
        F.when(low.isNull(), F.lit(None).cast("int"))
        .when(two, F.lit(2))
        .when(contains_text(low, "không"), F.lit(0))
        .otherwise(F.lit(1))
    )


# Battery chemistries, checked in this order: (lower-case marker, label).
BATTERY_TYPES = [("li-po", "Li-Po"), ("li-ion", "Li-Ion"), ("si/c", "Si/C")]


def parse_battery_type(c: Column | str) -> Column:
    """'li-po 5000 mAh' -> 'Li-Po'; unknown or null -> null."""
    low = F.lower(col_of(c))
    out = None
    for marker, label in BATTERY_TYPES:
        cond = contains_text(low, marker)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def parse_battery_capacity(c: Column | str) -> Column:
    """'Li-Po 5000 mAh' -> 5000; no thousands repair: '5.000 mAh' -> 5."""
    return _number_before(c, "mah")


def parse_charging_power(c: Column | str) -> Column:
    """First number before 'w': '67W' -> 67, '(11.91 Wh), 18W' -> 11.91."""
    return _number_before(c, "w")


def parse_camera_mp(c: Column | str) -> Column:
    """Every megapixel figure in order: '50 MP, 8MP' -> [50.0, 8.0]; none -> []."""
    found = all_matches(F.upper(col_of(c)), rf"({DEC}){WS}*MP")
    # An element-wise array cast (rather than a lambda) keeps the expression
    # eligible for whole-stage code generation.
    return F.coalesce(found.cast("array<double>"), F.array().cast("array<double>"))


# Operating-system label for anything that is neither Android nor iOS.
OS_OTHER = "Khác"


def parse_os(c: Column | str) -> Column:
    """'Android 13' -> 'Android 13', 'iOS 17.2' -> 'iOS 17', else 'Khác'.

    The version is the first digit run anywhere in the text.
    """
    low = F.lower(col_of(c))
    n = strip_leading_zeros(first_match(low, f"({INT})"))
    return (
        F.when(n.isNull(), F.lit(OS_OTHER))
        .when(contains_text(low, "android"), F.concat(F.lit("Android "), n))
        .when(contains_text(low, "ios"), F.concat(F.lit("iOS "), n))
        .otherwise(F.lit(OS_OTHER))
    )
