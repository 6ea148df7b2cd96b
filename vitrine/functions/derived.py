"""Derived encodings of variant-table columns used by the analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WS, col_of, contains_text, strip_ws


def value_text(c: Column | str, dtype: str) -> Column:
    """A value as text: doubles in shortest decimal form ('8.0', '0.75', '10000000.0'),
    booleans 'true'/'false', integers as digits, text unchanged."""
    c = col_of(c)
    if dtype in ("double", "float"):
        plain = c.cast("string")
        # '-1.25E-7': the digits, moved by the exponent.
        sign = F.when(plain.startswith("-"), "-").otherwise("")
        digits = F.regexp_replace(F.regexp_replace(F.substring_index(plain, "E", 1), "[-.]", ""), "(?<=.)0+$", "")
        power = F.substring_index(plain, "E", -1).try_cast("int")
        padded = F.rpad(digits, F.greatest(F.length(digits), power + 1), F.lit("0"))
        whole = F.concat(F.substr(padded, F.lit(1), power + 1), F.lit("."),
                         F.coalesce(F.nullif(F.substr(padded, power + 2), F.lit("")), F.lit("0")))
        small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
        return F.when(plain.contains("E"), F.concat(sign, F.when(power >= 0, whole).otherwise(small))).otherwise(plain)
    if dtype == "boolean":
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def first_word(c: Column | str) -> Column:
    """First run of non-white-space characters; null when there is none."""
    return F.nullif(F.regexp_extract(col_of(c), rf"[^\s\p{{Z}}\x{{1c}}-\x{{1f}}\x{{85}}]+", 0),
                    F.lit(""))


def capitalize(c: Column | str) -> Column:
    """First character upper-cased, the rest lower-cased."""
    c = col_of(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


# Label of a missing colour before the colour family is taken ("none").
COLOR_MISSING = "Không có"


def color_family(color: Column | str) -> Column:
    """'xanh bạc hà' -> 'Xanh'; a missing colour becomes 'Không'."""
    filled = F.coalesce(col_of(color), F.lit(COLOR_MISSING))
    return capitalize(first_word(filled))


def brand_canonical(brand: Column | str) -> Column:
    """Trimmed, spaces as '_', each run of letters title-cased: 'Thành Hưng' -> 'Thành_Hưng'."""
    s = F.lower(F.replace(strip_ws(brand), F.lit(" "), F.lit("_")))
    runs = F.regexp_extract_all(s, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    titled = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substring(r, 1, 1)), F.substring(r, 2, 1 << 30)))
        .otherwise(r),
    )
    return F.when(col_of(brand).isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(titled, ""))


def os_family(os: Column | str) -> Column:
    return F.get(F.split(strip_ws(os), rf"{WS}+"), 0)


def os_version(os: Column | str) -> Column:
    """Second word of the OS label, or the text 'None' when there is none."""
    parts = F.split(strip_ws(os), rf"{WS}+")
    return F.when(col_of(os).isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.get(parts, 1), F.lit("None")))


def os_score(os: Column | str) -> Column:
    """Numeric OS generation: the version, plus 0.5 for Android; 'Khác' gives null."""
    parts = F.split(col_of(os), " ")
    version = F.get(parts, 1).try_cast("double")
    return F.when(F.get(parts, 0) == F.lit("Android"), version + 0.5).otherwise(version)


def os_version_for(os: Column | str, family: str) -> Column:
    """The version number when the OS label starts with ``family``, else 0."""
    c = col_of(os)
    v = F.get(F.split(c, " "), 1).try_cast("int")
    return F.when(c.startswith(family), F.coalesce(v, F.lit(0))).otherwise(F.lit(0))


# Processor families keyed by a case-sensitive substring, checked in this order.
CPU_FAMILIES = [
    ("Snapdragon", "Qualcomm Snapdragon"),
    ("Dimensity", "MediaTek Dimensity"),
    ("Apple A", "Apple A-Series"),
    ("Exynos", "Exynos"),
]
CPU_OTHER = "Other"


def cpu_family(cpu: Column | str) -> Column:
    out = None
    for needle, label in CPU_FAMILIES:
        cond = contains_text(cpu, needle)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(CPU_OTHER))


def cpu_process_nm(cpu: Column | str) -> Column:
    """The integer in '(N nm)'; null when absent."""
    return F.nullif(F.regexp_extract(col_of(cpu), r"\((\d+)\s*nm\)", 1), F.lit("")).try_cast("double")


def cpu_clock_sum(cpu: Column | str) -> Column:
    """Sum of cores x GHz over every 'NxG GHz' group; 0 when none or null."""
    c = col_of(cpu)
    pattern = F.lit(r"(\d+)x([\d.]+)\s*GHz")
    cores = F.regexp_extract_all(c, pattern, 1)
    ghz = F.regexp_extract_all(c, pattern, 2)
    prods = F.zip_with(cores, ghz, lambda a, b: a.try_cast("double") * b.try_cast("double"))
    total = F.aggregate(prods, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    return F.coalesce(total, F.lit(0.0))


def camera_total(arr: Column | str) -> Column:
    """Sum of megapixels; empty or null gives 0."""
    return F.coalesce(F.aggregate(col_of(arr), F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0))),
                      F.lit(0.0))


def camera_score(arr: Column | str) -> Column:
    """Sum of megapixels plus 1 / number of lenses; empty gives 0."""
    a = col_of(arr)
    n = F.size(a)
    return F.when(n > 0, camera_total(a) + F.lit(1.0) / n).otherwise(F.lit(0.0))


# Battery chemistries as an ordinal code.
BATTERY_CODES = {"Li-Ion": 1, "Li-Po": 2, "Si/C": 3}


def battery_code(bt: Column | str) -> Column:
    m = F.create_map(*[x for k, v in BATTERY_CODES.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.try_element_at(m, col_of(bt))


def design_tokens(design: Column | str) -> Column:
    """Design features: split at ' + ', line breaks and ', '; lower-cased and trimmed."""
    s = col_of(design)
    s = F.replace(s, F.lit(" + "), F.lit(", "))
    s = F.replace(s, F.lit("\r\n"), F.lit(", "))
    s = F.replace(s, F.lit("\n"), F.lit(", "))
    return F.transform(F.split(s, ", "), lambda t: strip_ws(F.lower(t)))


def discount(old_price: Column | str = "old_price", price: Column | str = "price") -> Column:
    return col_of(old_price) - col_of(price)
