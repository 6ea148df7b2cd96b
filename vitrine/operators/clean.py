"""Cleaning and imputation of the variant table.

Every fill value is one number computed by a distributed aggregation (counts per
value are combined map-side before the shuffle); only that single value reaches
the driver, where it becomes a literal in the fill expression.  Present values are
never changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.derived import brand_canonical
from ..sources.scratch import Scratch
from .profile import deduplicate

# Labels for missing categorical values: colour "none", unknown processor and
# panel, and battery type "undetermined".
FILL_LABELS = {
    "color": "Không có",
    "cpu": "Unknown",
    "panel_type": "Unknown",
    "battery_type": "Không xác định",
}

OTHER = "Other"
NEGOTIABLE_PRICE = -1


def fill_constant(df: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """Replace nulls in the given text columns with fixed labels."""
    labels = FILL_LABELS if labels is None else labels
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in labels.items()})


def fill_price_pair(df: DataFrame, price: str = "price", old_price: str = "old_price") -> DataFrame:
    """Each price fills the other; both missing become -1 ("negotiable")."""
    return df.withColumns({
        price: F.coalesce(F.col(price), F.col(old_price), F.lit(NEGOTIABLE_PRICE)).cast("bigint"),
        old_price: F.coalesce(F.col(old_price), F.col(price), F.lit(NEGOTIABLE_PRICE)).cast("bigint"),
    })


def _counts(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def _fill_with(df: DataFrame, column: str, value) -> DataFrame:
    if value is None:
        return df
    dtype = dict(df.dtypes)[column]
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value).cast(dtype)))


def mode_value(df: DataFrame, column: str):
    """Most frequent present value, ties to the smallest; None when there is none."""
    row = _counts(df, column).orderBy(F.col("n").desc(), F.col(column)).first()
    return None if row is None else row[column]


def rarest_value(df: DataFrame, column: str):
    """Least frequent present value, ties to the smallest; None when there is none."""
    row = _counts(df, column).orderBy(F.col("n"), F.col(column)).first()
    return None if row is None else row[column]


def top_values_mean(df: DataFrame, column: str, k: int = 10):
    """Unweighted mean of the k most frequent present values (ties to smaller values)."""
    top = _counts(df, column).orderBy(F.col("n").desc(), F.col(column)).limit(k)
    return top.agg(F.avg(F.col(column).cast("double"))).first()[0]


def fill_mode(df: DataFrame, columns: list[str]) -> DataFrame:
    for c in columns:
        df = _fill_with(df, c, mode_value(df, c))
    return df


def fill_mode_independent(df: DataFrame, columns: list[str]) -> DataFrame:
    """Mode fill where every column's mode is taken on the unfilled table."""
    values = {c: mode_value(df, c) for c in columns}
    for c, v in values.items():
        df = _fill_with(df, c, v)
    return df


def fill_top_values_mean(df: DataFrame, column: str, k: int = 10) -> DataFrame:
    return _fill_with(df, column, top_values_mean(df, column, k))


def fill_rarest(df: DataFrame, column: str) -> DataFrame:
    return _fill_with(df, column, rarest_value(df, column))


def fill_mean(df: DataFrame, digits: dict[str, int | None]) -> DataFrame:
    """Nulls become the column mean (before any filling), rounded half-even when asked."""
    aggs = []
    for c, d in digits.items():
        m = F.avg(F.col(c).cast("double"))
        aggs.append((F.bround(m, d) if d is not None else m).alias(c))
    means = df.agg(*aggs).first().asDict()
    for c, v in means.items():
        df = _fill_with(df, c, v)
    return df


def missing_shares(df: DataFrame) -> dict[str, float]:
    row = df.agg(*[F.try_divide(F.count_if(F.col(c).isNull()) * 100.0, F.count(F.lit(1))).alias(c)
                   for c in df.columns]).first()
    return {c: (row[c] if row[c] is not None else 0.0) for c in df.columns}


def drop_sparse_columns(df: DataFrame, threshold: float = 50.0) -> tuple[DataFrame, DataFrame]:
    """(report, cleaned): columns with more than ``threshold`` percent missing are dropped.

    The report has one row per column with its missing share and whether it was
    dropped; exactly ``threshold`` is kept.
    """
    shares = missing_shares(df)
    rows = [(c, float(p), bool(p > threshold)) for c, p in shares.items()]
    report = df.sparkSession.createDataFrame(rows, "column_name string, missing_pct double, dropped boolean")
    cleaned = df.drop(*[c for c, _, d in rows if d])
    return report, cleaned


def lump_rare_brands(df: DataFrame, min_rows: int = 10, min_share_pct: float = 5.0,
                     brand: str = "brand") -> DataFrame:
    """Per canonical brand: rows, the brand or 'Other' below ``min_rows`` rows, and the
    grouped brand or 'Other' below ``min_share_pct`` percent of rows.

    Works on per-brand counts, a table as small as the brand vocabulary.
    """
    counts = (df.filter(F.col(brand).isNotNull())
              .groupBy(brand_canonical(brand).alias("canonical_brand"))
              .agg(F.count(F.lit(1)).alias("rows")))
    grouped = counts.withColumn(
        "brand_grouped",
        F.when(F.col("rows") >= min_rows, F.col("canonical_brand")).otherwise(F.lit(OTHER)))
    everything = Window.partitionBy()
    per_group = Window.partitionBy("brand_grouped")
    share = F.sum("rows").over(per_group) * 100.0 / F.sum("rows").over(everything)
    return grouped.withColumn(
        "brand_major", F.when(share >= min_share_pct, F.col("brand_grouped")).otherwise(F.lit(OTHER))
    ).select("canonical_brand", "rows", "brand_grouped", "brand_major")


def clean_variant_table(df: DataFrame, threshold: float = 50.0) -> DataFrame:
    """The profiling chain: deduplicate, drop sparse columns, then fill column by column.

    Order matters, since each fill value is taken on the table as it stands at
    that step: colour label, price pair, memory modes, battery top-10 mean,
    rarest charger, CPU/panel/battery-type labels, display means; finally brands
    are spelled canonically and rare ones grouped.  The deduplicated table is written
    once, and each fill value then reads one column of it.
    """
    scratch = Scratch(df.sparkSession, "clean-variants")
    distinct = scratch.save(deduplicate(df), "distinct")
    _, out = drop_sparse_columns(distinct, threshold)
    cols = set(out.columns)

    def have(*cs: str) -> bool:
        return all(c in cols for c in cs)

    if have("color"):
        out = fill_constant(out, {"color": FILL_LABELS["color"]})
    if have("price", "old_price"):
        out = fill_price_pair(out)
    for c in ("ram_gb", "storage_gb"):
        if have(c):
            out = fill_mode(out, [c])
    if have("battery_mah"):
        out = fill_top_values_mean(out, "battery_mah", 10)
    if have("charging_watts"):
        out = fill_rarest(out, "charging_watts")
    out = fill_constant(out, {c: v for c, v in FILL_LABELS.items() if c != "color" and c in cols})
    means = {c: d for c, d in (("brightness_nits", 2), ("refresh_hz", 0)) if c in cols}
    if means:
        out = fill_mean(out, means)
    if have("brand"):
        out = out.withColumn("brand", brand_canonical("brand"))
        # Written first, so that Spark knows the size of this table: below its broadcast
        # threshold no row is shuffled by brand.
        frequent = scratch.save(out.groupBy("brand").count().where("brand IS NOT NULL AND count >= 10").select("brand", F.lit(True).alias("_frequent")),
                                "frequent-brands")
        out = out.join(frequent, "brand", "left").withColumn(
            "brand", F.when(F.col("brand").isNull() | F.col("_frequent"), F.col("brand")).otherwise(F.lit(OTHER)))
        out = out.select(*[c for c in df.columns if c in cols])
    return out
