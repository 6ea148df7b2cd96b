"""Profiling the variant table: shape, schema, duplicates, missing values,
distributions and value frequencies.

Per-column statistics are computed in one aggregation pass over the table (one
expression per column) and then unpivoted, rather than one job per column.
Value-frequency jobs stack the columns into one long (column, value) table so a
single partially-aggregated shuffle counts every column at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.derived import value_text
from .ranks import QUARTILES, quartiles, running_totals


def _simple_type(dt: T.DataType) -> str:
    return dt.simpleString()


def shape_check(df: DataFrame, min_rows: int = 1000, min_columns: int = 10) -> DataFrame:
    """One row: row count, column count and whether both meet the size gate."""
    n_cols = len(df.columns)
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(n_cols).cast("int").alias("n_columns"),
        ((F.col("n_rows") >= min_rows) & F.lit(n_cols >= min_columns)).alias("ok"),
    )


def _unpivot_stats(df: DataFrame, per_column: dict[str, dict[str, Column]], value_types: dict[str, str]
                   ) -> DataFrame:
    """Aggregate every (column, statistic) in one pass, then return one row per column."""
    aggs = []
    for c, stats in per_column.items():
        for s, expr in stats.items():
            aggs.append(expr.cast(value_types[s]).alias(f"{s}__{c}"))
    wide = df.agg(*aggs)
    stat_names = list(value_types)
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                 *[F.col(f"{s}__{c}").alias(s) for s in stat_names])
        for i, c in enumerate(per_column)
    ]
    return wide.select(F.inline(F.array(*structs)))


def schema_summary(df: DataFrame) -> DataFrame:
    """One row per column: position, simple type, non-null count and the row count."""
    per = {f.name: {"non_null": F.count(F.col(f.name)), "rows": F.count(F.lit(1))}
           for f in df.schema.fields}
    types = {f.name: _simple_type(f.dataType) for f in df.schema.fields}
    out = _unpivot_stats(df, per, {"non_null": "bigint", "rows": "bigint"})
    type_map = F.create_map(*[x for k, v in types.items() for x in (F.lit(k), F.lit(v))])
    return out.select("column_name", F.col("position").cast("int"),
                      F.element_at(type_map, F.col("column_name")).alias("data_type"),
                      "non_null", "rows")


def row_fingerprint(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes of a whole row, equal just for identical rows but for one chance in
    2**128 per pair.  Hashing skips nulls, so the places of nulls are hashed as well."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.AtomicType):
            parts += [c, F.transform(c, lambda x: x.isNull())]
        elif isinstance(f.dataType, T.AtomicType):
            parts.append(c)
        else:
            parts.append(F.to_json(F.struct(c), {"ignoreNullFields": "false"}))
        parts.append(c.isNull())
    return [F.xxhash64(F.lit(seed), *parts).alias(f"hash_{seed}") for seed in (1, 2)]


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows, groups of identical rows (null equal to null) and rows beyond the first.

    Only fingerprints are shuffled, whatever the width of the rows.
    """
    groups = df.groupBy(*row_fingerprint(df)).agg(F.count(F.lit(1)).alias("n"))
    rows = F.coalesce(F.sum("n"), F.lit(0))
    return groups.agg(rows.alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                      (rows - F.count(F.lit(1))).alias("duplicates"))


def deduplicate(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Each group of identical rows once (optionally identical on ``subset``)."""
    return df.dropDuplicates(subset) if subset else df.dropDuplicates()


def missing_profile(df: DataFrame) -> DataFrame:
    """Null count and share per column, most missing first (ties in table order)."""
    per = {c: {"missing": F.count_if(F.col(c).isNull()), "rows": F.count(F.lit(1))} for c in df.columns}
    out = _unpivot_stats(df, per, {"missing": "bigint", "rows": "bigint"})
    pct = F.when(F.col("rows") > 0, F.col("missing") * 100.0 / F.col("rows"))
    # One row per column: a tiny table, so ranking it in one partition is free.
    w = Window.orderBy(F.col("missing").desc(), F.col("position"))
    return out.select(
        "column_name", "missing", pct.alias("missing_pct"),
        F.bround(pct, 1).alias("missing_pct_1dp"),
        F.row_number().over(w).alias("rank"),
    )


def column_quartiles(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, n, q1, median, q3), exact, of every column that has values."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
    return quartiles(df.select(F.inline(F.array(*pairs))), ["column_name"])


def numeric_profile(df: DataFrame, columns: list[str], approx: bool = False,
                    accuracy: int = 10000, digits: int | None = 2) -> DataFrame:
    """Missing share, min, quartiles and max per numeric column.

    Exact quartiles interpolate between order statistics.  ``approx=True`` takes them in the same pass as the rest, with an error
    bounded by ``accuracy``.
    """
    stats, types = {}, {"missing_pct": "double", "min_value": "double", "max_value": "double"}
    for c in columns:
        x = F.col(c).cast("double")
        stats[c] = {"missing_pct": F.try_divide(F.count_if(x.isNull()) * 100.0, F.count(F.lit(1))),
                    "min_value": F.min(x), "max_value": F.max(x)}
        if approx:
            stats[c]["points"] = F.percentile_approx(x, list(QUARTILES.values()), accuracy)
    if approx:
        out = _unpivot_stats(df, stats, types | {"points": "array<double>"})
        out = out.withColumns({name: F.get("points", F.lit(i)) for i, name in enumerate(QUARTILES)})
    else:
        out = _unpivot_stats(df, stats, types).join(column_quartiles(df, columns), "column_name", "left")
    shown = ["missing_pct", "min_value", *QUARTILES, "max_value"]
    return out.select("column_name", *[(F.bround(c, digits) if digits is not None else F.col(c)).alias(c) for c in shown])


def stack_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long form (column_name, value, num) of the given scalar columns; nulls dropped.

    ``value`` is the text form, ``num`` the numeric value for numeric columns (used to
    order values numerically).
    """
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    numeric = {"tinyint", "smallint", "int", "bigint", "float", "double"}
    structs = []
    for c in columns:
        dt = types[c]
        structs.append(F.struct(
            F.lit(c).alias("column_name"),
            value_text(F.col(c), dt).alias("value"),
            (F.col(c).cast("double") if dt in numeric else F.lit(None).cast("double")).alias("num"),
        ))
    return df.select(F.inline(F.array(*structs))).filter(F.col("value").isNotNull())


def value_frequencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, num, rows) for every present value of every column."""
    return stack_values(df, columns).groupBy("column_name", "value", "num").agg(
        F.count(F.lit(1)).alias("rows"))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every present value per column with its row count, distinct count and rank.

    Rank 1 is the most frequent value; ties go to the smaller value (numeric order
    for numbers, code point order for text).
    """
    order = [F.col("rows").desc(), F.col("num").asc_nulls_last(), F.col("value")]
    ranked = running_totals(value_frequencies(df, columns), ["column_name"], order, F.lit(1))
    return ranked.select("column_name", "value", "rows", F.col("total").alias("distinct_values"),
                         (F.col("before") + 1).cast("int").alias("rank"))


def top_k_values(df: DataFrame, lists: dict[str, int], lower_case: tuple[str, ...] = ()) -> DataFrame:
    """The k most frequent values of each listed column (nulls left out).

    ``lists`` maps a column to its k; columns in ``lower_case`` are lower-cased
    first.  The row-number filter lets Spark keep only the top rows of each
    column inside every task before the shuffle.
    """
    src = df.select(*[F.lower(F.col(c)).alias(c) if c in lower_case else F.col(c) for c in lists])
    freq = value_frequencies(src, list(lists))
    k_max = max(lists.values())
    ranked = Window.partitionBy("column_name").orderBy(
        F.col("rows").desc(), F.col("num").asc_nulls_last(), F.col("value"))
    k_of = F.create_map(*[x for c, k in lists.items() for x in (F.lit(c), F.lit(k))])
    out = freq.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k_max)
    return out.filter(F.col("rank") <= F.element_at(k_of, F.col("column_name"))).select(
        "column_name", "rank", "value", "rows")


def _with_column_totals(freq: DataFrame) -> DataFrame:
    """Adds each column's present rows and distinct values: one broadcast row per column."""
    totals = freq.groupBy("column_name").agg(F.sum("rows").alias("present"), F.count(F.lit(1)).alias("distinct_values"))
    return freq.join(F.broadcast(totals), "column_name")


def categorical_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per categorical column and present value: rows, share of present rows (1 dp),
    the column's missing share and its distinct count."""
    n_rows = df.count()
    return _with_column_totals(value_frequencies(df, columns)).select(
        "column_name", "value", "rows",
        F.bround(F.col("rows") * 100.0 / F.col("present"), 1).alias("value_pct"),
        ((F.lit(n_rows) - F.col("present")) * 100.0 / F.lit(n_rows)).alias("missing_pct"),
        "distinct_values",
    )


def category_share(df: DataFrame, columns: list[str]) -> DataFrame:
    """Share of present rows per value, per column (unrounded)."""
    return _with_column_totals(value_frequencies(df, columns)).select(
        "column_name", "value", "rows", (F.col("rows") * 100.0 / F.col("present")).alias("pct"))


def distinct_count_approx(df: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated distinct non-null values per column, in one pass.

    A theta sketch keeps at most about ``2 ** log_size`` hashes per column: up to that many
    distinct values the count is exact, beyond it the error is under one percent.
    """
    per = {f.name: {"approx_distinct": F.theta_sketch_estimate(F.theta_sketch_agg(
        F.when(F.col(f.name).isNotNull(), F.xxhash64(F.col(f.name))), log_size))} for f in df.schema.fields}
    return _unpivot_stats(df, per, {"approx_distinct": "bigint"}).select("column_name", "approx_distinct")


def center_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Mean and exact (interpolated) quartiles per column, over present values."""
    per = {c: {"n_values": F.count(F.col(c)), "mean": F.avg(F.col(c).cast("double"))} for c in columns}
    return (_unpivot_stats(df, per, {"n_values": "bigint", "mean": "double"})
            .join(column_quartiles(df, columns), "column_name", "left")
            .select("column_name", "n_values", "mean", *QUARTILES))
