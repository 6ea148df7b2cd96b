"""Statistics behind the catalogue's charts, returned as numbers.

All moments come from Spark's streaming ``regr_*`` aggregates (numerically stable,
combinable across partitions, nulls skipped pairwise).  Histograms and density
curves first reduce the data to a few numbers per variable (min, max, count,
deviation), then bin or evaluate the kernel in one more partially aggregated pass.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import Scratch
from .ranks import quartiles


def _pearson(sxy: Column, sxx: Column, syy: Column, n: Column) -> Column:
    """Pearson r from co-moments; null when n < 2 or either side is constant."""
    ok = (n >= 2) & (sxx > 0) & (syy > 0)
    return F.when(ok, sxy / F.sqrt(sxx * syy))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r and pair count for every ordered pair, each over its complete rows."""
    aggs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            x, y = F.col(b).cast("double"), F.col(a).cast("double")
            aggs += [F.regr_count(y, x).alias(f"n|{a}|{b}"), F.regr_sxy(y, x).alias(f"sxy|{a}|{b}"),
                     F.regr_sxx(y, x).alias(f"sxx|{a}|{b}"), F.regr_syy(y, x).alias(f"syy|{a}|{b}")]
    wide = df.agg(*aggs)
    rows = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            p, q = (a, b) if i <= j else (b, a)
            n = F.col(f"n|{p}|{q}")
            sxx, syy, sxy = F.col(f"sxx|{p}|{q}"), F.col(f"syy|{p}|{q}"), F.col(f"sxy|{p}|{q}")
            r = _pearson(sxy, sxx, syy, n)
            if a == b:
                r = F.when(r.isNotNull(), F.lit(1.0))
            rows.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"),
                                 n.cast("bigint").alias("n"), r.alias("r")))
    return wide.select(F.inline(F.array(*rows)))


def correlations_with(df: DataFrame, target: str, columns: list[str]) -> DataFrame:
    """(x, n, r): Pearson r of each column with ``target``, in one aggregation pass."""
    y = F.col(target).cast("double")
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.regr_count(y, x).alias(f"n|{c}"), F.regr_sxy(y, x).alias(f"sxy|{c}"),
                 F.regr_sxx(y, x).alias(f"sxx|{c}"), F.regr_syy(y, x).alias(f"syy|{c}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("x"), F.col(f"n|{c}").cast("bigint").alias("n"),
                     _pearson(F.col(f"sxy|{c}"), F.col(f"sxx|{c}"), F.col(f"syy|{c}"),
                              F.col(f"n|{c}")).alias("r")) for c in columns]
    return wide.select(F.inline(F.array(*rows)))


def pair_correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: rows with both values, and their Pearson r."""
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    agg = df.agg(F.regr_count(ys, xs).alias("n"), F.regr_sxy(ys, xs).alias("sxy"),
                 F.regr_sxx(ys, xs).alias("sxx"), F.regr_syy(ys, xs).alias("syy"))
    return agg.select(F.col("n").cast("bigint"),
                      _pearson(F.col("sxy"), F.col("sxx"), F.col("syy"), F.col("n")).alias("r"))


def linear_fits(long: DataFrame, fits: list[str]) -> DataFrame:
    """Least-squares line y = slope x + intercept of each of ``fits``, from a long table
    (fit, x, y); one scan serves all."""
    def of(fit: str, f) -> Column:
        mine = F.col("fit") == fit
        return f(F.when(mine, F.col("y")), F.when(mine, F.col("x")))

    parts = {"n": F.regr_count, "sxy": F.regr_sxy, "sxx": F.regr_sxx, "syy": F.regr_syy, "mx": F.regr_avgx, "my": F.regr_avgy}
    sums = long.agg(*[F.struct(F.lit(fit).alias("fit"), *[of(fit, f).alias(name) for name, f in parts.items()]).alias(str(i))
                      for i, fit in enumerate(fits)])
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.col("sxy") / F.col("sxx")
    return sums.select(F.inline(F.array(*[F.col(str(i)) for i in range(len(fits))]))).select(
        "fit", F.col("n").cast("bigint"), F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok & (F.col("syy") > 0), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("r2"))


def regression_bands(long: DataFrame, points: int = 100, z: float = 1.96) -> DataFrame:
    """Least-squares lines with confidence bands, from a long table (fit, x, y).

    The band allows for a spread of y that varies with x.  Its variance at x is the sum of
    (w e)^2 over the rows, where w = 1/n + (x - mean) (xi - mean) / sxx is linear in xi.
    Three sums of the squared residuals e^2 therefore give it at every x.
    """
    data = long.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    lines = data.groupBy("fit").agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"), F.avg("x").alias("mx"),
        F.avg("y").alias("my"), F.regr_sxx("y", "x").alias("sxx"), F.regr_sxy("y", "x").alias("sxy"))
    lines = lines.filter((F.col("lo") < F.col("hi")) & (F.col("sxx") > 0)).withColumn("slope", F.col("sxy") / F.col("sxx"))
    d = F.col("x") - F.col("mx")
    e2 = F.pow(F.col("y") - F.col("my") - F.col("slope") * d, F.lit(2))
    # One row per fit: broadcasting it is bounded by the number of fits.
    spread = (data.join(F.broadcast(lines), "fit").groupBy("fit")
              .agg(F.sum(e2).alias("e0"), F.sum(e2 * d).alias("e1"), F.sum(e2 * d * d).alias("e2")))
    grid = lines.join(spread, "fit").withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = F.when(F.col("point") == points - 1, F.col("hi")).otherwise(
        F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1))
    a, b = 1 / F.col("n"), d / F.col("sxx")
    variance = a * a * F.col("e0") + 2 * a * b * F.col("e1") + b * b * F.col("e2")
    half = z * F.sqrt(F.greatest(variance, F.lit(0.0)))
    return (grid.withColumn("x", x).withColumn("fitted", F.col("my") + F.col("slope") * d)
            .select("fit", "point", "x", "fitted", (F.col("fitted") - half).alias("low"),
                    (F.col("fitted") + half).alias("high")))


def box_stats(long: DataFrame) -> DataFrame:
    """Box-plot numbers per (plot, grp) from a long table (plot, grp, value).

    Whiskers and outliers follow from the quartiles in one more pass over the values.
    """
    group = ["plot", "grp"]
    values = long.where("grp is not null and value is not null")
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    # Written first, so that Spark knows that these are few and broadcasts them, not the values.
    fences = Scratch(long.sparkSession, "box-stats").save(
        quartiles(values, group).withColumns({"low": F.col("q1") - reach, "high": F.col("q3") + reach}), "fences")
    v = F.col("value")
    return (values.join(fences, group).groupBy(*group, "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("low"), v)).alias("whisker_low"), F.max(F.when(v <= F.col("high"), v)).alias("whisker_high"),
        F.count_if((v < F.col("low")) | (v > F.col("high"))).alias("outliers")))


def _edge(lo: Column, hi: Column, i: Column, bins: int) -> Column:
    """Left edge of bin i (1-based); edge bins+1 is hi."""
    return F.when(i > bins, hi).otherwise(lo + (i - 1) * (hi - lo) / bins)


def _bin_of(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin 1..bins of x with equal bins on [lo, hi], the last one closed.

    The arithmetic guess is corrected against the edges themselves, so a value on
    an edge lands in the bin that edge opens.
    """
    guess = F.least(F.greatest(F.floor((x - lo) / (hi - lo) * bins).cast("int") + 1, F.lit(1)),
                    F.lit(bins))
    # guess - 1, guess or guess + 1: count the neighbouring edges x has reached.
    below = F.when((guess > 1) & (x < _edge(lo, hi, guess, bins)), F.lit(-1)).otherwise(F.lit(0))
    above = F.when((guess < bins) & (x >= _edge(lo, hi, guess + 1, bins)), F.lit(1)).otherwise(F.lit(0))
    return guess + below + above


def histograms(long: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bin counts per variable from a long table (variable, x).

    A constant variable uses the range [x - 0.5, x + 0.5].  Every bin is reported,
    empty ones with count 0.
    """
    data = long.filter(F.col("x").isNotNull())
    rng = data.groupBy("variable").agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
    rng = rng.select("variable",
                     F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
                     F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    # One row per variable: broadcasting it is bounded by the number of variables.
    counts = (data.join(F.broadcast(rng), "variable")
              .groupBy("variable", _bin_of(F.col("x"), F.col("lo"), F.col("hi"), bins).alias("bin"))
              .agg(F.count(F.lit(1)).alias("count")))
    grid = rng.select("variable", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["variable", "bin"], "left")
    return out.select(
        "variable", F.col("bin").cast("int"),
        _edge(F.col("lo"), F.col("hi"), F.col("bin"), bins).alias("edge_lo"),
        _edge(F.col("lo"), F.col("hi"), F.col("bin") + 1, bins).alias("edge_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


SQRT_2PI = math.sqrt(2.0 * math.pi)


#: Bandwidths after which the Gaussian kernel is 0 in double precision.
KERNEL_REACH = 39


def density_curves(long: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density per variable on an evenly spaced grid.

    Bandwidth is the sample deviation times n^(-1/5); the grid runs from
    min - 3h to max + 3h.  Values are first reduced to (value, weight) pairs, and each
    adds only to the grid points that its kernel reaches.
    """
    data = long.filter(F.col("x").isNotNull())
    st = data.groupBy("variable").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"),
                                      F.min("x").alias("mn"), F.max("x").alias("mx"))
    st = st.filter((F.col("n") >= 2) & (F.col("s") > 0)).select(
        "variable", "n", (F.col("s") * F.pow(F.col("n").cast("double"), -0.2)).alias("h"), "mn", "mx")
    st = st.select("variable", "n", "h", (F.col("mn") - 3 * F.col("h")).alias("g0"),
                   ((F.col("mx") - F.col("mn") + 6 * F.col("h")) / (points - 1)).alias("step"))
    sums = kernel_sums(data.groupBy("variable", "x").agg(F.count(F.lit(1)).alias("w")), st, points)
    grid = st.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    return grid.join(sums, ["variable", "point"], "left").select(
        "variable", F.col("point").cast("int"), (F.col("g0") + F.col("point") * F.col("step")).alias("x"),
        (F.coalesce("sum", F.lit(0.0)) / (F.col("n") * F.col("h") * F.lit(SQRT_2PI))).alias("density"))


def reached_points(weights: DataFrame, grids: DataFrame, points: int) -> DataFrame:
    """A row per value of (variable, x, w) and grid point that its kernel reaches.

    ``grids`` has a row per variable, with bandwidth ``h``, start ``g0`` and ``step``.
    """
    first = F.greatest(F.lit(0), F.ceil((F.col("x") - KERNEL_REACH * F.col("h") - F.col("g0")) / F.col("step")))
    last = F.least(F.lit(points - 1), F.floor((F.col("x") + KERNEL_REACH * F.col("h") - F.col("g0")) / F.col("step")))
    reached = F.when(first <= last, F.sequence(first.cast("int"), last.cast("int")))
    return weights.join(F.broadcast(grids), "variable").select("variable", "x", "w", "h", "g0", "step", F.explode(reached).alias("point"))


def kernel_sums(weights: DataFrame, grids: DataFrame, points: int) -> DataFrame:
    """(variable, point, sum): the kernels of all values added up at each grid point."""
    z = (F.col("g0") + F.col("point") * F.col("step") - F.col("x")) / F.col("h")
    return reached_points(weights, grids, points).groupBy("variable", "point").agg(F.sum(F.col("w") * F.exp(-0.5 * z * z)).alias("sum"))


def pairwise_density(df: DataFrame, columns: list[str], bins: int = 10) -> DataFrame:
    """2-D bin counts for every unordered pair of columns (x before y in ``columns``).

    Equal bins from each column's min to max, numbered 1..bins, the last closed; a
    constant column puts every row in bin 1.  Bins are computed once per row and
    column, then the fixed set of column pairs is expanded and counted with
    map-side partial aggregation.
    """
    rng = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo|{c}") for c in columns],
                 *[F.max(F.col(c).cast("double")).alias(f"hi|{c}") for c in columns]).first()
    binned = []
    for i, c in enumerate(columns):
        lo, hi = rng[f"lo|{c}"], rng[f"hi|{c}"]
        if lo is None or hi is None or lo == hi:
            binned.append(F.lit(1).alias(f"b{i}"))
        else:
            binned.append(_bin_of(F.col(c).cast("double"), F.lit(lo), F.lit(hi), bins).alias(f"b{i}"))
    # Rows with the same bins everywhere are counted first, then expanded into pairs.
    b = df.select(*binned).groupBy(*[f"b{i}" for i in range(len(columns))]).agg(F.count(F.lit(1)).alias("rows"))
    pairs = [F.struct(F.lit(columns[i]).alias("x"), F.lit(columns[j]).alias("y"),
                      F.col(f"b{i}").alias("x_bin"), F.col(f"b{j}").alias("y_bin"), "rows")
             for i, j in combinations(range(len(columns)), 2)]
    return (b.select(F.inline(F.array(*pairs)))
            .groupBy("x", "y", "x_bin", "y_bin").agg(F.sum("rows").alias("count")))
