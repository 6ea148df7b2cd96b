"""Exact top-k search by inner product, as a grid of tiled matrix products.

Queries are dealt into row groups and candidates into column groups.  Each cell of the
grid is one task's work: it multiplies tiles of bounded size, keeps the best of every
tile by partial selection and merges them per query.  The short lists of the cells are
then merged per query.  Nothing but these lists grows with queries times groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TILE = 4096


def scaled_vectors(df: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """(id, v) with integer components floor(scale * x); vectors that are null, empty or
    hold a null or non-finite component are left out.  A component beyond 64 bits is an error."""
    x = F.transform(F.col(vector_col), lambda c: c.cast("double"))
    fits = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    too_large = F.raise_error(F.lit("a vector component is too large for exact scores")).cast("long")
    return (df.select(F.col(id_col).cast("long").alias("id"), x.alias("x"), fits.alias("fits"))
            .where("id is not null and x is not null and size(x) > 0 and fits")
            .select("id", F.transform("x", lambda c: F.when(F.abs(c * scale) < 2.0 ** 63, F.floor(c * scale)).otherwise(too_large)).alias("v")))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    v = table["v"].combine_chunks()
    flat = (v.flatten() if isinstance(v, pa.ListArray) else pa.concat_arrays([c.flatten() for c in v.chunks]))
    return table["id"].to_numpy(), flat.to_numpy().reshape(len(table), -1)


def exact_scores(q: np.ndarray, c: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``q`` with all of ``c``, exact or an error; lowest where
    both are the ``same`` vector."""
    low = np.iinfo(np.int64).min
    a, b = (np.abs(x.astype(float)).max(axis=1, initial=0) for x in (q, c))
    largest = float(a.max(initial=0)) * float(b.max(initial=0)) * q.shape[1]
    if largest < 2 ** 53:
        return np.where(same, low, (q.astype(float) @ c.astype(float).T).astype(np.int64))
    score = q @ c.T
    if largest >= 2 ** 62:
        # Few vectors are that large; their sums are taken without a limit on digits.
        for i, j in np.argwhere(~same & (np.multiply.outer(a, b) * q.shape[1] >= 2 ** 62)):
            exact = sum(int(x) * int(y) for x, y in zip(q[i], c[j]))
            if abs(exact) >= 2 ** 63:
                raise OverflowError("an inner product is too large for a 64-bit score")
            score[i, j] = exact
    return np.where(same, low, score)


def tile_top(q_ids, q, c_ids, c, k: int):
    """(query position, candidate id, score) of each query's ``k`` best candidates; ties to
    the smaller id, a query is no candidate of its own."""
    order = np.argsort(c_ids, kind="stable")
    c_ids, c = c_ids[order], c[order]
    best = None
    for a in range(0, len(c), TILE):
        ids = c_ids[a:a + TILE]
        score = exact_scores(q, c[a:a + TILE], q_ids[:, None] == ids[None, :])
        low = np.iinfo(np.int64).min
        if len(ids) > k:
            # Everything above the k-th score, and of those equal to it the smallest ids.
            cut = np.partition(score, len(ids) - k, axis=1)[:, len(ids) - k, None]
            above = score > cut
            level = score == cut
            keep = above | level & (np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True))
        else:
            keep = np.ones(score.shape, dtype=bool)
        row, col = np.nonzero(keep & (score > low))
        found = np.stack([row, ids[col], score[row, col]])
        best = found if best is None else np.concatenate([best, found], axis=1)
        order = np.lexsort((best[1], -best[2], best[0]))
        best = best[:, order]
        first = np.searchsorted(best[0], best[0])
        best = best[:, np.arange(best.shape[1]) - first < k]
    return best if best is not None else np.zeros((3, 0), dtype=np.int64)


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, id_col: str = "vec_id",
                vector_col: str = "embedding", scale: float = 256.0, query_group: int = 8192,
                candidate_group: int = 65536) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` candidates with the largest inner product.

    Components are taken as floor(scale * x), so scores are exact integers.  Ties go to
    the smaller id; a query is never its own candidate.  Vectors that are null, empty or
    hold null or non-finite components take no part; a score beyond 64 bits is an error.  And only vectors of equal length are
    compared.  Repeated ids are separate queries' duplicates and are counted once.  Fewer
    than ``k`` candidates give fewer rows; an empty side gives none.
    """
    q = scaled_vectors(queries, id_col, vector_col, scale).dropDuplicates(["id"])
    c = scaled_vectors(candidates, id_col, vector_col, scale).dropDuplicates(["id"])
    rows = -(-queries.count() // query_group) or 1
    columns = -(-candidates.count() // candidate_group) or 1
    grid_q = q.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(rows)).alias("r"),
                      F.explode(F.sequence(F.lit(0).cast("long"), F.lit(columns - 1).cast("long"))).alias("c"))
    grid_c = c.select("id", "v", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(rows - 1).cast("long"))).alias("r"),
                      F.pmod(F.xxhash64("id"), F.lit(columns)).alias("c"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        for size in pc.unique(pc.list_value_length(left["v"])).to_pylist():
            x = left.filter(pc.equal(pc.list_value_length(left["v"]), size))
            y = right.filter(pc.equal(pc.list_value_length(right["v"]), size))
            if len(y):
                (q_ids, q), (c_ids, c) = _matrix(x), _matrix(y)
                for a in range(0, len(q), 1024):
                    at, ids, scores = tile_top(q_ids[a:a + 1024], q[a:a + 1024], c_ids, c, k)
                    found.append(np.stack([q_ids[a:a + 1024][at], ids, scores]))
        out = np.concatenate(found, axis=1) if found else np.zeros((3, 0), dtype=np.int64)
        return pa.table({"query_id": out[0], id_col: out[1], "score": out[2]})

    lists = (grid_q.groupBy("r", "c").cogroup(grid_c.groupBy("r", "c"))
             .applyInArrow(search, f"query_id long, `{id_col}` long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return (lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", id_col, "score"))
