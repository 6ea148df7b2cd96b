"""Documents in shards of near-equal size, with equal texts always in one shard.

Texts are ordered by their hash, and shards are stretches of that order.  The smallest
capacity that the largest shard can have is found by bisection: a capacity will do if
filling one shard after the other, each as far as it goes, uses no more shards than there
are.  That needs the sizes near the cuts only, so they are summed over ever finer ranges of
the hash, and just where a cut may fall.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from ..sources.scratch import Scratch

#: Bits of the hash that tell ranges apart in one pass; a pass after the first returns at most 2**13 of them per cut.
STEP = 12


class Ranges:
    """Ranges of the hash in order: the last hash in each, and the size of all up to there.
    A range with one hash cannot be cut.  ``shift`` is the number of low bits it leaves open."""

    def __init__(self, low, high, size, shift):
        order = np.argsort(high)
        self.low, self.high, self.size, self.shift = (np.asarray(x, dtype=np.int64)[order] for x in (low, high, size, shift))
        self.end = np.cumsum(self.size)
        self.whole = self.low == self.high

    def refined(self, index: np.ndarray, finer: Ranges) -> Ranges:
        return Ranges(*(np.concatenate([np.delete(a, index), b]) for a, b in zip(
            (self.low, self.high, self.size, self.shift), (finer.low, finer.high, finer.size, finer.shift))))


def _fill(ranges: Ranges, capacity: int, shards: int, hopeful: bool) -> tuple[bool, list[int]]:
    """Whether ``shards`` of this capacity can take everything, and the ranges that a shard
    ends in.  Hopefully, a range that can be cut is cut just where the shard is full."""
    at, total, inside = 0, int(ranges.end[-1]), []
    for _ in range(shards):
        full = at + capacity
        if full >= total:
            return True, inside
        i = int(np.searchsorted(ranges.end, full, side="right"))
        before = int(ranges.end[i] - ranges.size[i])
        if not ranges.whole[i] and before < full:
            inside.append(i)
        reached = full if hopeful and not ranges.whole[i] else before
        if reached <= at:
            return False, inside
        at = reached
    return False, inside


def _least_capacity(ranges: Ranges, shards: int, hopeful: bool) -> int:
    low, high = -(-int(ranges.end[-1]) // shards), int(ranges.end[-1])
    while low < high:
        middle = (low + high) // 2
        if _fill(ranges, middle, shards, hopeful)[0]:
            high = middle
        else:
            low = middle + 1
    return low


def _even_cuts(ranges: Ranges, capacity: int, shards: int) -> list[int]:
    """The last hash of each shard but the last, none above ``capacity`` and each as near as
    possible to an equal share of what is left."""
    ends, total = ranges.end, int(ranges.end[-1])
    least = [total]
    for _ in range(shards - 1):
        least.append(int(ends[np.searchsorted(ends, least[-1] - capacity)]) if least[-1] > capacity else 0)
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        first = int(np.searchsorted(ends, max(at + 1, least[left - 1])))
        last = int(np.searchsorted(ends, at + capacity, side="right")) - 1
        share = at + (total - at) / left
        i = int(np.clip(np.searchsorted(ends, share), first, last))
        if i > first and share - ends[i - 1] < ends[i] - share:
            i -= 1
        at = int(ends[i])
        if at == total:
            break
        cuts.append(int(ranges.high[i]))
    return cuts


def _sums(sizes: DataFrame, shift: int, within: list[tuple[int, int]]) -> Ranges:
    """Sizes summed over the ranges of the hash inside ``within``."""
    wanted = F.lit(False)
    for low, high in within:
        wanted |= F.col("hash").between(low, high)
    sizes = sizes.where(wanted)
    found = (sizes.groupBy(F.shiftright("hash", shift).alias("range"))
             .agg(F.min("hash").alias("low"), F.max("hash").alias("high"), F.sum("size").alias("size")).toPandas())
    return Ranges(found["low"], found["high"], found["size"], np.full(len(found), shift))


def balanced_cuts(sizes: DataFrame, shards: int) -> list[int]:
    """Where to cut rows (hash, size), ordered by hash, into ``shards`` stretches so that the
    largest is as small as can be.  Rows with one hash stay together.

    Returns the last hash of each stretch but the last; fewer, if there are fewer hashes.
    Sizes are whole numbers above 0.
    """
    ranges = _sums(sizes, 64 - STEP, [(-1 << 63, (1 << 63) - 1)])
    if not len(ranges.end):
        return []
    while True:
        capacity = _least_capacity(ranges, shards, hopeful=True)
        open_ends = _fill(ranges, capacity, shards, hopeful=True)[1]
        if not open_ends:
            return _even_cuts(ranges, capacity, shards)
        # Also where shards end if no open range is cut: the true cuts lie between the two.
        most = _least_capacity(ranges, shards, hopeful=False)
        index = np.unique(open_ends + _fill(ranges, most, shards, hopeful=False)[1])
        for shift in np.unique(ranges.shift[index]):
            same = index[ranges.shift[index] == shift]
            spans = [(int(ranges.low[i]), int(ranges.high[i])) for i in same]
            finer = _sums(sizes, max(0, int(shift) - STEP), spans)
            high = ranges.high[index]
            ranges = ranges.refined(same, finer)
            index = np.searchsorted(ranges.high, high)


def large_texts(sizes: DataFrame, shards: int) -> list[int]:
    """Hashes that fill a shard by themselves: each is larger than an equal share of what it
    and the smaller ones take, over the shards that the larger ones leave.  ``sizes`` holds each hash once."""
    total = sizes.agg(F.sum("size")).first()[0] or 0
    large = []
    for row in sizes.orderBy(F.desc("size"), "hash").limit(shards).collect():
        if row["size"] * (shards - len(large)) <= total:
            break
        large.append(row["hash"])
        total -= row["size"]
    return large


def text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none) and one for the row itself."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def write_shards(docs: DataFrame, path: str, shards: int = 8, text_col: str = "text") -> DataFrame:
    """Write all documents to ``path``, a folder per shard, with near-equal bytes in each, and
    return them as ``read_shards`` does.

    Equal texts always share a shard; a null text equals an empty one.  A text whose copies
    exceed an equal share gets a shard of its own, and the largest of the others is as small
    as can be.  Repeated rows all stay.  Documents are kept whole in the column
    ``doc``, so their columns may have any names.  An empty table gives no shards; with fewer
    different texts than shards, the last shards stay empty.
    """
    scratch = Scratch(docs.sparkSession, "shard-sizes")
    sizes = scratch.save(docs.groupBy(text_hash(F.col(text_col)).alias("hash"))
                         .agg(F.sum(text_bytes(F.col(text_col))).alias("size")), "sizes")
    alone = large_texts(sizes, shards)
    cuts = balanced_cuts(sizes.where(~F.col("hash").isin(alone)), shards - len(alone))
    scratch.drop("sizes")
    key = text_hash(F.col("doc")[text_col])
    shard = F.lit(len(alone)) + sum((F.when(key > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    for number, large in enumerate(alone):
        shard = F.when(key == large, number).otherwise(shard)
    (docs.select(F.struct("*").alias("doc")).withColumn("shard", shard.cast("int"))
     .sortWithinPartitions("shard").withColumn("place", F.monotonically_increasing_id())
     .write.partitionBy("shard").parquet(path))
    return read_shards(docs.sparkSession, path, docs.schema)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """(doc, place, shard) of written shards, ``schema`` being that of the documents."""
    return spark.read.schema(StructType().add("doc", schema).add("place", LongType()).add("shard", IntegerType())).parquet(path)


def with_slots(rows: DataFrame) -> DataFrame:
    """Replace the ``place`` of all rows of written shards by ``slot``, which numbers a shard's
    documents from 0 without gaps.  Cheapest on rows that already hold only what is wanted."""
    # A task's rows of one shard were numbered in a row, so only these stretches are counted.
    task = F.shiftright("place", 33).alias("task")
    stretches = rows.groupBy("shard", task).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = stretches.select("shard", "task", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("offset")).alias("s")
    same = (F.col("r.shard") == F.col("s.shard")) & (F.shiftright("r.place", 33) == F.col("s.task"))
    kept = [F.col(f"r.`{c}`") for c in rows.columns if c != "place"]
    return rows.alias("r").join(starts, same).select(*kept, (F.col("place") + F.col("offset")).alias("slot"))
