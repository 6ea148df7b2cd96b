"""Near-duplicate documents: an exact similarity join on word shingles.

Two texts link when the Jaccard similarity of their shingle sets reaches a threshold.
Every set is put in one global order, rare shingles first.  Two sets that link must
share a shingle near the front of both, so only these fronts ("prefixes") are matched:

1. Documents with equal sets form a class, and classes with equal prefix and size a
   group; from here on only groups are matched.
2. Groups that share a prefix shingle are compared with one pivot of that shingle.
   This alone connects large families of near copies with few comparisons.
3. Groups that share a prefix shingle and are not connected yet are compared pair by
   pair, unless size or position shows that they cannot link.

Surviving group pairs are expanded to their classes and verified on the whole sets, so
the classes are exact: no link is missed and none is invented.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from ..sources.scratch import Scratch
from .words import chain_hash, word_blocks

#: Shingles are counted in this many cells.  The counts only decide the order, so a
#: shared cell costs time, never a link.
COUNT_CELLS = 1 << 20
CELL_SHIFT = np.uint64(44)
COUNT_CHUNK = 1 << 16
#: Bits of the filter that skips documents without a candidate partner.
FILTER_BITS = 1 << 23
#: Blocks of different tasks that are combined at once, and how often before the last time.
FAN_IN, ROUNDS = 64, 3


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingle hashes) of every text.  A text with fewer words
    than a shingle is one shingle; one without words has none."""
    for block in word_blocks(texts):
        runs = chain_hash(block.hashes, words)
        for i in range(len(block)):
            a, b = block.first[i], block.first[i + 1]
            if b - a >= words:
                yield block.row + i, np.unique(runs[a:b - words + 1])
            elif b > a:
                yield block.row + i, chain_hash(block.hashes[a:b], int(b - a))
            else:
                yield block.row + i, runs[:0]


def prefix_length(n: int, percent: int) -> int:
    """How many of the first shingles of a set of ``n`` hold one that any partner shares."""
    return n - -(-percent * n // 100) + 1 if n else 0


def combined(blocks: DataFrame, dtype: str, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """One block per chunk from the (chunk, part, cells) of all tasks, where ``part`` is the
    number of the task.  Blocks are combined in rounds, so that no group holds many."""
    def join(key, frame):
        total = np.frombuffer(frame["cells"].iloc[0], dtype)
        for cells in frame["cells"].iloc[1:]:
            total = combine(total, np.frombuffer(cells, dtype))
        return frame.iloc[:1].assign(part=frame["part"].iloc[0] // FAN_IN, cells=[total.tobytes()])

    for _ in range(ROUNDS):
        blocks = blocks.groupBy("chunk", F.floor(F.col("part") / FAN_IN)).applyInPandas(join, blocks.schema)
    rows = blocks.groupBy("chunk").applyInPandas(join, blocks.schema).collect()
    return {row["chunk"]: np.frombuffer(row["cells"], dtype) for row in rows}


def shingle_counts(docs: DataFrame, words: int) -> np.ndarray:
    """In how many documents the shingles of each cell stand, over all documents."""
    def count(batches):
        cells = np.zeros(COUNT_CELLS, dtype=np.int64)
        for batch in batches:
            for _, found in shingle_sets(batch.column(0), words):
                np.add.at(cells, (found >> CELL_SHIFT).astype(np.int64), 1)
        chunks = cells.reshape(-1, COUNT_CHUNK)
        for i, chunk in enumerate(chunks):
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([i], pa.int32()),
                                              "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                              "cells": pa.array([chunk.tobytes()], pa.binary())})

    sums = combined(docs.select("text").mapInArrow(count, "chunk int, part int, cells binary"), "int64", np.add)
    return np.concatenate([sums.get(i, np.zeros(COUNT_CHUNK, np.int64)) for i in range(COUNT_CELLS // COUNT_CHUNK)])


def signatures(docs: DataFrame, words: int, percent: int, counts: np.ndarray) -> DataFrame:
    """(id, n_shingles, digest of the set, prefix in rare-first order) per document."""
    shared = docs.sparkSession.sparkContext.broadcast(counts.astype(np.uint32))

    def sign(batches):
        rank = shared.value
        for batch in batches:
            sizes, digests, prefixes = [], [], []
            for _, found in shingle_sets(batch.column(1), words):
                front = prefix_length(len(found), percent)
                order = np.lexsort((found, rank[(found >> CELL_SHIFT).astype(np.int64)]))[:front]
                sizes.append(len(found))
                digests.append(_digest(found))
                prefixes.append(found[order].view(np.int64))
            ends = np.cumsum([0, *map(len, prefixes)])
            flat = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))],
                names=["id", "n_shingles", "digest", "prefix"])

    return docs.select("id", "text").mapInArrow(
        sign, "id long, n_shingles long, digest binary, prefix array<long>")


def _digest(found: np.ndarray) -> bytes:
    import hashlib
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest()


def _id_filter(ids: DataFrame) -> np.ndarray:
    """Bit filter of the ids, gathered in a fixed size."""
    hashed = ids.select(F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)).alias("h"))

    def mark(batches):
        bits = np.zeros(FILTER_BITS, dtype=bool)
        for batch in batches:
            bits[batch.column(0).to_numpy()] = True
        if bits.any():
            packed = np.packbits(bits, bitorder="little")
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([0], pa.int32()),
                                              "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                              "cells": pa.array([packed.tobytes()], pa.binary())})

    found = combined(hashed.mapInArrow(mark, "chunk int, part int, cells binary"), "uint8", np.bitwise_or)
    return found.get(0, np.zeros(FILTER_BITS // 8, np.uint8))


def sets_of(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """(id, sorted shingle hashes as bytes) of the documents in ``ids``, and of a few others."""
    shared = docs.sparkSession.sparkContext.broadcast(_id_filter(ids))

    def take(batches):
        for batch in batches:
            h = batch.column(2).to_numpy()
            picked = np.flatnonzero(shared.value[h >> 3] >> (h & 7).astype(np.uint8) & 1)
            part = batch.take(pa.array(picked))
            found = [s.tobytes() for _, s in shingle_sets(part.column(1), words)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.binary())], names=["id", "found"])

    hashed = docs.select("id", "text", F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)).alias("h"))
    return hashed.mapInArrow(take, "id long, found binary")


def verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int, scratch: Scratch, name: str) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the threshold."""
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    sets = scratch.save(sets_of(docs, ids, words), f"{name}-sets")

    def check(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = (pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y"))
    links = scratch.save(joined.mapInArrow(check, "a long, b long"), f"{name}-links")
    scratch.drop(f"{name}-sets")
    return links


def _may_link(x: str, y: str, percent: int):
    """Whether two sets whose first common prefix shingle stands at these positions can
    still share enough: sizes and what follows that shingle bound the overlap."""
    size = F.col(f"{x}.n") + F.col(f"{y}.n")
    rest = F.least(F.col(f"{x}.n") - F.col(f"{x}.pos"), F.col(f"{y}.n") - F.col(f"{y}.pos"))
    return rest * (100 + percent) >= size * percent


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, percent: int = 75) -> DataFrame:
    """(id, n_shingles, component_id) per document: the size of its shingle set and the
    smallest id reachable through links, its own included.

    Ids are integers.  A null or empty text, or one of white space only, has no shingles
    and links with nothing.  Repeated rows give repeated results.  A row without an id
    takes part in no link and gets a null component.  Other columns are not read.  An
    empty table gives an empty one.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = scratch.save(signatures(docs, words, percent, shingle_counts(docs, words)), "signatures")

    full = signed.where("n_shingles > 0 and id is not null")
    classes = scratch.save(full.groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n"),
        F.first(F.xxhash64("prefix")).alias("prefix_hash")), "classes")
    grouped = scratch.save(classes.select(
        "id", "n", F.min("id").over(Window.partitionBy("n", "prefix_hash")).alias("grp")), "groups")

    # One combined pass keeps the prefix of each group's first document.
    entries = (full.groupBy(F.col("n_shingles").alias("n"), F.xxhash64("prefix").alias("prefix_hash"))
               .agg(F.min("id").alias("id"), F.min_by("prefix", "id").alias("prefix"))
               .select("id", "n", F.posexplode("prefix").alias("pos", "shingle")))
    by_shingle = Window.partitionBy("shingle")
    shared = scratch.save(
        entries.withColumn("sharing", F.count(F.lit(1)).over(by_shingle)).where("sharing > 1")
        .select("shingle", F.col("id").alias("grp"), F.col("n").cast("int"), "pos"), "shared")

    def expanded(group_pairs: DataFrame) -> DataFrame:
        """Pairs of classes behind pairs of groups."""
        members = grouped.select("grp", "id")
        return (group_pairs.join(members.toDF("g", "a"), "g").join(members.toDF("h", "b"), "h")
                .where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    # Each shingle's pivot is the group where it stands first.
    pivot = F.min(F.struct("pos", "grp", "n")).over(by_shingle)
    with_pivot = shared.select(F.struct("grp", "n", "pos").alias("x"), pivot.alias("y"))
    to_pivot = with_pivot.where((F.col("x.grp") != F.col("y.grp")) & _may_link("x", "y", percent)) \
        .select(F.col("x.grp").alias("g"), F.col("y.grp").alias("h"))
    same_group = grouped.where("id != grp").select(F.col("grp").alias("g"), F.col("grp").alias("h"))
    first = scratch.save(expanded(to_pivot.union(same_group).distinct()), "first-pairs")
    links = verified(first, docs, words, percent, scratch, "first")
    found = connected_components(links, scratch, "first-components")

    # Groups all of whose classes are connected carry that component; others their own mark.
    marks = (grouped.join(found.withColumnRenamed("node", "id"), "id", "left")
             .groupBy("grp").agg(F.min(F.coalesce("component", "id")).alias("low"),
                                 F.max(F.coalesce("component", "id")).alias("high"))
             .select("grp", F.when(F.col("low") == F.col("high"), F.struct(F.lit(0).alias("own"), F.col("low").alias("c")))
                     .otherwise(F.struct(F.lit(1).alias("own"), F.col("grp").alias("c"))).alias("mark")))
    marked = shared.join(marks, "grp")
    open_ = scratch.save(
        marked.withColumn("low", F.min("mark").over(by_shingle)).withColumn("high", F.max("mark").over(by_shingle))
        .withColumn("main", F.min(F.struct("pos", "grp", "mark")).over(by_shingle)["mark"])
        .where("low != high")
        .select("shingle", F.struct("grp", "n", "pos", "mark", (F.col("mark") == F.col("main")).alias("main")).alias("x")),
        "open")
    # Within a shingle most groups share its main component: only the others look for partners.
    rest = (open_.where("not x.main").join(open_.withColumnRenamed("x", "y"), "shingle")
            .where((F.col("x.mark") != F.col("y.mark")) & (F.col("y.main") | (F.col("x.grp") < F.col("y.grp")))
                   & _may_link("x", "y", percent))
            .select(F.col("x.grp").alias("g"), F.col("y.grp").alias("h")).distinct())
    second = scratch.save(expanded(rest).join(first, ["a", "b"], "left_anti"), "second-pairs")
    more = verified(second, docs, words, percent, scratch, "second")
    scratch.drop("shared", "open", "first-pairs", "second-pairs")
    found = connected_components(links.union(more), scratch)

    named = classes.select("digest", F.col("id").alias("node")).join(found, "node", "left") \
        .select("digest", F.coalesce("component", "node").alias("component"))
    return (signed.select("id", "n_shingles", "digest").join(named, "digest", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(),
                           F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")))
                    .alias("component_id")))


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each with underscores behind it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found


def one_of_each_family(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       words: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` without near-duplicates: of each family the row with the smallest id stays,
    with all its columns.  Rows are told apart by a number written with them, so of rows
    that repeat an id and a text one stays, and rows without an id are compared too.

    Only rows whose number's hash is among those of the dropped rows are joined, so the
    texts of the others are not moved.
    """
    scratch = Scratch(docs.sparkSession, "families")
    number, maybe_dropped = unused_names(docs, "row_number", "maybe_dropped")
    rows = scratch.save(docs.withColumn(number, F.monotonically_increasing_id()), "documents")
    families = scratch.save(near_duplicates(rows, number, text_col, words, percent).withColumnRenamed(number, "row_number")
                            .join(rows.select(F.col(number).alias("row_number"), F.col(id_col).alias("id")), "row_number"), "members")
    kept = families.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row_number")).alias("first")) \
        .select("first.row_number")
    dropped = scratch.save(families.select("row_number").join(kept, "row_number", "left_anti"), "dropped")
    bits = _id_filter(dropped.toDF("id"))

    @F.arrow_udf("boolean")
    def maybe(h: pa.Array) -> pa.Array:
        h = h.to_numpy()
        return pa.array((bits[h >> 3] >> (h & 7).astype(np.uint8) & 1).astype(bool))

    marked = rows.withColumn(maybe_dropped, maybe(F.pmod(F.xxhash64(number), F.lit(FILTER_BITS))))
    left = marked.where(F.col(maybe_dropped)).join(dropped.withColumnRenamed("row_number", number), number, "left_anti")
    return marked.where(~F.col(maybe_dropped)).unionByName(left).select(*docs.columns)
