"""Mixing sources to target sizes, with weights that change during training.

Each source has a target number of words and a schedule: how strongly it is drawn at
each point of the training run.  The schedule's running integral tells how much of the
target is used up by then; its inverse turns a document's place in the source's word
count into a training position.  Sources that give more words than they have start over.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ..sources.scratch import Scratch
from .words import word_counts

#: Slices of a source's shuffled order; running sums are taken over slices, then within one.
SLICES = 1024


@F.arrow_udf(LongType())
def text_size(texts: pa.Array) -> pa.Array:
    """Number of words of every whole text (null: 0)."""
    return pa.array(word_counts(texts), pa.int64())


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeats: float,
                   scratch: Scratch) -> DataFrame:
    """(source, source_size, weight, target) per source of ``sizes`` (source, size).

    Sources in code-point order, null last, take the weights in turn and split ``share``
    times all words by weight.  A target stops at ``max_repeats`` times its source's size;
    the excess goes to the others by weight until none is above.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    table = scratch.save(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(turn, ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * float(max_repeats)), "sources")
    total = table.agg(F.sum("source_size")).first()[0] or 0
    unit, full = 0.0, -1
    while True:
        capped = F.col("most") <= F.lit(unit) * F.col("weight")
        used, free, count = table.agg(F.sum(F.when(capped, F.col("most")).otherwise(0.0)),
                                      F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))),
                                      F.count_if(capped)).first()
        if count == full or not free:
            break
        full, unit = count, (share * total - used) / free
    target = F.least(F.col("most"), F.lit(unit) * F.col("weight"))
    return table.select("source", "source_size", "weight", target.alias("target"))


def training_position(used: Column, schedule: tuple[float, ...]) -> Column:
    """Where in training (0 to 1) a share ``used`` of a source's target is reached.

    The source is drawn with the intensities of ``schedule`` at equal steps of time, first
    and last included, and in between along straight lines; a single one holds throughout.
    Only their proportions matter.  The running integral is a parabola in each step, solved
    here for the time.
    """
    points = schedule if len(schedule) > 1 else schedule * 2
    if not points or min(points) < 0 or not max(points) > 0:
        raise ValueError("a schedule needs intensities of 0 and more, and one above 0")
    steps = len(points) - 1
    areas = [(a + b) / 2 for a, b in zip(points, points[1:])]
    demand, done, position = used * F.lit(float(sum(areas))), 0.0, None
    last = max(i for i, area in enumerate(areas) if area)
    for i, (a, b, area) in enumerate(zip(points, points[1:], areas)):
        if not area:
            continue
        rest = F.greatest(demand - F.lit(done), F.lit(0.0))
        root = F.sqrt(F.greatest(F.lit(float(a * a)) + 2.0 * (b - a) * rest, F.lit(0.0)))
        time = (i + F.least(F.lit(1.0), F.coalesce(F.try_divide(2 * rest, a + root), F.lit(0.0)))) / steps
        done += area
        here = F.lit(True) if i == last else demand < F.lit(done)
        position = F.when(here, time) if position is None else position.when(here, time)
    return position


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                max_repeats: int = 2, schedules: tuple[tuple[float, ...], ...] = ((1.6, 0.4), (0.4, 1.6), (1.0,)), seed: int = 1,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Training order of the mix: one row per use of a document.

    Returns (id, source, size, source_size, target, pass, taken, position): ``taken`` is
    how many words this use takes from the start of the text (the last use of a source may
    stop within a document), ``position`` where in training it comes; rows are range-sorted
    by position.  A document that the mix leaves out has one row with ``taken`` 0 and a null
    position.  Sources take the ``schedules`` in turn, as they do the ``weights``; see
    ``training_position``.

    Null and empty texts have size 0 and are left out.  A null source is a source.  Rows
    with equal ids stay apart; columns named in ``keep`` are added and tell them from each other.  Reruns on the same rows agree.  An empty table gives none.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    sizes = scratch.save(docs.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).alias("source"),
                                     text_size(F.col(text_col)).alias("size"), *keep), "sizes")
    targets = scratch.save(source_targets(sizes, weights, share, max_repeats, scratch), "targets")

    # Running word counts in a shuffled order, without bringing a source into one task.
    key = F.xxhash64(F.lit(seed), "id")
    dealt = sizes.withColumn("key", key).withColumn("slice", F.pmod(F.col("key"), F.lit(SLICES)))
    slices = dealt.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    before = slices.select("source", "slice", (F.sum("words").over(
        Window.partitionBy("source").orderBy("slice")) - F.col("words")).alias("before"))
    # Equal rows in a slice are interchangeable, so any order among them gives the same mix.
    inside = Window.partitionBy("source", "slice").orderBy("key", "id", "size", *keep).rowsBetween(Window.unboundedPreceding, -1)
    placed = (dealt.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("d")
              .join(before.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.slice") == F.col("b.slice")))
              .select("d.id", "d.source", "d.size", *keep, (F.col("before") + F.col("inside")).alias("start")))

    order = Window.orderBy(F.col("source").isNull(), "source")
    plan = targets.withColumn("turn", (F.row_number().over(order) - 1) % len(schedules))
    uses = (placed.alias("p").join(plan.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
            .select("id", *keep, "p.source", "size", "source_size", "target", "turn", "start",
                    F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("pass")))
    begin = F.col("start") + F.col("pass") * F.col("source_size")
    taken = F.greatest(F.lit(0), F.least(F.col("size"), F.round(F.col("target")).cast("long") - begin)).cast("long")
    uses = uses.withColumn("begin", begin).withColumn("taken", taken).where("taken > 0 or pass = 0")
    used = F.least(F.lit(1.0), F.try_divide(F.col("begin").cast("double"), F.col("target")))
    by_turn = F.coalesce(*[F.when(F.col("turn") == i, training_position(used, x)) for i, x in enumerate(schedules)])
    position = F.when(F.col("taken") > 0, by_turn)
    return (uses.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
                        "pass", "taken", position.alias("position"), *keep)
            .repartitionByRange("position", id_col).sortWithinPartitions("position", id_col))
