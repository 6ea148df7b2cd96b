"""The source mix: sizes, targets, repeats and training order."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm.source_mixing import mix_sources, training_position


def targets_by_hand(sizes: dict[str | None, int]) -> dict[str | None, float]:
    order = sorted(k for k in sizes if k is not None) + [k for k in sizes if k is None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, total = {}, 1.5 * sum(sizes.values())
    while True:
        free = [s for s in order if s not in target]
        left = total - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > 2 * sizes[s]]
        if not over:
            return target | share
        target |= {s: 2.0 * sizes[s] for s in over}


def test_targets_and_taken_words(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["x"] * rng.randrange(40)) + rng.choice(["", "\n "]), rng.choice(["b", "a", "É", "Z", None]), "y")
            for i in range(400)] + [(400, None, "a", "y"), (401, "", None, "y"), (402, "hot " * 900, "a", "y")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, taken string")
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    of = {}
    for i, _, s, _ in rows:
        of[s] = of.get(s, 0) + size[i]
    want = targets_by_hand(of)
    mixed = mix_sources(df)
    got = mixed.groupBy("doc_id", "source").agg(F.sum("taken").alias("taken"), F.first("size").alias("size"),
                                                F.first("target").alias("target")).collect()
    assert {r.doc_id: r["size"] for r in got} == size
    for source, target in want.items():
        mine = [r for r in got if r.source == source]
        assert mine[0].target == pytest.approx(target)
        assert sum(r.taken for r in mine) == pytest.approx(target, abs=1)
    assert all(0 <= r.taken <= 2 * r["size"] for r in got)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mix_sources(df.repartition(5)).collect()))


def test_schedule_draws_sources_early_or_late(spark):
    df = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"),
                                  F.when(F.col("id") % 2 == 0, "early").otherwise("late").alias("source"))
    rows = mix_sources(df, weights=(1, 1), share=1.0, schedules=((1.8, 0.2), (0.2, 1.8))).collect()
    used = [r for r in rows if r.taken]
    assert [r.position for r in used] == sorted(r.position for r in used)
    first = [r.source for r in used if r.position < 0.25]
    # Half as much again and more of the early source: its integral up to 1/4 is 0.4, the other's 0.1.
    assert first.count("early") == pytest.approx(0.4 * 1500, abs=15)
    assert first.count("late") == pytest.approx(0.1 * 1500, abs=15)


@pytest.mark.parametrize("schedule", [(1,), (3, 1), (0, 2, 0), (1, 0, 0, 4), (0, 0, 5, 5, 1), (2, 2, 0, 0)])
def test_positions_invert_the_integral_of_any_schedule(spark, schedule):
    shares = np.linspace(0, 1, 201)
    got = [r[0] for r in spark.createDataFrame([(float(x),) for x in shares], "used double")
           .select(training_position(F.col("used"), schedule)).collect()]
    time = np.linspace(0, 1, 120_001)
    drawn = np.interp(time, np.linspace(0, 1, max(len(schedule), 2)), schedule if len(schedule) > 1 else schedule * 2)
    integral = np.concatenate([[0], np.cumsum((drawn[1:] + drawn[:-1]) / 2)])
    assert np.interp(got, time, integral / integral[-1]) == pytest.approx(shares, abs=1e-6)
    assert got == sorted(got) and 0 <= got[0] and got[-1] <= 1


def test_schedules_that_draw_nothing_are_refused(spark):
    for schedule in [(), (0, 0), (1, -1)]:
        with pytest.raises(ValueError, match="intensities"):
            training_position(F.lit(0.5), schedule)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
