"""Benchmark passages in documents, exact and edited."""

from __future__ import annotations

import random

from vitrine.llm.decontamination import align, benchmark_passages, without_benchmark_passages

import numpy as np
import pytest


def test_align_equals_full_table():
    rng = random.Random(2)
    for _ in range(60):
        p = bytes(rng.choices(b"abc", k=rng.randrange(3, 12)))
        r = bytes(rng.choices(b"abc", k=rng.randrange(0, 20)))
        row = [0] * (len(r) + 1)
        for i, x in enumerate(p, 1):
            new = [i]
            for j, y in enumerate(r, 1):
                new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
            row = new
        cost, end = align(np.frombuffer(p, np.uint8), np.frombuffer(r, np.uint8), -len(p), len(r))
        assert cost == min(row) and row[end] == cost


def test_finds_edited_copies_and_leaves_clean_texts(spark):
    rng = random.Random(4)
    syllables = ["tion", "the", "an", "er", "on", "ing", "st", "re", "ea", "É", "ou"]

    def prose(n):
        return " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n))

    items = [(i, prose(30)) for i in range(20)] + [(50, None), (51, ""), (52, "short one"), (53, prose(9))]
    docs, want = [], set()
    for i in range(80):
        text = prose(rng.choice([0, 5, 200, 900]))
        if i % 2:
            item, passage = rng.choice(items[:20])
            for _ in range(rng.choice([0, 0, 1, 3])):  # made-up typing errors
                at = rng.randrange(len(passage))
                passage = passage[:at] + rng.choice(["", "x", passage[at] + "q"]) + passage[at + 1:]
            if rng.random() < 0.5:
                passage = passage.upper().replace("É", "É").replace(" ", " \n")
            text = text + " " + passage + " " + prose(20)
            want.add((i, item))
        docs.append((i, text, "x"))
    docs += [(100, None, "x"), (101, "", "x"), (102, "short one", "x")]
    df = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = benchmark_passages(df, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == want
    for r in rows:
        if r.edits == 0:
            held = " ".join(docs[r.doc_id][1].encode()[r.start:r.end].decode().split())
            assert held.lower() == dict(items)[r.item_id].lower()
    kept = without_benchmark_passages(df, benchmark)
    assert {r.doc_id for r in kept.collect()} == {d[0] for d in docs} - {i for i, _ in want}
    assert kept.columns == df.columns


def test_short_items_count_as_whole_words(spark):
    question = "What is the capital of France?"
    items = spark.createDataFrame([(1, question), (2, "is it so"), (3, "it is")], "item_id long, text string")
    texts = ["Quiz: what IS  the capital of France? Paris.", "what is the capital of Franc?", "this it so", "Or is it so?", "it is", question]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_passages(df, items).collect()) == [(0, 1), (3, 2), (5, 1)]
    assert sorted(r.doc_id for r in without_benchmark_passages(df, items).collect()) == [1, 2, 4]


def test_edit_share_that_q_grams_cannot_serve(spark):
    df = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    with pytest.raises(ValueError, match="edit_share"):
        benchmark_passages(df.toDF("doc_id", "text"), df, edit_share=0.125)


def test_no_usable_passages(spark):
    df = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    none = spark.createDataFrame([(1, None)], "item_id long, text string")
    assert benchmark_passages(df, none).collect() == []
    assert without_benchmark_passages(df, none).collect() == [(1, "a text")]
