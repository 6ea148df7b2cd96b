"""Toxicity and quality scores on made-up texts: what was learned holds for unseen texts, and odd
rows get defined scores."""

from __future__ import annotations

import random

import pytest

from vitrine.llm.quality import fit_quality, score_quality
from vitrine.llm.toxicity import fit_toxicity, score_toxicity

FIT = {"toxic": (fit_toxicity, score_toxicity), "quality": (fit_quality, score_quality)}


def corpus() -> tuple[list[tuple], list[tuple]]:
    """300 documents, every third made of insults (invented words) in broken lines; 200 labelled."""
    rng = random.Random(8)
    plain = [f"{a}{b}" for a in ("ta", "re", "mo", "si") for b in ("len", "ver", "ding", "ral", "st")]
    rude = ["grobnik", "snarfel", "blaxx", "dweezit"]
    docs, labels = [], []
    for i in range(300):
        bad = i % 3 == 0
        text = " ".join(rng.choice(rude if bad and rng.random() < 0.5 else plain) for _ in range(60))
        docs.append((i, text.upper().replace(" ", " !!! ") if bad else text.capitalize() + "."))
        if i < 200:
            labels.append((i, int(not bad), int(bad)))
    return docs, labels


@pytest.mark.parametrize("label", FIT)
def test_unseen_and_odd_texts(spark, label):
    docs, labels = corpus()
    odd = [(900, None), (901, ""), (902, " \n"), (903, docs[0][1]), (903, docs[0][1]), (None, docs[1][1]), (904, "é" * 5000)]
    df = spark.createDataFrame([(*r, "x") for r in docs + odd], "doc_id long, text string, score string").repartition(4)
    fit, score = FIT[label]
    model = fit(df, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    rows = score(df, model).collect()
    assert len(rows) == len(docs) + len(odd) and all(0 <= r.score <= 1 for r in rows)
    of = {r.doc_id: r.score for r in rows}
    right = [(of[i] >= 0.5) == (i % 3 == 0) if label == "toxic" else (of[i] >= 0.7) == (i % 3 != 0) for i in range(200, 300)]
    assert sum(right) >= 95
    assert of[900] == of[901] == of[902] and of[903] == of[0] and of[None] == of[1]
    assert [r.score for r in rows if r.doc_id == 903] == [of[0]] * 2


@pytest.mark.parametrize("label", FIT)
def test_nothing_to_learn_from_or_to_score(spark, label):
    docs, labels = corpus()
    df = spark.createDataFrame(docs, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    fit, score = FIT[label]
    assert score(df.limit(0), fit(df, known)).collect() == []
    assert all(0 <= r.score <= 1 for r in score(df, fit(df, known.limit(0))).collect())
