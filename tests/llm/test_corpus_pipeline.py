"""The corpus pipeline on a small corpus: every stage's decisions take effect."""

from __future__ import annotations

import corpus_pipeline
from vitrine.llm.decontamination import benchmark_passages
from vitrine.llm.near_duplicates import near_duplicates


def test_stages(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = {r.doc_id: r for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    columns, kept = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        before, ids = docs, kept
        docs = stage(spark, docs, sf01).persist()
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept <= ids
        gone = ids - kept
        if name == "quality classifier":
            judged = [labels[i].quality for i in gone if i in labels]
            assert judged and sum(judged) <= 0.05 * len(judged) + 1
        if name == "toxicity":
            judged = [labels[i].toxic for i in gone if i in labels]
            assert judged and sum(judged) >= 0.8 * len(judged)
        if name == "n-gram Jaccard join":
            assert gone == {r.doc_id for r in near_duplicates(before).where("component_id != doc_id").collect()} != set()
        if name == "benchmark decontamination":
            leaks = benchmark_passages(before, spark.read.parquet(f"{sf01}/benchmark.parquet"))
            assert gone == {r.doc_id for r in leaks.collect()} != set()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    assert set(columns) < set(docs.columns) and docs.count() >= len(kept) > 0


def test_mix_keeps_rows_without_id_and_repeated_ids_apart(spark):
    rows = [(None, "a b c", "x"), (1, "d e", "x"), (1, "f g", "x"), (2, "h", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix(spark, docs, "").collect()
    assert sorted(r.text for r in mixed if r["pass"] == 0) == ["a b c", "d e", "f g", "h"]
    assert sum(r.taken for r in mixed) == 12


def test_one_row_of_a_family_stays_whatever_its_ids(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "d e f"), (None, "a b c"), (None, "g h"), (None, "g h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "a b c"), (1, "d e f"), (None, "g h")]


def test_columns_with_names_of_the_pipeline_stay(spark):
    extra = ["row_number", "maybe_dropped", "pass", "taken", "position"]
    rows = [(i, f"text number {i} says little", "x", *"abcde") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in extra))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == [*docs.columns, "pass_", "taken_", "position_"]
    assert {tuple(r)[:8] for r in mixed.collect()} == set(rows)
