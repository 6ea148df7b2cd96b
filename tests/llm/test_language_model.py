"""The language model against one computed with dictionaries."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from vitrine.llm import language_model as lm
from vitrine.sources.scratch import Scratch


def tokens_of(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", text), "</s>"]


def by_hand(train, texts, order):
    """(n_tokens, n_known, base, score) per text, straight from the definition."""
    words = Counter(w for t in train for w in tokens_of(t))
    counts = defaultdict(Counter)
    for t in train:
        t = ["<s>", *tokens_of(t)]
        for i in range(1, len(t)):
            run = tuple(t[max(0, i - order + 1):i + 1])
            counts[len(run)][run] += 1
    for k in range(order, 1, -1):
        for run in counts[k]:
            counts[k - 1][run[1:]] += 1
    of = defaultdict(list)
    for k in range(1, order + 1):
        for run, n in counts[k].items():
            of[run[:-1]].append(n)

    def off(counts):
        n = Counter(counts)
        y = n[1] / (n[1] + 2 * n[2])
        return [0, 1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3]]

    d = {k: off(counts[k].values()) for k in range(1, order + 1)}
    assert all(0 <= x <= i for off in d.values() for i, x in enumerate(off))
    out = []
    for text in texts:
        base = score = 0.0
        t = ["<s>", *tokens_of(text)]
        for i in range(1, len(t)):
            base += math.log10((words[t[i]] + 0.1) / (words.total() + 0.1 * (len(words) + 1)))
            p = 1 / (len(words) + 1)
            for k in range(1, min(order, i + 1) + 1):
                run = tuple(t[i - k + 1:i + 1])
                if total := sum(of.get(run[:-1], [])):
                    n = counts[k][run]
                    p = (n - d[k][min(n, 3)]) / total + sum(d[k][min(x, 3)] for x in of[run[:-1]]) / total * p
            score += math.log10(p)
        out.append((len(t) - 1, sum(words[w] > 0 for w in t[1:]), base, score))
    return out


@pytest.mark.parametrize("order", [2, 3, 4])
def test_equals_dictionaries(spark, monkeypatch, order):
    monkeypatch.setattr(lm, "GRAMS_PER_FILE", 500)
    monkeypatch.setattr(lm, "WORDS_PER_FILE", 50)
    rng = random.Random(1)
    words = [f"w{i}" for i in range(150)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(150)], k=rng.randrange(40))) for _ in range(200)]
    unseen = ["W1 w2\nnever w3", "", None, "w1 " * 3000]
    scratch = Scratch(spark, "test-model")
    model = lm.fit_language_model(spark.createDataFrame([(t,) for t in [*texts, None]], "text string").repartition(3),
                                  scratch.path("model"), scratch, order=order)
    assert model.gram_files > 3 and model.word_files > 1
    df = spark.createDataFrame(list(enumerate([*unseen, *texts])), "doc_id long, text string")
    got = {r.doc_id: r for r in lm.score_texts(df, model).collect()}
    for i, want in enumerate(by_hand([*texts, None], [*unseen, *texts], order)):
        assert (got[i].n_tokens, got[i].n_known) == want[:2]
        assert (got[i].base_score, got[i].score) == pytest.approx(want[2:], rel=1e-9)


def test_order_of_common_pairs_matters(spark):
    """Both texts are made of the same known pairs; only one has known runs of three."""
    scratch = Scratch(spark, "test-model")
    train = spark.createDataFrame([("a b c",), ("d b e",)] * 20, "text string")
    model = lm.fit_language_model(train, scratch.path("model"), scratch)
    df = spark.createDataFrame([(1, "a b c"), (2, "a b e")], "doc_id long, text string")
    real, salad = (r.score for r in lm.score_texts(df, model).orderBy("doc_id").collect())
    assert real > salad + 0.5


def test_nothing_to_learn_from(spark):
    scratch = Scratch(spark, "test-model")
    none = spark.createDataFrame([], "doc_id long, text string")
    model = lm.fit_language_model(none, scratch.path("model"), scratch)
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert lm.score_texts(df, model).collect() == [(1, 3, 0, 0, 0.0, 0.0)]
    assert lm.score_texts(none, model).collect() == []


def test_counts_beyond_32_bits_and_words_with_similar_hashes(tmp_path):
    many = np.array([5 << 32, 1])
    words = np.array([[7 << 32, 7 << 32], [9 << 32 | 2, 9 << 32 | 4]], np.uint64)
    again, n = lm.unpacked(pa.py_buffer(lm.packed(list(words), many)))
    assert (again == words).all() and (n == many).all()
    keys = lm.gram_keys(list(words))[1]
    assert keys[0] != keys[1]
    lm._write_arrays(str(tmp_path), "runs-2-0", np.sort(keys), many)
    assert lm._looked_up(str(tmp_path), "runs-2", 1, np.zeros(2, int), np.sort(keys))[0].tolist() == many.tolist()


def test_texts_of_many_blocks_are_looked_up_together(monkeypatch):
    """Nearly all files are read for each portion, so there must be few portions."""
    texts = pa.array([f"w{i} w{i + 1} " * (i % 7) if i % 5 else None for i in range(300)])
    _, offsets, tokens = next(lm.token_blocks(texts))
    monkeypatch.setattr(lm, "BLOCK_BYTES", 100)
    assert len(list(lm.token_blocks(texts))) > 50
    (row, joined_offsets, joined_tokens), = lm.token_portions(texts)
    assert row == 0 and (joined_offsets == offsets).all() and (joined_tokens == tokens).all()
    monkeypatch.setattr(lm, "SCORE_TOKENS", 500)
    portions = list(lm.token_portions(texts))
    assert len(portions) > 1 and all(len(tokens) >= 500 for _, _, tokens in portions[:-1])
    assert [row for row, _, _ in portions] == np.cumsum([0, *(len(x) - 1 for _, x, _ in portions[:-1])]).tolist()
    assert (np.concatenate([t for _, _, t in portions]) == tokens).all()


def test_dealing_runs_to_files_takes_little_memory():
    """Two such tasks share an executor with its JVM, so runs must not be copied whole."""
    columns = [lm.mix(np.arange(i, i + (1 << 18), dtype=np.uint64)) >> np.uint64(40) << np.uint64(1) for i in range(3)]
    tracemalloc.start()
    try:
        dealt = sum(np.frombuffer(data, np.int64, 2)[1] for _, data in lm._dealt_grams(columns, np.ones(1 << 18, np.int64), 64))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert dealt == 1 << 18 and peak < 90 * (1 << 18)


def peak_of(work):
    tracemalloc.start()
    try:
        result = work()
        return result, tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_only_one_file_of_runs_is_sorted_at_a_time():
    columns = [lm.mix(np.arange(i, i + (1 << 18), dtype=np.uint64)) >> np.uint64(40) for i in range(3)]
    dealt, peak = peak_of(lambda: sum(len(lm.unpacked(pa.py_buffer(data))[1]) for _, data in lm._dealt_grams(columns, np.ones(1 << 18, np.int64), 64)))
    assert dealt == 1 << 18 and peak < 45 * (1 << 18)


def test_scoring_takes_little_memory_a_token(tmp_path):
    """Nothing is known here, so that only the work on the tokens themselves counts."""
    n = 1 << 19
    tokens = lm.mix(np.arange(n, dtype=np.uint64))
    model = lm.LanguageModel(str(tmp_path), 3, 1000, 10, 4, 1, 10.0, {k: np.array([0, 0.5, 1, 1.5]) for k in (1, 2, 3)}, 10)
    scored, peak = peak_of(lambda: [x.sum() for x in lm._token_scores(model, np.array([0, n]), tokens)])
    assert scored[:2] == [n, 0] and peak < 130 * n


def test_equal_runs_of_many_parts_are_added_up_as_they_come(monkeypatch):
    monkeypatch.setattr(lm, "GRAMS_PER_FILE", 1 << 15)
    words = np.arange(1 << 14, dtype=np.uint64)
    parts = pa.chunked_array([pa.array([lm.packed([words, words + np.uint64(1)], np.full(len(words), i))], pa.binary()) for i in range(1, 201)])
    (columns, n), peak = peak_of(lambda: lm._added_up(parts))
    assert sorted(zip(*(c.tolist() for c in columns))) == [(i, i + 1) for i in range(1 << 14)]
    assert set(n.tolist()) == {200 * 201 // 2} and peak < 20 * 16 * len(words)
