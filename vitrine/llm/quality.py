"""Document quality by attention over passages.

A document is a bag of passages and only the bag has a label.  Each passage is encoded
from how it is written (repetition, capitals, symbols, word lengths); a gated attention
decides how much each passage counts; the weighted sum of the encodings gives the score.
So one bad stretch can reject a long text without any passage having been labelled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import labelled_sample
from .words import MULTIPLIER, mix, word_blocks

PASSAGE_WORDS = 100


def _byte_class(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=np.uint8)
    table[list(chars.encode())] = 1
    return table


UPPER = _byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
BYTE_CLASSES = (UPPER, _byte_class("0123456789"), _byte_class(".,;:"), _byte_class("!?"), _byte_class("|<>{}[]="),
                _byte_class("#$%&*@^~_+\\/"), _byte_class("\n"), (np.arange(256) >= 128).astype(np.uint8))
FEATURES = len(BYTE_CLASSES) + 6


def passage_features(texts: pa.Array):
    """(rows, features) of the passages of every text; a text without words has none."""
    for block in word_blocks(texts):
        n = np.diff(block.first)
        if not len(block.hashes):
            continue
        per_text = -(-n // PASSAGE_WORDS)
        text = np.repeat(np.arange(len(block)), per_text)
        within = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        first = block.first[text] + within * PASSAGE_WORDS
        last = np.minimum(first + PASSAGE_WORDS, block.first[text + 1])
        words = (last - first).astype(float)
        a, b = block.start[first], block.end[last - 1]
        chars = (b - a).astype(float)
        columns = []
        for table in BYTE_CLASSES:
            sums = np.concatenate([[0], np.cumsum(table[block.data], dtype=np.int64)])
            columns.append((sums[b] - sums[a]) / chars)
        length = (block.end - block.start).astype(float)
        mean = np.add.reduceat(length, first) / words
        columns += [np.log(mean), np.sqrt(np.maximum(np.add.reduceat(length ** 2, first) / words - mean ** 2, 0)) / mean]
        passage = np.repeat(np.arange(len(first)), last - first)
        again = np.zeros(len(passage))
        again[1:] = (block.hashes[1:] == block.hashes[:-1]) & (passage[1:] == passage[:-1])
        columns.append(np.add.reduceat(again, first) / words)
        keys = mix(block.hashes + passage.astype(np.uint64) * MULTIPLIER)
        order = np.argsort(keys)
        new = np.ones(len(keys), dtype=bool)
        new[1:] = keys[order][1:] != keys[order][:-1]
        columns.append(np.bincount(passage[order[new]], minlength=len(first)) / words)
        capital = UPPER[block.data[block.start]].astype(float)
        columns += [np.add.reduceat(capital, first) / words, np.log(words)]
        yield text + block.row, np.stack(columns, axis=1)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """Weights of the passage encoder, the gated attention and the scorer."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of bags; bag i holds the passages from ``first[i]`` on."""
        w = self.weights
        h = np.tanh(x @ w["encode"] + w["encode0"])
        t, s = np.tanh(h @ w["look"]), _sigmoid(h @ w["gate"])
        a = (t * s) @ w["attend"]
        bag = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(x)]))
        a = np.exp(a - np.maximum.reduceat(a, first)[bag])
        a = a / np.add.reduceat(a, first)[bag]
        z = np.add.reduceat(a[:, None] * h, first, axis=0)
        return {"h": h, "t": t, "s": s, "a": a, "bag": bag, "z": z, "p": _sigmoid(z @ w["score"] + w["score0"])}

    def score(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.forward((features - self.mean) / self.scale, first)["p"]


def train_quality(features: np.ndarray, first: np.ndarray, label: np.ndarray, weight: np.ndarray,
                  hidden: int = 16, steps: int = 400, rate: float = 0.02, seed: int = 7) -> QualityModel:
    """Fit the model to labelled bags by gradient descent with momentum and scaling (Adam)."""
    rng = np.random.default_rng(seed)
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = (features - mean) / scale
    w = {"encode": rng.normal(0, 0.3, (x.shape[1], hidden)), "encode0": np.zeros(hidden),
         "look": rng.normal(0, 0.3, (hidden, hidden)), "gate": rng.normal(0, 0.3, (hidden, hidden)),
         "attend": rng.normal(0, 0.3, hidden), "score": rng.normal(0, 0.3, hidden), "score0": np.zeros(1)}
    model = QualityModel(mean, scale, w)
    m1, m2 = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    weight = weight / weight.sum()
    for step in range(1, steps + 1):
        f = model.forward(x, first)
        h, t, s, a, bag = f["h"], f["t"], f["s"], f["a"], f["bag"]
        dp = (f["p"] - label) * weight
        dz = dp[:, None] * w["score"]
        da = (dz[bag] * h).sum(axis=1)
        da = a * (da - np.add.reduceat(a * da, first)[bag])
        dt, ds = da[:, None] * w["attend"] * s * (1 - t ** 2), da[:, None] * w["attend"] * t * s * (1 - s)
        dh = (a[:, None] * dz[bag] + dt @ w["look"].T + ds @ w["gate"].T) * (1 - h ** 2)
        slopes = {"encode": x.T @ dh, "encode0": dh.sum(axis=0), "look": h.T @ dt, "gate": h.T @ ds,
                  "attend": (t * s).T @ da, "score": f["z"].T @ dp, "score0": dp.sum(keepdims=True)}
        for k, g in slopes.items():
            g = g + 1e-5 * w[k]
            m1[k] = 0.9 * m1[k] + 0.1 * g
            m2[k] = 0.999 * m2[k] + 0.001 * g * g
            w[k] -= rate * (m1[k] / (1 - 0.9 ** step)) / (np.sqrt(m2[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", per_class: int = 2500,
                id_col: str = "doc_id", text_col: str = "text") -> QualityModel | None:
    """Fit on at most ``per_class`` labelled documents of each label; None when a label
    has no example with words."""
    examples = labelled_sample(docs, labels, label_col, per_class, id_col, text_col)

    def encode(batches):
        for batch in batches:
            for rows, x in passage_features(batch.column(1)):
                starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
                own = batch.take(pa.array(rows[starts])).select(["id", "label", "weight"])
                found = [part.astype(np.float32).tobytes() for part in np.split(x, starts[1:])]
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(found, pa.binary())],
                                                 names=["id", "label", "weight", "passages"])

    rows = examples.mapInArrow(encode, "id long, label int, weight double, passages binary").collect()
    if len({r["label"] for r in rows}) < 2:
        return None
    rows.sort(key=lambda r: (r["id"], bytes(r["passages"])))
    bags = [np.frombuffer(r["passages"], np.float32).reshape(-1, FEATURES) for r in rows]
    first = np.cumsum([0, *map(len, bags)])[:-1]
    return train_quality(np.concatenate(bags).astype(float), first, np.array([r["label"] for r in rows], float),
                         np.array([r["weight"] for r in rows]))


def quality_of(model: QualityModel | None, text: Column) -> Column:
    """Score (0 to 1, higher is better) of whole texts as a column.

    A text without words (null, empty, white space) scores 0.  Without a model (nothing
    to learn from) every text with words scores 1.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for rows, x in passage_features(texts):
            starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
            scores[rows[starts]] = model.score(x, starts) if model else 1.0
        return pa.array(scores)

    return score(text)


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id",
                  text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """(id, score, predicted) per document.  Ids may repeat or be null; other columns are
    not read; an empty table gives an empty one."""
    return (docs.select(F.col(id_col).alias("id"), quality_of(model, F.col(text_col)).alias("score"))
            .select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))
