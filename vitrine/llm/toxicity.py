"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over terms that go with the toxic label (whole words and word
beginnings, so that inflected forms count).  A text is compared with every labelled
example by exact cosine similarity; an inverted index with the largest weight of each
block of examples skips blocks that cannot reach the current nearest ones.  The nearest
examples vote by similarity, and the votes are calibrated on the examples themselves,
each scored without its own vote.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import labelled_sample
from .words import running_codes, span_hash, word_blocks

#: Lengths in bytes of the word beginnings that are terms.
STEMS = (4, 5, 6, 7, 8)
BLOCK = 64
CELLS = 1 << 22
CELL_SHIFT = np.uint64(42)


@dataclass
class ToxicityIndex:
    """Labelled examples as an inverted index: postings by term and block of examples."""

    terms: np.ndarray          # sorted hashes
    idf: np.ndarray
    block_max: np.ndarray      # term x block: largest weight there
    first: np.ndarray          # term x block + 1: where its postings begin
    example: np.ndarray        # postings: number of the example
    weight: np.ndarray
    ids: np.ndarray            # of the examples, ascending
    toxic: np.ndarray
    stands_for: np.ndarray
    neighbours: int
    slope: float = 1.0
    offset: float = 0.0
    prior: float = 0.5

    def cells(self) -> np.ndarray:
        """Which hash cells hold a term; a quick test before the exact search."""
        cells = np.zeros(CELLS, dtype=bool)
        cells[(self.terms >> CELL_SHIFT).astype(np.int64)] = True
        return cells

    def nearest(self, terms: np.ndarray, counts: np.ndarray, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """(examples, similarities) of the most similar examples, ties to the smaller id;
        only examples that share a term.  ``skip``: an example that is left out."""
        q = (1 + np.log(counts)) * self.idf[terms]
        q = q / np.sqrt((q * q).sum())
        bound = q @ self.block_max[terms]
        blocks = np.argsort(-bound, kind="stable")
        blocks = blocks[bound[blocks] > 0]
        best = np.zeros(0)
        which = np.zeros(0, dtype=np.int64)
        done, step = 0, 4
        while done < len(blocks):
            if len(best) == self.neighbours and bound[blocks[done]] < best[-1] - 1e-9:
                break
            now = blocks[done:done + step]
            done, step = done + step, 2 * step
            start, stop = self.first[terms][:, now].ravel(), self.first[terms][:, now + 1].ravel()
            size = stop - start
            at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
            hit, place = np.unique(self.example[at], return_inverse=True)
            score = np.bincount(place, np.repeat(np.repeat(q, len(now)), size) * self.weight[at])
            score, hit = score[hit != skip], hit[hit != skip]
            which, best = np.concatenate([which, hit]), np.concatenate([best, score])
            order = np.lexsort((which, -np.round(best, 9)))[:self.neighbours]
            which, best = which[order], best[order]
        return which, best

    def vote(self, which: np.ndarray, near: np.ndarray) -> float:
        """Log-odds of the toxic label among the neighbours, each with its similarity."""
        power = near ** 2 * self.stands_for[which]
        toxic = (power * self.toxic[which]).sum()
        share = (toxic + 0.5 * self.prior) / (power.sum() + 0.5)
        return float(np.log(share / (1 - share)))

    def score(self, vote: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * vote + self.offset, -30, 30))))


def text_terms(texts: pa.Array, cells: np.ndarray | None = None):
    """(rows, term hashes) of all words and word beginnings; with ``cells``, only of
    terms whose cell is marked."""
    for block in word_blocks(texts):
        owner = block.owner() + block.row
        sums = running_codes(block.data)
        length = block.end - block.start
        rows, terms = [], []
        for size in (0, *STEMS):
            long = length > size
            term = block.hashes if not size else span_hash(sums, block.start[long], block.start[long] + size)
            row = owner if not size else owner[long]
            if cells is not None:
                known = cells[(term >> CELL_SHIFT).astype(np.int64)]
                term, row = term[known], row[known]
            rows.append(row)
            terms.append(term)
        yield np.concatenate(rows), np.concatenate(terms)


def _term_table(examples: DataFrame, max_terms: int, min_docs: int, min_z: float) -> list:
    """The terms that go with the toxic label most clearly, with their document counts."""
    def count(batches):
        for batch in batches:
            label = batch.column(1).to_numpy()
            for rows, terms in text_terms(batch.column(0)):
                order = np.lexsort((rows, terms))
                rows, terms = rows[order], terms[order]
                new = np.ones(len(terms), dtype=bool)
                new[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
                rows, terms = rows[new], terms[new]
                starts = np.flatnonzero(np.r_[True, terms[1:] != terms[:-1]]) if len(terms) else np.zeros(0, int)
                if len(starts):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(terms[starts].view(np.int64)),
                         pa.array(np.add.reduceat(label[rows].astype(np.int64), starts)),
                         pa.array(np.diff(np.r_[starts, len(terms)]).astype(np.int64))],
                        names=["term", "toxic", "n"])

    sizes = examples.groupBy("label").count().collect()
    n = {r["label"]: r["count"] for r in sizes}
    pos, neg = n.get(1, 0), n.get(0, 0)
    if not pos or not neg:
        return []
    counted = (examples.select("text", "label").mapInArrow(count, "term long, toxic long, n long")
               .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
               .where(F.col("toxic") >= min_docs))
    clean = F.col("n") - F.col("toxic")
    gap = F.col("toxic") / pos - clean / neg
    spread = F.col("n") / (pos + neg) * (1 - F.col("n") / (pos + neg)) * (1 / pos + 1 / neg)
    z = gap / F.sqrt(spread + 1e-12)
    return (counted.where((F.col("toxic") / pos > 4 * clean / neg) & (z > min_z))
            .orderBy(z.desc(), "term").limit(max_terms).select("term", "n").collect())


def _counted_terms(rows, terms, known):
    """(row, term numbers, counts) for each text that holds a known term."""
    at = np.searchsorted(known, terms)
    at[at == len(known)] = 0
    hit = known[at] == terms
    pairs, counts = np.unique(np.stack([rows[hit], at[hit]]), axis=1, return_counts=True)
    for part in np.split(np.arange(pairs.shape[1]), np.flatnonzero(np.diff(pairs[0])) + 1):
        if len(part):
            yield int(pairs[0][part[0]]), pairs[1][part], counts[part]


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", per_class: int = 3000,
                 max_terms: int = 4096, min_docs: int = 3, min_z: float = 4.0, neighbours: int = 15,
                 id_col: str = "doc_id", text_col: str = "text") -> ToxicityIndex | None:
    """Index at most ``per_class`` labelled documents of each label.

    None when there is no example of one of the labels or no term tells them apart.
    ``per_class`` and ``max_terms`` bound the index, which every task receives.
    """
    examples = labelled_sample(docs, labels, label_col, per_class, id_col, text_col).persist()
    try:
        table = _term_table(examples, max_terms, min_docs, min_z)
        if not table:
            return None
        table = sorted((np.int64(r["term"]).view(np.uint64), r["n"]) for r in table)
        known = np.array([t for t, _ in table], dtype=np.uint64)
        total = examples.count()
        idf = np.log(1 + total / np.array([n for _, n in table], dtype=float))

        def vectors(batches):
            for batch in batches:
                found = {}
                for rows, terms in text_terms(batch.column(1)):
                    for row, term, counts in _counted_terms(rows, terms, known):
                        found[row] = (term.astype(np.int32), counts.astype(np.int32))
                none = (np.zeros(0, np.int32),) * 2
                parts = [found.get(i, none) for i in range(len(batch))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(2), batch.column(3),
                     pa.array([p[0] for p in parts], pa.list_(pa.int32())),
                     pa.array([p[1] for p in parts], pa.list_(pa.int32()))],
                    names=["id", "label", "weight", "terms", "counts"])

        rows = examples.mapInArrow(vectors, "id long, label int, weight double, terms array<int>, counts array<int>").collect()
    finally:
        examples.unpersist()
    rows = sorted(rows, key=lambda r: (r["id"], r["terms"], r["counts"]))
    return _build_index(rows, known, idf, neighbours)


def _build_index(rows, known, idf, neighbours) -> ToxicityIndex:
    blocks = -(-len(rows) // BLOCK)
    term = np.concatenate([np.array(r["terms"], dtype=np.int64) for r in rows])
    example = np.repeat(np.arange(len(rows)), [len(r["terms"]) for r in rows])
    count = np.concatenate([np.array(r["counts"], dtype=float) for r in rows])
    weight = (1 + np.log(count)) * idf[term]
    norm = np.sqrt(np.bincount(example, weight ** 2, minlength=len(rows)))
    weight = weight / norm[example]
    order = np.lexsort((example, term))
    term, example, weight = term[order], example[order], weight[order]
    block_max = np.zeros((len(known), blocks))
    np.maximum.at(block_max, (term, example // BLOCK), weight)
    grid = np.arange(len(known))[:, None] * blocks + np.arange(blocks + 1)
    first = np.searchsorted(term * blocks + example // BLOCK, grid)
    toxic = np.array([r["label"] for r in rows], dtype=float)
    stands_for = np.array([r["weight"] for r in rows])
    index = ToxicityIndex(known, idf, block_max, first, example, weight, np.array([r["id"] for r in rows]),
                          toxic, stands_for, neighbours, prior=float((toxic * stands_for).sum() / stands_for.sum()))
    none = float(np.log(index.prior / (1 - index.prior)))
    votes = np.array([index.vote(*index.nearest(np.array(r["terms"]), np.array(r["counts"]), skip=i))
                      if r["terms"] else none for i, r in enumerate(rows)])
    index.slope, index.offset = _calibrate(votes, toxic, stands_for)
    return index


def _calibrate(votes: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn votes into probabilities (logistic, a little damped)."""
    x = np.stack([votes, np.ones_like(votes)], axis=1)
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (p - toxic)) + 1e-2 * (beta - [1.0, 0.0])
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta = beta - np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-8:
            break
    return (float(beta[0]), float(beta[1])) if beta[0] > 0 else (1.0, 0.0)


def toxicity_of(index: ToxicityIndex | None, text: Column) -> Column:
    """Struct (score, evidence) of whole texts: how likely the toxic label is, and the
    nearest labelled examples with similarity and label.

    A text without any known term, a null or an empty one has no evidence and gets the
    score of an unremarkable text.  Without an index (nothing to learn from) scores are 0.
    """
    kind = pa.list_(pa.struct([("example", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())]))
    packed = np.packbits(index.cells()) if index else None

    @F.arrow_udf("score double, evidence array<struct<example:long,similarity:double,toxic:int>>")
    def score(texts: pa.Array) -> pa.Array:
        none = index.score(np.log(index.prior / (1 - index.prior))) if index else 0.0
        scores, evidence = np.full(len(texts), none), [[] for _ in range(len(texts))]
        marked = np.unpackbits(packed).astype(bool) if index else None
        for rows, terms in text_terms(texts, marked) if index else ():
            for row, term, counts in _counted_terms(rows, terms, index.terms):
                which, near = index.nearest(term, counts)
                scores[row] = index.score(index.vote(which, near))
                evidence[row] = [{"example": int(index.ids[w]), "similarity": float(s), "toxic": int(index.toxic[w])}
                                 for w, s in zip(which, near)]
        return pa.StructArray.from_arrays([pa.array(scores), pa.array(evidence, kind)], names=["score", "evidence"])

    return score(text)


def score_toxicity(docs: DataFrame, index: ToxicityIndex | None, id_col: str = "doc_id",
                   text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """(id, score, predicted, evidence) per document.  Ids may repeat or be null; other
    columns are not read; an empty table gives an empty one."""
    return (docs.select(F.col(id_col).alias("id"), toxicity_of(index, F.col(text_col)).alias("found"))
            .select(F.col("id").alias(id_col), "found.score", (F.col("found.score") >= threshold).cast("int").alias("predicted"),
                    "found.evidence"))
