"""Stretches of a text that repeat with a fixed period, such as looping lines or menus.

A run is a stretch of consecutive words in which words ``period`` apart are equal, that no
neighbouring word extends, and whose smallest such period fits in at least twice.  A run of
period p holds two neighbours of the grid 0, p, 2p, ...  So for every period the grid's
neighbours are compared, and a grammar of the words tells how far both agree in either
direction.  The grids of all periods together hold about n log n places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from .recompression import Grammar
from .words import EXACT_CODES, MULTIPLIER, WordBlock, chain_hash, mix, word_blocks

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
FOUND = StructType([StructField("n_words", LongType()), StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])
#: Shortest run; below half of it every period is short enough to occur by chance.
LEAST_WORDS = 12
#: Grid places compared at once.
PAIRS = 1 << 20


def _grid(first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) of all neighbours on the grids of texts with the words ``first[i]:first[i + 1]``."""
    words = np.diff(first)
    halves = words // 2
    text = np.repeat(np.arange(len(words)), halves)
    period = np.arange(1, len(text) + 1) - np.repeat(np.cumsum(halves) - halves, halves)
    count = (words[text] - 1) // period
    ends = np.cumsum(count)
    row = 0
    while row < len(text):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] - count[row] + PAIRS, side="right")))
        n = count[row:stop]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        p = np.repeat(period[row:stop], n)
        yield np.repeat(first[text[row:stop]], n) + step * p, p
        row = stop


def _candidates(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grid neighbours that may lie in a run.

    At least six words in a row, the place among them, equal those a period later.  So three
    do from the place on, or three just before it.
    """
    triples = np.concatenate([np.arange(3, dtype=np.uint64), chain_hash(words, 3), np.arange(3, 6, dtype=np.uint64)])
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at, p in _grid(first):
        maybe = (triples[at + 3] == triples[at + p + 3]) | (triples[at] == triples[at + p])
        places.append(at[maybe])
        periods.append(p[maybe])
    return np.concatenate(places), np.concatenate(periods)


def word_runs(words: np.ndarray, first: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, in this order.

    ``words`` are the words' hashes; text ``i`` has the words ``first[i]:first[i + 1]``.
    """
    at, period = _candidates(words, first)
    if not len(at):
        return np.zeros((0, 4), dtype=np.int64)
    # Only texts with candidates go into the grammar, each behind a symbol of its own.
    text = np.searchsorted(first, at, side="right") - 1
    texts = np.unique(text)
    size = first[texts + 1] - first[texts]
    begin = np.cumsum(size) - size + np.arange(1, len(texts) + 1)
    symbols = mix((np.arange(size.sum() + len(texts) + 1, dtype=np.uint64) + np.uint64(1 << 40)) * MULTIPLIER)
    shift = np.repeat(begin - first[texts], size)
    taken = np.arange(len(shift)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first[texts], size)
    symbols[taken + shift] = words[taken]
    own = np.searchsorted(texts, text)
    place = at - first[text] + begin[own]

    after = Grammar(symbols).agreement(place, place + period)
    back = len(symbols) - place
    before = Grammar(symbols[::-1]).agreement(back, back - period)
    length = before + period + after
    runs = np.stack([text, place - before - begin[own], length, period], axis=1)[length >= np.maximum(least, 2 * period)]
    # The smallest period of a stretch is that of the run; its multiples find the same stretch.
    runs = runs[np.lexsort(runs.T[::-1])]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _joined(block: WordBlock, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, with one space between them."""
    kept = np.flatnonzero(keep)
    size = block.end[kept] - block.start[kept] + 1
    ends = np.cumsum(size)
    source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(block.start[kept] - (ends - size), size)
    data = np.append(block.data, np.uint8(32))[source]
    data[ends - 1] = 32
    counts = np.concatenate([[0], np.cumsum(keep)])[block.first]
    offsets = np.concatenate([[0], ends])[counts]
    # The space after a text's last word goes.
    last = offsets[1:][np.diff(offsets) > 0] - 1
    offsets = offsets - np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
    return pa.LargeStringArray.from_buffers(len(block), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.delete(data, last)))


@F.arrow_udf(FOUND)
def _find_runs(texts: pa.Array) -> pa.Array:
    sizes, counts, rows, collapsed = [], [], [np.zeros((0, 3), np.int64)], []
    for block in word_blocks(texts, codes=EXACT_CODES):
        runs = word_runs(block.hashes, block.first)
        start = block.first[runs[:, 0]] + runs[:, 1]
        depth = np.zeros(len(block.hashes) + 1, dtype=np.int64)
        np.add.at(depth, start + runs[:, 3], 1)
        np.add.at(depth, start + runs[:, 2], -1)
        sizes.append(np.diff(block.first))
        counts.append(np.bincount(runs[:, 0], minlength=len(block)))
        rows.append(runs[:, 1:])
        collapsed.append(_joined(block, np.cumsum(depth[:-1]) == 0))
    rows = np.concatenate(rows)
    ends = np.concatenate([[0], np.cumsum(np.concatenate([[], *counts]))]).astype(np.int32)
    runs = pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], ["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([[], *sizes]).astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends), runs),
         pa.chunked_array(collapsed, pa.large_string()).combine_chunks().cast(pa.string())], ["n_words", "runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """Runs of at least twelve words in every whole text, and the text without repetitions.

    A struct of ``n_words``, ``runs`` (array of start, length and period in words, counted
    from 0, by start and then period) and ``collapsed``: the words that no run holds after its
    first period, joined by single spaces.  Words are what stands between spaces and line
    breaks; upper and lower case differ.  A null or empty text has no words, no runs and
    an empty ``collapsed``.  Each row counts by itself, so repeated rows give equal results.
    """
    return _find_runs(text)


def run_digests(text: Column) -> dict[str, Column]:
    """Figures of a text's runs: their number, the longest one, and digests of all of them and
    of the collapsed text.  Of equally long runs the first counts, then the shorter period."""
    found = periodic_runs(text)
    runs = found["runs"]
    longest = F.array_min(F.transform(runs, lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform(runs, lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    length, period = -longest["less"], longest["period"]
    return {"n_runs": F.size(runs).cast("long"), "start": longest["start"], "length": length, "period": period,
            "exponent_milli": ((1000 * length - 1000 * length % period) / period).cast("long"), "runs_sha256": F.sha2(F.array_join(lines, ""), 256),
            "collapsed_sha256": F.sha2(found["collapsed"], 256)}
