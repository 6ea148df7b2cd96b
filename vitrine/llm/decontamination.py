"""Benchmark passages inside documents, found despite small edits.

A passage of m characters that was copied with at most e edits still shares
``m + 1 - q - q * e`` of its q-grams with the document, all on nearby diagonals (place in
the document minus place in the passage).  Shared q-grams are counted in overlapping bands
of diagonals; only regions that reach this bound are aligned, within their band, and kept
if the alignment needs no more edits than allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import IS_SPACE, MULTIPLIER, byte_blocks

#: Length of the q-grams in bytes: as many as one 64-bit integer holds.
GRAM = 8
#: Passages under so many bytes count only if they stand there unchanged, as whole words.
SHORT = 32
#: Fewer words stand in innocent texts too and are not searched.
LEAST_WORDS = 3
CELLS = 1 << 22
CELL_SHIFT = np.uint64(42)
#: Passage bytes indexed at a time; a larger benchmark is searched in several passes.
INDEX_BYTES = 8 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LOWER[IS_SPACE] = 32


def plain_text(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with A-Z in lower case and each run of white space as one space, their
    offsets, and where each byte stood before."""
    data = LOWER[data]
    keep = np.ones(len(data), dtype=bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    keep[offsets[:-1][offsets[:-1] < len(data)]] = True
    place = np.flatnonzero(keep)
    return data[place], np.searchsorted(place, offsets), place


def all_grams(data: np.ndarray) -> np.ndarray:
    """The q-gram at every place of the bytes, its 8 bytes read as one integer."""
    return np.ndarray((max(0, len(data) - GRAM + 1),), "<u8", np.ascontiguousarray(data), strides=(1,)).copy()


def cell_of(grams: np.ndarray) -> np.ndarray:
    return ((grams * MULTIPLIER) >> CELL_SHIFT).view(np.int64)


@dataclass
class PassageIndex:
    """Benchmark passages and their q-grams, sorted by hash."""

    ids: np.ndarray
    texts: list[bytes]
    edits: np.ndarray       # allowed, by passage
    grams: np.ndarray
    passage: np.ndarray
    place: np.ndarray
    cells: np.ndarray       # packed bits: which hash cells hold a q-gram


def index_passages(rows: list[tuple[int, str]], edit_share: float) -> PassageIndex | None:
    """Index the passages; those too short to be told apart by q-grams after edits allow none."""
    if not 0 <= edit_share < 1 / GRAM:
        raise ValueError(f"edit_share must be at least 0 and under {1 / GRAM}: more edits can touch every q-gram of a passage")
    ids, texts, edits = [], [], []
    for item, text in rows:
        raw = np.frombuffer((text or "").strip().encode(), np.uint8)
        plain = plain_text(raw, np.array([0, len(raw)]))[0].tobytes().strip() if len(raw) else b""
        if len(plain) >= GRAM and plain.count(b" ") >= LEAST_WORDS - 1 or len(plain) >= SHORT:
            allowed = int(edit_share * len(plain))
            ids.append(item)
            texts.append(plain)
            edits.append(allowed if len(plain) >= max(SHORT, GRAM + GRAM * allowed) else 0)
    if not ids:
        return None
    size = np.array([len(t) for t in texts])
    begin = np.cumsum(size) - size
    body = np.frombuffer(b"".join(texts), np.uint8)
    passage = np.repeat(np.arange(len(texts)), size - GRAM + 1)
    place = np.arange(len(passage)) - np.repeat(np.cumsum(size - GRAM + 1) - (size - GRAM + 1), size - GRAM + 1)
    grams = all_grams(body)[begin[passage] + place]
    order = np.argsort(grams, kind="stable")
    cells = np.zeros(CELLS, dtype=bool)
    cells[cell_of(grams)] = True
    return PassageIndex(np.array(ids), texts, np.array(edits, dtype=np.int64), grams[order], passage[order],
                        place[order], np.packbits(cells))


def align(passage: np.ndarray, region: np.ndarray, low: int, high: int) -> tuple[int, int]:
    """(edits, end) of the best match of the whole passage that starts anywhere in the
    region and stays on the diagonals ``low`` to ``high``."""
    diagonals = np.arange(low, high + 1)
    far = len(passage) + 1
    cost = np.where((diagonals >= 0) & (diagonals <= len(region)), 0, far)
    steps = np.arange(len(diagonals))
    padded = np.concatenate([region.astype(np.int16), [-1]])
    for i, letter in enumerate(passage):
        at = diagonals + i
        inside = (at >= 0) & (at < len(region))
        swap = cost + (padded[np.where(inside, at, -1)] != letter)
        swap[~inside] = far
        drop = np.append(cost[1:] + 1, far)
        cost = np.minimum(swap, drop)
        cost = np.minimum.accumulate(cost - steps) + steps
        cost[(at + 1 < 0) | (at + 1 > len(region))] = far
    best = int(cost.argmin())
    return int(cost[best]), int(diagonals[best] + len(passage))


def _whole_words(text: np.ndarray, start: int, end: int) -> bool:
    """Whether no letter or digit stands right before or after a stretch."""
    around = [*text[max(0, start - 1):start].tolist(), *text[end:end + 1].tolist()]
    return not any(b >= 128 or chr(b).isalnum() for b in around)


def find_passages(texts: pa.Array, index: PassageIndex, cells: np.ndarray):
    """(row, passage, start, end, edits) of the best copy of each passage in each text;
    ``start`` and ``end`` are byte places in the text, the start give or take the edits."""
    for first_row, data, offsets in byte_blocks(texts):
        plain, ends, origin = plain_text(data, offsets)
        if len(plain) < GRAM:
            continue
        grams = all_grams(plain)
        at = np.flatnonzero(cells[cell_of(grams)])
        a, b = np.searchsorted(index.grams, grams[at]), np.searchsorted(index.grams, grams[at], side="right")
        row = np.searchsorted(ends, at, side="right") - 1
        some = (b > a) & (at + GRAM <= ends[np.minimum(row + 1, len(ends) - 1)])
        at, a, b, row = at[some], a[some], b[some], row[some]
        size = b - a
        posting = np.repeat(a - np.cumsum(size) + size, size) + np.arange(size.sum())
        at, row, passage = np.repeat(at, size), np.repeat(row, size), index.passage[posting]
        sizes = np.array([len(t) for t in index.texts])
        length = sizes[passage]
        width = 2 * index.edits[passage] + 1
        # Diagonals from the start of the text, moved up so that none is negative.
        band = (at - ends[row] - index.place[posting] + length) // width
        keys = np.stack([np.tile(row, 2), np.tile(passage, 2), np.concatenate([band, band - 1])])
        order = np.lexsort(keys[::-1])
        keys = keys[:, order]
        new = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)]) if keys.shape[1] else np.zeros(0, int)
        last = np.r_[new[1:], keys.shape[1]]
        keys, places = keys[:, new], np.tile(index.place[posting], 2)[order]
        needed = (sizes + 1 - GRAM - GRAM * index.edits)[keys[1]]
        enough = np.flatnonzero(last - new >= needed)
        # A text that repeats itself has the same q-gram often; it counts once.
        enough = [i for i in enough if len(np.unique(places[new[i]:last[i]])) >= needed[i]]
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for r, p, band in keys[:, enough].T:
            m, edits = len(index.texts[p]), int(index.edits[p])
            if best.get((r, p), (1,))[0] == 0:
                continue
            width = 2 * edits + 1
            low = int(band) * width - m
            text = plain[ends[r]:ends[r + 1]]
            begin = max(0, low - edits - 1)
            region = text[begin:low + 2 * width + m + edits + 1]
            exact = region.tobytes().find(index.texts[p])
            cost, end = (0, exact + m) if exact >= 0 else \
                align(np.frombuffer(index.texts[p], np.uint8), region, low - begin, low - begin + 2 * width)
            if m < SHORT and cost == 0 and not _whole_words(region, end - m, end):
                continue
            if cost <= edits:
                end += begin
                found = (cost, int(origin[ends[r] + max(0, end - m)] - offsets[r]), int(origin[ends[r] + end - 1] + 1 - offsets[r]))
                best[r, p] = min(best.get((r, p), found), found)
        for (r, p), (cost, begin, end) in best.items():
            yield first_row + int(r), int(p), begin, end, cost


def _indexes(benchmark: DataFrame, edit_share: float, item_col: str, text_col: str):
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // INDEX_BYTES + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).orderBy("item", "text").collect()
        if index := index_passages([tuple(r) for r in rows], edit_share):
            yield index


def passages_in(index: PassageIndex, text: Column) -> Column:
    """The benchmark passages found in whole texts: array of (item_id, start, end, edits)."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())]))

    @F.arrow_udf("array<struct<item_id:long,start:long,end:long,edits:int>>")
    def search(texts: pa.Array) -> pa.Array:
        found: list[list] = [[] for _ in range(len(texts))]
        for row, passage, start, end, edits in find_passages(texts, index, np.unpackbits(index.cells).astype(bool)):
            item = index.ids[passage]
            found[row].append({"item_id": None if item is None else int(item), "start": start, "end": end, "edits": edits})
        return pa.array(found, kind)

    return search(text)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.08, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item_id, start, end, edits) for every benchmark passage that a document holds.

    Case of A-Z and the amount of white space don't count.  A passage may differ by
    ``edit_share`` of its length; one under ``SHORT`` bytes must stand there unchanged, as whole
    words.  Passages of fewer than ``LEAST_WORDS`` words and under ``SHORT`` bytes, or under
    ``GRAM`` bytes, are no evidence and not searched; null and empty documents hold nothing.  Repeated rows
    on either side give repeated results; other columns are not read.
    """
    out = None
    for index in _indexes(benchmark, edit_share, item_col, item_text_col):
        found = (docs.select(F.col(id_col).alias("id"), passages_in(index, F.col(text_col)).alias("found"))
                 .select(F.col("id").alias(id_col), F.inline("found")))
        out = found if out is None else out.unionByName(found)
    if out is None:
        return docs.select(F.col(id_col)).limit(0).selectExpr(
            f"`{id_col}`", "0L item_id", "0L start", "0L end", "0 edits")
    return out


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.08,
                               text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    for index in _indexes(benchmark, edit_share, "item_id", "text"):
        docs = docs.where(F.size(passages_in(index, F.col(text_col))) == 0)
    return docs
