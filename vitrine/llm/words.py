"""Words of whole Arrow text batches, found and hashed with array arithmetic.

A word is a run of bytes other than space and ``\\x09-\\x0D``; A-Z count as a-z.
Texts are cut from their Arrow buffer without decoding: a word's 64-bit hash is a
difference of running polynomial sums, so the cost is a few array passes per byte
whatever the words look like.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Odd base of the polynomial over bytes, and its inverse modulo 2**64.
BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes handled at once; one longer text is taken whole.
BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over the whole range (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: With these codes A-Z differ from a-z; with ``BYTE_CODES`` they count as a-z.
EXACT_CODES = mix(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)
BYTE_CODES = EXACT_CODES.copy()
BYTE_CODES[65:91] = BYTE_CODES[97:123]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

_powers: dict[str, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    known = _powers.get(str(base))
    if known is None or len(known) < n:
        size = max(n, BLOCK_BYTES + 1)
        known = np.empty(size, dtype=np.uint64)
        known[0] = 1
        done = 1
        while done < size:
            step = np.uint64(pow(base, done, 1 << 64))
            take = min(done, size - done)
            known[done:done + take] = known[:take] * step
            done += take
        if size <= 8 * BLOCK_BYTES:
            _powers[str(base)] = known
    return known[:n]


@dataclass
class WordBlock:
    """Words of consecutive texts: text ``i`` of the block has the words
    ``first[i]:first[i + 1]``."""

    row: int
    first: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def owner(self) -> np.ndarray:
        """For each word, the number of its text in the block."""
        return np.repeat(np.arange(len(self)), np.diff(self.first))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column, and the offsets of its rows (null: empty)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return data, offsets


def byte_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of whole texts of about ``block_bytes``."""
    if not len(texts):
        return
    data, offsets = text_buffer(texts)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), rows)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def running_codes(data: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Running sums from which ``span_hash`` reads the hash of any byte range."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * _power_table(BASE, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``start:end``: equal for equal bytes, wherever they stand."""
    return mix((sums[end] - sums[start]) * _power_table(INVERSE, len(sums))[start])


def word_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES, codes: np.ndarray = BYTE_CODES) -> Iterator[WordBlock]:
    """The words of every text of a column, in blocks of whole texts."""
    for row, data, offsets in byte_blocks(texts, block_bytes):
        space = IS_SPACE[data]
        begins = ~space
        begins[1:] &= space[:-1]
        heads = offsets[:-1][offsets[:-1] < len(data)]
        begins[heads] = ~space[heads]
        ends = ~space
        ends[:-1] &= space[1:]
        tails = offsets[1:][offsets[1:] > 0] - 1
        ends[tails] = ~space[tails]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        hashes = span_hash(running_codes(data, codes), start, end)
        yield WordBlock(row, np.searchsorted(start, offsets), hashes, start, end, data)


def word_counts(texts: pa.Array) -> np.ndarray:
    """Number of words of each text (null: 0)."""
    counts = np.zeros(len(texts), dtype=np.int64)
    for row, data, offsets in byte_blocks(texts):
        space = IS_SPACE[data]
        begins = ~space
        begins[1:] &= space[:-1]
        heads = offsets[:-1][offsets[:-1] < len(data)]
        begins[heads] = ~space[heads]
        sums = np.concatenate([[0], np.cumsum(begins)])
        counts[row:row + len(offsets) - 1] = sums[offsets[1:]] - sums[offsets[:-1]]
    return counts


def chain_hash(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive entries, by the run's first entry."""
    count = max(0, len(hashes) - n + 1)
    out = np.full(count, np.uint64(n))
    for i in range(n):
        out = mix(out * MULTIPLIER + hashes[i:i + count])
    return out
