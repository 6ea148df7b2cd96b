"""Perplexity under an n-gram model with interpolated modified Kneser-Ney smoothing.

Spark counts words and runs of up to ``order`` words over all training texts.  The counts
are written as arrays sorted by hash, in files of bounded size; workers map these files
into memory and look up whole blocks of text at once, so a worker's own memory does not
grow with the model.

Words are numbered once, frequent ones low, so that runs travel as small numbers.  A run is
known by a hash of its context and its last word, a context by a hash of its own words; the
last bit marks contexts made of frequent words only.  Of such a hash a file keeps 32 bits
beyond those that follow from its place there: of 2**28 runs that the model lacks, about one
is taken for a known one.  Words are kept with their whole hash.
"""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import Scratch
from .stores import file_store
from .words import BLOCK_BYTES, MULTIPLIER, mix, word_blocks

END = int(mix(np.array([12], dtype=np.uint64))[0])
MARK = np.uint64(1)
#: Codes of a word that the model lacks and of a text's beginning; the words' own follow.
UNKNOWN, BEGIN, FIRST_NUMBER = 0, 3, 2
#: Tokens whose runs a task counts before it passes them on, and tokens scored at once.  Each
#: time nearly every file is read, so small portions would make the work grow with their
#: number times that of the files.
COUNT_TOKENS, SCORE_TOKENS = 2 << 20, 1 << 20
#: Files that a worker keeps mapped: those of a model of several thousand million words.
MAPPED_FILES = 1 << 15
#: Training tokens per file of run counts, words per file of word counts.
GRAMS_PER_FILE, WORDS_PER_FILE = 1 << 20, 1 << 20
#: Runs that are hashed or looked up at once, so that what this needs besides stays small.
SLICE = 1 << 16
#: A word is frequent with at least this share of all tokens and of a file.
HOT_SHARE, HOT_FILE_SHARE = 1e-4, 1 / 64


def token_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, offsets, tokens): the words of each text, then its end."""
    for block in word_blocks(texts, BLOCK_BYTES):
        tokens = np.insert(block.hashes, block.first[1:], np.uint64(END))
        yield block.row, block.first + np.arange(len(block.first)), tokens


def token_portions(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The same for as many texts at once as have about ``SCORE_TOKENS`` tokens."""
    row, ends, held, size = 0, [np.zeros(1, np.int64)], [], 0
    for _, offsets, tokens in token_blocks(texts):
        ends.append(offsets[1:] + size)
        held.append(tokens)
        size += len(tokens)
        if size >= SCORE_TOKENS:
            offsets = np.concatenate(ends)
            yield row, offsets, np.concatenate(held)
            row, ends, held, size = row + len(offsets) - 1, [np.zeros(1, np.int64)], [], 0
    if held:
        yield row, np.concatenate(ends), np.concatenate(held)


def joined(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Code of the run that ``word`` makes with its context; marked if both are."""
    return mix(context * MULTIPLIER + word) & ~MARK | context & word & MARK


def gram_columns(offsets: np.ndarray, codes: np.ndarray, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Length of the longest run that ends at each token, and the codes of the ``order``
    words up to the token, in text order.  A text's beginning counts as one word; what
    stands before it in other columns means nothing."""
    begins = offsets[:-1]
    padded = np.insert(codes, begins, np.uint64(BEGIN))
    text = np.repeat(np.arange(len(begins)), np.diff(offsets))
    place = np.arange(len(codes))
    at = place + text + 1
    return np.minimum(place - begins[text] + 2, order), [padded[np.maximum(at - i, 0)] for i in reversed(range(order))]


def grams_of_length(texts: list[tuple[np.ndarray, np.ndarray]], length: int, order: int) -> list[np.ndarray]:
    """The words, column by column, of the runs of ``length`` words that are the longest at
    their last token, from blocks of (offsets, codes)."""
    found = []
    for offsets, codes in texts:
        longest, columns = gram_columns(offsets, codes, order)
        mine = np.flatnonzero(longest == length)
        found.append([c[mine] for c in columns[order - length:]])
    return [np.concatenate(c) for c in zip(*found)]


def gram_keys(columns: list[np.ndarray]) -> tuple[np.ndarray | None, np.ndarray]:
    """Codes of the contexts and of the whole runs with these words; a single word has no context."""
    context, run = None, mix(columns[0]) & ~MARK | columns[0] & MARK
    for word in columns[1:]:
        context, run = run, joined(run, word)
    return context, run


def gram_files(context: np.ndarray | None, keys: np.ndarray, files: int) -> np.ndarray:
    """The file of each run: that of its context, unless the context is marked as frequent."""
    if context is not None:
        keys = np.where(context & MARK, keys, context)
    return (mix(keys) % np.uint64(files)).astype(np.int64)


def hashed(columns: list[np.ndarray], files: int) -> tuple[np.ndarray, np.ndarray]:
    """Code and file of each run, worked out slice by slice."""
    keys = np.empty(len(columns[0]), np.uint64)
    file = np.empty(len(keys), np.min_scalar_type(files))
    for i in range(0, len(keys), SLICE):
        context, part = gram_keys([c[i:i + SLICE].astype(np.uint64) for c in columns])
        keys[i:i + SLICE], file[i:i + SLICE] = part, gram_files(context, part, files)
    return keys, file


def discounts(counts_of_counts: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, from how many entries have each
    count; plain values where the counts are too few to tell."""
    n1, n2, n3, n4 = (float(x) for x in counts_of_counts)
    plain = np.array([0, 0.5, 1.0, 1.5])
    if not (n1 and n2 and n3):
        return plain
    y = n1 / (n1 + 2 * n2)
    out = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.where((out >= 0) & (out <= [0, 1, 2, 3]), out, plain)


def sum_by_key(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """(place of one entry of each key, sums of its counts), by key."""
    order = np.argsort(keys)
    keys = keys[order]
    start = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return order[start], *(np.add.reduceat(c[order], start) if len(start) else c for c in counts)


def _by_file(file: np.ndarray, files: int, *columns: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(file, its entries column by column) for every file that has some."""
    order = np.argsort(file.astype(np.min_scalar_type(files)), kind="stable")
    edges = np.searchsorted(file[order], np.arange(files + 1))
    for i in np.flatnonzero(np.diff(edges)):
        yield int(i), [c[order[edges[i]:edges[i + 1]]] for c in columns]


def narrow(counts: np.ndarray) -> np.ndarray:
    """The same counts in the smallest type that holds the largest."""
    return counts.astype(np.min_scalar_type(int(counts.max()) if len(counts) else 0))


def packed(columns: list[np.ndarray], n: np.ndarray) -> bytes:
    """Runs and their counts as bytes, in the order of their first words, of which only the
    steps are kept.  All lowest bytes of a column stand together, then the next ones: the
    higher bytes are nearly all zero and compress well."""
    order = np.argsort(columns[0])
    first, *rest = (c[order] for c in columns)
    arrays = [np.diff(first, prepend=np.uint64(0)), *rest, n[order].astype(np.uint64)]
    sizes = [max(1, -(-int(a.max()).bit_length() // 8)) for a in arrays]
    body = b"".join(a.view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes() for a, size in zip(arrays, sizes))
    return np.array([len(arrays), len(n), *sizes], np.int64).tobytes() + pa.compress(body, "zstd", asbytes=True)


def unpacked(data: pa.Buffer) -> tuple[np.ndarray, np.ndarray]:
    """(words of the runs by column, counts)"""
    arrays, runs = np.frombuffer(data, np.int64, 2).tolist()
    sizes = np.frombuffer(data, np.int64, arrays, 16).tolist()
    body = np.frombuffer(pa.decompress(data.slice(16 + 8 * arrays), runs * sum(sizes), "zstd"), np.uint8)
    out, at = np.zeros((arrays, runs, 8), np.uint8), 0
    for array, size in zip(out, sizes):
        array[:, :size] = body[at:at + runs * size].reshape(size, runs).T
        at += runs * size
    first, *rest = out.view(np.uint64)[:, :, 0]
    return np.array([np.cumsum(first), *rest[:-1]]), rest[-1].astype(np.int64)


def _dealt_grams(columns: list[np.ndarray], n: np.ndarray, files: int) -> Iterator[tuple[int, bytes]]:
    """Deal runs to their files and add up equal ones.  Only the runs of one file at a time are
    sorted by their codes and copied."""
    for i, (n, *words) in _by_file(hashed(columns, files)[1], files, n, *columns):
        words = [c.astype(np.uint64) for c in words]
        one, n = sum_by_key(gram_keys(words)[1], n)
        yield i, packed([c[one] for c in words], n)


def _added_up(parts: pa.ChunkedArray) -> tuple[list[np.ndarray], np.ndarray]:
    """The different runs of all parts and the sums of their counts.  Equal runs are added up
    whenever as many have come in as were known, so memory grows with the different ones."""
    held, size, known = [], 0, GRAMS_PER_FILE // 2
    for i, part in enumerate(parts, 1):
        held.append(unpacked(part.as_buffer()))
        size += len(held[-1][1])
        if size > 2 * known or i == len(parts):
            columns, n = [np.concatenate(c) for c in zip(*(x for x, _ in held))], np.concatenate([x for _, x in held])
            held.clear()
            one, n = sum_by_key(gram_keys(columns)[1], n)
            held.append(([c[one] for c in columns], n))
            size, known = len(n), max(known, len(n))
    return held[0]


def _bucket(keys: np.ndarray, bits: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``bits`` bits of each key, and the ``size`` bytes that follow them."""
    return (keys >> np.uint64(64 - bits)).astype(np.int64), (keys << np.uint64(bits) >> np.uint64(64 - 8 * size)).astype(f"u{size}")


def _write_arrays(folder: str, name: str, keys: np.ndarray, *counts: np.ndarray, key_bytes: int = 4) -> None:
    """Write sorted keys and their counts, each in the smallest type that holds its largest.
    Keys lie in buckets of about 16 by their first bits, which are not kept.  A repeated task
    replaces the file by an equal one."""
    store, root = file_store(folder)
    store.create_dir(root, recursive=True)
    bits = max(1, len(keys).bit_length() - 4)
    bucket, rest = _bucket(keys, bits, key_bytes)
    starts = np.searchsorted(bucket, np.arange((1 << bits) + 1)).astype(np.uint32)
    arrays = [starts, rest, *(narrow(c) for c in counts)]
    own = f"{root}/{name}.{os.getpid()}.{np.random.default_rng().integers(1 << 60)}"
    with store.open_output_stream(own, compression=None) as out:
        out.write(np.array([x for a in arrays for x in (len(a), a.itemsize)], np.int64).tobytes())
        for array in arrays:
            out.write(array.tobytes() + bytes(-array.nbytes % 8))
    store.move(own, f"{root}/{name}")


_copies: dict[str, str] = {}


@lru_cache(maxsize=MAPPED_FILES)
def _mapped(folder: str, name: str, counts: int) -> list[np.ndarray]:
    """Map the bucket starts, keys and counts of a file; a store that is not a local file system is copied
    first.  Files without entries need not exist."""
    from pyarrow.fs import FileType, LocalFileSystem
    store, root = file_store(folder)
    path = f"{root}/{name}"
    if store.get_file_info(path).type == FileType.NotFound:
        return [np.zeros(0, np.uint64)] * (counts + 2)
    if not isinstance(store, LocalFileSystem):
        if path not in _copies:
            own = tempfile.mkdtemp(prefix="language-model-")
            atexit.register(shutil.rmtree, own, ignore_errors=True)
            with store.open_input_stream(path, compression=None) as source, open(f"{own}/part", "wb") as out:
                shutil.copyfileobj(source, out, 1 << 24)
            _copies[path] = f"{own}/part"
        path = _copies[path]
    data = np.memmap(path, np.uint8, "r").view(np.ndarray)
    at = 16 * (counts + 2)
    out = []
    for length, size in data[:at].view(np.int64).reshape(-1, 2).tolist():
        out.append(data[at:at + length * size].view(f"u{size}"))
        at += length * size + -length * size % 8
    return out


@dataclass
class LanguageModel:
    """Where the count files are, and the few numbers that hold for all of them."""

    folder: str
    order: int
    tokens: int
    words: int
    gram_files: int
    word_files: int
    often: float               # count from which a word is frequent
    discounts: dict[int, np.ndarray] = field(default_factory=dict)  # by length of the run
    pair_kinds: int = 0        # different pairs
    word_rest: float = 1.0     # share of the lowest level that is left for any word

    def files(self, length: int) -> int:
        return self.gram_files if length > 1 else self.word_files


def _found(folder: str, kind: str, files: int, file: np.ndarray, keys: np.ndarray, counts: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """(places, counts) of those ``keys`` that their files hold, a slice of one file at a time."""
    order = np.argsort(file.astype(np.min_scalar_type(files), copy=False), kind="stable")
    edges = np.searchsorted(file[order], np.arange(files + 1))
    for number in np.flatnonzero(np.diff(edges)):
        starts, known, *values = _mapped(folder, f"{kind}-{number}", counts)
        for first in range(edges[number], edges[number + 1] if len(known) else 0, SLICE):
            mine = order[first:min(first + SLICE, edges[number + 1])]
            bucket, rest = _bucket(keys[mine], (len(starts) - 1).bit_length() - 1, known.itemsize)
            at, end = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
            stop = end
            while (wide := at < end).any():
                middle = np.where(wide, (at + end) // 2, 0)
                less = wide & (known[middle] < rest)
                at, end = np.where(less, middle + 1, at), np.where(wide & ~less, middle, end)
            hit = np.flatnonzero(at < stop)
            hit = hit[known[at[hit]] == rest[hit]]
            yield mine[hit], [v[at[hit]] for v in values]


def _looked_up(folder: str, kind: str, files: int, file: np.ndarray, keys: np.ndarray, counts: int = 1) -> list[np.ndarray]:
    """Counts of ``keys`` in the files that hold them; 0 where a key is missing."""
    out = [np.zeros(len(keys), np.int64) for _ in range(counts)]
    for places, values in _found(folder, kind, files, file, keys, counts):
        for o, v in zip(out, values):
            o[places] = v
    return out


def _word_codes(model: LanguageModel, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code and training count of each token.  A code is the word's number, and a mark if the
    word is frequent."""
    words, place = np.unique(tokens, return_inverse=True)
    file = ((words >> np.uint64(32)) % np.uint64(model.word_files)).astype(np.int64)
    count, rank = _looked_up(model.folder, "words", model.word_files, file, words, 2)
    codes = (rank * model.word_files + file + FIRST_NUMBER) << 1 | (count >= model.often)
    return np.where(count > 0, codes, UNKNOWN).astype(np.uint64)[place], count[place]


def fit_language_model(docs: DataFrame, folder: str, scratch: Scratch, text_col: str = "text", order: int = 3) -> LanguageModel:
    """Count all words and runs of up to ``order`` words (at least 2) of ``docs`` and write
    the model to ``folder``.

    The longest runs, and those at the beginning of a text, count as often as they occur;
    shorter ones as often as different words stand before them.  Null texts are empty.  An
    empty table gives a model in which every word is unknown.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    texts = docs.select(F.col(text_col).alias("text"))

    def count_words(batches):
        held, size = [], 0
        for batch in batches:
            for _, _, tokens in token_blocks(batch.column(0)):
                held.append(tokens)
                size += len(tokens)
                if size > COUNT_TOKENS:
                    yield word_rows(held)
                    held, size = [], 0
        if held:
            yield word_rows(held)

    def word_rows(held):
        words, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    words = scratch.save(texts.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    often = max(HOT_SHARE * total, HOT_FILE_SHARE * GRAMS_PER_FILE)
    model = LanguageModel(folder, order, total, kinds, total // GRAMS_PER_FILE + 1, kinds // WORDS_PER_FILE + 1, often)

    def write_words(table: pa.Table) -> pa.Table:
        word, n = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
        order = np.argsort(word)
        word, n = word[order], n[order]
        rank = np.empty(len(n), np.int64)
        rank[np.argsort(-n, kind="stable")] = np.arange(len(n))
        _write_arrays(folder, f"words-{table['file'][0].as_py()}", word, n, rank, key_bytes=8)
        return pa.table({"file": table["file"][:1]})

    words.withColumn("file", F.pmod(F.shiftrightunsigned("word", 32), F.lit(model.word_files))).groupBy("file") \
        .applyInArrow(write_words, "file long").count()
    scratch.drop("word-counts")

    # Rows of kind "runs" are still to be added up, by length and file; "contexts" are sums
    # of frequent contexts from one file; "kinds" tell how many runs have counts of 1 to 4.
    names = ["kind", "length", "file", "data", "n1", "n2", "n3", "n4", "more", "all"]
    shape = "kind string, length int, file int, data binary, n1 long, n2 long, n3 long, n4 long, more long, all long"
    schema = pa.schema([("kind", pa.string()), ("length", pa.int32()), ("file", pa.int32()), ("data", pa.binary()),
                        *((name, pa.int64()) for name in names[4:])])

    def count_runs(batches):
        held, size = [], 0
        for batch in batches:
            for _, offsets, tokens in token_blocks(batch.column(0)):
                held.append((offsets, narrow(_word_codes(model, tokens)[0])))
                size += len(tokens)
                if size > COUNT_TOKENS:
                    yield from run_rows(held)
                    held, size = [], 0
        if held:
            yield from run_rows(held)

    def run_rows(held):
        for length in range(2, order + 1):
            part = grams_of_length(held, length, order)
            dealt = list(_dealt_grams(part, np.broadcast_to(np.int64(1), len(part[0])), model.gram_files))
            yield pa.RecordBatch.from_pydict({"length": pa.array([length] * len(dealt), pa.int32()),
                                              "file": pa.array([file for file, _ in dealt], pa.int32()),
                                              "data": pa.array([data for _, data in dealt], pa.binary())})

    def merge(length: int):
        def add(table: pa.Table) -> pa.Table:
            """Sum the counts of one file, write them, and pass on what they add to others."""
            if table["length"][0].as_py() != length:
                return pa.table([pa.array(["runs"] * len(table)), table["length"], table["file"], table["data"],
                                 *[pa.nulls(len(table), pa.int64())] * 6], schema=schema)
            number = table["file"][0].as_py()
            columns, n = _added_up(table["data"])
            context, keys = gram_keys(columns)
            _write_arrays(folder, f"runs-{length}-{number}", keys, n)
            del keys
            rows = [("kinds", length, number, None, *(int((n == k).sum()) for k in (1, 2, 3, 4)), int((n > 2).sum()), int(n.sum()))]
            if length > 1:
                rows += [("runs", length - 1, *x, *[None] * 6)
                         for x in _dealt_grams(columns[1:], np.broadcast_to(np.int64(1), len(n)), model.files(length - 1))]
                del columns
                one, *sums = sum_by_key(context, n, *(x.astype(np.int64) for x in (n == 1, n == 2, n > 2)))
                context = context[one]
                # All runs of a context that is not marked are in this file.  If there is only
                # one, seen once, the context is not written: that it is a known run tells all.
                marked = context & MARK == MARK
                own = ~marked & (sums[0] > 1)
                _write_arrays(folder, f"contexts-{length}-{number}", context[own], *(s[own] for s in sums))
                spread = [x[marked].astype(np.uint64) for x in (context, *sums)]
                files = gram_files(None, spread[0], model.gram_files)
                rows += [("contexts", length, i, b"".join(c.tobytes() for c in x), *[None] * 6)
                         for i, x in _by_file(files, model.gram_files, *spread)]
            return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
        return add

    def write_contexts(table: pa.Table) -> pa.Table:
        context, *sums = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64).reshape(5, -1) for x in table["data"]], axis=1)
        one, *sums = sum_by_key(context, *sums)
        _write_arrays(folder, f"spread-{table['length'][0].as_py()}-{table['file'][0].as_py()}", context[one], *sums)
        return pa.table({"file": table["file"][:1]})

    runs = texts.mapInArrow(count_runs, "length int, file int, data binary")
    for length in range(order, 0, -1):
        merged = scratch.save(runs.groupBy("length", "file").applyInArrow(merge(length), shape), f"runs-{length}")
        if length < order:
            scratch.drop(f"runs-{length + 1}")
        *ones, more, used = [x or 0 for x in merged.where("kind = 'kinds'").agg(*[F.sum(c) for c in names[4:]]).first()]
        model.discounts[length] = d = discounts(ones)
        if length > 1:
            merged.where("kind = 'contexts'").select("length", "file", "data").groupBy("file").applyInArrow(write_contexts, "file int").count()
        elif used:
            model.pair_kinds = used
            model.word_rest = float((d[1] * ones[0] + d[2] * ones[1] + d[3] * more) / used)
        runs = merged.where("kind = 'runs'").select("length", "file", "data")

    scratch.drop("runs-1")
    return model


def scores_of(model: LanguageModel, text: Column) -> Column:
    """Struct per text: n_tokens, n_known, base_score (smoothed word frequencies alone) and
    score, both sums of log10 probabilities over the words and the end of the text."""
    kinds = ["n_tokens", "n_known", "base_score", "score"]

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def score(texts: pa.Array) -> pa.Array:
        out = np.zeros((4, len(texts)))
        if not model.tokens:
            # Nothing was learned: every token is as likely as an unknown one.
            for row, offsets, _ in token_blocks(texts):
                out[0, row:row + len(offsets) - 1] = np.diff(offsets)
        else:
            for row, offsets, tokens in token_portions(texts):
                for i, x in enumerate(_token_scores(model, offsets, tokens)):
                    out[i, row:row + len(offsets) - 1] = np.add.reduceat(x, offsets[:-1])
        return pa.StructArray.from_arrays([pa.array(out[0].astype(np.int64)), pa.array(out[1].astype(np.int64)),
                                           pa.array(out[2]), pa.array(out[3])], names=kinds)

    return score(text)


def _token_scores(model: LanguageModel, offsets: np.ndarray, tokens: np.ndarray):
    codes, count = _word_codes(model, tokens)
    yield np.ones(len(tokens))
    yield (count > 0).astype(float)
    yield np.log10((count + 0.1) / (model.tokens + 0.1 * (model.words + 1)))

    del count
    longest, columns = gram_columns(offsets, narrow(codes), model.order)
    del codes
    longest = narrow(longest)
    before = _run_counts(model, columns[-1:])
    p = (before - model.discounts[1][np.minimum(before, 3)]) / model.pair_kinds + model.word_rest / (model.words + 1)
    for length in range(2, model.order + 1):
        mine = np.flatnonzero(longest >= length)
        part = [c[mine] for c in columns[model.order - length:]]
        d = model.discounts[length]
        total, rest = _context_sums(model, part, d)
        # Known contexts without sums were seen once; a text's beginning always has sums.
        once = np.flatnonzero((total == 0) & (before[mine - 1] > 0))
        once = once[hashed([c[once] for c in part[:-1]], 1)[0] & MARK == 0]
        total[once], rest[once] = 1, d[1]
        seen = _run_counts(model, part)
        del part
        before = np.zeros(len(tokens), np.int64)
        before[mine] = seen
        known = np.flatnonzero(total)
        mine, seen, total, rest = mine[known], seen[known], total[known], rest[known]
        p[mine] = (seen - d[np.minimum(seen, 3)]) / total + rest / total * p[mine]
    yield np.log10(p)


def _context_sums(model: LanguageModel, columns: list[np.ndarray], d: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the context of each run, the sum of its runs' counts and of what is taken off them."""
    total, rest = np.zeros(len(columns[0]), np.int64), np.zeros(len(columns[0]))
    contexts = hashed(columns[:-1], 1)[0]
    for kind, mark in (("contexts", 0), ("spread", 1)):
        these = np.flatnonzero(contexts & MARK == mark)
        keys = contexts[these]
        file = gram_files(None, keys, model.gram_files)
        for places, (n, one, two, more) in _found(model.folder, f"{kind}-{len(columns)}", model.gram_files, file, keys, 4):
            total[these[places]], rest[these[places]] = n, d[1] * one + d[2] * two + d[3] * more
    return total, rest


def _run_counts(model: LanguageModel, columns: list[np.ndarray]) -> np.ndarray:
    """How often each run was counted."""
    files = model.files(len(columns))
    keys, file = hashed(columns, files)
    return _looked_up(model.folder, f"runs-{len(columns)}", files, file, keys)[0]


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) per document, from its whole
    text; null texts are empty and have one token, the end.  Ids may repeat or be null."""
    return (docs.select(F.col(id_col).alias("id"), scores_of(model, F.col(text_col)).alias("s"))
            .select(F.col("id").alias(id_col), "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                    "s.base_score", "s.score"))
