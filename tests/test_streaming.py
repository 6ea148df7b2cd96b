"""Streaming decode/normalize: the result equals the batch result across a restart."""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from vitrine.operators import normalize as N
from vitrine.schema import MESSAGE_SCHEMA
from vitrine.sources import messages as M
from vitrine.streaming import listing_stream as S


def _split_log(folder: str) -> tuple[str, list[pa.Table]]:
    """The message log cut into three files; the second holds only undecodable records."""
    table = pq.read_table(f"{folder}/listing_messages.parquet")
    log = table.to_pandas()
    is_obj = log["value"].fillna("").str.strip().str.startswith("{")
    bad, good = log[~is_obj], log[is_obj]
    half = len(good) // 2
    parts = [good.iloc[:half], bad, good.iloc[half:]]
    return tempfile.mkdtemp(prefix="vitrine-stream-"), [
        pa.Table.from_pandas(p, schema=table.schema, preserve_index=False) for p in parts]


def _write(part: pa.Table, folder: str, i: int) -> None:
    pq.write_table(part, f"{folder}/part-{i}.parquet")


def test_stream_normalize_equals_batch_across_restart(spark, odd):
    src, parts = _split_log(odd)
    base = tempfile.mkdtemp(prefix="vitrine-out-")
    out, ckpt = base + "/out", base + "/ckpt"
    _write(parts[0], src, 0)
    _write(parts[1], src, 1)
    S.stream_normalize(S.listing_stream(spark, src, max_files_per_trigger=1), out, ckpt)
    # Restart: the third file arrives after the first run stopped.
    _write(parts[2], src, 2)
    S.stream_normalize(S.listing_stream(spark, src, max_files_per_trigger=1), out, ckpt)
    # A run with no new input changes nothing.
    S.stream_normalize(S.listing_stream(spark, src, max_files_per_trigger=1), out, ckpt)
    got = S.read_batches(spark, out)
    log = spark.read.parquet(f"{odd}/listing_messages.parquet")
    want = N.normalize_listings(M.decode_listing_messages(log, keep=("msg_id",)))
    gc, gr = spark_rows(got.select(*want.columns))
    wc, wr = spark_rows(want)
    assert_same_rows(gr, wr, "stream vs batch")


def test_stream_decode_and_replay(spark, odd):
    src, parts = _split_log(odd)
    for i, p in enumerate(parts):
        _write(p, src, i)
    base = tempfile.mkdtemp(prefix="vitrine-out-")
    S.stream_decode(S.listing_stream(spark, src), base + "/dec", base + "/dec_ckpt")
    S.stream_decode(S.listing_stream(spark, src), base + "/dec", base + "/dec_ckpt")
    log = spark.read.parquet(f"{odd}/listing_messages.parquet")
    assert spark.read.parquet(base + "/dec").count() == log.count()

    S.stream_replay(S.listing_stream(spark, src, max_files_per_trigger=1), base + "/rep", base + "/q",
                    base + "/rep_ckpt")
    rep = S.read_batches(spark, base + "/rep")
    quarantine = S.read_batches(spark, base + "/q")
    ids = log.select("msg_id").distinct().count()
    assert rep.count() + quarantine.count() == ids
    assert rep.select("msg_id").union(quarantine.select("msg_id")).distinct().count() == ids
    objects = log.filter(F.json_object_keys("value").isNotNull()).select("msg_id").distinct().count()
    assert rep.count() == objects
    assert quarantine.filter(F.col("msg_id").isNull()).count() == 0


def test_redelivered_messages_leave_only_ranges_in_the_state(spark, tmp_path):
    """Ids 0 to 29,999 without 100 and 20,000, in any order, with copies in and across files."""
    rng = np.random.default_rng(3)
    ids = np.setdiff1d(np.arange(30_000), [100, 20_000])
    rng.shuffle(ids)
    source, out, checkpoint = (f"{tmp_path}/{name}" for name in ("source", "out", "checkpoint"))
    parts = [ids[:9000], np.concatenate([ids[8000:20_000], ids[8500:9500]]), np.concatenate([ids[:50], ids[20_000:]])]

    def run(number: int):
        log = spark.createDataFrame([(int(i), "t", None, f'{{"n": {i}}}', None) for i in parts[number]], MESSAGE_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(source)
        return S.stream_replay(S.listing_stream(spark, source), out, f"{tmp_path}/bad", checkpoint)

    run(0), run(1)
    state = run(2).lastProgress["stateOperators"][0]
    assert state["numRowsTotal"] == 2
    kept = spark.read.format("statestore").load(checkpoint).selectExpr("inline(arrays_zip(value.groupState.starts, value.groupState.ends))")
    assert sorted(tuple(r) for r in kept.collect()) == [(0, 99), (101, 16_383), (16_384, 19_999), (20_001, 29_999)]
    assert sorted(r.msg_id for r in S.read_batches(spark, out).select("msg_id").collect()) == sorted(ids.tolist())
