"""Committed snapshots: whole batches only, each once, in a bounded number of folders."""

from __future__ import annotations

import pytest

from vitrine.streaming import snapshots
from vitrine.streaming.snapshots import Snapshots, batch_folder


def ids(df):
    return sorted(r.id for r in df.collect())


def test_many_batches_stay_in_few_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "FAN_IN", 3)
    out = Snapshots(spark, f"{tmp_path}/out put")
    for i in range(0, 28, 2):  # empty batches write nothing, so numbers are left out
        out.write(spark.range(i, i + 2).coalesce(1), i)
        assert ids(out.read()) == list(range(i + 2))
    # 14 batches: one merged from nine, one from three, and two on their own.
    assert sorted(level for level, _ in out.folders(out.newest())) == [0, 0, 1, 2]
    # The batch folders by themselves hold the same rows, and so does an older list.
    assert ids(spark.read.parquet(out.output).drop("batch_id")) == list(range(28))
    assert ids(out._read([name for _, name in out.folders(10)])) == list(range(12))


def test_unfinished_and_repeated_batches(spark, tmp_path):
    out = Snapshots(spark, str(tmp_path))
    out.write(spark.range(5), 0)
    # A batch that stopped before its commit is not seen, and replaced when it runs again.
    spark.range(100, 103).write.parquet(batch_folder(out.output, 1))
    assert ids(out.read()) == list(range(5))
    out.write(spark.range(5, 8), 1)
    assert ids(out.read()) == list(range(8))
    # A batch that runs again after its commit changes nothing.
    out.write(spark.range(5, 8), 1)
    assert ids(out.read()) == list(range(8))


def test_a_failed_batch_leaves_the_snapshot_as_it_was(spark, tmp_path):
    out = Snapshots(spark, str(tmp_path))
    out.write(spark.range(5), 0)
    with pytest.raises(Exception, match="made to fail"):
        out.write(spark.range(5, 8).selectExpr("if(id = 7, raise_error('made to fail'), id) AS id"), 1)
    assert ids(out.read()) == list(range(5))


def test_outputs_from_before_there_were_lists(spark, tmp_path):
    out = Snapshots(spark, str(tmp_path))
    for i in range(3):
        spark.range(i, i + 1).write.parquet(batch_folder(out.output, i))
    assert ids(out.read()) == [0, 1, 2]
    out.write(spark.range(2, 4), 2)  # the last of them had not finished
    assert ids(out.read()) == [0, 1, 2, 3]
