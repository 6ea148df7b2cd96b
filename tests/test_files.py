"""Sinks and readers: CSV round trip, published table, raw-listing CSV with a BOM."""

from __future__ import annotations

import glob
import tempfile

from tests.compare import assert_same_rows, spark_rows
from vitrine.plans import crawl_jobs
from vitrine.sources import files
from vitrine.sources.tables import read_table


def test_variant_csv_roundtrip(spark, odd):
    src = read_table(spark, odd, "phone_variants")
    path = tempfile.mkdtemp(prefix="vitrine-csv-") + "/t"
    files.write_variant_csv(src, path)
    back = files.read_variant_csv(spark, path)
    # CSV cannot tell an empty string from a missing one.
    text = [f.name for f in src.schema.fields if f.dataType.simpleString() == "string"]
    want = src.na.replace("", None, subset=text) if text else src
    _, got = spark_rows(back.na.replace("", None, subset=text))
    _, exp = spark_rows(want)
    assert_same_rows(got, exp, "csv round trip")


def test_publish_table_replaces(spark, odd):
    target = tempfile.mkdtemp(prefix="vitrine-pub-") + "/t"
    df = read_table(spark, odd, "phone_variants")
    files.publish_table(df, target)
    files.publish_table(df, target)
    back = spark.read.parquet(target)
    assert back.count() == df.count() and back.schema == df.schema


def test_raw_listing_csv_has_bom(spark, sf001):
    path = tempfile.mkdtemp(prefix="vitrine-raw-") + "/t"
    assert files.write_raw_listings_csv(crawl_jobs.raw_listings(spark, sf001), path)
    parts = [p for p in glob.glob(path + "/part-*.csv") if open(p, "rb").read(1)]
    assert parts and all(open(p, "rb").read(3) == b"\xef\xbb\xbf" for p in parts)
    empty = spark.createDataFrame([], "page_id long, name string")
    assert not files.write_raw_listings_csv(empty, tempfile.mkdtemp() + "/none")
