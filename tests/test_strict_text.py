"""Malformed JSON, padded text and extreme numbers.  The inputs are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from vitrine.functions.derived import value_text
from vitrine.operators.normalize import spec_values
from vitrine.operators.profile import distinct_count_approx, numeric_profile
from vitrine.sources.files import write_links_csv
from vitrine.sources.messages import decode_listing_messages

GOOD = '{"Tên sản phẩm": "A"}'
BAD = [GOOD + " junk", GOOD + GOOD, GOOD + "}", GOOD + "," + GOOD, "{'Tên sản phẩm': 'A'}", "[" + GOOD + "]",
       '{"Tên sản phẩm": "A\tB"}', GOOD[:-1], "", "null", None]


def test_only_whole_objects_are_decoded(spark):
    df = spark.createDataFrame(list(enumerate([GOOD, f"  {GOOD}\n", *BAD])), "msg_id long, value string")
    got = {r.msg_id: (r.name, r.is_object) for r in decode_listing_messages(df, keep=("msg_id",), with_flag=True).collect()}
    assert got.pop(0) == got.pop(1) == ("A", True)
    assert {name for name, _ in got.values()} == {None} and not any(flag for _, flag in got.values())


def test_unreadable_specs_give_null(spark):
    df = spark.createDataFrame([('{"CPU:": "x"}',), ('{"CPU:": "x"} junk',)], "specs string")
    assert [r[0] for r in df.select(spec_values("specs")["CPU:"]).collect()] == ["x", None]


def test_numbers_of_any_size_as_plain_text(spark):
    want = {1e-18: "0.000000000000000001", 1e16: "10000000000000000.0", 1e22: "1" + "0" * 22 + ".0", -1.25e-7: "-0.000000125",
            8.0: "8.0", 12345678.5: "12345678.5", 0.75: "0.75", -2e7: "-20000000.0"}
    df = spark.createDataFrame([(x,) for x in want], "x double")
    assert {r.x: r.t for r in df.select("x", value_text("x", "double").alias("t")).collect()} == want
    # Java may spell 1e23 with more digits than needed; the number is the same.
    text = spark.range(1).select(value_text(F.lit(1e23), "double")).first()[0]
    assert "E" not in text and float(text) == 1e23


def test_links_keep_their_white_space(spark, tmp_path):
    write_links_csv(spark.createDataFrame([(" a ",), ("b",)], "links string"), str(tmp_path / "links"))
    assert {r[0] for r in spark.read.option("header", True).csv(str(tmp_path / "links")).collect()} == {" a ", "b"}


def test_profiles_of_an_empty_table(spark):
    none = spark.range(10).select(F.col("id").cast("double").alias("x")).limit(0)
    for approx in (False, True):
        assert [r.missing_pct for r in numeric_profile(none, ["x"], approx=approx).collect()] == [None]
    assert distinct_count_approx(spark.range(5000)).collect()[0].approx_distinct == 5000
