"""Laws: fills keep present values, results ignore partitioning, parsers never fail."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from vitrine.functions import attributes as A
from vitrine.operators import clean, insights
from vitrine.sources.tables import read_table


def test_fills_keep_present_values(spark, odd):
    src = read_table(spark, odd, "phone_variants").withColumn("_id", F.monotonically_increasing_id()).persist()
    try:
        jobs = [
            (lambda d: clean.fill_price_pair(d), ["price", "old_price"]),
            (lambda d: clean.fill_mode_independent(d, ["ram_gb", "storage_gb"]), ["ram_gb", "storage_gb"]),
            (lambda d: clean.fill_top_values_mean(d, "battery_mah"), ["battery_mah"]),
            (lambda d: clean.fill_rarest(d, "charging_watts"), ["charging_watts"]),
            (lambda d: clean.fill_mean(d, {"brightness_nits": 2, "refresh_hz": 0}), ["brightness_nits", "refresh_hz"]),
            (lambda d: clean.fill_constant(d), ["color", "cpu", "panel_type", "battery_type"]),
        ]
        for job, cols in jobs:
            out = job(src)
            joined = src.alias("a").join(out.alias("b"), "_id")
            for c in cols:
                changed = joined.filter(F.col(f"a.{c}").isNotNull() & ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")))
                assert changed.count() == 0, c
                if src.filter(F.col(c).isNotNull()).count() > 0:
                    assert out.filter(F.col(c).isNull()).count() == 0, c
            assert out.count() == src.count()
    finally:
        src.unpersist()


def test_rankings_ignore_partitioning(spark, sf01):
    base = read_table(spark, sf01, "phone_variants")
    _, a = spark_rows(insights.top_models_of_top_brands(base))
    _, b = spark_rows(insights.top_models_of_top_brands(base.repartition(7, "name")))
    assert_same_rows(a, b, "repartitioned")


TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_parsers_never_fail(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    cols = [A.parse_brand("s"), A.parse_price("s"), A.parse_warranty("s"), A.parse_rating("s"),
            A.parse_review_count("s"), A.parse_memory_variant("s"), A.parse_ram("s"), A.parse_storage("s"),
            A.parse_screen_inches("s"), A.parse_refresh_rate("s"), A.parse_brightness("s"),
            A.parse_panel_type("s"), A.parse_sim_count("s"), A.parse_battery_type("s"),
            A.parse_battery_capacity("s"), A.parse_charging_power("s"), A.parse_camera_mp("s"), A.parse_os("s")]
    rows = df.select(*[c.alias(f"c{i}") for i, c in enumerate(cols)]).collect()
    assert len(rows) == len(texts)
    assert all(r["c16"] is not None and r["c17"] is not None for r in rows)
