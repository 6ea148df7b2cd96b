"""Table-driven cases for the text parsers, including odd inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vitrine.functions import attributes as A
from vitrine.functions import derived as D


def run(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {dtype}")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


CASES = {
    "brand": (A.parse_brand, [
        ("Điện thoại Xiaomi Redmi 12C", "Xiaomi"), ("OPPO Z9", "Oppo"), ("Bkav B86", "Bphone"),
        ("Thành Hưng X1", "Thành Hưng"), ("Điện thoại", ""), (None, None),
        ("Điện thoại Samsung A1", "Samsung"), ("  Nokia 3310 ", "Nokia")]),
    "used": (A.is_used_text, [("iPhone 12 CŨ", True), ("iPhone 12", False), (None, None)]),
    "price": (A.parse_price, [("1.650.000 ₫", 1650000), ("1,650,000", 1), ("Không có giá cũ", None),
                              (None, None)]),
    "warranty": (A.parse_warranty, [("BH 12 tháng", 12), ("30 ngày", 1), ("6 + 12 tháng", 12),
                                    ("12 + 12 tháng", 24), ("30 ngày, 12 tháng", 30), ("không", None)]),
    "rating": (A.parse_rating, [("5/5", 5.0), ("4.5/5", 4.5), ("4,5/5", 4.0), ("Không có đánh giá", None)]),
    "review_count": (A.parse_review_count, [(" 37 ", 37), ("Không có thông tin", None), ("12a", None)]),
    "ram": (A.parse_ram, [("8-12GB", 8.0), ("768MB", 0.75), ("64MB", 64.0), (None, None)]),
    "storage": (A.parse_storage, [("128-256GB", 128.0), ("1TB", 1024.0), ("2TB", 2.0)]),
    "inches": (A.parse_screen_inches, [("6.71 inches", 6.71), ("6,7 Inches", 6.7), ("6.1 inch", None)]),
    "hz": (A.parse_refresh_rate, [("120Hz", 120.0), ("1-120 Hz", 120.0), ("90Hz, 240Hz", 90.0)]),
    "nits": (A.parse_brightness, [("500 nits", 500.0), ("1.200 nits", 1200.0), ("1,200 nits", 200.0)]),
    "panel": (A.parse_panel_type, [("Super amoled", "AMOLED"), ("P-OLED", "OLED"), ("IPS LCD", "LCD"),
                                   ("TFT", None)]),
    "sim": (A.parse_sim_count, [("2 SIM", 2), ("Dual SIM", 2), ("SIM kép", 2), ("Không hỗ trợ", 0),
                                ("Nano-SIM", 1), ("", 1), (None, None)]),
    "battery_type": (A.parse_battery_type, [("li-po 5000", "Li-Po"), ("Li-ion", "Li-Ion"), ("Si/C", "Si/C"),
                                            ("5000 mAh", None), (None, None)]),
    "mah": (A.parse_battery_capacity, [("Li-Po 5000 mAh", 5000.0), ("5.000 mAh", 5.0)]),
    "watts": (A.parse_charging_power, [("sạc 67W", 67.0), ("3110 mAh (11.91 Wh), 18W", 11.91),
                                       ("5000 mAh", None)]),
    "camera": (A.parse_camera_mp, [("50 MP, 8MP, 0.08 mp", [50.0, 8.0, 0.08]), ("QVGA", []), (None, []),
                                   ("12 MP & 12 MP", [12.0, 12.0])]),
    "os": (A.parse_os, [("Android 12, MIUI 13", "Android 12"), ("MIUI 13, Android 12", "Android 13"),
                        ("iOS 17.2", "iOS 17"), ("KaiOS 2.5", "iOS 2"), ("Android", "Khác"),
                        ("HarmonyOS 4", "Khác"), (None, "Khác"), ("Android 007", "Android 7")]),
    "color_family": (D.color_family, [("xanh bạc hà", "Xanh"), (None, "Không"), ("   ", None),
                                      (" ĐEN nhám", "Đen")]),
    "brand_canonical": (D.brand_canonical, [("iPhone", "Iphone"), ("Thành Hưng", "Thành_Hưng"),
                                            ("OPPO", "Oppo"), (" realme ", "Realme")]),
    "cpu_family": (D.cpu_family, [("Snapdragon 8 Gen 3", "Qualcomm Snapdragon"), ("snapdragon 680", "Other"),
                                  ("Apple A17 Pro", "Apple A-Series"), (None, "Other")]),
    "cpu_clock": (D.cpu_clock_sum, [("(4 nm) 1x3.2 GHz & 4x2.8 GHz & 3x2.0 GHz", 20.4), (None, 0.0)]),
    "cpu_nm": (D.cpu_process_nm, [("(4 nm) 1x3.2 GHz", 4.0), ("4nm", None)]),
    "os_score": (D.os_score, [("Android 13", 13.5), ("iOS 17", 17.0), ("Khác", None)]),
    "design": (D.design_tokens, [("Khung nhôm + 2 mặt kính\nKháng nước, bụi IP68",
                                  ["khung nhôm", "2 mặt kính", "kháng nước", "bụi ip68"])]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_parser_cases(spark, name):
    fn, cases = CASES[name]
    got = run(spark, fn, [c[0] for c in cases])
    for (inp, want), g in zip(cases, got):
        if isinstance(want, float):
            assert g is not None and abs(g - want) < 1e-9, (name, inp, g, want)
        else:
            assert g == want, (name, inp, g, want)


def test_memory_label(spark):
    cases = [("4-64GB", (4.0, 64.0)), ("12-1TB", (12.0, 1024.0)), ("256GB", (None, 256.0)),
             ("2TB", (None, 2048.0)), ("5G 8-128GB", (5.0, 8.0)), ("", (None, None)), (None, (None, None))]
    got = run(spark, A.parse_memory_variant, [c[0] for c in cases])
    assert [tuple(r) for r in got] == [c[1] for c in cases]


def test_camera_score_and_battery_code(spark):
    df = spark.createDataFrame([([50.0, 2.0], "Li-Po"), ([], "x"), (None, None)],
                               "a array<double>, b string")
    rows = df.select(D.camera_score("a"), D.battery_code("b")).collect()
    assert [tuple(r) for r in rows] == [(52.5, 2.0), (0.0, None), (0.0, None)]


def test_parser_plan_has_no_python(spark):
    df = spark.createDataFrame([("Điện thoại OPPO A1",)], "s string")
    plan = df.select(A.parse_brand("s"), A.parse_os("s"), A.parse_camera_mp("s"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan
