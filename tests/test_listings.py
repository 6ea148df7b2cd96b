"""Decoding and normalizing listing messages, checked against a plain-Python version."""

from __future__ import annotations

import json
import re

import pandas as pd

from vitrine.plans import listing_jobs
from vitrine.schema import WIRE_KEYS

EXCLUDED_NAMES = {"Điện thoại Xiaomi SU7 (Ô tô điện chạy 800km/1 lần sạc)"}
EXCLUDED_CATEGORIES = {"Apple Watch", "Máy Chơi Game PC"}


def py_decode(value):
    """Brute force: the object's fields, or None when the value is not a JSON object."""
    if value is None:
        return None
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def messages(folder: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/listing_messages.parquet", columns=["msg_id", "value"])


def test_decode_matches_python(spark, odd):
    got = {r["msg_id"]: r for r in listing_jobs.decode_listing_messages(spark, odd).collect()}
    msgs = messages(odd)
    assert len(listing_jobs.decode_listing_messages(spark, odd).collect()) == len(msgs)
    for mid, value in zip(msgs["msg_id"], msgs["value"]):
        obj = py_decode(value)
        row = got[mid]
        for key, short in WIRE_KEYS.items():
            want = None if obj is None else obj.get(key)
            if short != "variants" and want is not None and not isinstance(want, str):
                continue  # non-text values are outside the wire schema
            if short == "variants" and want is not None:
                want = [list(v) if v is not None else None for v in want]
            assert row[short] == want, (mid, short, row[short], want)


def test_normalize_row_count_matches_python(spark, odd):
    want = 0
    for value in messages(odd)["value"]:
        obj = py_decode(value)
        if not obj:
            continue
        name, cat = obj.get("Tên sản phẩm"), obj.get("Loại điện thoại")
        if not isinstance(name, str) or not isinstance(cat, str):
            continue
        if name in EXCLUDED_NAMES or cat in EXCLUDED_CATEGORIES:
            continue
        variants = obj.get("Màu sắc - Phiên bản bộ nhớ - Giá tương ứng") or []
        want += len(variants)
    got = listing_jobs.normalized_variants(spark, odd).count()
    assert got == want


def py_price(s):
    if not isinstance(s, str):
        return None
    m = re.findall(r"\d+", s.replace(".", ""))
    return int(m[0]) if m else None


def test_variant_prices_match_python(spark, sf001):
    rows = {(r["msg_id"], r["variant_index"]): r for r in listing_jobs.listing_variant_rows(spark, sf001).collect()}
    seen = set()
    for mid, value in zip(*[messages(sf001)[c] for c in ("msg_id", "value")]):
        obj = py_decode(value)
        if obj is None or mid in seen:
            continue
        seen.add(mid)
        for i, v in enumerate(obj.get("Màu sắc - Phiên bản bộ nhớ - Giá tương ứng") or []):
            r = rows[(mid, i)]
            v = v or []
            assert r["price"] == py_price(v[2] if len(v) > 2 else None)
            assert r["old_price"] == py_price(v[3] if len(v) > 3 else None)
            assert r["color"] == ((v[0] or None) if len(v) > 0 else None)


def test_per_message_jobs_have_one_row_per_msg_id(spark, odd):
    for job in (listing_jobs.listing_header_fields, listing_jobs.listing_display_specs,
                listing_jobs.listing_battery_specs, listing_jobs.listing_camera_specs,
                listing_jobs.listing_platform_specs):
        df = job(spark, odd)
        assert df.count() == df.select("msg_id").distinct().count()
    cams = listing_jobs.listing_camera_specs(spark, odd)
    assert cams.filter("rear_camera_mp IS NULL OR front_camera_mp IS NULL").count() == 0


def test_normalized_never_null_columns(spark, odd):
    df = listing_jobs.normalized_variants(spark, odd)
    bad = df.filter("warranty_months IS NULL OR os IS NULL OR is_used IS NULL "
                    "OR rear_camera_mp IS NULL OR front_camera_mp IS NULL")
    assert bad.count() == 0


def test_top_models_from_messages_shape(spark, sf001):
    df = listing_jobs.top_models_from_messages(spark, sf001)
    rows = df.collect()
    assert len(rows) <= 30
    assert df.columns == ["brand_rank", "brand", "model_rank", "name", "review_count"]
    assert all(1 <= r["model_rank"] <= 3 for r in rows)


def py_memory(label):
    """Brute force: absolute signed decimals; one is storage, two or more RAM then storage."""
    if not isinstance(label, str):
        return (None, None)
    nums = [abs(float(x)) for x in re.findall(r"-?\d+(?:\.\d+)?", label)]
    if not nums:
        return (None, None)
    if len(nums) == 1:
        return (None, nums[0] * 1024 if nums[0] < 4 else nums[0])
    return (nums[0], nums[1] * 1024 if nums[1] < 4 else nums[1])


def test_memory_labels_match_python(spark, odd):
    from vitrine.functions.attributes import parse_memory_variant
    labels = set()
    for value in messages(odd)["value"]:
        obj = py_decode(value)
        for v in (obj or {}).get("Màu sắc - Phiên bản bộ nhớ - Giá tương ứng") or []:
            if v and len(v) > 1:
                labels.add(v[1])
    # Odd labels made up for the test: signs, decimals, dots, nothing numeric.
    labels |= {"128", "1.5-64GB", "-8--16", "a1.2.3b", "1.", "GB", "", "4GB - 64GB", "0.5TB", "12 1 3"}
    labels = sorted(labels)
    df = spark.createDataFrame([(x,) for x in labels], "s string")
    got = [tuple(r[0]) for r in df.select(parse_memory_variant("s")).collect()]
    assert got == [py_memory(x) for x in labels]
