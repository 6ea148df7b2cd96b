"""Discount checks, the brand price index and field coverage against plain versions."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import timedelta

import pandas as pd
import pytest

from vitrine.operators.catalog import price_sightings
from vitrine.plans import listing_jobs, stream_jobs
from vitrine.schema import MESSAGE_SCHEMA
from vitrine.sources import messages as M
from vitrine.sources.pages import PLACEHOLDERS
from vitrine.streaming import coverage
from vitrine.streaming import listing_stream as S


@pytest.fixture(params=["sf001", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def sightings(spark, folder: str) -> dict[tuple, list[tuple]]:
    """Option -> its sightings (published_at, msg_id, place, price), in order and once each."""
    seen = defaultdict(set)
    for r in price_sightings(M.decode_listing_messages(listing_jobs.messages(spark, folder))).collect():
        if r.price >= 1000:
            seen[r.url, r.color, r.memory].add((r.published_at, r.msg_id, r.place, r.price))
    return {option: sorted(rows) for option, rows in seen.items()}


def test_discounts_against_the_thirty_days_before(spark, folder):
    seen = sightings(spark, folder)
    options = {(r.msg_id, r.place): (r.url, r.color, r.memory) for r in
               price_sightings(M.decode_listing_messages(listing_jobs.messages(spark, folder))).collect()}
    want = {}
    for r in listing_jobs.current_catalog(spark, folder).collect():
        if r.url is None or r.price is None or r.price < 1000 or r.old_price is None or r.old_price <= r.price:
            continue
        option, begin = options[r.msg_id, r.variant_index], r.published_at - timedelta(days=30)
        earlier = [s for s in seen[option] if s[:2] < (r.published_at, r.msg_id)]
        prices = [s[3] for s in earlier if s[0] >= begin] + [s[3] for s in earlier if s[0] < begin][-1:]
        lowest = min(prices, default=None)
        want[r.msg_id, r.variant_index] = (*option, r.price, r.old_price, lowest, None if lowest is None else r.price < lowest)
    got = listing_jobs.check_discounts(spark, folder).collect()
    assert len(got) == len(want) > 0
    assert {(r.msg_id, r.variant_index): tuple(r)[2:] for r in got} == want


def test_price_index_by_walking_week_by_week(spark, folder):
    brand = {r.url: r.brand for r in listing_jobs.current_catalog(spark, folder).select("url", "brand").collect() if r.url is not None}
    prices = defaultdict(dict)
    for option, rows in sightings(spark, folder).items():
        if option[0] in brand:
            for at, _, _, price in rows:
                day = at.date()
                prices[brand[option[0]], option][day - timedelta(days=day.weekday())] = price
    last = max(max(weeks) for weeks in prices.values())
    want = {}
    for b in {b for b, _ in prices}:
        mine = [weeks for (of, _), weeks in prices.items() if of == b]
        week, index, held = min(min(weeks) for weeks in mine), 100.0, [None] * len(mine)
        while week <= last:
            now = [weeks.get(week, h) for weeks, h in zip(mine, held)]
            steps = [math.log(n / h) for n, h in zip(now, held) if h is not None]
            index *= math.exp(sum(steps) / len(steps)) if steps else 1
            want[b, week] = (sum(n is not None for n in now), pytest.approx(index))
            week, held = week + timedelta(days=7), now
    got = listing_jobs.brand_price_index(spark, folder).collect()
    assert len(got) == len(want) > 0
    assert {(r.brand, r.week_start): (r.options, r.price_index) for r in got} == want


def test_field_coverage_by_hand(spark, tmp_path):
    # Made up for the test: full, sparse and unreadable messages, late ones and a copy.
    full = {"Tên sản phẩm": "X", "Loại điện thoại": "  ", "Thời gian bảo hành": PLACEHOLDERS["warranty"], "Đường dẫn": "u",
            "Màu sắc - Phiên bản bộ nhớ - Giá tương ứng": [["a", "b", PLACEHOLDERS["price"], None], ["a", "b", "5 ₫", None]],
            "Thông số kỹ thuật": json.dumps({"RAM:": "8 GB", "CPU:": " "})}
    bare = {"Tên sản phẩm": None, "Màu sắc - Phiên bản bộ nhớ - Giá tương ứng": [["a", "b"]]}
    days = [pd.Timestamp("2026-06-01 23:59:59"), pd.Timestamp("2026-06-02")]
    log = [[(1, json.dumps(full), days[0]), (2, json.dumps(bare), days[0]), (3, "{", days[0])],
           [(1, json.dumps(full), days[0]), (4, None, days[1]), (5, json.dumps(full), days[0])]]
    paths = [f"{tmp_path}/{name}" for name in ("source", "counts", "table", "checkpoint")]
    for part in log:
        rows = [(i, "t", None, value, at.to_pydatetime()) for i, value, at in part]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(paths[0])
        coverage.stream_coverage(S.listing_stream(spark, paths[0]), *paths[1:])
    got = {(r.day.day, r.field): (r.records, r.filled) for r in spark.read.parquet(paths[2]).collect()}
    first = {"message": (4, 3), "name": (3, 2), "category": (3, 0), "warranty": (3, 0), "rating": (3, 0), "url": (3, 2), "variants": (3, 2),
             "RAM:": (3, 2), "CPU:": (3, 0)}
    assert len(got) == 2 * 18 and {f: got[1, f] for f in first} == first
    assert all(got[2, f] == ((1, 0) if f == "message" else (0, 0)) for _, f in got)


def test_field_coverage_sorts_no_texts_by_id(spark, tmp_path, monkeypatch):
    seen = []
    monkeypatch.setattr(coverage, "drop_redelivered", lambda messages: seen.append(messages) or messages)
    spark.createDataFrame([(1, "t", None, "{}", pd.Timestamp("2026-06-01").to_pydatetime())], MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/source")
    coverage.stream_coverage(S.listing_stream(spark, f"{tmp_path}/source"), *[f"{tmp_path}/{name}" for name in ("counts", "table", "checkpoint")])
    assert [f.dataType.typeName() for f in seen[0].schema] == ["long", "timestamp", "integer"]


def test_field_coverage_counts_every_message_once(spark, folder):
    days = defaultdict(set)
    for r in listing_jobs.messages(spark, folder).select("msg_id", "published_at").collect():
        days[r.published_at.date()].add(r.msg_id)
    got = stream_jobs.stream_field_coverage(spark, folder).where("field = 'message'").collect()
    assert {r.day: r.records for r in got} == {day: len(ids) for day, ids in days.items()}
