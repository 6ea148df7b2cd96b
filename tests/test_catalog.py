"""Current catalogue, price history, crawl gaps and the saved feature table, each against
a plain row-by-row version."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from vitrine.operators import insights
from vitrine.operators.catalog import price_history
from vitrine.plans import crawl_jobs, listing_jobs
from vitrine.sources.messages import decode_listing_messages
from vitrine.sources.pages import crawl_gaps


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_catalogue_holds_each_products_newest_record(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    times = {r.msg_id: r.published_at for r in listing_jobs.messages(spark, folder).select("msg_id", "published_at").collect()}
    rows = {(r.msg_id, r.variant_index): r for r in listing_jobs.normalized_variants(spark, folder).collect()}
    newest: dict = {}
    for r in rows.values():
        product = (r.url is None, r.name if r.url is None else r.url)
        newest[product] = max(newest.get(product, (datetime.min, -1)), (times[r.msg_id], r.msg_id))
    kept = {m for _, m in newest.values()}
    got = listing_jobs.current_catalog(spark, folder).collect()
    assert len(got) == len({(r.msg_id, r.variant_index) for r in got})
    assert {(r.msg_id, r.variant_index, r.price, r.name) for r in got} == {
        (m, i, r.price, r.name) for (m, i), r in rows.items() if m in kept}


def test_price_history_keeps_changes_in_order_of_publication(spark):
    start = datetime(2026, 6, 1)
    # Made up for the test: (message, hours after the start, price text).
    sent = [(1, 0, "5 ₫"), (2, 1, "5 ₫"), (9, 2, "7 ₫"), (4, 30, "7 ₫"), (5, 31, "5 ₫"), (3, 29, "8 ₫"), (6, 80, None), (7, 90, "5 ₫")]
    rows = [("u", start + timedelta(hours=h), m, [["red", None, p, None]]) for m, h, p in sent]
    rows += [rows[0], (None, start, 8, [["red", None, "1 ₫", None]]), ("v", start, 10, None)]
    df = spark.createDataFrame(rows, "url string, published_at timestamp, msg_id long, variants array<array<string>>")
    got = [(r.memory, r.step, r.price, r.is_new) for r in price_history(df).orderBy("step").collect()]
    assert got == [("", 1, 5, True), ("", 2, 7, True), ("", 3, 8, True), ("", 4, 7, False), ("", 5, 5, False)]


def test_price_history_against_a_plain_loop(spark, sf001):
    decoded = decode_listing_messages(listing_jobs.messages(spark, sf001)).select("msg_id", "published_at", "url", "variants")
    raw = {r.msg_id: r for r in decoded.collect()}
    prices = {(r.msg_id, r.variant_index): r.price for r in listing_jobs.listing_variant_rows(spark, sf001).collect()}
    last: dict = {}
    want = set()
    for r in sorted(raw.values(), key=lambda r: (r.published_at, r.msg_id)):
        for i, v in enumerate(r.variants or []):
            price = prices.get((r.msg_id, i))
            v = [*(v or []), None, None]
            option = (r.url, v[0] or "", v[1] or "")
            if r.url is None or price is None:
                continue
            step, before = last.get(option, (0, None))
            if price != before:
                last[option] = (step + 1, price)
                want.add((*option, step + 1, price, r.published_at))
    got = [tuple(r)[:6] for r in listing_jobs.listing_price_history(spark, sf001).collect()]
    assert len(got) == len(want) and set(got) == want


def test_crawl_gaps_tell_why_a_link_must_be_fetched_again(spark):
    day = datetime(2026, 6, 1)
    links = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("e",)], "links string")
    pages = spark.createDataFrame(
        [(1, "b", day, 503, None), (2, "b", day, 404, "x"), (3, "c", day, 200, "x"), (4, "c", day + timedelta(1), 503, None),
         (5, "d", day, 200, "x"), (6, "e", day, None, "x")], "page_id long, url string, fetched_at timestamp, http_status int, html string")
    captures = spark.createDataFrame([("d",), ("d",)], "url string")
    got = {tuple(r) for r in crawl_gaps(links, pages, captures).collect()}
    assert got == {("a", "no page", 0, None), ("b", "failed page", 2, 404), ("c", "no prices", 2, 503), ("e", "failed page", 1, None)}


def test_crawl_gaps_cover_only_collected_links(spark, sf001):
    links = {r.links for r in crawl_jobs.product_links(spark, sf001).collect()}
    gaps = crawl_jobs.crawl_gaps(spark, sf001).collect()
    assert gaps and {r.link for r in gaps} <= links and len({r.link for r in gaps}) == len(gaps)


def test_rankings_from_counted_rows_match_those_from_all_rows(spark, sf001):
    want = insights.top_models_of_top_brands(listing_jobs.normalized_variants(spark, sf001)).collect()
    assert want and listing_jobs.top_models_from_messages(spark, sf001).collect() == want
