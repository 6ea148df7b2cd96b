"""Page extraction on small made-up pages, and the listing -> message round trip."""

from __future__ import annotations

import gc
import json

import pandas as pd
from pyspark.sql import functions as F

from vitrine.plans import crawl_jobs
from vitrine.sources import messages as M
from vitrine.sources import pages as P
from vitrine.sources.files import read_links_csv, write_links_csv
from vitrine.sources.html_parse import parse_html

# Made-up shop pages for the test: every selector present, missing ones, odd spec rows.
FULL_PAGE = """<html><body>
<ul itemscope><li><a href="/"><span>Home</span></a></li><li><a href="/c"><span> Điện thoại Test </span></a></li></ul>
<h1 class="title">  Điện thoại Test X1 &amp; Co </h1>
<span class="warranty-content-default"> BH 12 tháng </span>
<div class="comment-vote__star-number">4.5</div>
<div class="comment-vote__star-total">37 đánh giá và hỏi đáp</div>
<p class="price">1.000.000₫</p><p class="price-old">1.200.000₫</p>
<div class="color-item attribute-item" data-title="Đen"></div>
<div class="color-item attribute-item" data-title="Trắng"></div>
<div class="storage-item attribute-item"> 8-128GB </div>
<div class="storage-item attribute-item">12-256GB</div>
<div class="product-info-content"><table>
<tr><td>RAM:</td><td> 8 <b>GB</b> </td></tr>
<tr><td>only one</td></tr>
<tr><td>a</td><td>b</td><td>c</td></tr>
<tr><td>CPU:</td><td>old</td></tr>
<tr><td>CPU:</td><td>Snapdragon&nbsp;8</td></tr>
</table></div></body></html>"""
EMPTY_PAGE = "<html><body><p>nothing here</p></body></html>"
CATEGORY_PAGE = """<div class="product-item-info"><a href="https://shop.example/p/1.html">x</a></div>
<div class="product-item-info"><a href="/p/2.html">rel</a></div>
<div class="product-item-info"><a href="//shop.example/p/3.html">proto</a></div>
<div class="product-item-info"><a href="javascript:void(0)">js</a></div>
<div class="product-item-info"><span>no link</span></div>
<div class="product-item-info"><a href="https://shop.example/p/1.html">again</a></div>"""


def test_page_fields_and_placeholders():
    full = P.page_record(1, "u", FULL_PAGE)
    assert full["name"] == "Điện thoại Test X1 & Co"
    assert full["category"] == "Điện thoại Test"
    assert full["warranty"] == "BH 12 tháng"
    assert full["review_count"] == "37"
    assert full["specs"] == {"RAM:": "8 GB", "CPU:": "Snapdragon\xa08"}
    assert full["colors"] == ["Đen", "Trắng"] and full["memories"] == ["8-128GB", "12-256GB"]
    empty = P.page_record(2, "u", EMPTY_PAGE)
    assert empty["name"] == P.PLACEHOLDERS["name"] and empty["price"] == P.PLACEHOLDERS["price"]
    assert empty["specs"] == P.NO_SPECS and empty["colors"] == [] and empty["memories"] == []


def test_collect_links_keeps_absolute_distinct(spark):
    pages = spark.createDataFrame([(1, CATEGORY_PAGE), (2, CATEGORY_PAGE), (3, None)], "page_id long, html string")
    links = sorted(r[0] for r in P.collect_product_links(pages).collect())
    assert links == ["https://shop.example/p/1.html"]


def test_variant_grid_and_captured_prices(spark):
    pages = spark.createDataFrame([(1, "u1", FULL_PAGE), (2, "u2", EMPTY_PAGE)], "page_id long, url string, html string")
    caps = spark.createDataFrame(
        [("u1", "Đen", "8-128GB", "5₫", "6₫", "2026-06-01 00:00:00"),
         ("u1", "Đen", "8-128GB", "7₫", "8₫", "2026-06-02 00:00:00"),
         ("u1", "Trắng", "12-256GB", "5₫", "6₫", "2026-06-01 00:00:00"),
         ("u1", "Trắng", "12-256GB", None, None, "2026-06-02 00:00:00"),
         ("u2", None, "", "9₫", "10₫", "2026-06-01 00:00:00")],
        "url string, color string, memory string, price string, old_price string, captured_at string"
    ).withColumn("captured_at", F.to_timestamp("captured_at"))
    parsed = P.parse_product_pages(pages)
    rows = sorted(tuple(r) for r in P.page_variants(parsed, caps).collect())
    assert rows == [
        (1, 0, "Đen", "8-128GB", "7₫", "8₫"),
        (1, 1, "Đen", "12-256GB", "1.000.000₫", "1.200.000₫"),
        (1, 2, "Trắng", "8-128GB", "1.000.000₫", "1.200.000₫"),
        (1, 3, "Trắng", "12-256GB", None, None),
        (2, 0, "", "", "9₫", "10₫"),
    ]
    [listing] = P.assemble_listings(parsed, caps).where("page_id = 1").collect()
    assert listing.variants == [list(r[2:]) for r in rows[:4]]


def test_published_messages_decode_back_to_listings(spark, sf001):
    listings = crawl_jobs.raw_listings(spark, sf001)
    msgs = crawl_jobs.listing_messages_of(listings)
    back = M.decode_listing_messages(msgs.withColumnRenamed("page_id", "msg_id"), keep=("msg_id",))
    want = {r["page_id"]: r for r in listings.collect()}
    got = back.collect()
    assert len(got) == len(want)
    for r in got:
        w = want[r["msg_id"]]
        for c in ("name", "category", "variants", "warranty", "rating", "review_count", "url"):
            assert r[c] == w[c]
        assert json.loads(r["specs"]) == json.loads(w["specs"])


def test_crawl_only_linked_pages(spark, sf001):
    msgs = crawl_jobs.crawl_and_publish(spark, sf001)
    links = {r[0] for r in crawl_jobs.product_links(spark, sf001).collect()}
    for r in msgs.collect():
        assert json.loads(r["value"])["Đường dẫn"] in links
        assert r["key"] is None


def test_listings_carry_the_page_variants_and_parse_each_page_once(spark, sf001, capsys):
    listings = crawl_jobs.raw_listings(spark, sf001)
    listings.explain()
    assert capsys.readouterr().out.count("MapInPandas") == 1
    want: dict = {}
    for r in crawl_jobs.extract_page_variants(spark, sf001).orderBy("page_id", "variant_index").collect():
        want.setdefault(r.page_id, []).append([r.color, r.memory, r.price, r.old_price])
    assert {r.page_id: r.variants for r in listings.collect()} == want


def test_link_list_comes_back_as_written(spark, tmp_path):
    links = ['https://a.example/?q="x",y', "https://a.example/a\nb", " https://a.example/ ", "https://a.example/c"]
    write_links_csv(spark.createDataFrame([(x,) for x in links], "links string"), f"{tmp_path}/links")
    assert sorted(r.links for r in read_links_csv(spark, f"{tmp_path}/links").collect()) == sorted(links)


def test_runs_visit_all_links_before_any_twice(spark, sf001, tmp_path):
    links = {r.links for r in crawl_jobs.product_links(spark, sf001).collect()}
    step = len(links) // 3 + 1
    before = spark.conf.get("vitrine.output.dir")
    spark.conf.set("vitrine.output.dir", str(tmp_path))
    try:
        runs = [[r.links for r in crawl_jobs.link_frontier(spark, sf001, step).collect()] for _ in range(4)]
    finally:
        spark.conf.set("vitrine.output.dir", before)
    assert all(len(run) == len(set(run)) == step for run in runs)
    assert set(sum(runs[:3], [])) == links and len(set(sum(runs[:2], []))) == 2 * step
    # The third run had to take some links again, those visited first.
    assert set(runs[2]) & set(runs[1]) == set()


def test_few_pages_are_held_at_once():
    ids = list(range(300))
    batch = pd.DataFrame({"page_id": ids, "url": "u", "html": FULL_PAGE})
    parts = list(P._parse_pages(iter([batch])))
    assert [i for part in parts for i in part["page_id"]] == ids
    assert max(len(part) for part in parts) <= P.PAGES_AT_ONCE
    gc.collect()
    gc.disable()
    try:
        parse_html(FULL_PAGE)
        assert gc.collect() == 0
    finally:
        gc.enable()
