"""Extraction from fetched shop pages, run as ``mapInPandas`` over (page_id, url, html).

The HTML is parsed once per page inside the tasks; everything after that (the
option grid, the join to captured prices, listing assembly) is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Iterator

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import html_parse
from .html_parse import Node, parse_html, strip_text

# The per-page functions run in Python workers.  Pickling this module and the
# HTML reader by value ships them with each task, so executors need only
# pyspark and pandas installed.
cloudpickle.register_pickle_by_value(html_parse)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Placeholder texts the extractor writes for a missing element.
PLACEHOLDERS = {
    "name": "Không có tên sản phẩm",
    "category": "Không có thông tin hãng",
    "warranty": "Không có thông tin bảo hành",
    "rating": "Không có đánh giá",
    "review_count": "Không có thông tin đánh giá và hỏi đáp",
    "price": "Không có giá mới",
    "old_price": "Không có giá cũ",
}
# Spec sheet written when a page has no spec table ("no specifications").
NO_SPECS = {"Không có thông số kỹ thuật": "N/A"}
# Phrase that follows the review count on the page ("reviews and questions").
REVIEW_SUFFIX = "đánh giá và hỏi đáp"

#: Pages parsed before their fields are passed on.
PAGES_AT_ONCE = 128

PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("warranty", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("review_count", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("old_price", T.StringType()),
    T.StructField("specs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("colors", T.ArrayType(T.StringType())),
    T.StructField("memories", T.ArrayType(T.StringType())),
    T.StructField("parse_error", T.StringType()),
])


def _first_text(root: Node, tag: str, cls: str) -> str | None:
    n = root.find(tag, (cls,))
    return None if n is None else strip_text(n.text())


def _category(root: Node) -> str | None:
    ul = root.find("ul", attr="itemscope")
    if ul is None:
        return None
    items = ul.child_elements("li")
    if len(items) < 2:
        return None
    a = items[1].find("a")
    span = a.find("span") if a is not None else None
    return None if span is None else strip_text(span.text())


def _specs(root: Node) -> dict[str, str]:
    box = root.find("div", ("product-info-content",))
    table = box.find("table") if box is not None else None
    if table is None:
        return dict(NO_SPECS)
    out: dict[str, str] = {}
    for tr in table.find_all("tr"):
        tds = tr.child_elements("td")
        if len(tds) == 2:
            out[strip_text(tds[0].text())] = strip_text(tds[1].text())
    return out


def page_record(page_id, url, html: str) -> dict:
    """All listing fields of one product page."""
    root = parse_html(html)
    review = _first_text(root, "div", "comment-vote__star-total")
    if review is not None:
        review = strip_text(review.replace(REVIEW_SUFFIX, ""))
    h1 = root.find("h1", ("title",))
    rec = {
        "page_id": page_id, "url": url,
        "name": None if h1 is None else strip_text(h1.text()),
        "category": _category(root),
        "warranty": _first_text(root, "span", "warranty-content-default"),
        "rating": _first_text(root, "div", "comment-vote__star-number"),
        "review_count": review,
        "price": _first_text(root, "p", "price"),
        "old_price": _first_text(root, "p", "price-old"),
        "specs": _specs(root),
        "colors": [n.attrs.get("data-title") or "" for n in root.find_all(classes=("color-item", "attribute-item"))],
        "memories": [strip_text(n.text()) for n in root.find_all(classes=("storage-item", "attribute-item"))],
        "parse_error": None,
    }
    for k, v in PLACEHOLDERS.items():
        if rec[k] is None:
            rec[k] = v
    return rec


def _few_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same pages in small portions, so that the fields of few of them are held at once."""
    for batch in batches:
        for at in range(0, len(batch), PAGES_AT_ONCE):
            yield batch.iloc[at:at + PAGES_AT_ONCE]


def _parse_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in PAGE_SCHEMA.fields]
    for b in _few_pages(batches):
        out = []
        for pid, url, html in zip(b["page_id"], b["url"], b["html"]):
            try:
                rec = page_record(int(pid), url, html)
            except Exception as e:  # a broken page is set aside, the rest go on
                rec = {c: None for c in cols}
                rec.update(page_id=int(pid), url=url, parse_error=f"{type(e).__name__}: {e}")
            out.append(rec)
        yield pd.DataFrame(out, columns=cols)


def parse_product_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, html) -> one row of listing fields per page with non-null html."""
    src = pages.filter(F.col("html").isNotNull()).select("page_id", "url", "html")
    return src.mapInPandas(_parse_pages, PAGE_SCHEMA)


LINK_SCHEMA = T.StructType([T.StructField("links", T.StringType())])


def _card_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in _few_pages(batches):
        links = []
        for html in b["html"]:
            root = parse_html(html)
            for card in root.find_all("div", ("product-item-info",)):
                a = card.find("a", attr="href")
                if a is not None:
                    links.append(a.attrs.get("href"))
        yield pd.DataFrame({"links": links}, columns=["links"])


def card_links(category_pages: DataFrame) -> DataFrame:
    """Every product card's first link (with an href), one row per card, unfiltered."""
    src = category_pages.filter(F.col("html").isNotNull()).select("html")
    return src.mapInPandas(_card_links, LINK_SCHEMA)


def valid_link(c) -> "F.Column":
    """A link with both a scheme and a host."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+"), F.lit(False))


def collect_product_links(category_pages: DataFrame) -> DataFrame:
    """Distinct absolute product links of the category pages' product cards."""
    return card_links(category_pages).filter(valid_link("links")).distinct()


def link_frontier(links: DataFrame, visits: DataFrame, max_links: int | None = 3) -> DataFrame:
    """At most ``max_links`` distinct links (0 or None: all) for the next crawl run.

    ``visits`` holds (links, run) of earlier runs.  Links never visited come first, then
    those whose last visit is longest ago; ties in text order.  So runs cover all links
    before any is taken again.
    """
    if not max_links:
        return links
    last = visits.groupBy("links").agg(F.max("run").alias("run"))
    return links.join(last, "links", "left").orderBy(F.col("run").asc_nulls_first(), "links").limit(max_links).select("links")


def crawl_gaps(links: DataFrame, pages: DataFrame, captures: DataFrame) -> DataFrame:
    """Links to fetch again: without a page, without a usable page, or without prices.

    Pages and captures are reduced to one row per url before they meet the links.
    """
    usable = F.coalesce(F.col("http_status") == 200, F.lit(False)) & F.col("html").isNotNull()
    fetched = pages.groupBy(F.col("url").alias("links")).agg(
        F.count(F.lit(1)).alias("fetches"), F.max(usable).alias("usable"),
        F.max_by("http_status", F.struct("fetched_at", "page_id")).alias("last_status"))
    priced = captures.select(F.col("url").alias("links"), F.lit(True).alias("priced")).distinct()
    gap = (F.when(F.col("fetches").isNull(), "no page").when(~F.col("usable"), "failed page")
           .when(F.col("priced").isNull(), "no prices"))
    return (links.join(fetched, "links", "left").join(priced, "links", "left")
            .select(F.col("links").alias("link"), gap.alias("gap"),
                    F.coalesce("fetches", F.lit(0)).cast("long").alias("fetches"), "last_status")
            .filter(F.col("gap").isNotNull()))


def variant_grid(parsed: DataFrame) -> DataFrame:
    """Colour x memory options per page, colour-major, '' for an empty axis."""
    colors = F.when(F.size("colors") > 0, F.col("colors")).otherwise(F.array(F.lit("")))
    mems = F.when(F.size("memories") > 0, F.col("memories")).otherwise(F.array(F.lit("")))
    grid = parsed.select(
        "page_id", "url", F.col("price").alias("page_price"), F.col("old_price").alias("page_old_price"),
        F.posexplode(colors).alias("ci", "color"), mems.alias("_m"))
    grid = grid.select("*", F.size("_m").alias("_nm"), F.posexplode("_m").alias("mi", "memory"))
    return grid.select("page_id", "url", "page_price", "page_old_price",
                       (F.col("ci") * F.col("_nm") + F.col("mi")).cast("int").alias("variant_index"),
                       "color", "memory")


def latest_prices(captures: DataFrame) -> DataFrame:
    """One price pair per (url, colour, memory): the latest capture, then the greatest price text.

    Null and '' option values are the same option.  The reduction is an
    aggregation, so a product captured many times costs one row per task in the
    shuffle.
    """
    keyed = captures.select(
        "url", F.coalesce(F.col("color"), F.lit("")).alias("color"),
        F.coalesce(F.col("memory"), F.lit("")).alias("memory"),
        F.struct("captured_at", "price", "old_price").alias("_c"))
    best = keyed.groupBy("url", "color", "memory").agg(F.max("_c").alias("_c"))
    return best.select("url", "color", "memory", F.col("_c.price").alias("cap_price"),
                       F.col("_c.old_price").alias("cap_old_price"))


def page_variants(parsed: DataFrame, captures: DataFrame) -> DataFrame:
    """Per page and option: colour, memory and the captured (else page) price pair."""
    grid = variant_grid(parsed)
    joined = grid.join(latest_prices(captures).withColumn("captured", F.lit(True)), ["url", "color", "memory"], "left")
    has = F.col("captured").isNotNull()
    return joined.select(
        "page_id", "variant_index", "color", "memory",
        F.when(has, F.col("cap_price")).otherwise(F.col("page_price")).alias("price"),
        F.when(has, F.col("cap_old_price")).otherwise(F.col("page_old_price")).alias("old_price"))


def assemble_listings(parsed: DataFrame, captures: DataFrame) -> DataFrame:
    """Raw listing records: the page fields, the ordered variant list and the spec JSON.

    Captured prices are gathered per url first, as many as the product has options, so each
    page meets them in one join and builds its option grid in place: pages are parsed once.
    """
    prices = latest_prices(captures).groupBy("url").agg(F.collect_list(
        F.struct("color", "memory", "cap_price", "cap_old_price")).alias("_captured"))
    colors = F.when(F.size("colors") > 0, F.col("colors")).otherwise(F.array(F.lit("")))
    memories = F.when(F.size("memories") > 0, F.col("memories")).otherwise(F.array(F.lit("")))

    def variant(color: Column, memory: Column) -> Column:
        seen = F.get(F.filter("_captured", lambda c: (c["color"] == color) & (c["memory"] == memory)), 0)
        has = seen.isNotNull()
        return F.array(color, memory, F.when(has, seen["cap_price"]).otherwise(F.col("price")),
                       F.when(has, seen["cap_old_price"]).otherwise(F.col("old_price")))

    grid = F.flatten(F.transform(colors, lambda color: F.transform(memories, lambda memory: variant(color, memory))))
    return parsed.join(prices, "url", "left").select(
        "page_id", "name", "category", grid.alias("variants"), "warranty", F.to_json("specs").alias("specs"),
        "rating", "review_count", "url")
