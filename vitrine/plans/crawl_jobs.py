"""The crawl side: category pages -> product links -> product pages -> raw listings
-> listing messages, and the daily run that normalizes and publishes them."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import normalize as N
from ..session import output_path
from ..sources import files
from ..sources import messages as M
from ..sources import pages as P
from ..sources.tables import read_table, spread
from .listing_jobs import folder_key
from .variant_reports import variants


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "product_pages"))


def _captures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "variant_prices")


def product_links(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct absolute product links of the category pages (not written)."""
    return P.collect_product_links(spread(read_table(spark, folder, "category_pages")))


def collect_product_links(spark: SparkSession, folder: str) -> DataFrame:
    """The crawl's link list, written as a headed one-column CSV and read back."""
    out = output_path(spark, "links", folder_key(folder))
    files.write_links_csv(product_links(spark, folder), out)
    return files.read_links_csv(spark, out)


def link_frontier(spark: SparkSession, folder: str, max_links: int | None = 3) -> DataFrame:
    """The product links that the next crawl run visits, at most ``max_links``.

    The choice is saved as a numbered run, so that runs in turn cover all links."""
    base = output_path(spark, "visited_links", folder_key(folder))
    try:
        visits = spark.read.schema("links string, run bigint").parquet(base)
        run = (visits.agg(F.max("run")).first()[0] or 0) + 1
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        visits, run = spark.createDataFrame([], "links string, run bigint"), 1
    chosen = f"{base}/run={run}"
    P.link_frontier(product_links(spark, folder), visits, max_links).write.mode("overwrite").parquet(chosen)
    return spark.read.schema("links string").parquet(chosen)


def crawl_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Product links without a usable page or without captured prices."""
    return P.crawl_gaps(product_links(spark, folder), read_table(spark, folder, "product_pages"),
                        _captures(spark, folder))


def extract_page_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Listing fields and spec sheet of every fetched product page."""
    parsed = P.parse_product_pages(_pages(spark, folder)).filter(F.col("parse_error").isNull())
    return parsed.select("page_id", "url", "name", "category", "warranty", "rating", "review_count",
                         "price", "old_price", "specs")


def extract_page_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Colour x memory option grid of every page with the captured or page price."""
    parsed = P.parse_product_pages(_pages(spark, folder)).filter(F.col("parse_error").isNull())
    return P.page_variants(parsed, _captures(spark, folder))


def raw_listings(spark: SparkSession, folder: str, pages: DataFrame | None = None) -> DataFrame:
    """One raw listing per fetched page (lazy)."""
    pages = _pages(spark, folder) if pages is None else pages
    parsed = P.parse_product_pages(pages).filter(F.col("parse_error").isNull())
    return P.assemble_listings(parsed, _captures(spark, folder))


def written_listings(spark: SparkSession, listings: DataFrame, *place: str) -> DataFrame:
    """The listings as a written table, so that what reads them does not parse pages again."""
    path = output_path(spark, *place)
    listings.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def extract_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listings of every fetched page, saved as BOM-prefixed CSV and returned."""
    listings = written_listings(spark, raw_listings(spark, folder), "listings_table", folder_key(folder))
    files.write_raw_listings_csv(listings, output_path(spark, "raw_listings", folder_key(folder)))
    return listings


def listing_messages_of(listings: DataFrame) -> DataFrame:
    """One unkeyed wire-format JSON message per raw listing."""
    return listings.select("page_id", F.lit(None).cast("string").alias("key"),
                           M.encode_listing(listings).alias("value"))


def publish_listing_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw listing as a wire-format message, written as text lines."""
    msgs = listing_messages_of(written_listings(spark, raw_listings(spark, folder), "messages_table", folder_key(folder)))
    out = output_path(spark, "messages", folder_key(folder))
    files.write_messages(msgs, out)
    return msgs


def crawl_and_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The crawl run: links -> linked pages -> raw listings -> messages, all saved.

    Only pages whose url is one of the collected links are crawled; a page that
    fails to parse is skipped.
    """
    key = folder_key(folder)
    links_path = output_path(spark, "crawl", key, "links")
    files.write_links_csv(product_links(spark, folder), links_path)
    # The written list is reused for the page join, so category pages are parsed once.
    links = files.read_links_csv(spark, links_path)
    linked = _pages(spark, folder).join(links.withColumnRenamed("links", "url"), "url", "left_semi")
    listings = written_listings(spark, raw_listings(spark, folder, linked), "crawl", key, "listings_table")
    files.write_raw_listings_csv(listings, output_path(spark, "crawl", key, "raw_listings"))
    msgs = listing_messages_of(listings)
    files.write_messages(msgs, output_path(spark, "crawl", key, "messages"))
    return msgs


def with_retries(stage: Callable[[], DataFrame], attempts: int = 4, wait_seconds: float = 0.0) -> DataFrame:
    """Run a stage up to ``attempts`` times (one run and three retries), then raise."""
    for i in range(attempts):
        try:
            return stage()
        except Exception:
            if i == attempts - 1:
                raise
            time.sleep(wait_seconds)
    raise RuntimeError("unreachable")


def daily_catalog_ingest(spark: SparkSession, folder: str, target_uri: str | None = None) -> DataFrame:
    """The daily run: crawl and publish, then normalize the messages and publish the
    variant table to one target URI (replaced on every run).

    Stage two starts only after stage one has succeeded; each stage is retried up
    to three times.  Scheduling (once a day) belongs to the caller's scheduler.
    """
    key = folder_key(folder)
    target = target_uri or output_path(spark, "daily", key, "variant_table")

    def crawl() -> DataFrame:
        msgs = crawl_and_publish(spark, folder)
        path = output_path(spark, "daily", key, "messages")
        msgs.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    def normalize(msgs: DataFrame) -> DataFrame:
        dec = M.decode_listing_messages(msgs.withColumnRenamed("page_id", "msg_id"), keep=("msg_id",))
        files.publish_table(N.normalize_listings(dec), target)
        return spark.read.parquet(target)

    published = with_retries(crawl)
    return with_retries(lambda: normalize(published))


def publish_variant_table(spark: SparkSession, folder: str, target_uri: str | None = None,
                          fmt: str = "parquet") -> DataFrame:
    """Write the variant table to one URI (replacing it) and read it back."""
    target = target_uri or output_path(spark, "published", folder_key(folder), "phone_variants")
    files.publish_table(variants(spark, folder), target, fmt)
    return spark.read.format(fmt).load(target)


def variant_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the variant table as the analysts' headed CSV and load it back typed."""
    path = output_path(spark, "variant_csv", folder_key(folder))
    files.write_variant_csv(variants(spark, folder), path)
    return files.read_variant_csv(spark, path)
