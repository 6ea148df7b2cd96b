"""The catalogue over time: its newest listings and how prices moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.attributes import parse_brand, parse_price
from ..schema import VARIANT_COLUMNS
from .normalize import exclude_non_phones, normalize_listings


def newest_listings(decoded: DataFrame) -> DataFrame:
    """Each product's newest decoded listing that gives variant rows.

    A product is its url, or its name where there is no url.  The newest record is kept
    by an aggregate that combines inside every task, so a product re-sent without end
    costs one record a task in the shuffle, and only the winners are parsed further.
    """
    usable = exclude_non_phones(decoded).filter(F.size("variants") > 0)
    newest = usable.groupBy(F.col("url").isNull(), F.coalesce("url", "name")).agg(
        F.max_by(F.struct(*decoded.columns), F.struct("published_at", "msg_id")).alias("newest"))
    return newest.select("newest.*")


def current_catalog(decoded: DataFrame) -> DataFrame:
    """Variant rows of every product's newest listing, with the record's time."""
    rows = normalize_listings(newest_listings(decoded), key_columns=("msg_id", "published_at"))
    return rows.select("msg_id", "variant_index", "published_at", *VARIANT_COLUMNS)


OPTION = ["url", "color", "memory"]
#: Order of the sightings of one option.
SIGHTING = ["published_at", "msg_id", "place"]
#: Lower prices are misread.
LEAST_PRICE = 1000


def _options(listings: DataFrame) -> DataFrame:
    """Each element of every variants list, with its option texts ('' where missing) and price."""
    return (listings.filter(F.col("url").isNotNull())
            .select("url", "published_at", "msg_id", F.posexplode("variants").alias("place", "v"))
            .select("url", F.coalesce(F.get("v", 0), F.lit("")).alias("color"), F.coalesce(F.get("v", 1), F.lit("")).alias("memory"),
                    parse_price(F.get("v", 2)).alias("price"), parse_price(F.get("v", 3)).alias("old_price"), *SIGHTING))


def price_sightings(decoded: DataFrame) -> DataFrame:
    """(url, color, memory, price, published_at, msg_id, place): every price ever listed."""
    return _options(decoded).drop("old_price").filter(F.col("price").isNotNull())


def discount_checks(decoded: DataFrame, days: int = 30) -> DataFrame:
    """Every discounted option now in the shop, with the lowest price of the ``days`` before.

    The price that held when those days began counts as well.  The few current options meet
    all earlier sightings in one join, whose result shrinks to one row per option inside
    every task, so a product listed without end is no burden.
    """
    offers = _options(newest_listings(decoded)).filter((F.col("price") >= LEAST_PRICE) & (F.col("old_price") > F.col("price")))
    seen = price_sightings(decoded).filter(F.col("price") >= LEAST_PRICE)
    earlier = F.struct("s.published_at", "s.msg_id") < F.struct("o.published_at", "o.msg_id")
    same = [F.col(f"o.{c}") == F.col(f"s.{c}") for c in OPTION]
    begin = F.col("o.published_at") - F.make_dt_interval(F.lit(days))
    # Copies of a redelivered record are equal rows, here as one.
    offer = [F.col(f"o.{c}") for c in ("msg_id", "place", *OPTION, "price", "old_price")]
    found = offers.alias("o").join(seen.alias("s"), [*same, earlier], "left").groupBy(*offer).agg(
        F.min(F.when(F.col("s.published_at") >= begin, F.col("s.price"))).alias("since"),
        F.max_by("s.price", F.when(F.col("s.published_at") < begin, F.struct(*[f"s.{c}" for c in SIGHTING]))).alias("held"))
    lowest = F.least("since", "held")
    return found.select("msg_id", F.col("place").cast("int").alias("variant_index"), *OPTION, "price", "old_price",
                        lowest.alias("lowest_price"), (F.col("price") < lowest).alias("is_new_low"))


def brand_price_index(decoded: DataFrame) -> DataFrame:
    """Weekly like-for-like price index per brand, over the products now in the catalogue.

    An option keeps its price until sighted again.  So only its changes are needed: each adds
    its logarithm to the brand's sum of that week, and the options known the week before
    share the sum.  Weeks without a sighting need no rows until the end.
    """
    brands = newest_listings(decoded).filter(F.col("url").isNotNull()).select("url", parse_brand("name").alias("brand"))
    week = F.date_trunc("week", "published_at").cast("date").alias("week_start")
    weekly = (price_sightings(decoded).filter(F.col("price") >= LEAST_PRICE).groupBy(*OPTION, week)
              .agg(F.max_by("price", F.struct(*SIGHTING)).alias("price")).join(brands, "url"))
    before = F.lag("price").over(Window.partitionBy(*OPTION).orderBy("week_start"))
    changes = (weekly.withColumn("change", F.log(F.col("price") / before)).groupBy("brand", "week_start")
               .agg(F.coalesce(F.sum("change"), F.lit(0.0)).alias("change"), F.count_if(F.col("change").isNull()).alias("new")))
    last = F.max("week_start").over(Window.partitionBy())
    # From here on there is a row per brand and week.
    spans = changes.withColumn("last", last).groupBy("brand").agg(F.min("week_start").alias("first"), F.first("last").alias("last"))
    weeks = spans.select("brand", F.explode(F.sequence("first", "last", F.expr("interval 7 days"))).alias("week_start"))
    same = F.col("w.brand").eqNullSafe(F.col("c.brand")) & (F.col("w.week_start") == F.col("c.week_start"))
    filled = weeks.alias("w").join(changes.alias("c"), same, "left").select("w.brand", "w.week_start", F.coalesce("change", F.lit(0.0)).alias("change"),
                                                                            F.coalesce("new", F.lit(0)).alias("new"))
    order = Window.partitionBy("brand").orderBy("week_start")
    known = filled.withColumn("options", F.sum("new").over(order))
    step = F.coalesce(F.col("change") / (F.col("options") - F.col("new")), F.lit(0.0))
    return known.withColumn("step", F.when(F.col("options") > F.col("new"), step).otherwise(0.0)).select(
        "brand", "week_start", "options", (100 * F.exp(F.sum("step").over(order))).alias("price_index"))


def price_history(decoded: DataFrame) -> DataFrame:
    """Price changes of every product option, in order of publication.

    Sightings that repeat the price before them are dropped within each day first.  What
    is left of a product re-sent without end is its changes and one sighting a day, and
    only that is put in order as a whole.  A redelivered record stands next to its copy
    and changes nothing.
    """
    def changes(rows: DataFrame, *within) -> DataFrame:
        before = F.lag("price").over(Window.partitionBy(*OPTION, *within).orderBy(*SIGHTING))
        return rows.withColumn("before", before).filter(~F.col("price").eqNullSafe(F.col("before"))).drop("before")

    moved = changes(changes(price_sightings(decoded), F.to_date("published_at")))
    return moved.select(
        *OPTION,
        F.row_number().over(Window.partitionBy(*OPTION).orderBy(*SIGHTING)).alias("step"),
        "price", F.col("published_at").alias("seen_at"),
        (F.row_number().over(Window.partitionBy(*OPTION, "price").orderBy(*SIGHTING)) == 1).alias("is_new"))
