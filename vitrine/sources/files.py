"""File and topic sinks: link lists, raw-listing CSV, message folders, the variant
table, and the analysts' headed CSV with its reader.

All writers are distributed (one part file per task) and replace their target
folder, so a rerun gives the same files rather than more of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.derived import value_text
from ..schema import CAMERA_COLUMNS, VARIANT_COLUMNS, VARIANT_SCHEMA

#: The CSV writer trims text unless told not to.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
LINKS_OPTIONS = {**KEEP_SPACES, "header": "true", "escape": '"'}
BOM = "﻿"


def write_links_csv(links: DataFrame, path: str) -> None:
    """The crawl's link list: headed one-column CSV with header ``links``."""
    links.select("links").write.mode("overwrite").options(**LINKS_OPTIONS).csv(path)


def read_links_csv(spark: SparkSession, path: str) -> DataFrame:
    """The link list as it was written, also links with quotes, commas or line breaks."""
    return spark.read.schema("links string").options(**LINKS_OPTIONS).option("multiLine", True).csv(path)


def write_raw_listings_csv(listings: DataFrame, path: str) -> bool:
    """Raw listings as headed UTF-8 CSV whose files start with a byte-order mark.

    Nested columns are written as JSON text.  Nothing is written when there are
    no listings; returns whether anything was written.
    """
    if listings.isEmpty():
        return False
    cols = []
    for i, f in enumerate(listings.schema.fields):
        c = F.to_json(F.col(f.name)) if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) \
            else F.col(f.name)
        # The mark is put in front of the first header field, so every part file
        # begins with it.
        cols.append(c.alias(BOM + f.name if i == 0 else f.name))
    (listings.select(*cols).write.mode("overwrite").options(**KEEP_SPACES).option("header", True).option("escape", '"')
     .option("encoding", "UTF-8").csv(path))
    return True


def write_messages(messages: DataFrame, target: str, fmt: str = "text",
                   topic: str | None = None, bootstrap_servers: str | None = None) -> None:
    """Publish (key, value) messages: as text lines in a folder, or to a Kafka topic.

    The Kafka form needs the Spark Kafka connector on the class path.
    """
    if fmt == "kafka":
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
    else:
        messages.select("value").write.mode("overwrite").text(target)


def publish_table(df: DataFrame, uri: str, fmt: str = "parquet") -> None:
    """Write the whole table to ``uri`` (local path, file:// or an object store URI),
    replacing what it held.  Any write failure raises."""
    df.write.mode("overwrite").format(fmt).save(uri)


def camera_text(c: Column | str) -> Column:
    """[50.0, 2.0] spelling of a megapixel array; [] when empty."""
    col = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit("["), F.array_join(F.transform(col, lambda x: value_text(x, "double")), ", "),
                    F.lit("]"))


def camera_array(c: Column | str) -> Column:
    """Read '[50.0, 2.0]' or '50.0,2.0' back into array<double>; '' or '[]' gives []."""
    col = F.col(c) if isinstance(c, str) else c
    inner = F.trim(F.regexp_replace(F.coalesce(col, F.lit("")), r"^\s*\[|\]\s*$", ""))
    parts = F.split(inner, r"\s*,\s*")
    return F.when(inner == "", F.array().cast("array<double>")).otherwise(
        F.transform(parts, lambda x: F.trim(x).try_cast("double")))


#: Cells may hold line breaks, so one task reads a file from start to end.
CSV_ROWS_PER_FILE = 500_000
CSV_OPTIONS = {**KEEP_SPACES, "header": "true", "escape": '"', "multiLine": "true", "encoding": "UTF-8"}


def write_variant_csv(df: DataFrame, path: str) -> None:
    """Headed CSV of the variant table: a leading integer row index, then the 26
    columns in table order, cameras as bracketed lists."""
    cols = [F.monotonically_increasing_id().alias("index")]
    cols += [camera_text(c).alias(c) if c in CAMERA_COLUMNS else F.col(c) for c in VARIANT_COLUMNS]
    df.select(*cols).write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE).csv(path)


def read_variant_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load the headed variant CSV with a declared schema; drop the index; cameras to arrays."""
    fields = [T.StructField("index", T.LongType())]
    fields += [T.StructField(f.name, T.StringType()) if f.name in CAMERA_COLUMNS else f
               for f in VARIANT_SCHEMA.fields]
    raw = spark.read.schema(T.StructType(fields)).options(**CSV_OPTIONS).csv(path)
    return raw.select(*[camera_array(c).alias(c) if c in CAMERA_COLUMNS else F.col(c)
                        for c in VARIANT_COLUMNS])
