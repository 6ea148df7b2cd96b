"""How many listings still carry each field, day by day, while messages stream in.

A changed page layout shows as a field that suddenly comes empty or as a placeholder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import normalize as N
from ..sources import messages as M
from ..sources.pages import PLACEHOLDERS
from .listing_stream import batch_folder, read_batches, run_bounded
from .seen_ids import drop_redelivered

HEADER_FIELDS = ["name", "category", "warranty", "rating", "review_count", "url"]


def _filled(text: Column, placeholder: str | None = None) -> Column:
    """Neither null nor blank (Unicode white space only) nor the extractor's placeholder."""
    filled = text.rlike(r"(?U)\S")
    return F.coalesce(filled & (text != placeholder) if placeholder else filled, F.lit(False))


FIELDS = ["message", *HEADER_FIELDS, "variants", *N.SPEC_FIELDS]


def field_marks(messages: DataFrame) -> DataFrame:
    """(msg_id, published_at, marks) per message: bit i of ``marks`` tells whether the field
    ``FIELDS[i]`` is filled; ``message`` is, where the record is a JSON object."""
    decoded = N.with_specs(M.decode_listing_messages(messages, with_flag=True))
    priced = F.coalesce(F.exists("variants", lambda v: _filled(F.get(v, F.lit(2)), PLACEHOLDERS["price"])), F.lit(False))
    filled = [F.lit(True), *[_filled(F.col(name), PLACEHOLDERS.get(name)) for name in HEADER_FIELDS], priced,
              *[_filled(N.spec(key)) for key in N.SPEC_FIELDS]]
    marks = reduce(Column.__add__, [F.when(f, F.lit(1 << i)).otherwise(F.lit(0)) for i, f in enumerate(filled)])
    return decoded.select("msg_id", "published_at", F.when(F.col("is_object"), marks).otherwise(F.lit(0)).alias("marks"))


def field_coverage(marked: DataFrame) -> DataFrame:
    """(day, field, records, filled) of a batch of ``field_marks``, with zeros for absent fields.

    ``message`` counts all records, filled where they are JSON objects; every other field
    counts the objects.
    """
    def bit(i: int) -> Column:
        return F.shiftright("marks", i).bitwiseAND(F.lit(1)).cast("bigint")

    counts = [F.struct(F.lit(field).alias("field"), (bit(0) if i else F.lit(1).cast("bigint")).alias("records"), bit(i).alias("filled"))
              for i, field in enumerate(FIELDS)]
    return (marked.select(F.to_date("published_at").alias("day"), F.inline(F.array(*counts)))
            .groupBy("day", "field").agg(F.sum("records").alias("records"), F.sum("filled").alias("filled")))


def stream_coverage(stream: DataFrame, counts: str, table: str, checkpoint: str, bounded: bool = True, timeout_seconds: float | None = None):
    """Keep the coverage table at ``table`` up to date while messages stream in.

    Each micro-batch writes its own counts under ``counts``, replacing them if it is run
    again, and the table is their sum: late records correct their own day, and a restart
    neither loses nor repeats any.  Redelivered messages count once; they are told apart after
    the fields are read, so that only a few numbers per message are sorted by id.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        field_coverage(batch).write.mode("overwrite").parquet(batch_folder(counts, batch_id))
        total = read_batches(batch.sparkSession, counts).groupBy("day", "field").agg(F.sum("records").alias("records"), F.sum("filled").alias("filled"))
        total.coalesce(1).write.mode("overwrite").parquet(table)

    writer = (drop_redelivered(field_marks(stream)).writeStream.queryName("listing_field_coverage").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return run_bounded(writer, bounded, timeout_seconds)
