"""Streaming jobs over the listing topic, run as bounded (available-now) runs.

Checkpoints and outputs sit under the shared folder, named for the query and
the source, so calling a job again resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import output_path
from ..sources.tables import table_path
from ..streaming import listing_stream as S
from ..streaming.coverage import stream_coverage
from ..streaming.snapshots import Snapshots
from .listing_jobs import folder_key

MESSAGES = "listing_messages"


def _paths(spark: SparkSession, folder: str, query: str) -> tuple[str, str]:
    base = output_path(spark, "streams", query, folder_key(folder))
    return base + "/output", base + "/checkpoint"


def stream_decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The listing topic decoded as a stream from its earliest record."""
    out, ckpt = _paths(spark, folder, "stream_decode_messages")
    S.stream_decode(S.listing_stream(spark, table_path(folder, MESSAGES)), out, ckpt)
    return spark.read.parquet(out)


def stream_normalize_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The listing normalization run on the stream, one output folder per micro-batch."""
    out, ckpt = _paths(spark, folder, "stream_normalize_listings")
    S.stream_normalize(S.listing_stream(spark, table_path(folder, MESSAGES)), out, ckpt)
    return Snapshots(spark, out).read()


def stream_field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and field, how many listings carry it, kept up to date by the stream."""
    counts, ckpt = _paths(spark, folder, "stream_field_coverage")
    table = output_path(spark, "field_coverage", folder_key(folder))
    stream_coverage(S.listing_stream(spark, table_path(folder, MESSAGES)), counts, table, ckpt)
    return spark.read.parquet(table)


REPLAY_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("published_at", T.TimestampType()),
    *[T.StructField(n, T.ArrayType(T.ArrayType(T.StringType())) if n == "variants" else T.StringType())
      for n in ("name", "category", "variants", "warranty", "specs", "rating", "review_count", "url")]])


def replay_listing_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill from the earliest record: distinct decodable messages; the rest quarantined."""
    base = output_path(spark, "streams", "replay_listing_messages", folder_key(folder))
    out, quarantine, ckpt = base + "/output", base + "/quarantine", base + "/checkpoint"
    S.stream_replay(S.listing_stream(spark, table_path(folder, MESSAGES)), out, quarantine, ckpt)
    try:
        return S.read_batches(spark, out)
    except AnalysisException as e:
        # Only a topic without any decodable message leaves no output.
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], REPLAY_SCHEMA)
