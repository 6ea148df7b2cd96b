"""The listing topic as a stream: decode, normalize and backfill with exactly-once output.

Every job starts from the earliest record, keeps its progress in a checkpoint at a
stable location, and writes each micro-batch once: a retried batch replaces only
its own output, and an empty batch writes nothing.  A bounded run
(``availableNow``) processes what is available at start and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import normalize as N
from ..schema import MESSAGE_SCHEMA
from ..sources import messages as M
from ..sources.tables import spread
from .seen_ids import drop_redelivered
from .snapshots import Snapshots, batch_folder

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are; a single file as a glob
    that matches only that file."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    if file.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(file).isFile():
        name = path.rfind("/") + 1
        return f"{path[:name]}[{path[name]}]{path[name + 1:]}"
    return path


def listing_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None, **kafka: str) -> DataFrame:
    """The listing topic as a streaming DataFrame (msg_id, topic, key, value, published_at).

    ``fmt="kafka"`` subscribes to the topic named by ``source`` from its earliest
    offset (needs the Spark Kafka connector; ``kafka`` holds e.g.
    ``bootstrap_servers``); msg_id is then partition * 2^40 + offset.  Any other
    format reads a folder of message files with the log's schema.
    """
    if fmt == "kafka":
        raw = (spark.readStream.format("kafka")
               .option("kafka.bootstrap.servers", kafka["bootstrap_servers"])
               .option("subscribe", source).option("startingOffsets", "earliest").load())
        return raw.select(
            (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
            F.col("topic"), F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"), F.col("timestamp").alias("published_at"))
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(stream_source_path(spark, source))


def run_bounded(writer, bounded: bool, timeout_seconds: float | None):
    if bounded:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if bounded:
        q.awaitTermination()
    elif timeout_seconds:
        q.awaitTermination(timeout_seconds)
        q.stop()
    return q


def stream_decode(stream: DataFrame, output: str, checkpoint: str, query_name: str = "decode_listing_stream",
                  bounded: bool = True, timeout_seconds: float | None = None):
    """Decode every message into raw listing fields, appended to a Parquet folder.

    The file sink's own log makes the output exactly-once across restarts.
    """
    decoded = M.decode_listing_messages(stream)
    writer = (decoded.writeStream.queryName(query_name).format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    return run_bounded(writer, bounded, timeout_seconds)


def stream_normalize(stream: DataFrame, output: str, checkpoint: str,
                     query_name: str = "normalize_listing_stream", bounded: bool = True,
                     timeout_seconds: float | None = None):
    """Normalize each micro-batch into variant rows, written to its own batch folder.

    All batch folders together are a snapshot of every row seen so far; ``Snapshots.read``
    reads it whole at any time.  A batch that failed is written anew to its own folder.
    """
    snapshots = Snapshots(stream.sparkSession, output)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rows = N.normalize_listings(M.decode_listing_messages(spread(batch), keep=("msg_id",)))
        snapshots.write(rows, batch_id)

    writer = (stream.writeStream.queryName(query_name).foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return run_bounded(writer, bounded, timeout_seconds)


def stream_replay(stream: DataFrame, output: str, quarantine: str, checkpoint: str,
                  query_name: str = "replay_listing_topic", bounded: bool = True,
                  timeout_seconds: float | None = None):
    """Backfill: each distinct msg_id decoded once; undecodable records quarantined.

    Redelivered copies are dropped however late they come.  The ids seen so far are kept
    in the checkpoint as ranges, so a restart neither repeats nor skips a record.
    """
    deduped = drop_redelivered(stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Persisted first: the deduplication must run once a batch, also to see if it is empty.
        flagged = M.decode_listing_messages(batch, keep=("msg_id", "published_at", "value"), with_flag=True).persist()
        try:
            if flagged.isEmpty():
                return
            flagged.filter("is_object").drop("is_object", "value").write.mode("overwrite").parquet(
                batch_folder(output, batch_id))
            flagged.filter(~F.col("is_object")).select("msg_id", "value").write.mode("overwrite").parquet(
                batch_folder(quarantine, batch_id))
        finally:
            flagged.unpersist()

    writer = (deduped.writeStream.queryName(query_name).foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE_CONF)
    conf.set(STATE_STORE_CONF, ROCKSDB)
    try:
        return run_bounded(writer, bounded, timeout_seconds)
    finally:
        conf.set(STATE_STORE_CONF, before)


def read_batches(spark: SparkSession, output: str) -> DataFrame:
    """All batch folders of a foreachBatch output, without the batch id column."""
    return spark.read.parquet(output).drop("batch_id")
