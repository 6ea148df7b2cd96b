"""Session defaults and the shared output folder.

Jobs that must write (a published table, a stream checkpoint, a link list) put
their files under one shared folder.  On a cluster that folder is the one the
cluster names in ``spark.checkpoint.dir``; ``vitrine.output.dir`` overrides it.
A fresh local folder is created only when neither setting exists (local runs and
tests).
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "vitrine.output.dir"


def build_session(master: str | None = None, app_name: str = "vitrine",
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    AQE re-plans joins and coalesces shuffle partitions at run time and splits
    skewed join partitions; the session time zone is UTC so timestamps read the
    same everywhere.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if driver_memory:
        # Only takes effect when this call starts the JVM (local mode: all memory).
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Root folder for everything the jobs write, read from the session."""
    conf = spark.conf
    root = conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="vitrine-")
        conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/") + "/vitrine"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``output_path(spark, "links", key)``."""
    return "/".join([shared_dir(spark), *parts])


def local_path(uri: str) -> str | None:
    """The local file path of a ``file:`` URI or plain path, else None."""
    if uri.startswith("file:"):
        return uri[len("file:"):].replace("//", "/", 1) if uri.startswith("file://") else uri[5:]
    if "://" in uri:
        return None
    return os.path.abspath(uri)
