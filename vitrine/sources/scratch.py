"""Intermediate tables of one job, kept in the shared folder of the session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import output_path


class Scratch:
    """A new folder for one run.  ``save`` writes a table and reads it back, which
    cuts its lineage and survives lost executors; ``drop`` removes a table that this
    run wrote and no longer reads."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = output_path(spark, "scratch", f"{job}-{uuid.uuid4().hex}")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
