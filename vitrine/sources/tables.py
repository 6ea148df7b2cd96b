"""Reading the catalogue tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the catalogue, e.g. ``read_table(spark, folder, "phone_variants")``.

    Parquet keeps filters and column pruning at the scan, so callers just select
    and filter what they need.
    """
    return spark.read.parquet(table_path(folder, name))


#: Session setting: how many partitions to deal a scan over before costly parsing.
SCAN_PARTITIONS_CONF = "vitrine.scan.partitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan over the number of partitions set in ``vitrine.scan.partitions``.

    Without the setting the scan's own partitions stay, whatever their number.  It helps
    where CPU-heavy parsing meets one small file.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS_CONF, None)
    return df.repartition(int(partitions)) if partitions else df
