"""Access to the landed Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


#: Partitions that a scan is spread over if it has fewer; a fixed number, so only small tables are ever moved.
SCAN_PARTITIONS = 8


def spread(df: DataFrame, partitions: int = SCAN_PARTITIONS) -> DataFrame:
    """Spread a scan of fewer than ``partitions`` partitions, such as a table landed as one file, over that many tasks."""
    return df.repartition(partitions) if df.rdd.getNumPartitions() < partitions else df


def read_table(spark: SparkSession, data_dir: str, name: str, spread_rows: bool = True) -> DataFrame:
    """Read one landed table; column pruning and filters reach the Parquet scan."""
    df = spark.read.parquet(table_path(data_dir, name))
    return spread(df) if spread_rows else df
