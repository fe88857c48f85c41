"""Tables stored as one Parquet dataset per name in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``{folder}/{name}.parquet`` as a DataFrame; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))
