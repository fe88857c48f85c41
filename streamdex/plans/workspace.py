"""Where jobs write the tables they keep.

Written tables go under the cluster's shared checkpoint folder, the setting
``spark.checkpoint.dir`` (or the folder given to ``setCheckpointDir``), so they
survive the loss of any executor. Each run takes a fresh sub-folder and never
removes anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def workspace_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No shared folder to write to: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for ``name`` under the workspace."""
    return f"{workspace_root(spark)}/streamdex/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
