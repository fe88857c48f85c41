"""Partitioning decisions that depend on the input layout."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_cpu(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-repartition by ``keys`` when the scan yields fewer partitions than
    the cluster has cores.

    Text analysis is CPU-bound per row; an input made of a few large files
    would otherwise be analysed by a few tasks. Inputs that already split into
    enough partitions are left as they are, so no shuffle is added at scale.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *keys)
