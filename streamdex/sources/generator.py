"""Deterministic demo securities, as the sample producer sends them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamdex.functions.payload import encode_security


def generate_securities(spark: SparkSession, n: int = 101) -> DataFrame:
    """Records i = 0 .. n-1: id 'MS<i>', cusip 'Cusip is MS<i>', isin 'Isin is MS<i>',
    type equity, value i, currency USD."""
    i = F.col("id").cast("string")
    return spark.range(n).select(
        F.concat(F.lit("MS"), i).alias("id"),
        F.concat(F.lit("Cusip is MS"), i).alias("cusip"),
        F.concat(F.lit("Isin is MS"), i).alias("isin"),
        F.lit("equity").alias("securityType"),
        F.col("id").cast("int").alias("value"),
        F.lit("USD").alias("currency"),
    )


def as_payloads(records: DataFrame) -> DataFrame:
    """Records as JSON payload text, null fields left out."""
    return records.select(
        encode_security(F.col("id"), F.col("cusip"), F.col("isin"), F.col("securityType"), F.col("value"),
                        F.col("currency")).alias("payload")
    )
