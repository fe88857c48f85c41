"""Security records stored as Avro files.

Spark's Avro source is addressed by its file-format class, which is available
wherever the format is bundled even when the short name ``avro`` is not
registered. Every file of the folder is read, with or without an ``.avro``
extension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamdex.schemas import SECURITY_SCHEMA

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def read_avro(spark: SparkSession, path: str, schema=SECURITY_SCHEMA) -> DataFrame:
    """Typed rows of the Avro files under ``path``."""
    reader = spark.read.format(AVRO_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_avro(df: DataFrame, path: str) -> None:
    df.write.format(AVRO_FORMAT).mode("errorifexists").save(path)
