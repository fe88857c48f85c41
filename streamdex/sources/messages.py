"""Message envelopes from a topic (Kafka) or from Parquet files with the same columns.

Spark's Kafka source delivers key, value, topic, partition, offset, timestamp
and timestampType. Offline, the same envelope stored as Parquet files is read
with that declared schema, as a stream or as a table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamdex.schemas import ENVELOPE_SCHEMA


def kafka_options(bootstrap_servers: str, topic: str, starting_offsets: str = "latest",
                  extra: Mapping[str, str] | None = None) -> dict[str, str]:
    """Options of Spark's Kafka source for one subscribed topic.

    ``startingOffsets`` only applies to a query's first run; a restart resumes
    from the checkpoint whatever it says.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "false",
    }
    opts.update(extra or {})
    return opts


def read_kafka_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Subscribe to a topic as an unbounded table of envelopes."""
    return spark.readStream.format("kafka").options(**options).load()


def read_envelope_stream(spark: SparkSession, folder: str, *, max_files_per_trigger: int | None = None,
                         latest_first: bool = False, glob: str | None = None) -> DataFrame:
    """Parquet envelope files arriving in ``folder`` as a stream with the envelope schema."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if latest_first:
        reader = reader.option("latestFirst", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Envelope rows stored as Parquet, as a table, cast to the envelope schema."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE_SCHEMA.fields])
