"""Starting a file-backed topic at its latest position.

Kafka's ``startingOffsets=latest`` makes a query's first run skip the backlog;
a restart resumes from the checkpoint whatever the option says. For envelope
files the position is the set of files: the first run records the files
present when it starts, next to its checkpoint, and the query leaves them out.
Restarts read the recorded set back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamdex.streaming.batches import list_files, path_exists


def record_start_files(spark: SparkSession, source: str, checkpoint: str, starting: str = "latest") -> DataFrame:
    """Table of the files to skip, by full path: recorded on the first run, read back on restarts."""
    record = f"{checkpoint.rstrip('/')}_start_positions"
    if not path_exists(spark, record):
        first_run = not path_exists(spark, f"{checkpoint.rstrip('/')}/offsets")
        files = list_files(spark, source) if (first_run and starting == "latest") else []
        spark.createDataFrame([(f,) for f in files], "file string").write.mode("errorifexists").parquet(record)
    return spark.read.parquet(record)


def skip_files(stream: DataFrame, files: DataFrame) -> DataFrame:
    """Leave out rows read from the recorded files."""
    # The metadata column holds an encoded URI; a plus sign there stands for itself.
    uri = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    path = F.regexp_replace(F.url_decode(uri), r"^[a-zA-Z][\w+.-]*:(//[^/]*)?", "")
    recorded = files.select(F.col("file").alias("_recorded"))
    return stream.withColumn("_path", path).join(recorded, F.col("_path") == F.col("_recorded"), "left_anti").drop("_path")
