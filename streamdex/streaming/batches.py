"""Per-batch output folders: idempotent writes and reads of completed batches."""

from __future__ import annotations

import os
import time
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> str:
    """Write one batch's rows into a new attempt folder of its batch id.

    A replayed batch writes another attempt beside the first; nothing is
    deleted. Attempts of one batch hold the same rows, because a batch's
    outputs are computed only from its own input and from earlier batches, and
    readers take the newest attempt that completed.
    """
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{batch_path(root, batch_id)}/attempt={attempt}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _jvm_fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(conf), path, jvm


# Completed attempts never change, and attempts of one batch hold the same rows,
# so a completed attempt found once is remembered: later lookups list the root
# once and inspect only batch ids not seen before.
_COMPLETED: dict[str, dict[int, str]] = {}


def _chosen_attempts(spark: SparkSession, root: str) -> dict[int, str]:
    """batch id -> path of a completed attempt (the newest when first found)."""
    fs, path, jvm = _jvm_fs(spark, root)
    if not fs.exists(path):
        return {}
    known = _COMPLETED.setdefault(str(path), {})
    out: dict[int, str] = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not name.startswith("batch_id="):
            continue
        batch_id = int(name.split("=", 1)[1])
        if batch_id in known:
            out[batch_id] = known[batch_id]
            continue
        done = [
            a.getPath()
            for a in fs.listStatus(status.getPath())
            if a.getPath().getName().startswith("attempt=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
        ]
        if done:
            best = str(max(done, key=lambda p: p.getName()))
            known[batch_id] = best
            out[batch_id] = best
    return out


def completed_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids under ``root`` with at least one completed attempt."""
    return sorted(_chosen_attempts(spark, root))


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder`` (empty when it is missing)."""
    fs, path, _ = _jvm_fs(spark, folder)
    if not fs.exists(path):
        return []
    return [st.getPath().getName() for st in fs.listStatus(path)]


def batch_dir(spark: SparkSession, root: str, batch_id: int) -> str:
    """Folder of the newest completed attempt of ``batch_id``."""
    return _chosen_attempts(spark, root)[int(batch_id)]


def latest_batch(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    ids = [b for b in completed_batches(spark, root) if before is None or b < before]
    return ids[-1] if ids else None


def read_batches(spark: SparkSession, root: str, before: int | None = None, schema=None) -> DataFrame | None:
    """All completed batches (optionally only ids below ``before``) as one table
    with a ``batch_id`` column; None when there are none."""
    chosen = _chosen_attempts(spark, root)
    ids = sorted(b for b in chosen if before is None or b < before)
    if not ids:
        return None
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(*[chosen[b] for b in ids])
    if "attempt" in df.columns:
        df = df.drop("attempt")
    if "batch_id" not in df.columns:
        df = df.withColumn("batch_id", F.lit(None).cast("int"))
    return df


def local_path(uri: str) -> str:
    """Local file path of a file: URI (or the path itself)."""
    parsed = urlparse(uri)
    return parsed.path if parsed.scheme in ("file", "") else uri


def path_exists(spark: SparkSession, root: str) -> bool:
    fs, path, _ = _jvm_fs(spark, root)
    return bool(fs.exists(path))


def list_files(spark: SparkSession, root: str) -> list[str]:
    """Data files directly or recursively under ``root`` (hidden names skipped)."""
    fs, path, _ = _jvm_fs(spark, root)
    if not fs.exists(path):
        return []
    it = fs.listFiles(path, True)
    out = []
    while it.hasNext():
        p = it.next().getPath()
        parts = str(p.toUri().getPath()).split("/")
        if any(x.startswith(("_", ".")) for x in parts[len(str(path.toUri().getPath()).split("/")):]):
            continue
        out.append(str(p.toUri().getPath()))
    return sorted(out)


def basename(p: str) -> str:
    return os.path.basename(p)
