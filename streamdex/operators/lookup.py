"""Fetching documents by exact id for a log of get requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_documents(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per found (request, document), or one not-found row per request.

    A not-found row carries the requested id in ``doc_id`` and nulls for the
    index, version and source.

    A request targets its ``index_name``, or every index when that is null, and
    matches ``doc_id`` exactly (case-sensitive, untrimmed). The join is on the id;
    adaptive execution splits a skewed id (a popular security) across tasks.
    """
    r = requests.select("request_id", F.col("index_name").alias("_target"), F.col("query").alias("_q"))
    d = docs.select("index_name", "doc_id", "version", "source")
    cond = (r["_q"] == d["doc_id"]) & (r["_q"] != "") & (r["_target"].isNull() | (r["_target"] == d["index_name"]))
    joined = r.join(d, cond, "left")
    found = d["doc_id"].isNotNull()
    return joined.select(
        "request_id",
        F.when(found, d["index_name"]).alias("index_name"),
        F.coalesce(d["doc_id"], r["_q"]).alias("doc_id"),
        found.alias("found"),
        F.when(found, d["version"]).alias("version"),
        F.when(found, d["source"]).alias("source"),
    )
