"""Completing rejected messages from the documents that the indexes already hold."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamdex.operators.routing import assign_route

REPAIRABLE = ("missing_id", "missing_type")


def known_values(docs: DataFrame) -> DataFrame:
    """What a document tells about messages: (reason, key, known, ambiguous).

    A message without an id is recognised by its cusip, one without a type by its
    id, because an index bears the name of its type. A key with several values
    tells nothing for sure.
    """
    ids = docs.select(F.lit("missing_id").alias("reason"), F.col("cusip").alias("key"), F.col("doc_id").alias("known"))
    types = docs.select(F.lit("missing_type").alias("reason"), F.col("doc_id").alias("key"), F.col("index_name").alias("known"))
    return ids.unionByName(types).where(F.col("key").isNotNull()).groupBy("reason", "key").agg(
        F.min("known").alias("known"), (F.min("known") != F.max("known")).alias("ambiguous"))


def repair_rejects(decoded: DataFrame, known: DataFrame, routes: Mapping[str, str] | DataFrame | None = None) -> DataFrame:
    """The messages rejected for a missing id or type, completed where one value fits, with index_name, doc_id and outcome.

    ``known`` (see ``known_values``) should be a written table: then Spark can
    split a key that very many messages share.
    """
    rejected = decoded.where(F.col("status").isin(*REPAIRABLE)).withColumn("reason", F.col("status")).withColumn(
        "key", F.when(F.col("status") == "missing_id", F.col("cusip")).otherwise(F.col("id")))
    keyed = rejected.where(F.col("key").isNotNull()).join(known, ["reason", "key"], "left")
    found = keyed.unionByName(rejected.where(F.col("key").isNull()), allowMissingColumns=True)
    sure, without_id = F.col("known").isNotNull() & ~F.col("ambiguous"), F.col("reason") == "missing_id"
    completed = found.withColumns({
        "id": F.when(sure & without_id, F.col("known")).otherwise(F.col("id")),
        "security_type": F.when(sure & ~without_id, F.col("known")).otherwise(F.col("security_type")),
        "status": F.when(sure, "ok").otherwise(F.col("status")),
    })
    indexed = F.col("index_name").isNotNull()
    outcome = F.when(F.col("known").isNull(), "unknown").when(F.col("ambiguous"), "ambiguous").when(indexed, "indexed").otherwise("unrouted")
    return assign_route(completed, routes).withColumns({"outcome": outcome, "doc_id": F.when(indexed, F.col("id"))}).drop("key", "known", "ambiguous")
