"""The fields that stored documents really have, with the type each one needs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamdex.functions.payload import JSON_OPTIONS, decode_columns

KINDS = ("boolean", "double", "long", "text")
ALLOW_REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"


def _kind(value_type: Column) -> Column:
    """The kind of a scalar; null for a JSON null. Whole numbers beyond 64 bits are read as decimals."""
    return (F.when(value_type == "STRING", "text").when(value_type == "BIGINT", "long").when(value_type == "BOOLEAN", "boolean")
            .when((value_type == "DOUBLE") | value_type.startswith("DECIMAL"), "double"))


def document_values(docs: DataFrame) -> DataFrame:
    """(index_name, doc_id, path, kind) for every string, number and boolean in the documents' ``source``.

    ``path`` joins the field names from the top by '.'; the elements of a list
    have the list's path. Nested values are opened level by level, each kept
    once, so a document is parsed once however deep it goes. Of a name repeated
    in one object the last counts. Sources that are not one JSON object give none.
    """
    spark = docs.sparkSession
    objects = decode_columns(docs.select("index_name", "doc_id", "source"), "source").where(~F.col("status").isin("empty_payload", "malformed_json"))
    level = objects.select("index_name", "doc_id", F.lit(None).cast("string").alias("path"), F.from_json("source", "variant", JSON_OPTIONS).alias("value"))
    found = []
    before = spark.conf.get(ALLOW_REPEATED_NAMES)
    spark.conf.set(ALLOW_REPEATED_NAMES, "true")
    try:
        while True:
            # Parquet files may store whole numbers as decimals; a checkpoint keeps every value as it was read.
            level = level.withColumn("type", F.schema_of_variant("value")).checkpoint()
            found.append(level.select("index_name", "doc_id", "path", _kind(F.col("type")).alias("kind")).where("kind is not null"))
            nested = level.where(F.col("type").startswith("OBJECT<") | F.col("type").startswith("ARRAY<")).withColumnRenamed("value", "parent")
            if nested.isEmpty():
                break
            inner = nested.lateralJoin(spark.tvf.variant_explode(F.col("parent").outer()))
            level = inner.select("index_name", "doc_id", F.concat_ws(".", "path", "key").alias("path"), "value")
    finally:
        spark.conf.set(ALLOW_REPEATED_NAMES, before)
    return reduce(DataFrame.unionByName, found)


def index_schema(docs: DataFrame) -> DataFrame:
    """Per index and path: the kinds of values seen, the type that fits all of them, and the documents with a value."""
    has = {kind: F.max(F.col("kind") == kind).alias(kind) for kind in KINDS}
    per_document = document_values(docs).groupBy("index_name", "doc_id", "path").agg(*has.values())
    seen = per_document.groupBy("index_name", "path").agg(*(F.max(kind).alias(kind) for kind in KINDS), F.count("*").alias("documents"))
    kinds = F.array_compact(F.array(*(F.when(F.col(kind), kind) for kind in KINDS)))
    fitting = F.when(F.size("kinds") == 1, F.col("kinds")[0]).when(F.col("kinds") == F.array(F.lit("double"), F.lit("long")), "double").otherwise("text")
    return seen.withColumn("kinds", kinds).select("index_name", "path", fitting.alias("type"), "kinds", "documents")
