"""Keyed document tables: upserts, write results, export snapshots and merges.

A document is keyed by (index_name, doc_id). The last write replaces it whole
and ``version`` counts the writes. Everything here is an aggregation, so the
result does not depend on how messages were split into batches, on batch order,
or on a batch being replayed (messages are identified by their position).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamdex.functions.payload import decode_columns, encode_security
from streamdex.functions.uri import document_uri
from streamdex.operators.sequence import rank_within

DOC_KEY = ("index_name", "doc_id")
RECORD_COLUMNS = ("cusip", "isin", "security_type", "value", "currency")
# Write order of the messages of one document: event time, then position.
DEFAULT_ORDER = ("timestamp", "partition", "offset")


def current_documents(accepted: DataFrame, order: Sequence[str] = DEFAULT_ORDER,
                      columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Latest whole document per (index_name, doc_id) with its write count.

    ``accepted`` holds one row per routed message. ``max_by`` and ``count`` are
    combined map-side, so a security with a huge share of the messages sends one
    partial row per map task to its reducer.
    """
    winner = F.max_by(F.struct(*columns, "source"), F.struct(*order))
    return (
        accepted.groupBy(*DOC_KEY)
        .agg(F.count(F.lit(1)).alias("version"), winner.alias("_w"))
        .select(*DOC_KEY, "version", *[F.col("_w")[c].alias(c) for c in columns], F.col("_w.source").alias("source"))
    )


def write_results(accepted: DataFrame, order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Per accepted message: its document version and 'created' or 'updated'.

    Versions are positions within the document's messages; the rank is computed
    over range partitions so a hot document is not ranked by one task.
    """
    ranked = rank_within(
        accepted.select("topic", "partition", "offset", "timestamp", *DOC_KEY),
        list(DOC_KEY),
        list(order),
        out="version",
    )
    return ranked.select(
        "topic",
        *DOC_KEY,
        "partition",
        "offset",
        "version",
        F.when(F.col("version") == 1, "created").otherwise("updated").alias("result"),
    )


def document_versions(accepted: DataFrame, order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Every accepted message as a numbered version of its document."""
    return rank_within(accepted.select(*DOC_KEY, *order, *RECORD_COLUMNS, "source"), list(DOC_KEY), list(order),
                       out="version")


def document_history(versions: DataFrame) -> DataFrame:
    """Versions with their period of validity and the fields each changed.

    Neighbours are joined on document and version, so the versions of a hot
    document are spread over tasks; ``versions`` should be a written table.
    """
    key = [*DOC_KEY, "version"]
    before = versions.select(*DOC_KEY, (F.col("version") + 1).alias("version"),
                             *[F.col(c).alias(f"_{c}") for c in RECORD_COLUMNS])
    after = versions.select(*DOC_KEY, (F.col("version") - 1).alias("version"), F.col("timestamp").alias("valid_to"))
    names = {"security_type": "securityType"}
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_{c}")), F.lit(names.get(c, c))) for c in RECORD_COLUMNS]))
    return versions.join(before, key, "left").join(after, key, "left").select(
        *DOC_KEY, F.col("version").cast("long").alias("version"), F.col("timestamp").alias("valid_from"), "valid_to",
        *RECORD_COLUMNS, changed.alias("changed_fields"), "source")


def encode_documents(docs: DataFrame) -> DataFrame:
    """Each document as compact JSON in the security field order, nulls left out."""
    return docs.select(
        *DOC_KEY,
        encode_security(
            F.col("doc_id"), F.col("cusip"), F.col("isin"), F.col("security_type"), F.col("value"), F.col("currency")
        ).alias("json"),
    )


def document_uris(docs: DataFrame, base: str = "http://localhost:9200") -> DataFrame:
    """Each document's address on the index endpoint, id percent-encoded."""
    return docs.select(*DOC_KEY, document_uri(base, F.col("index_name"), F.col("doc_id")).alias("uri"))


def index_snapshot(index_documents: DataFrame) -> DataFrame:
    """Current document per (index_name, doc_id) of an index export.

    The row with the highest version wins; its fields are read back from the
    stored source with the payload decoder's field rules.
    """
    cols = ("version", "seq_no", "source")
    latest = index_documents.groupBy(*DOC_KEY).agg(F.max_by(F.struct(*cols), F.col("version")).alias("_w"))
    flat = latest.select(*DOC_KEY, "_w.version", "_w.seq_no", "_w.source")
    return decode_columns(flat, "source").select(
        *DOC_KEY, "version", "seq_no", "id", "cusip", "isin", "security_type", "value", "currency", "source"
    )


def merge_into_export(prior: DataFrame, accepted: DataFrame, order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Apply accepted messages on top of prior documents.

    ``prior`` has (index_name, doc_id, version, source). Keys with messages get
    the winning payload and ``prior version + messages``; the rest keep their
    prior row. Nothing is deleted. ``had_prior`` tells whether a prior row existed.
    """
    feed = accepted.groupBy(*DOC_KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.col("source"), F.struct(*order)).alias("_src"),
    )
    p = prior.select(*DOC_KEY, F.col("version").alias("_pv"), F.col("source").alias("_ps"))
    merged = p.join(feed, list(DOC_KEY), "full_outer")
    changed = F.col("_n").isNotNull()
    return merged.select(
        *DOC_KEY,
        (F.coalesce(F.col("_pv"), F.lit(0)) + F.coalesce(F.col("_n"), F.lit(0))).cast("long").alias("version"),
        F.when(changed, F.col("_src")).otherwise(F.col("_ps")).alias("source"),
        changed.alias("changed"),
        F.col("_pv").isNotNull().alias("had_prior"),
    )


def change_summary(merged: DataFrame) -> DataFrame:
    """Per index: prior, created, updated, unchanged and total documents of a merge."""
    return merged.groupBy("index_name").agg(
        F.count_if(F.col("had_prior")).alias("prior_documents"),
        F.count_if(F.col("changed") & ~F.col("had_prior")).alias("created"),
        F.count_if(F.col("changed") & F.col("had_prior")).alias("updated"),
        F.count_if(~F.col("changed")).alias("unchanged"),
        F.count(F.lit(1)).alias("documents"),
    )


def index_stats(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Indexes with documents, writes and payload bytes; declared empty ones show zeros."""
    per_index = docs.groupBy("index_name").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("version").alias("writes"),
        F.sum(F.coalesce(F.octet_length("source"), F.lit(0))).alias("payload_bytes"),
    )
    declared = catalog.select("index_name", "status").withColumn("_declared", F.lit(True))
    joined = declared.join(per_index, "index_name", "full_outer")
    return joined.select(
        "index_name",
        F.coalesce(F.col("_declared"), F.lit(False)).alias("declared"),
        F.col("status"),
        F.coalesce(F.col("documents"), F.lit(0)).cast("long").alias("documents"),
        F.coalesce(F.col("writes"), F.lit(0)).cast("long").alias("writes"),
        F.coalesce(F.col("payload_bytes"), F.lit(0)).cast("long").alias("payload_bytes"),
    )
