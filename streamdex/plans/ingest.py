"""Jobs over the security feed: decode, route, reject, upsert, encode."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamdex.operators import documents as docs_ops
from streamdex.operators.messages import decode_envelope, decode_payloads, distinct_messages
from streamdex.operators.routing import reject_report, route_messages, with_outcome
from streamdex.plans.workspace import fresh_path, write_table
from streamdex.schemas import KNOWN_TYPES
from streamdex.sources.tables import read_table
from streamdex.streaming.loaders import publish_records

DECODED_COLUMNS = ("topic", "partition", "offset", "status", "id", "cusip", "isin", "security_type", "value", "currency")


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "security_messages")


def decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages of the feed, decoded (keeps timestamp and source)."""
    return decode_payloads(distinct_messages(messages(spark, folder)))


def index_routes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "type_routes")


def accepted(spark: SparkSession, folder: str, routes=None) -> DataFrame:
    """Routed messages, one per message, with index_name and doc_id."""
    return route_messages(decoded(spark, folder), routes if routes is not None else index_routes(spark, folder))


def decode_envelope_job(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and payloads as UTF-8 text, position columns copied, every row kept."""
    return decode_envelope(messages(spark, folder))


def decode_payloads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's payload as a typed record with its decode status."""
    return decoded(spark, folder).select(*DECODED_COLUMNS)


def route_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages assigned to the index of their security type by exact match."""
    return accepted(spark, folder).select("topic", "partition", "offset", "index_name", "doc_id")


def reject_report_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Messages that cannot be indexed, with their reason, written to a quarantine table."""
    rejects = reject_report(decoded(spark, folder), index_routes(spark, folder))
    return write_table(rejects, path or fresh_path(spark, "quarantine"))


def republish_documents_job(spark: SparkSession, folder: str, sink: Mapping[str, str] | str | None = None) -> DataFrame:
    """Publish every current document as a compact JSON message under its id, and return the messages.

    ``sink`` is a folder or the Kafka options of a topic; from a topic nothing is read back.
    """
    records = docs_ops.current_documents(accepted(spark, folder)).select(
        F.col("doc_id").alias("id"), "cusip", "isin", F.col("security_type").alias("securityType"), "value", "currency")
    out = sink or fresh_path(spark, "republished")
    publish_records(records, out, key="id")
    return records.limit(0) if isinstance(out, Mapping) else spark.read.schema("key string, value string, topic string").parquet(out)


def current_documents_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Latest whole document per index and id, with its write count; written as the document table."""
    docs = docs_ops.current_documents(accepted(spark, folder))
    return write_table(docs, path or fresh_path(spark, "documents"))


def current_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The current documents without writing them (input of derived reports)."""
    return docs_ops.current_documents(accepted(spark, folder))


def write_results_job(spark: SparkSession, folder: str) -> DataFrame:
    """Version and created/updated result of every accepted write."""
    return docs_ops.write_results(accepted(spark, folder))


def document_history_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every version of every document with its period of validity; written as the history table."""
    versions = write_table(docs_ops.document_versions(accepted(spark, folder)), fresh_path(spark, "document-versions"))
    return write_table(docs_ops.document_history(versions), path or fresh_path(spark, "document-history"))


def encode_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current documents as compact JSON records."""
    return docs_ops.encode_documents(current_documents(spark, folder))


def document_uris_job(spark: SparkSession, folder: str, base: str = "http://localhost:9200") -> DataFrame:
    """Each current document's address on the index endpoint."""
    return docs_ops.document_uris(current_documents(spark, folder), base)


def index_all_types_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every known security type indexed into the index of its own name; written."""
    routes = {t: t for t in KNOWN_TYPES}
    docs = docs_ops.current_documents(accepted(spark, folder, routes), columns=("value", "currency"))
    out = docs.select("index_name", "doc_id", "version", "value", "currency", "source")
    return write_table(out, path or fresh_path(spark, "documents-all-types"))


def index_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Declared and populated indexes with documents, writes and payload bytes."""
    return docs_ops.index_stats(current_documents(spark, folder), read_table(spark, folder, "index_catalog"))


def outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct message with 'indexed' or its reject reason."""
    return with_outcome(decoded(spark, folder), index_routes(spark, folder))


def decoded_ok(spark: SparkSession, folder: str) -> DataFrame:
    return decoded(spark, folder).where(F.col("status") == "ok")


# Expected results stated in SQL (DuckDB) over the same tables, for tests.
DECODE_ENVELOPE_SQL = """
SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset", "timestamp"
FROM security_messages
"""
