"""Jobs over the exported index documents: snapshot, analysis, postings, merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamdex.operators import documents as docs_ops
from streamdex.operators.field_schema import index_schema
from streamdex.operators.lookup import get_documents
from streamdex.operators.postings import analyze_fields, term_postings
from streamdex.operators.repair import known_values, repair_rejects
from streamdex.plans import ingest
from streamdex.plans.workspace import fresh_path, write_table
from streamdex.sources.tables import read_table


def snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current document per index and id of the export, fields read from source."""
    return docs_ops.index_snapshot(read_table(spark, folder, "index_documents"))


def index_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot(spark, folder)


def analyze_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    """Terms of every text field of every current document."""
    return analyze_fields(snapshot(spark, folder))


def term_postings_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Postings of the current documents per index and field, written as a table."""
    post = term_postings(analyze_fields(snapshot(spark, folder)))
    post = post.select("index_name", "field", "term", "doc_id", "tf", "dl")
    # Each file is sorted by term, so Parquet row-group statistics let a term
    # lookup skip the row groups that cannot hold it.
    return write_table(post.sortWithinPartitions("index_name", "field", "term"), path or fresh_path(spark, "postings"))


def merged(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's accepted messages applied on top of the export."""
    return docs_ops.merge_into_export(snapshot(spark, folder), ingest.accepted(spark, folder))


def index_merge_from_export_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Merged document table, written; documents of unrouted indexes kept as they are."""
    out = merged(spark, folder).select("index_name", "doc_id", "version", "source", "changed")
    return write_table(out, path or fresh_path(spark, "merged-documents"))


def index_change_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per index: how the feed changed the exported documents."""
    return docs_ops.change_summary(merged(spark, folder))


def get_documents_by_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents for every get request of the request log."""
    requests = read_table(spark, folder, "search_requests").where("kind = 'get'")
    return get_documents(requests, snapshot(spark, folder))


def index_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fields of the current documents per index, with types and conflicts."""
    return index_schema(snapshot(spark, folder))


def reject_repair_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Messages rejected for a missing id or type, completed from the exported documents and written for indexing."""
    known = write_table(known_values(snapshot(spark, folder)), fresh_path(spark, "known-values"))
    repaired = repair_rejects(ingest.decoded(spark, folder), known, ingest.index_routes(spark, folder))
    return write_table(repaired, path or fresh_path(spark, "repaired-messages")).select(
        "topic", "partition", "offset", "reason", "outcome", "index_name", "doc_id")


# Expected results stated in SQL (DuckDB) over the same tables, for tests.
GET_DOCUMENTS_BY_ID_SQL = """
WITH snap AS (
  SELECT index_name, doc_id, max(version) AS version, arg_max(source, version) AS source
  FROM index_documents GROUP BY index_name, doc_id
), req AS (
  SELECT request_id, index_name AS target, query FROM search_requests WHERE kind = 'get'
)
SELECT r.request_id, s.index_name, coalesce(s.doc_id, r.query) AS doc_id, s.doc_id IS NOT NULL AS found,
       s.version, s.source
FROM req r LEFT JOIN snap s
  ON s.doc_id = r.query AND r.query <> '' AND (r.target IS NULL OR r.target = s.index_name)
"""
