"""Monitoring jobs over the feed and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamdex.functions.payload import decode_columns
from streamdex.operators import monitoring as mon
from streamdex.operators.documents import document_versions
from streamdex.operators.history_reports import daily_totals, reconcile_records
from streamdex.operators.messages import distinct_messages
from streamdex.operators.routing import route_messages
from streamdex.plans import ingest
from streamdex.plans.workspace import fresh_path, write_table
from streamdex.sources.tables import read_table
from streamdex.streaming.loaders import clean_lines


def delivery_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: messages, offset range, gaps, repeated rows, time range."""
    return mon.delivery_report(ingest.messages(spark, folder))


def late_message_report_job(spark: SparkSession, folder: str, lag: str = "10 minutes") -> DataFrame:
    """Messages more than ``lag`` behind earlier messages of their partition."""
    return mon.late_messages(distinct_messages(ingest.messages(spark, folder)), lag)


def payload_field_inventory_job(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level payload field names with message counts, against the record's fields."""
    return mon.field_inventory(ingest.decoded(spark, folder))


def type_change_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Securities whose messages carry more than one security type."""
    return mon.type_changes(ingest.decoded_ok(spark, folder))


def heavy_hitter_securities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Securities with a large share of the decodable messages."""
    return mon.heavy_hitters(ingest.decoded_ok(spark, folder))


def approx_distinct_securities_per_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct securities per UTC day and security type."""
    return mon.distinct_per_day(ingest.decoded_ok(spark, folder))


def security_value_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 of document value per index."""
    return mon.value_quantiles(ingest.current_documents(spark, folder))


def search_request_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Search requests per day, target index and kind."""
    return mon.request_stats(read_table(spark, folder, "search_requests"))


def top_search_queries_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ten most frequent normalised queries per day."""
    return mon.top_queries(read_table(spark, folder, "search_requests"), k)


def tumbling_window_counts_job(spark: SparkSession, folder: str, size: str = "10 minutes") -> DataFrame:
    """Messages and value sums per ten-minute window and security type."""
    return mon.window_counts(ingest.decoded(spark, folder), size, by=("security_type",), value_sum=True)


def sliding_window_counts_job(spark: SparkSession, folder: str, size: str = "10 minutes",
                              slide: str = "5 minutes") -> DataFrame:
    """Messages and indexable messages per sliding window."""
    out = ingest.outcomes(spark, folder).withColumn("_acc", F.col("outcome") == "indexed")
    return mon.window_counts(out, size, slide, accepted_col="_acc")


def reject_rate_per_hour_table(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes per event-time hour over the whole feed, as a table computation."""
    out = ingest.outcomes(spark, folder)
    w = F.window("timestamp", "1 hour")
    return out.groupBy(w.alias("w"), "outcome").agg(F.count(F.lit(1)).alias("messages")).select(
        F.col("w.start").alias("window_start"), "outcome", "messages"
    )


def reject_trend_by_producer_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reject reasons per hour, apart for producer and broker timestamps, to tell who is late."""
    feed = distinct_messages(ingest.messages(spark, folder))
    rejects = ingest.outcomes(spark, folder).where("outcome != 'indexed'").withColumnRenamed("outcome", "reason")
    return mon.rejects_by_producer_time(rejects, feed, mon.late_messages(feed))


def request_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Both request logs as one table, with the log's name in ``log``."""
    logs = [read_table(spark, folder, name).withColumn("log", F.lit(name)) for name in ("search_requests", "desk_requests")]
    return logs[0].unionByName(logs[1], allowMissingColumns=True)


def closed_index_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that an index refuses because it is closed."""
    refused = mon.refused_requests(request_logs(spark, folder), read_table(spark, folder, "index_catalog"))
    return refused.select("log", "request_id", "received_at", "index_name", "kind")


def _versions(spark: SparkSession, folder: str) -> DataFrame:
    return write_table(document_versions(ingest.accepted(spark, folder)), fresh_path(spark, "document-versions"))


def daily_index_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and their value per index and currency at the end of each day."""
    return daily_totals(_versions(spark, folder)).select("day", "index_name", "currency", "documents", "total_value")


def file_feed_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every routed record of the landed files beside the document that the feed had for it at that time."""
    table = read_table(spark, folder, "security_file_lines").dropDuplicates(["file_name", "line_number"])
    unmarked = table.withColumn("line", F.regexp_replace("line", r"^\x{FEFF}", ""))
    records = decode_columns(clean_lines(unmarked), "line")
    return reconcile_records(route_messages(records, ingest.index_routes(spark, folder)), ingest.accepted(spark, folder))


# Expected results stated in SQL (DuckDB) over the same tables, for tests.
CLOSED_INDEX_REQUESTS_SQL = """
SELECT log, request_id, received_at, index_name, kind
FROM (SELECT 'search_requests' AS log, request_id, received_at, index_name, kind FROM search_requests
      UNION ALL SELECT 'desk_requests', request_id, received_at, index_name, kind FROM desk_requests)
WHERE index_name IN (SELECT index_name FROM index_catalog WHERE status = 'close')
"""

DELIVERY_REPORT_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset", count(*) AS copies, min("timestamp") AS tmin, max("timestamp") AS tmax
  FROM security_messages GROUP BY 1, 2, 3
)
SELECT topic, "partition", count(*)::BIGINT AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       (max("offset") - min("offset") + 1 - count(*))::BIGINT AS missing_offsets,
       (sum(copies) - count(*))::BIGINT AS repeated_rows, min(tmin) AS first_ts, max(tmax) AS last_ts
FROM m GROUP BY 1, 2
"""

LATE_MESSAGE_REPORT_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM security_messages),
p AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM m
)
SELECT topic, "partition", "offset", "timestamp", (epoch_us(prior_max) - epoch_us("timestamp"))::BIGINT AS lag_us
FROM p WHERE "timestamp" < prior_max - INTERVAL 10 MINUTE
"""

SEARCH_REQUEST_STATS_SQL = """
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, coalesce(index_name, '_all') AS target, kind,
       count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE query IS NULL OR regexp_matches(query, '^\\s*$'))::BIGINT AS blank_queries,
       count(*) FILTER (WHERE sort_field IS NOT NULL)::BIGINT AS sorted,
       count(*) FILTER (WHERE from_row > 0)::BIGINT AS paged,
       count(*) FILTER (WHERE len(source_fields) = 0)::BIGINT AS ids_only
FROM search_requests GROUP BY 1, 2, 3
"""

TOP_SEARCH_QUERIES_SQL = """
WITH q AS (
  SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
         lower(regexp_replace(query, '^\\s+|\\s+$', '', 'g')) AS query
  FROM search_requests WHERE query IS NOT NULL
), c AS (
  SELECT day, query, count(*)::BIGINT AS requests FROM q WHERE query <> '' GROUP BY 1, 2
), r AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY requests DESC, query ASC) AS INTEGER) AS rank,
         query, requests FROM c
)
SELECT * FROM r WHERE rank <= 10
"""
