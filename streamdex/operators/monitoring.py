"""Reports over the feed and the request log: delivery, lateness, drift, volumes.

All of them are aggregations with map-side partial combination; ordered
per-partition scans go through :mod:`streamdex.operators.sequence`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamdex.functions.payload import payload_fields
from streamdex.operators.sequence import running_max_before, top_k_per_group
from streamdex.schemas import SECURITY_FIELDS

_MICROS_PER_DAY = 86_400_000_000
SKETCH_ITEMS = 12_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def _unicode_trim(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def delivery_report(envelopes: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, offset range, gaps, repeated rows, time range."""
    per_message = envelopes.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("timestamp").alias("_tmin"),
        F.max("timestamp").alias("_tmax"),
    )
    agg = per_message.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum("_rows").alias("_rows"),
        F.min("_tmin").alias("first_ts"),
        F.max("_tmax").alias("last_ts"),
    )
    return agg.select(
        "topic",
        "partition",
        "messages",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        (F.col("_rows") - F.col("messages")).alias("repeated_rows"),
        "first_ts",
        "last_ts",
    )


def late_messages(messages: DataFrame, lag: str = "10 minutes") -> DataFrame:
    """Messages whose timestamp is more than ``lag`` behind the greatest earlier
    timestamp (by offset) of their topic partition, with the lag in microseconds."""
    scanned = running_max_before(
        messages.select("topic", "partition", "offset", "timestamp"),
        ["topic", "partition"],
        ["offset"],
        value="timestamp",
        out="_prior_max",
    )
    late = scanned.where(F.col("timestamp") < F.col("_prior_max") - F.expr(f"INTERVAL {lag}"))
    return late.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        (F.unix_micros("_prior_max") - F.unix_micros("timestamp")).alias("lag_us"),
    )


def type_changes(decoded_ok: DataFrame) -> DataFrame:
    """Ids whose ok messages carry two or more distinct security types.

    Messages are first combined per (id, type), so a security with a huge share
    of the feed is spread over tasks by its types; the per-id step then works on
    one row per distinct type.
    """
    order = F.struct("timestamp", "partition", "offset")
    per_type = decoded_ok.groupBy("id", "security_type").agg(
        F.count(F.lit(1)).alias("n"), F.max(order).alias("last")
    )
    agg = per_type.groupBy("id").agg(
        F.count(F.lit(1)).alias("_types"),
        F.array_sort(F.collect_list("security_type")).alias("types"),
        F.max_by("security_type", F.col("last")).alias("latest_type"),
        F.sum("n").alias("messages"),
    )
    return agg.where(F.col("_types") >= 2).select("id", "types", "latest_type", "messages")


def field_inventory(decoded: DataFrame) -> DataFrame:
    """Top-level field names of payloads that are JSON objects, with message counts."""
    objects = decoded.where(~F.col("status").isin("empty_payload", "malformed_json"))
    names = objects.select(F.explode(payload_fields(F.col("source"))).alias("field_name"))
    return names.groupBy("field_name").agg(F.count(F.lit(1)).alias("messages")).withColumn(
        "known", F.col("field_name").isin(*SECURITY_FIELDS)
    )


def heavy_hitters(decoded_ok: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Ids with about ``report_share`` of the ok messages or more, with approximate counts.

    One pass: every task keeps a frequent-items sketch and a total, and these are
    merged. The sketch's error stays under 0.03 % of all messages.
    """
    most = math.ceil(2 / report_share)
    sketch = F.expr(f"approx_top_k(id, {most}, {SKETCH_ITEMS})")
    found = decoded_ok.agg(sketch.alias("_top"), F.count(F.lit(1)).alias("_all")).select("_all", F.inline("_top"))
    return found.where(F.col("count") >= F.col("_all") * F.lit(report_share)).select(
        F.col("item").alias("id"), F.col("count").alias("est_messages"))


def distinct_per_day(decoded_ok: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ids per UTC day and security type (HyperLogLog++)."""
    return (
        decoded_ok.withColumn("day", utc_day(F.col("timestamp")))
        .groupBy("day", "security_type")
        .agg(
            F.approx_count_distinct("id", rsd).cast("long").alias("distinct_ids"),
            F.count(F.lit(1)).alias("messages"),
        )
    )


def value_quantiles(docs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of document value per index."""
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    agg = docs.groupBy("index_name").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count("value").alias("with_value"),
        q.alias("_q"),
    )
    return agg.select(
        "index_name",
        "documents",
        "with_value",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def request_stats(requests: DataFrame) -> DataFrame:
    """Search requests per UTC day, target index ('_all' for none) and kind."""
    blank = F.col("query").isNull() | (_unicode_trim(F.col("query")) == "")
    return (
        requests.withColumn("day", utc_day(F.col("received_at")))
        .withColumn("target", F.coalesce(F.col("index_name"), F.lit("_all")))
        .groupBy("day", "target", "kind")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(blank).alias("blank_queries"),
            F.count_if(F.col("sort_field").isNotNull()).alias("sorted"),
            F.count_if(F.coalesce(F.col("from_row") > 0, F.lit(False))).alias("paged"),
            F.count_if(F.coalesce(F.size("source_fields") == 0, F.lit(False))).alias("ids_only"),
        )
    )


def top_queries(requests: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent normalised queries per UTC day."""
    norm = F.lower(_unicode_trim(F.col("query")))
    counts = (
        requests.where(F.col("query").isNotNull())
        .select(utc_day(F.col("received_at")).alias("day"), norm.alias("query"))
        .where(F.col("query") != "")
        .groupBy("day", "query")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    ranked = top_k_per_group(counts, ["day"], [F.col("requests").desc(), F.col("query").asc()], k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "query", "requests")


def window_counts(decoded: DataFrame, size: str, slide: str | None = None, by: tuple[str, ...] = (),
                  value_sum: bool = False, accepted_col: str | None = None) -> DataFrame:
    """Messages per event-time window (tumbling, or sliding when ``slide`` is set)."""
    win = F.window("timestamp", size, slide) if slide else F.window("timestamp", size)
    aggs = [F.count(F.lit(1)).alias("messages")]
    if accepted_col:
        aggs.append(F.count_if(F.col(accepted_col)).alias("accepted"))
    if value_sum:
        aggs.append(F.sum("value").alias("value_sum"))
    out = decoded.groupBy(win.alias("w"), *by).agg(*aggs)
    return out.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *by,
        *[a for a in ("messages", "accepted", "value_sum") if a in out.columns],
    )


def rejects_by_producer_time(rejects: DataFrame, messages: DataFrame, late: DataFrame) -> DataFrame:
    """Rejected messages, and the late ones of them, per UTC hour, timestamp type and reason."""
    key = ["topic", "partition", "offset"]
    hour = F.timestamp_micros((F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000)) * 3_600_000_000).cast("long"))
    rows = rejects.select(*key, "reason").join(messages.select(*key, "timestamp", "timestampType"), key) \
        .join(late.select(*key, F.lit(True).alias("_late")), key, "left")
    return rows.groupBy(hour.alias("hour"), F.col("timestampType").alias("timestamp_type"), "reason").agg(
        F.count(F.lit(1)).alias("rejects"), F.count("_late").alias("late_rejects"))


def refused_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Search requests whose index the catalog marks closed."""
    closed = catalog.where(F.col("status") == "close").select("index_name")
    return requests.join(closed, "index_name", "left_semi")


def route_counts(outcomes: DataFrame) -> DataFrame:
    """Per security type: messages, indexed, rejected and distinct indexed documents."""
    indexed = F.col("outcome") == "indexed"
    return outcomes.groupBy("security_type").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(indexed).alias("indexed"),
        F.count_if(~indexed).alias("rejected"),
        F.count_distinct(F.when(indexed, F.col("doc_id"))).alias("documents"),
    )
