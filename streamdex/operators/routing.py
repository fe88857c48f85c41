"""Routing decoded messages to indexes or topics, and the rejects that remain."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamdex.schemas import DEFAULT_INDEX_ROUTES


def _route_column(routes: Mapping[str, str], on: Column) -> Column:
    if not routes:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in routes.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), on)


def assign_route(decoded: DataFrame, routes: Mapping[str, str] | DataFrame | None = None, *,
                 out: str = "index_name", target: str = "index_name") -> DataFrame:
    """Add column ``out``: the route of ok messages whose security_type matches a
    route key exactly (case and white space count); null otherwise."""
    if routes is None:
        routes = DEFAULT_INDEX_ROUTES
    if isinstance(routes, DataFrame):
        # One target per type, so that a repeated route never doubles a message.
        table = routes.groupBy(F.col("security_type").alias("_route_type")).agg(F.max(target).alias(out))
        matches = (F.col("security_type") == F.col("_route_type")) & (F.col("status") == "ok")
        return decoded.join(table, matches, "left").drop("_route_type")
    route = _route_column(routes, F.col("security_type"))
    return decoded.withColumn(out, F.when(F.col("status") == "ok", route))


def route_messages(decoded: DataFrame, routes: Mapping[str, str] | DataFrame | None = None) -> DataFrame:
    """Messages that go to an index, with ``index_name`` and ``doc_id`` (the decoded id)."""
    return (
        assign_route(decoded, routes)
        .where(F.col("index_name").isNotNull())
        .withColumn("doc_id", F.col("id"))
    )


def with_outcome(decoded: DataFrame, routes: Mapping[str, str] | DataFrame | None = None) -> DataFrame:
    """Add ``index_name`` and ``outcome``: 'indexed' when routed, else the reject reason."""
    routed = assign_route(decoded, routes)
    outcome = (
        F.when(F.col("index_name").isNotNull(), "indexed")
        .when(F.col("status") != "ok", F.col("status"))
        .otherwise("unrouted")
    )
    return routed.withColumn("outcome", outcome)


def reject_report(decoded: DataFrame, routes: Mapping[str, str] | DataFrame | None = None) -> DataFrame:
    """Every message that is not indexed, with the first reason that applies."""
    return (
        with_outcome(decoded, routes)
        .where(F.col("outcome") != "indexed")
        .select("topic", "partition", "offset", "source", F.col("outcome").alias("reason"))
    )
