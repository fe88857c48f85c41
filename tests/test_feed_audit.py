"""Document history, reject trend, refused requests and pattern requests over the odd tables."""

import collections
import datetime
import re

import duckdb
from pyspark.sql import functions as F

from streamdex.operators.history_reports import reconcile_records
from streamdex.plans import ingest, reports
from tests.plain_decoder import decode


def test_history_follows_each_document(spark, odd):
    history = collections.defaultdict(list)
    for r in ingest.document_history_job(spark, odd).collect():
        history[r.index_name, r.doc_id].append(r)
    writes = collections.defaultdict(list)
    for r in ingest.accepted(spark, odd).collect():
        writes[r.index_name, r.doc_id].append(r)
    assert history.keys() == writes.keys()
    fields = {"cusip": "cusip", "isin": "isin", "security_type": "securityType", "value": "value", "currency": "currency"}
    for key, rows in writes.items():
        rows.sort(key=lambda r: (r.timestamp, r.partition, r.offset))
        got = sorted(history[key], key=lambda r: r.version)
        assert [r.version for r in got] == list(range(1, len(rows) + 1))
        ends = [r.timestamp for r in rows[1:]] + [None]
        for k, (want, have) in enumerate(zip(rows, got)):
            before = {c: rows[k - 1][c] if k else None for c in fields}
            changed = [name for c, name in fields.items() if want[c] != before[c]]
            assert (have.valid_from, have.valid_to, have.source) == (want.timestamp, ends[k], want.source)
            assert have.changed_fields == changed


def test_reject_trend_adds_up(spark, odd):
    trend = reports.reject_trend_by_producer_time_job(spark, odd)
    rejects = {(r.topic, r.partition, r.offset) for r in ingest.reject_report_job(spark, odd).collect()}
    late = {(r.topic, r.partition, r.offset) for r in reports.late_message_report_job(spark, odd).collect()}
    sums = trend.agg(F.sum("rejects"), F.sum("late_rejects")).first()
    assert tuple(sums) == (len(rejects), len(rejects & late))
    assert trend.count() == trend.select("hour", "timestamp_type", "reason").distinct().count()


def test_refused_requests_match_sql(spark, odd):
    con = duckdb.connect()
    for name in ("search_requests", "desk_requests", "index_catalog"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{odd}/{name}.parquet'")
    want = con.execute(f"SELECT log, request_id, kind FROM ({reports.CLOSED_INDEX_REQUESTS_SQL})").fetchall()
    got = reports.closed_index_requests_job(spark, odd).select("log", "request_id", "kind").collect()
    assert sorted(map(tuple, got)) == sorted(want) and want


def test_daily_totals_equal_a_count_per_day(spark, odd):
    writes = collections.defaultdict(list)
    for r in ingest.accepted(spark, odd).collect():
        writes[r.index_name, r.doc_id].append((r.timestamp, r.partition, r.offset, r.currency, r.value))
    days = sorted({w[0].date() for rows in writes.values() for w in rows})
    want = {}
    for day in (days[0] + datetime.timedelta(n) for n in range((days[-1] - days[0]).days + 1)):
        for (index_name, _), rows in writes.items():
            held = max((w for w in rows if w[0].date() <= day), default=None, key=lambda w: w[:3])
            if held:
                documents, value = want.get((day, index_name, held[3]), (0, None))
                want[day, index_name, held[3]] = (documents + 1, value if held[4] is None else (value or 0) + held[4])
    rows = reports.daily_index_totals_job(spark, odd).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == want and len(rows) == len(want)


def test_file_records_meet_the_version_of_their_time(spark, odd):
    history = collections.defaultdict(list)
    for r in ingest.document_history_job(spark, odd).collect():
        history[r.index_name, r.doc_id].append(r)
    routes = {r.security_type: r.index_name for r in ingest.index_routes(spark, odd).collect()}
    want = {}
    for r in spark.read.parquet(odd + "/security_file_lines.parquet").distinct().collect():
        line = r.line.removeprefix("\ufeff").rstrip("\r")
        record = decode(line) if line.strip() and not line.startswith("#") else {"status": None}
        index_name = routes.get(record.get("security_type")) if record["status"] == "ok" else None
        if index_name:
            held = max((v for v in history[index_name, record["id"]] if v.valid_from <= r.modified_at), default=None, key=lambda v: v.version)
            fields = held and [c for c in ("cusip", "isin", "value", "currency") if record[c] != held[c]]
            want[r.file_name, r.line_number] = (index_name, record["id"], held and held.version, fields)
    rows = reports.file_feed_reconciliation_job(spark, odd).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == want and len(rows) == len(want)


def test_records_are_compared_with_unnumbered_messages(spark):
    at = lambda minute: datetime.datetime(2026, 3, 2, 0, minute)
    fields = "index_name string, doc_id string, cusip string, isin string, value int, currency string"
    messages = spark.createDataFrame([
        ("corp", "a", "c", "i", 1, "USD", at(2), 0, 7), ("corp", "a", "c", "i", 2, "USD", at(2), 1, 3), ("corp", "a", "c", "i", 3, None, at(4), 0, 8),
    ], f"{fields}, timestamp timestamp, partition int, offset long")
    records = spark.createDataFrame([
        ("corp", "a", "c", "i", 2, "USD", "/f", line, at(minute)) for line, minute in ((1, 1), (2, 2), (3, 4))
    ] + [("corp", "b", "c", "i", 2, "USD", "/f", 4, at(9))], f"{fields}, file_name string, line_number long, modified_at timestamp")
    found = {r.line_number: (r.version, r.differing_fields) for r in reconcile_records(records, messages).collect()}
    assert found == {1: (None, None), 2: (2, []), 3: (3, ["value", "currency"]), 4: (None, None)}
