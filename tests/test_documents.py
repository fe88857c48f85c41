import datetime as dt
import random

from streamdex.operators.documents import current_documents, write_results
from streamdex.operators.messages import decode_payloads, distinct_messages
from streamdex.operators.routing import reject_report, route_messages
from streamdex.schemas import ENVELOPE_SCHEMA

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _envelopes(spark, rows):
    data = [
        (None, p.encode() if p is not None else None, "securitydata", part, off, T0 + dt.timedelta(seconds=off), 0)
        for part, off, p in rows
    ]
    return spark.createDataFrame(data, ENVELOPE_SCHEMA)


# The upsert sequence: one partition, default routes.
SEQUENCE = [
    (0, 0, '{"id":"A","securityType":"equity","value":1,"currency":"USD"}'),
    (0, 1, '{"id":"B","securityType":"corp","value":2,"currency":"USD"}'),
    (0, 2, '{"id":"A","securityType":"equity","value":3}'),
    (0, 3, '{"id":"A","securityType":"corp","value":4,"currency":"EUR"}'),
    (0, 4, '{"id":"C","securityType":"muni","value":5,"currency":"USD"}'),
]


def _docs(spark, rows):
    acc = route_messages(decode_payloads(distinct_messages(_envelopes(spark, rows))))
    return {(r.index_name, r.doc_id): (r.value, r.currency, r.version)
            for r in current_documents(acc).collect()}


def test_upsert_sequence(spark):
    assert _docs(spark, SEQUENCE) == {
        ("equity", "A"): (3, None, 2),
        ("corp", "A"): (4, "EUR", 1),
        ("corp", "B"): (2, "USD", 1),
    }


def test_upsert_ignores_batching_order_and_replay(spark):
    expected = _docs(spark, SEQUENCE)
    shuffled = list(reversed(SEQUENCE)) + SEQUENCE[:2]
    assert _docs(spark, shuffled) == expected


def test_write_results_and_rejects(spark):
    decoded = decode_payloads(_envelopes(spark, SEQUENCE))
    res = {(r.offset): (r.index_name, r.doc_id, r.version, r.result) for r in write_results(route_messages(decoded)).collect()}
    assert res == {0: ("equity", "A", 1, "created"), 1: ("corp", "B", 1, "created"),
                   2: ("equity", "A", 2, "updated"), 3: ("corp", "A", 1, "created")}
    rej = [(r.offset, r.reason) for r in reject_report(decoded).collect()]
    assert rej == [(4, "unrouted")]


def test_merge_laws_and_get_documents(spark, sf001):
    from streamdex.operators.documents import change_summary
    from streamdex.plans import indexes

    merged = indexes.merged(spark, sf001)
    for r in change_summary(merged).collect():
        assert r.documents == r.prior_documents + r.created
        assert r.prior_documents == r.updated + r.unchanged
    snap = indexes.snapshot(spark, sf001)
    assert merged.where("NOT changed").join(snap, ["index_name", "doc_id", "version", "source"], "left_anti").count() == 0
    got = indexes.get_documents_by_id_job(spark, sf001)
    missing = got.where("NOT found").collect()
    assert all(r.index_name is None and r.version is None and r.source is None for r in missing)
    requests = spark.read.parquet(sf001 + "/search_requests.parquet").where("kind = 'get'")
    assert got.select("request_id").distinct().count() == requests.count()
