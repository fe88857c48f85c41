"""Properties of decoding, routing and the index loader over generated input."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamdex.functions.payload import decode_security, encode_security
from streamdex.operators.documents import current_documents
from streamdex.operators.messages import decode_payloads, distinct_messages
from streamdex.operators.routing import reject_report, route_messages
from streamdex.schemas import ENVELOPE_SCHEMA
from streamdex.streaming.indexer import Indexer, IndexerConfig

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
SLOW = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))

# Generated payloads: well-formed records of a few ids and types, plus broken ones.
record = st.fixed_dictionaries({
    "id": st.sampled_from(["A", "B", "C", "é/ 1"]),
    "securityType": st.sampled_from(["equity", "corp", "govt", "EQUITY"]),
    "value": st.one_of(st.none(), st.integers(-5, 5), st.just(2.5), st.just("7")),
    "currency": st.sampled_from(["USD", "EUR"]),
})
payload = st.one_of(record.map(json.dumps), st.sampled_from(['{"id":"A"', "", "null", "{'id':'B','securityType':'corp'}"]))
message = st.tuples(st.integers(0, 2), st.integers(0, 40), st.integers(-30, 30), payload)


def envelopes(spark, rows):
    data = [(None, p.encode(), "securitydata", part, off, T0 + dt.timedelta(minutes=m), 0) for part, off, m, p in rows]
    return spark.createDataFrame(data, ENVELOPE_SCHEMA)


def unique_positions(rows):
    seen = {}
    for part, off, m, p in rows:
        seen.setdefault((part, off), (part, off, m, p))
    return list(seen.values())


@SLOW
@given(st.lists(message, min_size=1, max_size=25), st.integers(1, 3), st.data())
def test_any_split_and_replay_gives_the_same_documents(spark, tmp_path_factory, msgs, parts, data):
    rows = unique_positions(msgs)
    copies = data.draw(st.lists(st.sampled_from(rows), max_size=5))
    stream = rows + copies
    cuts = sorted(data.draw(st.lists(st.integers(0, len(stream)), min_size=parts - 1, max_size=parts - 1)))
    batches = [stream[a:b] for a, b in zip([0, *cuts], [*cuts, len(stream)])]
    replay = data.draw(st.integers(0, len(batches) - 1))
    idx = Indexer(spark, IndexerConfig(root=str(tmp_path_factory.mktemp("idx")), print_rows=0, compact_every=2))
    for i, b in enumerate(batches):
        idx(envelopes(spark, b) if b else spark.createDataFrame([], ENVELOPE_SCHEMA), i)
        if i == replay:
            idx(envelopes(spark, b) if b else spark.createDataFrame([], ENVELOPE_SCHEMA), i)
    want = current_documents(route_messages(decode_payloads(distinct_messages(envelopes(spark, stream)))))
    got = idx.documents().select(*want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


@SLOW
@given(st.lists(message, min_size=1, max_size=40))
def test_routed_and_rejected_partition_the_messages(spark, msgs):
    decoded = decode_payloads(distinct_messages(envelopes(spark, msgs)))
    routed = {(r.partition, r.offset) for r in route_messages(decoded).collect()}
    rejected = {(r.partition, r.offset) for r in reject_report(decoded).collect()}
    assert not routed & rejected
    assert routed | rejected == {(p, o) for p, o, _, _ in msgs}


text = st.one_of(st.none(), st.text(max_size=12))


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.text(min_size=1, max_size=12), text, text, text,
                          st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)), text), min_size=1, max_size=30))
def test_decode_inverts_encode(spark, records):
    df = spark.createDataFrame(records, "id string, cusip string, isin string, t string, v int, c string")
    enc = encode_security(F.col("id"), F.col("cusip"), F.col("isin"), F.col("t"), F.col("v"), F.col("c"))
    out = df.select("*", decode_security(enc).alias("d")).collect()
    for r in out:
        want_status = "ok" if r.t is not None else "missing_type"
        assert r.d.status == want_status
        assert (r.d.id, r.d.cusip, r.d.isin, r.d.security_type, r.d.value, r.d.currency) == (r.id, r.cusip, r.isin, r.t, r.v, r.c)
