import datetime as dt

import pytest

from streamdex.operators.documents import current_documents
from streamdex.operators.messages import decode_payloads, distinct_messages
from streamdex.operators.routing import route_messages
from streamdex.schemas import ENVELOPE_SCHEMA
from streamdex.streaming.indexer import Indexer, IndexerConfig

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

# Messages made up for the test: (partition, offset, minutes after T0, payload).
BATCHES = [
    [(0, 0, 0, '{"id":"A","securityType":"equity","value":1,"currency":"USD"}'),
     (0, 1, 1, '{"id":"B","securityType":"corp","value":2}'),
     (1, 0, 2, '{"id":"A","securityType":"equity","value":3}')],
    [(0, 2, 30, '{"id":"A","securityType":"equity","value":4,"currency":"EUR"}'),
     (0, 1, 1, '{"id":"B","securityType":"corp","value":2}'),
     (1, 1, -600, '{"id":"A","securityType":"equity","value":99}'),
     (1, 2, 31, "{'id':'C','securityType':'corp'}")],
    [(0, 3, 40, '{"id":"A","securityType":"muni","value":5}'),
     (0, 4, 41, '{"id":"B","securityType":"corp","value":"x"}'),
     (1, 3, 42, '{"id":"C","securityType":"corp","value":7,"isin":"Isin is C7"}')],
]


def frame(spark, rows):
    data = [(None, p.encode(), "securitydata", part, off, T0 + dt.timedelta(minutes=m), 0) for part, off, m, p in rows]
    return spark.createDataFrame(data, ENVELOPE_SCHEMA)


@pytest.mark.parametrize("compact_every", [1, 0])
def test_indexer_equals_batch_documents_under_replay(spark, tmp_path, compact_every):
    idx = Indexer(spark, IndexerConfig(root=str(tmp_path / "idx"), print_rows=0, compact_every=compact_every,
                                       keep_postings=True, initial_docs=None))
    for i, rows in enumerate(BATCHES):
        idx(frame(spark, rows), i)
        if i == 1:
            idx(frame(spark, rows), i)
    everything = frame(spark, [r for b in BATCHES for r in b])
    want = current_documents(route_messages(decode_payloads(distinct_messages(everything))))
    cols = want.columns
    assert sorted(tuple(r) for r in idx.documents().select(*cols).collect()) == sorted(tuple(r) for r in want.collect())
    rej = {(r.partition, r.offset): r.reason for r in idx.rejects().collect()}
    assert rej == {(0, 3): "unrouted", (0, 4): "bad_value"}
    post = {(r.doc_id, r.field, r.term): r.tf for r in idx.postings().collect()}
    assert post[("C", "isin", "c7")] == 1 and ("C", "isin", "isin") in post
    assert ("A", "currency", "eur") in post and ("A", "currency", "usd") not in post
    audit = sorted((r.batch_id, r.rows, r.messages) for r in idx.audit().collect())
    assert audit == [(0, 3, 3), (1, 4, 4), (2, 3, 3)]


def test_a_batch_reads_and_compacts_only_the_buckets_it_touches(spark, tmp_path):
    idx = Indexer(spark, IndexerConfig(root=str(tmp_path / "idx"), print_rows=0, compact_every=1, buckets=16))
    many = [(0, i, 0, f'{{"id":"S{i}","securityType":"equity","value":{i}}}') for i in range(200)]
    idx(frame(spark, many), 0)
    idx(frame(spark, [(0, 200, 1, '{"id":"S7","securityType":"equity","value":-7}')]), 1)
    idx(frame(spark, [(0, 201, 2, '{"id":"S7","securityType":"equity","value":-8}')]), 2)
    touched = idx._buckets(idx.delta_root, 2)
    assert len(touched) == 1 and idx._buckets(idx.snapshot_root, 2).keys() == touched.keys()
    read = idx.state_as_of(2, buckets=touched).inputFiles()
    assert read and all(f"bucket={b}/" in path for b in touched for path in read)
    docs = {r.doc_id: (r.version, r.value) for r in idx.documents().collect()}
    assert len(docs) == 200 and docs["S7"] == (3, -8) and docs["S8"] == (1, 8)


def test_a_batch_of_one_file_is_spread_over_the_cores(spark, tmp_path):
    spread = []

    class Watched(Indexer):
        def _process(self, batch, *rest):
            spread.append(batch.rdd.getNumPartitions())
            super()._process(batch, *rest)

    # Messages made up for the test.
    rows = [(None, f'{{"id":"S{i}","securityType":"equity"}}'.encode(), "t", 0, i, T0, 0) for i in range(20)]
    indexer = Watched(spark, IndexerConfig(root=str(tmp_path / "out"), print_rows=0))
    indexer(spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1), 0)
    assert spread == [spark.sparkContext.defaultParallelism]
    assert [(r["rows"], r["messages"], r["num_partitions"]) for r in indexer.audit().collect()] == [(20, 20, 1)]
