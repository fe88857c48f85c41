import datetime as dt

from streamdex.__main__ import main
from streamdex.operators.documents import current_documents
from streamdex.operators.messages import decode_payloads, distinct_messages
from streamdex.operators.routing import route_messages
from streamdex.schemas import ENVELOPE_SCHEMA
from streamdex.streaming.indexer import Indexer, IndexerConfig

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

# Messages made up for the test.
ROWS = [
    (0, 0, '{"id":"A","securityType":"equity","value":1}'),
    (0, 1, '{"id":"B","securityType":"corp","value":2}'),
    (1, 0, '{"id":"A","securityType":"equity","value":3}'),
    (1, 1, '{"id":"C","securityType":"muni","value":4}'),
    (1, 2, "not json"),
]


def test_cli_index_and_relay_once(spark, tmp_path):
    data = [(None, p.encode(), "securitydata", part, off, T0 + dt.timedelta(minutes=off), 0) for part, off, p in ROWS]
    env = spark.createDataFrame(data, ENVELOPE_SCHEMA)
    src = str(tmp_path / "feed")
    env.coalesce(1).write.parquet(src)
    root = str(tmp_path / "idx")
    assert main(["index", "--source", src, "--root", root, "--checkpoint", str(tmp_path / "ck1"), "--once"], spark) == 0
    docs = Indexer(spark, IndexerConfig(root=root)).documents()
    want = current_documents(route_messages(decode_payloads(distinct_messages(env))))
    assert sorted(map(tuple, docs.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
    sink = str(tmp_path / "equitydata")
    assert main(["relay", "--source", src, "--sink", sink, "--checkpoint", str(tmp_path / "ck2"), "--once"], spark) == 0
    relayed = spark.read.parquet(sink)
    assert relayed.count() == len(ROWS)
    assert {r.key for r in relayed.collect()} == {"key"}
