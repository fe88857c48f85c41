import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from streamdex.functions.payload import decode_columns, decode_security
from streamdex.operators.messages import decode_payloads, distinct_messages
from tests.plain_decoder import decode

# Payloads made up for the test, covering each decode rule.
CASES = [
    ('{"id":"A","securityType":"equity","value":9}', "ok", "A", 9),
    ('{"id":"A","securityType":"equity","value":"9"}', "ok", "A", 9),
    ('{"id":"A","securityType":"equity","value":9.0}', "ok", "A", 9),
    ('{"id":"A","securityType":"corp","extra":1}', "ok", "A", None),
    ('{"id":5,"securityType":"corp"}', "ok", "5", None),
    ("{'id':'A','securityType':'equity'}", "ok", "A", None),
    ('{id:"A",securityType:"equity"}', "ok", "A", None),
    ('{"id":"A","id":"B","securityType":"equity"}', "ok", "B", None),
    ('{"id":A,"securityType":equity}', "malformed_json", None, None),
    ('{"id":"A","securityType":"govt"}', "ok", "A", None),
    ('{"securityType":"equity"}', "missing_id", None, None),
    ('{"id":"A","description":"x","value":1}', "missing_type", "A", 1),
    ('{"id":"A","securitytype":"equity"}', "missing_type", "A", None),
    ('{"id":"A","securityType":"equity","value":9.5}', "bad_value", "A", None),
    ('{"id":"A","securityType":"equity","value":3000000000}', "bad_value", "A", None),
    ('{"id":"A","securityType":"equity","value":true}', "bad_value", "A", None),
    ('{"id":"A"', "malformed_json", None, None),
    ('[{"id":"A"}]', "malformed_json", None, None),
    ("null", "malformed_json", None, None),
    ("", "empty_payload", None, None),
    ("  \t ", "empty_payload", None, None),
    (None, "empty_payload", None, None),
    ('{"id":"A","securityType":"equity","value":null}', "ok", "A", None),
    ('{"id":"A","securityType":"equity","value":"-12"}', "ok", "A", -12),
    ('{"id":5.10,"securityType":"corp","value":1e2}', "ok", "5.10", 100),
    ('{id : 1e2 , "note":"id: 7.50, \\"id\\":7.50,","securityType":"corp"}', "ok", "1e2", None),
    ("{'note':'\"id\":7.50,','xid':2.50,'id':-0,'securityType':'corp'}", "ok", "-0", None),
    ('{"id":12345678901234567890.123456789012345678901234567890,"securityType":"corp"}', "ok",
     "12345678901234567890.123456789012345678901234567890", None),
    ('{"id":1.2.3,"securityType":"corp"}', "malformed_json", None, None),
    ('{"id":01.5,"securityType":"corp"}', "malformed_json", None, None),
    ('{"id":"A","securityType":"corp","value":9.0000000000000000001}', "bad_value", "A", None),
    ('{"id":1,"securityType":"e"},{"_end":"1"}],[{}', "malformed_json", None, None),
    ('{"id":2.50,"securityType":"corp","note":"' + "long \\n text " * 20000 + '"}', "ok", "2.50", None),
]


def test_decode_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "p string")
    rows = df.select(decode_security(F.col("p")).alias("r")).collect()
    for (payload, status, id_, value), row in zip(CASES, rows):
        r = row["r"]
        assert (r["status"], r["id"], r["value"]) == (status, id_, value), payload
        ref = decode(payload)
        assert (ref["status"], ref["id"], ref["value"]) == (status, id_, value), payload


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_decode_matches_plain_decoder_on_tables(spark, request, folder):
    path = request.getfixturevalue(folder) + "/security_messages.parquet"
    got = {
        (r["partition"], r["offset"]): r
        for r in decode_payloads(distinct_messages(spark.read.parquet(path))).collect()
    }
    table = pq.read_table(path).to_pylist()
    seen = set()
    for row in table:
        key = (row["partition"], row["offset"])
        if key in seen:
            continue
        seen.add(key)
        text = row["value"].decode("utf-8", "replace") if row["value"] is not None else None
        ref = decode(text)
        g = got[key]
        assert g["status"] == ref["status"], text
        for f in ("id", "cusip", "isin", "security_type", "currency", "value"):
            if ref[f] == "<json>":
                continue
            assert g[f] == ref[f], (f, text)
    assert len(seen) == len(got)


def test_each_step_of_decoding_stands_once_in_the_plan(spark):
    rows = decode_columns(spark.createDataFrame([("{}",)], "source string"), "source").where("security_type = 'corp'")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == plan.count("try_cast(") == 1
