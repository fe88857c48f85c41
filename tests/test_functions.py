from urllib.parse import quote, unquote

from pyspark.sql import functions as F

from streamdex.functions.payload import decode_security, encode_security, payload_fields
from streamdex.functions.text import analyze, query_terms, whole_number
from streamdex.functions.uri import document_uri
from tests.plain_decoder import Bad, parse

# Document ids made up for the test, with characters that need encoding.
IDS = ["SD1", "a b", "x/y", "p+q", "é", "t~n", "star*", "100%", "ü/ 𝟘", "A-Z_a.z"]


def test_document_uri_encodes_like_a_path_segment(spark):
    df = spark.createDataFrame([(i,) for i in IDS], "id string")
    got = [r.uri for r in df.select(document_uri("http://h:9200", F.lit("equity"), F.col("id")).alias("uri")).collect()]
    for i, uri in zip(IDS, got):
        assert uri == "http://h:9200/equity/_doc/" + quote(i, safe="")
        assert unquote(uri.rsplit("/", 1)[1]) == i


def test_encode_then_decode_round_trips(spark):
    rows = [("SD1", "C", "I", "equity", 5, "USD"), ("é\"x", None, "I", "corp", None, None), ("q<&=", "c'", None, "govt", -7, "EUR")]
    df = spark.createDataFrame(rows, "id string, cusip string, isin string, t string, v int, c string")
    enc = df.select("*", encode_security(F.col("id"), F.col("cusip"), F.col("isin"), F.col("t"), F.col("v"), F.col("c")).alias("j"))
    out = enc.select("*", decode_security(F.col("j")).alias("d")).collect()
    for r in out:
        assert r.d.status == "ok"
        assert (r.d.id, r.d.cusip, r.d.isin, r.d.security_type, r.d.value, r.d.currency) == (r.id, r.cusip, r.isin, r.t, r.v, r.c)
        assert "null" not in r.j


def test_analyze_and_query_terms(spark):
    df = spark.createDataFrame([("Isin is MS98",), ("QZ-9 é.x",), (None,), ("",)], "t string")
    got = [r.a for r in df.select(analyze("t").alias("a")).collect()]
    assert got == [["isin", "is", "ms98"], ["qz", "9", "é", "x"], None, []]
    assert query_terms(spark, "USD usd EUR", distinct=True) == ["usd", "eur"]
    assert whole_number(" 42 ") == 42 and whole_number("4.5") is None and whole_number("x") is None


def test_payload_fields_match_plain_parser(spark, odd):
    msgs = spark.read.parquet(odd + "/security_messages.parquet").dropDuplicates(["topic", "partition", "offset"])
    text = msgs.select(F.make_valid_utf8(F.col("value").cast("string")).alias("s"))
    rows = text.select("s", payload_fields(F.col("s")).alias("k")).collect()
    for r in rows:
        if r.s is None or r.s.strip() == "":
            continue
        try:
            obj = parse(r.s)
        except (Bad, ValueError, IndexError):
            continue
        if isinstance(obj, dict):
            assert sorted(r.k) == sorted(obj.keys()), r.s


def test_payloads_that_are_not_one_whole_object(spark):
    # Made-up payloads: text behind the object, several objects, and numbers that only look whole.
    cases = {
        '{"id":"a","securityType":"equity","value":9}': ("ok", 9),
        '{"id":"a","securityType":"equity"} {"id":"b"}': ("malformed_json", None),
        '{"id":"a","securityType":"equity"},{"id":"b"}': ("malformed_json", None),
        '{"id":"a","securityType":"equity"}}': ("malformed_json", None),
        '{"id":"a","securityType":"equity"} x }': ("malformed_json", None),
        '{"id":"a","securityType":"equity"}],[{"id":"b"}': ("malformed_json", None),
        '{"id":"a","securityType":"equity","value":"9.0000000000000000001"}': ("bad_value", None),
        '{"id":"a","securityType":"equity","value":9.0}': ("ok", 9),
    }
    rows = spark.createDataFrame([(p,) for p in cases], "payload string")
    found = rows.select("payload", decode_security(rows["payload"]).alias("d")).collect()
    assert {r["payload"]: (r["d"]["status"], r["d"]["value"]) for r in found} == cases


def test_whole_number_takes_plain_digits_in_int_range():
    assert [whole_number(t) for t in (" 10 ", "9.0", "-3", "1_0", "1e50", "9.5", "2147483648", "", None)] == [
        10, 9, -3, None, None, None, None, None, None]
