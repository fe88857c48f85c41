import base64
import gzip
import hashlib

from streamdex.llm import url_filter, warc
from streamdex.llm.url_filter import Rule
from streamdex.plans.workspace import fresh_path

SCHEMA = "page_id long, url string, html string"


def test_archives_give_back_every_page(spark):
    pages = [(1, "http://a/x", "same"), (2, None, "same"), (3, "http://b/\r\nX: y", "é\r\n\r\nWARC/1.1"), (4, "http://c", None),
             (5, "http://d", ""), (6, "http://e", "z" * 200_000)]
    index = warc.write_archives(spark.createDataFrame(pages, SCHEMA), fresh_path(spark, "warc"))
    found = {r["page_id"]: r for r in warc.read_records(index).collect()}
    first = {}
    for page, _, html in pages:
        payload = (html or "").encode()
        row, refers = found[page], first.setdefault(payload, page)
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row["record_type"], row["refers_to"]) == (("response", None) if refers == page else ("revisit", refers))
        assert row["payload"] == (payload if refers == page else None)
    entry = index.where("page_id = 3").first()
    with open(entry["file"].removeprefix("file:"), "rb") as archive:
        assert gzip.decompress(archive.read()).count(b"WARC-Record-ID") >= 1
    assert warc.read_records(index.where("page_id = 6")).count() == 1
    empty = warc.write_archives(spark.createDataFrame([], SCHEMA), fresh_path(spark, "warc"))
    assert warc.read_records(empty).count() == 0


def test_longest_rule_wins_and_the_model_judges_the_rest(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "com", "/de/")]
    # Made-up hosts.
    labelled = spark.createDataFrame([(f"{'spam' if i % 2 else 'news'}{i}.net", f"/{i}", i % 2) for i in range(60)],
                                     "host string, path string, label int")
    urls = [(1, "http://WWW.Example.org/es/1?q"), (2, "http://a.org/x"), (3, "http://notorg/x"), (4, "https://spam77.net/3#x"),
            (5, "https://news77.net/3"), (6, None), (7, "no url"), (8, "http://x.com/de/://y"), (9, "http://example.org")]
    frame = spark.createDataFrame(urls, "page_id long, url string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(frame, rules, url_filter.train_url_model(labelled)).collect()}
    assert (found[1]["host"], found[1]["path"], found[1]["rule"], found[1]["verdict"]) == ("www.example.org", "/es/1", "example.org/es/", "block")
    assert (found[2]["rule"], found[2]["verdict"]) == ("org/", "allow")
    assert found[3]["rule"] is None and found[9]["rule"] is None
    assert (found[4]["verdict"], found[5]["verdict"]) == ("block", "allow")
    assert {(found[i]["host"], found[i]["path"]) for i in (6, 7)} == {("", "")}
    assert (found[8]["path"], found[8]["verdict"]) == ("/de/://y", "block")
    assert url_filter.train_url_model(labelled.where("label = 1")) is None
    assert {r["verdict"] for r in url_filter.judge_urls(frame, [], None).collect()} == {"allow"}


def test_page_id_with_two_payloads_keeps_both(spark, tmp_path):
    rows = [(1, "http://a.example/", "copied"), (2, "http://b.example/", "copied"), (2, "http://b.example/", "only here")]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path))
    found = {(r.page_id, r.record_type, r.refers_to, r.payload and bytes(r.payload)) for r in warc.read_records(index).collect()}
    assert found == {(1, "response", None, b"copied"), (2, "revisit", 1, None), (2, "response", None, b"only here")}


def test_large_ids_beside_a_null_one_stay_exact(spark, tmp_path):
    rows = [(None, "http://a.example/", "one"), (2**60 + 1, "http://b.example/", "two"), (2**60 + 3, "http://c.example/", "two")]
    index = warc.write_archives(spark.createDataFrame(rows, SCHEMA).coalesce(1), str(tmp_path))
    assert {r.page_id for r in index.collect()} == {None, 2**60 + 1, 2**60 + 3}
    assert {(r.page_id, r.refers_to) for r in warc.read_records(index).collect()} == {(None, None), (2**60 + 1, None), (2**60 + 3, 2**60 + 1)}
