"""Jobs compared with their expected results stated in SQL, run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from streamdex.plans import corpus, reports

TABLES = ("security_messages", "search_requests", "documents", "part")

CASES = [
    (reports.delivery_report_job, reports.DELIVERY_REPORT_SQL, ("topic", "partition")),
    (reports.late_message_report_job, reports.LATE_MESSAGE_REPORT_SQL, ("topic", "partition", "offset")),
    (reports.search_request_stats_job, reports.SEARCH_REQUEST_STATS_SQL, ("day", "target", "kind")),
    (reports.top_search_queries_job, reports.TOP_SEARCH_QUERIES_SQL, ("day", "rank")),
    (corpus.documents_postings_job, corpus.DOCUMENTS_POSTINGS_SQL, ("term", "doc_id")),
    (corpus.documents_bm25_search_job, corpus.DOCUMENTS_BM25_SEARCH_SQL, ("doc_id",)),
    (corpus.documents_phrase_search_job, corpus.DOCUMENTS_PHRASE_SEARCH_SQL, ("doc_id",)),
    (corpus.documents_common_terms_search_job, corpus.DOCUMENTS_COMMON_TERMS_SEARCH_SQL, ("doc_id",)),
    (corpus.part_fuzzy_search_job, corpus.PART_FUZZY_SEARCH_SQL, ("p_partkey",)),
    (corpus.part_multi_field_search_job, corpus.PART_MULTI_FIELD_SEARCH_SQL, ("p_partkey",)),
]


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _norm(v):
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, job, sql, key):
    folder, con = duck
    got_df = job(spark, folder)
    cols = got_df.columns
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in got_df.collect()), key=_key)
    res = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})")
    want = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
            else:
                assert a == b, (g, w)


def test_indexed_search_equals_scan_search(spark, sf001, tmp_path):
    from streamdex.operators.corpus_index import bm25_search, build_corpus_index
    from streamdex.plans.corpus import corpus

    build_corpus_index(corpus(spark, sf001), str(tmp_path / "idx"))
    for text in ("in the of", "En XYLO", "zzzz-not-a-term"):
        got = {r.doc_id: r.score for r in bm25_search(spark, str(tmp_path / "idx"), text).collect()}
        want = {r.doc_id: r.score for r in corpus_bm25(spark, sf001, text).collect()}
        assert got.keys() == want.keys()
        assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)
    plan = bm25_search(spark, str(tmp_path / "idx"), "in the")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(term), In(term" in plan or "In(term" in plan


def corpus_bm25(spark, folder, text):
    from streamdex.plans.corpus import documents_bm25_search_job

    return documents_bm25_search_job(spark, folder, text=text)
