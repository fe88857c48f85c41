import math

import pytest
from pyspark.sql import functions as F

from streamdex.operators import search as S
from streamdex.plans.searches import page
from streamdex.sources.generator import generate_securities


@pytest.fixture(scope="module")
def demo(spark):
    recs = generate_securities(spark, 101)
    return recs.select(
        F.lit("equity").alias("index_name"),
        F.col("id").alias("doc_id"),
        "id", "cusip", "isin", F.col("securityType").alias("security_type"), "value", "currency",
    ).cache()


def hits(demo, clause):
    return {r.doc_id: r.score for r in S.search(demo, clause, S.INDEX_SPEC).collect()}


def test_generator(demo):
    assert demo.count() == 101
    assert demo.agg(F.sum("value")).first()[0] == 5050


def test_term_is_not_analysed(demo):
    assert set(hits(demo, S.Term("isin", "ms98"))) == {"MS98"}
    assert hits(demo, S.Term("isin", "MS98")) == {}


def test_match_and_multi_match(demo):
    assert set(hits(demo, S.Match("isin", "MS98"))) == {"MS98"}
    assert set(hits(demo, S.MultiMatch(["isin", "cusip"], "MS98 MS99", "or"))) == {"MS98", "MS99"}
    assert hits(demo, S.MultiMatch(["isin", "cusip"], "MS98 MS99", "and")) == {}
    assert len(hits(demo, S.AnyField("USD"))) == 101
    assert set(hits(demo, S.AnyField("MS98"))) == {"MS98"}


def test_bm25_sample_score(demo):
    scores = hits(demo, S.Match("currency", "usd"))
    assert len(scores) == 101
    expected = math.log(1 + 0.5 / 101.5)
    assert all(abs(s - expected) < 1e-9 for s in scores.values())
    assert abs(expected - 0.0049140146) < 1e-9


def test_phrases(demo):
    assert set(hits(demo, S.Phrase("isin", "MS98"))) == {"MS98"}
    assert set(hits(demo, S.Phrase("isin", "is MS98"))) == {"MS98"}
    assert hits(demo, S.Phrase("isin", "MS98 is")) == {}
    prefix = set(hits(demo, S.PhrasePrefix("isin", "MS9")))
    assert prefix == {"MS9"} | {f"MS{i}" for i in range(90, 100)}


def test_fuzzy(demo):
    got = set(hits(demo, S.Fuzzy("isin", "ms98", 1)))
    want = {"MS8", "MS9"} | {f"MS{i}8" for i in range(1, 10)} | {f"MS{i}" for i in range(90, 100)}
    assert got == want and len(got) == 20
    assert set(hits(demo, S.Fuzzy("isin", "ms98", 0))) == set(hits(demo, S.Match("isin", "ms98")))


def test_bool_and_boost(demo):
    b = S.Bool(must=[S.PhrasePrefix("isin", "MS9")], must_not=[S.Term("isin", "ms98")])
    assert len(hits(demo, b)) == 10
    plain = hits(demo, S.Match("isin", "MS98 MS97"))
    boosted = hits(demo, S.Boost(S.Match("isin", "MS98 MS97"), 2.0))
    assert plain.keys() == boosted.keys()
    assert all(abs(boosted[k] - 2 * plain[k]) < 1e-12 for k in plain)
    only_should = S.Bool(should=[S.Term("isin", "ms1"), S.Term("isin", "ms2")])
    assert set(hits(demo, only_should)) == {"MS1", "MS2"}


def test_common_terms_cutoff_one_is_match_or(demo):
    a = hits(demo, S.CommonTerms("isin", "is ms5", 1.0))
    b = hits(demo, S.Match("isin", "is ms5", "or"))
    assert a.keys() == b.keys()
    # 'is' is in every record: common at a low cutoff, so only the rare term decides.
    assert set(hits(demo, S.CommonTerms("isin", "is ms5", 0.5))) == {"MS5"}


def test_value_field_and_paging(demo):
    assert set(hits(demo, S.Match("value", " 42 "))) == {"MS42"}
    res = S.search(demo, S.Match("currency", "usd"), S.INDEX_SPEC)
    p1 = [r.doc_id for r in page(res, 0, 10).orderBy("rank").collect()]
    p2 = [r.doc_id for r in page(res, 10, 10).orderBy("rank").collect()]
    full = sorted(r.doc_id for r in res.collect())
    assert p1 + p2 == full[:20]
    assert page(res, 0, 0).count() == 0


def test_pages_are_slices_of_one_ranking(demo):
    res = S.search(demo, S.Match("currency", "usd"), S.INDEX_SPEC)
    full = {r.rank: r.doc_id for r in page(res, 0, 1000).collect()}
    assert sorted(full) == list(range(1, len(full) + 1))
    assert {r.rank: r.doc_id for r in page(res, 20, 15).collect()} == {k: full[k] for k in range(21, 36)}
