"""Index search jobs against a plain-Python model of the same rules, over the
current documents of the odd export."""

import math
from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation

import pytest
import regex

from streamdex.plans import indexes, searches

TEXT = {"id": "id", "cusip": "cusip", "isin": "isin", "securityType": "security_type", "currency": "currency"}
K1, B = 1.2, 0.75


def terms(text):
    return None if text is None else regex.findall(r"[\p{L}\p{N}]+", text.lower())


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def whole(text):
    try:
        d = Decimal(text.strip())
    except InvalidOperation:
        return None
    return int(d) if d.is_finite() and d == d.to_integral_value() else None


class Model:
    def __init__(self, docs):
        self.docs = docs
        self.stats = {}
        for f, col in TEXT.items():
            per = defaultdict(lambda: {"N": 0, "sum": 0, "n": Counter()})
            for d in docs:
                t = terms(d[col])
                if t:
                    s = per[d["index_name"]]
                    s["N"] += 1
                    s["sum"] += len(t)
                    s["n"].update(set(t))
            self.stats[f] = per

    def bm25(self, d, f, qs):
        t = terms(d[TEXT[f]]) or []
        s = self.stats[f][d["index_name"]]
        out = 0.0
        for q in qs:
            tf = t.count(q)
            if tf:
                n, big_n, avgdl = s["n"][q], s["N"], s["sum"] / s["N"]
                out += math.log(1 + (big_n - n + 0.5) / (n + 0.5)) * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(t) / avgdl))
        return out

    def match(self, f, text, op="or"):
        qs = list(dict.fromkeys(terms(text)))
        out = {}
        for d in self.docs:
            t = terms(d[TEXT[f]])
            if not t or not qs:
                continue
            held = [q in t for q in qs]
            if (all(held) if op == "and" else any(held)):
                out[(d["index_name"], d["doc_id"])] = self.bm25(d, f, qs)
        return out


@pytest.fixture(scope="module")
def model(spark, odd):
    return Model([r.asDict() for r in indexes.snapshot(spark, odd).collect()])


def scores(df):
    return {(r.index_name, r.doc_id): r.score for r in df.collect()}


def close(got, want):
    assert got.keys() == want.keys()
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-12), k


def test_match_bm25_and_tfidf(spark, odd, model):
    close(scores(searches.match_search_job(spark, odd)), model.match("currency", "usd EUR"))
    close(scores(searches.match_search_job(spark, odd, operator="and", text="usd EUR")), model.match("currency", "usd EUR", "and"))
    close(scores(searches.bm25_scores_job(spark, odd)), model.match("currency", "usd"))
    tfidf = {}
    for d in model.docs:
        t = terms(d["currency"]) or []
        s = model.stats["currency"][d["index_name"]]
        held = [q for q in ("usd", "eur") if q in t]
        if held:
            tfidf[(d["index_name"], d["doc_id"])] = sum(t.count(q) * math.log(s["N"] / s["n"][q]) for q in held)
    close(scores(searches.tfidf_scores_job(spark, odd)), tfidf)


def test_term_multi_match_and_any_field(spark, odd, model):
    want = {(d["index_name"], d["doc_id"]): model.bm25(d, "id", ["sd9990000001"])
            for d in model.docs if "sd9990000001" in (terms(d["id"]) or [])}
    close(scores(searches.term_search_job(spark, odd)), want)
    multi = {}
    for f in ("id", "isin", "cusip"):
        for k, v in model.match(f, "SD9990000001 SD0000000001").items():
            multi[k] = max(multi.get(k, v), v)
    close(scores(searches.multi_match_search_job(spark, odd)), multi)
    got = {(r.index_name, r.doc_id) for r in searches.search_any_field_job(spark, odd, text="USD").collect()}
    want = {(d["index_name"], d["doc_id"]) for d in model.docs
            if any("usd" in (terms(d[c]) or []) for c in TEXT.values())}
    assert got == want
    num = {(r.index_name, r.doc_id) for r in searches.search_any_field_job(spark, odd, text=" 57 ").collect()}
    assert num == {(d["index_name"], d["doc_id"]) for d in model.docs if d["value"] == 57}


def test_phrases_fuzzy_bool_common(spark, odd, model):
    def seq_hits(f, qs, prefix):
        out = set()
        for d in model.docs:
            t = terms(d[TEXT[f]]) or []
            for p in range(len(t) - len(qs) + 1):
                head = t[p:p + len(qs)]
                if head[:-1] == qs[:-1] and (head[-1].startswith(qs[-1]) if prefix else head[-1] == qs[-1]):
                    out.add((d["index_name"], d["doc_id"]))
                    break
        return out

    phrase = scores(searches.phrase_search_job(spark, odd))
    assert set(phrase) == seq_hits("cusip", ["cusip", "is"], False)
    prefix = set(scores(searches.phrase_prefix_search_job(spark, odd)))
    assert prefix == seq_hits("id", ["sd99900000"], True)
    fuzzy = set(scores(searches.fuzzy_search_job(spark, odd)))
    assert fuzzy == {(d["index_name"], d["doc_id"]) for d in model.docs
                     if any(lev(t, "sd9990000001") <= 1 for t in (terms(d["id"]) or []))}
    boolean = set(scores(searches.bool_search_job(spark, odd)))
    exact = {(d["index_name"], d["doc_id"]) for d in model.docs if "sd9990000001" in (terms(d["id"]) or [])}
    assert boolean == prefix - exact
    common = scores(searches.common_terms_search_job(spark, odd))
    want = {}
    for d in model.docs:
        t = terms(d["cusip"])
        if not t:
            continue
        s = model.stats["cusip"][d["index_name"]]
        qs = ["cusip", "is", "ka"]
        is_common = {q: s["N"] > 0 and s["n"][q] / s["N"] > 0.001 for q in qs}
        held = {q: q in t for q in qs}
        if any(held[q] and not is_common[q] for q in qs) or (all(is_common.values()) and all(held.values())):
            want[(d["index_name"], d["doc_id"])] = model.bm25(d, "cusip", qs)
    close(common, want)


def test_sorted_paged_and_filtered(spark, odd, model):
    hits = model.match("currency", "USD")
    by_value = sorted(hits, key=lambda k: (
        next(d["value"] for d in model.docs if (d["index_name"], d["doc_id"]) == k) is None,
        -(next(d["value"] for d in model.docs if (d["index_name"], d["doc_id"]) == k) or 0), k))
    got = [(r.index_name, r.doc_id) for r in searches.sorted_search_job(spark, odd).orderBy("rank").collect()]
    assert got == by_value
    ranked = sorted(hits, key=lambda k: (-round(hits[k], 6), k))
    page = [(r.rank, (r.index_name, r.doc_id)) for r in searches.paged_search_job(spark, odd, start=5, size=7).orderBy("rank").collect()]
    assert page == [(i + 6, k) for i, k in enumerate(ranked[5:12])]
    filt = searches.source_filtered_search_job(spark, odd, source_fields=("value", "nosuch", "id"))
    assert filt.columns == ["index_name", "doc_id", "score", "value", "nosuch", "id"]
    assert all(r.nosuch is None and r.id is not None for r in filt.collect())
