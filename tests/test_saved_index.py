"""Searches answered from a saved index, against plain Python over the current documents."""

import random
import re

import pytest
import regex
from streamdex.plans import indexes, searches

TEXT = {"id": "id", "cusip": "cusip", "isin": "isin", "securityType": "security_type", "currency": "currency"}


def terms(text):
    return [] if text is None else regex.findall(r"[\p{L}\p{N}]+", text.lower())


def distance(a: str, b: str) -> int:
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(before[j] + 1, now[-1] + 1, before[j - 1] + (x != y)))
        before = now
    return before[-1]


def run_of(wanted: list[str], held: list[str], prefix: bool) -> bool:
    """Whether ``wanted`` stands in ``held`` as neighbours in order; with ``prefix`` the last one may go on."""
    fits = lambda a, b, last: b.startswith(a) if prefix and last else a == b
    size = len(wanted)
    return bool(size) and any(all(fits(w, h, i == size - 1) for i, (w, h) in enumerate(zip(wanted, held[at:at + size])))
                              for at in range(len(held) - size + 1))


def hits(doc: dict, request: dict) -> bool:
    kind, query = request["kind"], request["query"]
    if not query or request["index_name"] not in (None, doc["index_name"]):
        return False
    if kind == "get":
        return doc["doc_id"] == query
    fields = [*TEXT, "value"] if kind == "query_string" else request["fields"] or []
    asked = terms(query)
    for field in fields:
        if field == "value":
            number = re.fullmatch(r"([+-]?[0-9]+)(\.0*)?", query.strip())
            if kind in ("term", "match", "multi_match", "query_string") and number and int(number[1]) == doc["value"]:
                return True
        elif field in TEXT:
            held = terms(doc[TEXT[field]])
            every = all if request["operator"] == "and" and kind in ("match", "multi_match") else any
            if {"term": lambda: query in held,
                "match": lambda: bool(asked) and every(t in held for t in asked),
                "multi_match": lambda: bool(asked) and every(t in held for t in asked),
                "query_string": lambda: any(t in held for t in asked),
                "match_phrase": lambda: run_of(asked, held, False),
                "match_phrase_prefix": lambda: run_of(asked, held, True),
                "fuzzy": lambda: any(distance(a, t) <= 1 for a in asked for t in held if abs(len(a) - len(t)) < 2),
                "regexp": lambda: any(regex.fullmatch(query, t) for t in held)}.get(kind, lambda: False)():
                return True
    return False


def test_suggestions_are_the_closest_terms(spark, odd):
    held = {}
    for doc in indexes.snapshot(spark, odd).collect():
        for term in {t for column in TEXT.values() for t in terms(doc[column])}:
            held[term] = held.get(term, 0) + 1
    asked = {}
    for request in spark.read.parquet(odd + "/search_requests.parquet").collect():
        if request["kind"] in searches.ANALYZED_KINDS:
            for term in set(terms(request["query"])) - set(held):
                asked[term] = asked.get(term, 0) + 1
    expected = {}
    for term, requests in asked.items():
        near = min((distance(term, t), -n, t) for t, n in held.items())
        expected[term] = (requests, near[2], near[0], -near[1]) if near[0] <= 2 else (requests, None, None, None)
    rows = searches.search_term_suggestions_job(spark, odd).collect()
    assert {r["term"]: (r["requests"], r["suggestion"], r["distance"], r["documents"]) for r in rows} == expected


def test_exported_pages_hold_the_whole_ranking(spark, odd):
    found = searches.ranked_hits_export_job(spark, odd, size=7).orderBy("rank").collect()
    ranking = searches.page(searches.match_search_job(spark, odd, "currency", "usd"), 0, len(found) + 1).collect()
    assert [(r["rank"], r["index_name"], r["doc_id"]) for r in found] == [(r["rank"], r["index_name"], r["doc_id"]) for r in ranking]
    assert [r["page"] for r in found] == [i // 7 + 1 for i in range(len(found))]
