"""The schema of stored documents and the repair of rejected messages, against plain Python."""

import pytest

from streamdex.operators.field_schema import index_schema
from streamdex.plans import indexes, ingest
from tests.plain_decoder import Bad, Num, parse


def walk(value, path: str = "") -> set[tuple[str, str]]:
    """(path, kind) of every scalar in a parsed JSON value."""
    if isinstance(value, dict):
        return {pair for name, inner in value.items() for pair in walk(inner, f"{path}.{name}" if path else name)}
    if isinstance(value, list):
        return {pair for inner in value for pair in walk(inner, path)}
    if value is None:
        return set()
    if isinstance(value, Num):
        whole = not set(value.text) & set(".eE") and -(2**63) <= int(value.text) < 2**63
        return {(path, "long" if whole else "double")}
    return {(path, "boolean" if isinstance(value, bool) else "text")}


def plain_schema(docs) -> dict:
    kinds, documents = {}, {}
    for index_name, source in docs:
        try:
            parsed = parse(source or "")
        except (Bad, ValueError, IndexError):
            continue
        values = walk(parsed) if isinstance(parsed, dict) else set()
        for path, kind in values:
            kinds.setdefault((index_name, path), set()).add(kind)
        for path in {path for path, _ in values}:
            documents[index_name, path] = documents.get((index_name, path), 0) + 1
    types = lambda seen: next(iter(seen)) if len(seen) == 1 else "double" if seen == {"double", "long"} else "text"
    return {key: (types(seen), sorted(seen), documents[key]) for key, seen in kinds.items()}


# Documents made up for the test.
SOURCES = ['{"a":1,"b":{"c":[1,2.0,{"d":"x","e":null}]},"f":5.0}', "{'a':12345678901234567890,b:{c:[]},\"f\":1e2}", '{"a":true,"a":"last","b.c":7}',
           '{"a":{"x":1,"x":false}}', "[1]", "", None, '{"a":1} {', '{"f":3,"g":[[1,"2"],[null]]}']


def test_schema_equals_a_plain_walk(spark, odd):
    rows = [("i" if n % 2 else "j", str(n), source) for n, source in enumerate(SOURCES)]
    made_up = spark.createDataFrame(rows, "index_name string, doc_id string, source string")
    for docs in (made_up, indexes.snapshot(spark, odd)):
        found = {(r["index_name"], r["path"]): (r["type"], r["kinds"], r["documents"]) for r in index_schema(docs).collect()}
        assert found == plain_schema([(r["index_name"], r["source"]) for r in docs.collect()])


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_repairs_equal_a_plain_lookup(spark, request, folder):
    folder = request.getfixturevalue(folder)
    ids, types = {}, {}
    for doc in indexes.snapshot(spark, folder).collect():
        ids.setdefault(doc["cusip"], set()).add(doc["doc_id"])
        types.setdefault(doc["doc_id"], set()).add(doc["index_name"])
    routes = {r["security_type"]: r["index_name"] for r in ingest.index_routes(spark, folder).collect()}
    expected = {}
    for m in ingest.decoded(spark, folder).where("status in ('missing_id', 'missing_type')").collect():
        without_id = m["status"] == "missing_id"
        key = m["cusip"] if without_id else m["id"]
        known = (ids if without_id else types).get(key, set()) if key is not None else set()
        outcome, index_name, doc_id = "unknown" if not known else "ambiguous", None, None
        if len(known) == 1:
            value = next(iter(known))
            index_name = routes.get(m["security_type"] if without_id else value)
            outcome = "indexed" if index_name else "unrouted"
            doc_id = (value if without_id else m["id"]) if index_name else None
        expected[m["topic"], m["partition"], m["offset"]] = (m["status"], outcome, index_name, doc_id)
    rows = indexes.reject_repair_job(spark, folder).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == expected and len(rows) == len(expected)
    assert any(outcome == "indexed" for _, outcome, _, _ in expected.values())
