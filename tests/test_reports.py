"""Reports checked against plain-Python computations over the odd test table."""

import collections
import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

from streamdex.plans import indexes, ingest, reports
from tests.plain_decoder import decode


@pytest.fixture(scope="module")
def messages(odd):
    seen = {}
    for r in pq.read_table(odd + "/security_messages.parquet").to_pylist():
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    out = []
    for key, r in seen.items():
        text = r["value"].decode("utf-8", "replace") if r["value"] is not None else None
        out.append({**r, **decode(text), "key3": key})
    return out


def test_type_changes(spark, odd, messages):
    by_id = collections.defaultdict(list)
    for m in messages:
        if m["status"] == "ok":
            by_id[m["id"]].append(m)
    want = {}
    for i, ms in by_id.items():
        types = sorted({m["security_type"] for m in ms})
        if len(types) >= 2:
            last = max(ms, key=lambda m: (m["timestamp"], m["partition"], m["offset"]))
            want[i] = (types, last["security_type"], len(ms))
    got = {r.id: (r.types, r.latest_type, r.messages) for r in reports.type_change_report_job(spark, odd).collect()}
    assert got == want


def test_heavy_hitters_bounds(spark, odd, messages):
    ok = [m["id"] for m in messages if m["status"] == "ok"]
    total = len(ok)
    counts = collections.Counter(ok)
    got = {r.id: r.est_messages for r in reports.heavy_hitter_securities_job(spark, odd).collect()}
    for i, c in counts.items():
        if c >= 0.01 * total:
            assert i in got
        if c < 0.005 * total:
            assert i not in got
    for i, est in got.items():
        assert abs(est - counts[i]) <= 0.001 * total
    assert max(counts.values()) > 0.05 * total and counts.most_common(1)[0][0] in got


def test_distinct_per_day_within_tolerance(spark, odd, messages):
    groups = collections.defaultdict(list)
    for m in messages:
        if m["status"] == "ok":
            groups[(m["timestamp"].astimezone(dt.timezone.utc).date(), m["security_type"])].append(m["id"])
    got = {(r.day, r.security_type): (r.distinct_ids, r.messages)
           for r in reports.approx_distinct_securities_per_day_job(spark, odd).collect()}
    assert set(got) == set(groups)
    for k, ids in groups.items():
        x = len(set(ids))
        assert abs(got[k][0] - x) <= max(1, 0.05 * x)
        assert got[k][1] == len(ids)


def test_value_quantiles_rank_condition(spark, odd):
    docs = ingest.current_documents(spark, odd).collect()
    by_index = collections.defaultdict(list)
    for d in docs:
        by_index[d.index_name].append(d.value)
    for r in reports.security_value_quantiles_job(spark, odd).collect():
        vals = sorted(v for v in by_index[r.index_name] if v is not None)
        assert r.documents == len(by_index[r.index_name]) and r.with_value == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = math.ceil(q * len(vals))
            first = vals.index(got) + 1
            last = len(vals) - vals[::-1].index(got)
            assert first - 0.01 * len(vals) <= rank <= last + 0.01 * len(vals)
        assert r.p50 <= r.p90 <= r.p99


def test_tumbling_windows(spark, odd, messages):
    want = collections.defaultdict(lambda: [0, None])
    for m in messages:
        ts = m["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        start = ts.replace(minute=ts.minute - ts.minute % 10, second=0, microsecond=0)
        w = want[(start, m["security_type"])]
        w[0] += 1
        if m["value"] is not None:
            w[1] = (w[1] or 0) + m["value"]
    got = {(r.window_start.replace(tzinfo=None), r.security_type): [r.messages, r.value_sum]
           for r in reports.tumbling_window_counts_job(spark, odd).collect()}
    assert got == dict(want)


def test_sliding_windows_and_index_laws(spark, odd, messages):
    sliding = reports.sliding_window_counts_job(spark, odd).collect()
    assert sum(r.messages for r in sliding) == 2 * len(messages)
    accepted = ingest.accepted(spark, odd).count()
    assert sum(r.accepted for r in sliding) == 2 * accepted
    stats = {r.index_name: r for r in ingest.index_stats_job(spark, odd).collect()}
    assert sum(r.writes for r in stats.values()) == accepted
    assert stats["fx"].documents == 0 and stats["fx"].declared
    post = indexes.term_postings_job(spark, odd)
    bad = post.groupBy("index_name", "field", "doc_id", "dl").sum("tf").where("`sum(tf)` != dl")
    assert bad.count() == 0


def test_write_results_match_plain_ranking(spark, odd, messages):
    routes = {r.security_type: r.index_name for r in spark.read.parquet(odd + "/type_routes.parquet").collect()
              if r.index_name is not None}
    by_key = collections.defaultdict(list)
    for m in messages:
        if m["status"] == "ok" and m["security_type"] in routes:
            by_key[(routes[m["security_type"]], m["id"])].append(m)
    want = {}
    for (index, doc), ms in by_key.items():
        for i, m in enumerate(sorted(ms, key=lambda m: (m["timestamp"], m["partition"], m["offset"])), 1):
            want[(m["topic"], m["partition"], m["offset"])] = (index, doc, i, "created" if i == 1 else "updated")
    got = {(r.topic, r.partition, r.offset): (r.index_name, r.doc_id, r.version, r.result)
           for r in ingest.write_results_job(spark, odd).collect()}
    assert got == want
