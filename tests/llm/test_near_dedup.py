import random
import re

from streamdex.llm import near_dedup


def _similarity(a, b):
    def shingles(text):
        words = re.findall(r"\w+", (text or "").lower())
        size = min(5, len(words))
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def _texts():
    chance = random.Random(3)
    vocabulary = [f"word{i}" for i in range(400)]
    rows = [(1, None), (2, ""), (3, "one two"), (4, "One, two!"), (5, "x" * 50_000)]
    for group in range(6):
        base = chance.choices(vocabulary, k=120)
        for copy in range(8):
            words = list(base)
            for _ in range(chance.choice((0, 1, 2, 4, 8))):
                words[chance.randrange(len(words))] = chance.choice(vocabulary)
            rows.append((100 * (group + 1) + copy, " ".join(words)))
    return rows


def test_links_equal_all_pairs_comparison(documents, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_MEMBERS", 3)  # several tiles per group
    rows = _texts()
    found = {r["doc_id"]: r for r in near_dedup.near_duplicates(documents(rows)).collect()}
    assert set(found) == {i for i, _ in rows}
    text = dict(rows)
    classes = {i: min(j for j, u in rows if _similarity(text[i], u) == 1.0) for i in text}
    assert {i: r["class_id"] for i, r in found.items()} == classes
    heads = sorted(set(classes.values()))
    for head in heads:
        near = [o for o in heads if o != head and _similarity(text[head], text[o]) >= 0.8]
        assert (found[head]["linked_ids"] or []) == near
        assert found[head]["links"] == len(near)
        assert all(found[o]["group_id"] == found[head]["group_id"] for o in near)


def test_one_document_of_each_group_stays(documents):
    rows = _texts()
    docs = documents(rows)
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    groups = {r["doc_id"]: r["group_id"] for r in near_dedup.near_duplicates(docs).collect()}
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))


def test_no_documents(documents):
    assert near_dedup.near_duplicates(documents([])).count() == 0


def test_pruning_threshold_follows_the_posterior():
    least = near_dedup.least_matches(0.8, 1e-4)
    assert list(least) == sorted(least)
    assert 0 < least[0] < 0.8 * near_dedup.STEP
