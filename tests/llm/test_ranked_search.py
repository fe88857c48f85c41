import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from streamdex.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(documents: list[tuple], items: dict[int, str], count: int) -> set[tuple]:
    """Every document scored for every item."""
    held = [(doc_id, Counter(plain_terms(text))) for doc_id, text in documents]
    held = [(doc_id, terms) for doc_id, terms in held if terms]
    total = sum(sum(terms.values()) for _, terms in held)
    rows = set()
    for item, text in items.items():
        scores = []
        for doc_id, terms in held:
            length = 50 + 50 * sum(terms.values()) * len(held) // total
            score = 0
            for term in set(plain_terms(text)) & set(terms):
                holding = sum(term in other for _, other in held)
                weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holding + 1)))
                score += weight * (1_000_000_000 * terms[term] // (1000 * terms[term] + 20 * length))
            if score:
                scores.append((-score, doc_id))
        rows |= {(item, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:count])}
    return rows


def test_best_documents_equal_a_plain_ranking(spark, documents, monkeypatch):
    chance = random.Random(3)
    words = ["straße", "Été", "İx", "a-b", "the", "The", "x1", "字", "one", "two", *(f"w{i}" for i in range(40))]
    texts = [" ".join(chance.choices(words, weights=range(len(words), 0, -1), k=chance.randrange(40))) for _ in range(300)]
    rows = [*enumerate([None, "", " ._ ", "w1 " * 3000, *texts]), *((1000 + i, "the same text w1") for i in range(60))]
    items = {1: "the W1 w2 The", 2: "w39 straße", 3: "nowhere", 4: "", 5: " ".join(words)}
    queries = spark.createDataFrame([*items.items(), (6, None)], "item_id long, text string")
    expected = plain_search(rows, items, 50)
    for levels in (14, 4):
        monkeypatch.setattr(ranked_search, "RANGE_LEVELS", levels)
        found = ranked_search.search_documents(documents(rows).repartition(3), queries)
        assert {tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()} == expected


@pytest.mark.parametrize("seed", range(5))
def test_treap_finds_the_greatest_sums(seed):
    chance = np.random.default_rng(seed)
    grid = np.where(chance.random((20, 500)) < 0.2, chance.integers(1, 30, (20, 500)), 0)
    rows, columns = np.nonzero(grid)
    treap = ranked_search.Treap(rows, columns, grid[rows, columns], 9)
    wanted = np.array([1, 4, 7, 19])
    found, scores = treap.best(wanted, 10, 1)
    sums = grid[wanted].sum(axis=0)
    least = np.sort(sums)[-10]
    assert dict(zip(found.tolist(), scores.tolist())) == {c: sums[c] for c in np.flatnonzero(sums >= least)}


def test_empty_tables(spark, documents):
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search_documents(documents([]), queries).count() == 0
    assert ranked_search.search_documents(documents([(1, "a")]), queries.limit(0)).count() == 0
