import hashlib
import random

import pytest

from streamdex.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, node string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """The trie by comparing all beginnings with each other."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(m[:-1] == node for m in members if m), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("partitions", [1, 8, 40])
def test_nodes_equal_a_plain_trie(spark, partitions):
    chance = random.Random(partitions)
    conversations = {}
    for conv_id in range(150):  # made-up turns; a third of the conversations are equal
        turns = [("user", "hi there")] * 3 if conv_id % 3 == 0 else [
            (chance.choice(["user", ""]), chance.choice(["", "one", "two words", "a  b\nc"])) for _ in range(chance.randrange(6))]
        conversations[conv_id * 7919 % 20011 - 50] = turns
    rows = [(c, None if at == 0 else at, role or None, text or None, "x", "y") for c, turns in conversations.items()
            for at, (role, text) in enumerate(turns)]
    chance.shuffle(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
        found = prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA), ids).select(COLUMNS).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, found), key=str) == plain_trie(conversations)


def test_long_and_no_conversations(spark):
    turns = [(c, at, "user", "a b") for c in (1, 2) for at in range(600)]
    found = prefix_trie.conversation_trie(spark.createDataFrame([(*t, "", "") for t in turns], SCHEMA)).collect()
    assert len(found) == 601
    assert {(r["n_convs"], r["n_leaves"], r["saved_tokens"]) for r in found if r["depth"] == 0} == {(2, 1, 1200)}
    assert prefix_trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
