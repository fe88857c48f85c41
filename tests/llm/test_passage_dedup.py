import random

from streamdex.llm import passage_dedup


def _expected(rows, least):
    """Words of windows that repeat an earlier one, from all windows of all texts."""
    words = {i: (t or "").split() for i, t in rows}
    first, gone = {}, {i: set() for i in words}
    for i in sorted(words):
        for at in range(len(words[i]) - least + 1):
            doc, start = first.setdefault(tuple(words[i][at:at + least]), (i, at))
            if (doc, start) != (i, at):
                gone[i].update(range(max(at, start + least) if doc == i else at, at + least))
    return gone


def _check(documents, rows, least):
    found = passage_dedup.delete_repeated_passages(documents(rows), min_words=least).collect()
    gone, texts = _expected(rows, least), dict(rows)
    assert len(found) == len(rows)
    for row in found:
        i = row["doc_id"]
        assert {n for r in row["deleted_runs"] for n in range(r["word"], r["word"] + r["length"])} == gone[i]
        assert row["deleted_words"] == len(gone[i])
        assert (row["text"] or "").split() == [w for n, w in enumerate((texts[i] or "").split()) if n not in gone[i]]
        if not gone[i]:
            assert row["text"] == texts[i]


def test_deletes_what_a_search_over_all_windows_deletes(documents):
    chance = random.Random(5)
    rows = [(i, "".join(chance.choice("abc") + chance.choice([" ", "\n", "  ", "\t"]) for _ in range(chance.randrange(40))))
            for i in range(40)]
    rows += [(100, None), (101, ""), (102, " \n" + rows[3][1]), (103, "a " * 60), (104, "b c " * 30)]
    _check(documents, rows, 6)


def test_passage_set_into_the_middle_of_a_line(documents):
    chance = random.Random(6)

    def prose(n):
        return " ".join(f"w{chance.randrange(10**6)}" for _ in range(n))

    shared, short = prose(55), prose(49)
    rows = [(i, f"{prose(30)} {shared} {prose(20)}\n{prose(9)} {short} {prose(i)}") for i in range(1, 5)]
    rows += [(9, shared.replace(" ", "\n")), (10, rows[0][1]), (11, rows[1][1].replace("\n", " new words "))]
    _check(documents, rows, 50)


def test_no_documents(documents):
    assert passage_dedup.delete_repeated_passages(documents([])).count() == 0


def test_columns_of_any_name_stay(documents):
    rows = documents([(2**60 + 1, "a b c d e f"), (None, "a b c d e f"), (3, None)])
    rows = rows.withColumns({"_id": rows.doc_id, "_hash": rows.text, "deleted_words": rows.lang})
    found = {r["_id"]: r for r in passage_dedup.delete_repeated_passages(rows, min_words=6).collect()}
    assert [found[i]["text"] for i in (2**60 + 1, None, 3)] == ["", "a b c d e f", None]
    assert found[2**60 + 1]["_hash"] == "a b c d e f" and found[2**60 + 1]["deleted_words"] == 6
