import random

from streamdex.llm import line_dedup


def _expected(rows, least):
    """Lines of runs with ``least`` words or more that repeat an earlier run, from all runs of all texts."""
    lines = {i: (t or "").split("\n") for i, t in rows}
    places = {}
    for i in sorted(lines):
        for start in range(len(lines[i])):
            for end in range(start + 1, len(lines[i]) + 1):
                if sum(len(x.split()) for x in lines[i][start:end]) >= least:
                    places.setdefault(tuple(lines[i][start:end]), []).append((i, start, end))
    gone = {i: set() for i in lines}
    for found in places.values():
        for i, start, end in found[1:]:
            gone[i].update(range(start, end))
    return {i: (gone[i], "\n".join(x for n, x in enumerate(lines[i]) if n not in gone[i])) for i in lines}


def test_deletes_what_a_search_over_all_runs_deletes(documents):
    chance = random.Random(5)
    stock = ["", "a", "b c", "d e f", "g h", "i j k l", "m"]
    rows = [(i, "\n".join(chance.choices(stock, k=chance.randrange(1, 14)))) for i in range(25)]
    rows += [(100, None), (101, ""), (102, rows[3][1]), (103, "only here\n" + rows[4][1])]
    found = line_dedup.delete_repeated_lines(documents(rows), min_words=6).collect()
    expected = _expected(rows, 6)
    assert len(found) == len(rows)
    for row in found:
        gone, text = expected[row["doc_id"]]
        assert {n for r in row["deleted_runs"] for n in range(r["line"], r["line"] + r["length"])} == gone
        assert row["deleted_lines"] == len(gone)
        assert (row["text"] or "") == text


def test_no_documents(documents):
    assert line_dedup.delete_repeated_lines(documents([])).count() == 0


def test_columns_of_any_name_stay(documents):
    rows = documents([(1, "a b c\nd e f"), (2, "a b c\nd e f")])
    found = {r["_id"]: r for r in line_dedup.delete_repeated_lines(rows.withColumns({"_id": rows.doc_id, "_hash": rows.text}), min_words=6).collect()}
    assert (found[1]["text"], found[2]["text"], found[2]["_hash"]) == ("a b c\nd e f", "", "a b c\nd e f")
