import hashlib
import random

from streamdex.llm import exact_dedup


def _rows():
    chance = random.Random(4)
    long = "".join(chance.choices("abcdefgh ", k=60_000))
    return [(1, long), (2, long), (3, long[:-1] + "!"), (4, None), (5, ""), (6, "A"), (7, "a"), (9, "a"), (9, "a"), (8, "a")]


def test_groups_equal_texts_even_with_weak_hashes(documents):
    rows = _rows()
    for size in (1, 16):
        found = exact_dedup.find_exact_duplicates(documents(rows), id_bytes=size).collect()
        expected = []
        for i, text in rows:
            same = [j for j, u in rows if (u or "") == (text or "")]
            expected.append((i, max(same), len(same), i == max(same), hashlib.sha256((text or "").encode()).hexdigest()))
        assert sorted(map(tuple, found)) == sorted(expected)


def test_chunks_follow_content_not_position():
    text = _rows()[0][1].encode()
    ends, moved = exact_dedup.cut_points(text), exact_dedup.cut_points(b"some more in front " + text)
    assert len(ends) > 2 and {e + 19 for e in ends} & set(moved[:-1])


def test_one_row_of_each_text_stays(documents):
    docs = documents(_rows())
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 5, 6, 9]
    assert exact_dedup.find_exact_duplicates(documents([])).count() == 0
