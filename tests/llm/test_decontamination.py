from pyspark.sql import functions as F

from streamdex.llm import decontamination

ITEM = "a train with Maria leaves the old station at 9 and travels 120 miles before it meets Maria again"


def _leaks(spark, documents, rows, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    return {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(documents(rows), benchmark).collect()}


def test_finds_verbatim_and_changed_questions_with_consistent_slots(spark, documents):
    changed = ITEM.replace("Maria", "Jonas").replace("120", "75").replace("9", "11").replace("miles", "km")
    broken = ITEM.replace("Maria leaves", "Jonas leaves").replace("meets Maria", "meets Petra")
    filler = "some other words stand here before it. " * 20
    rows = [(1, filler + ITEM + ". and more"), (2, filler + changed), (3, broken), (4, filler), (5, None), (6, ""),
            (7, ITEM[:40]), (1, filler + ITEM + ". and more")]
    assert _leaks(spark, documents, rows, [(10, ITEM), (11, "too short"), (12, None)]) == {(1, 10), (2, 10)}


def test_clean_documents_stay_with_their_columns(spark, documents):
    docs = documents([(1, ITEM), (2, "clean"), (3, None)])
    benchmark = spark.createDataFrame([(10, ITEM)], "item_id long, text string")
    kept = decontamination.drop_leaking(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {2, 3}
    assert decontamination.drop_leaking(docs, benchmark.limit(0)).count() == 3


def test_texts_that_may_be_wanted_are_found_without_a_shuffle(spark, documents):
    docs = documents([(i, f"made-up text {i}") for i in range(50)]).withColumn("text_hash", F.xxhash64("text"))
    found = decontamination._maybe_among(docs, docs.where("doc_id IN (3, 40)"))
    assert [r["doc_id"] for r in found.coalesce(1).collect()] == [3, 40]


def test_clean_documents_are_not_shuffled(spark, documents):
    rows = [(i, f"clean text {i}") for i in range(300, 0, -1)]
    benchmark = spark.createDataFrame([(10, ITEM)], "item_id long, text string")
    kept = decontamination.drop_leaking(documents([(1000, ITEM), *rows]).coalesce(1), benchmark)
    assert [(r["doc_id"], r["text"]) for r in kept.collect()] == rows
