"""Benchmark questions in training documents, also with other numbers, names or units.

Words are canonicalised: numbers, names (capitalised words inside a sentence)
and units behind a number become typed placeholders. Windows of five canonical
words are hashed and joined between benchmark items and documents. A window may
match although its slots hold other values, so the slots are checked: within
one alignment of item and document, equal values must meet equal values.
Windows that break this don't count. A document holds an item if windows that
count cover enough of the item's windows.

Null texts match nothing. Items of fewer than five words, or whose windows are
mostly placeholders, have no window and match nothing. Rows equal in doc_id and
text count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamdex.plans.workspace import fresh_path, write_table

WINDOW_WORDS = 5
MIN_PLAIN_WORDS = 3
MIN_COVERAGE = 0.8
BROADCAST_WINDOWS = 500_000
HASH_BUCKETS = 1 << 20
UNITS = [
    "mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "yards", "miles", "metres", "meters", "kilometres",
    "kilometers", "mg", "g", "kg", "grams", "kilograms", "pounds", "ounces", "tonnes", "tons", "ml", "l", "litres",
    "liters", "gallons", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "percent", "dollars",
    "euros", "cents", "degrees",
]
NUMBER, NAME, UNIT = 1, 2, 3
_NAME_MARK = "\u0002"


def words(text: Column) -> Column:
    """Lower-case words; names keep a mark in front, and digit groups of one number stay together."""
    joined = F.regexp_replace(text, r"(?<=\d)[.,](?=\d)", "")
    marked = F.regexp_replace(joined, r"(?<=[\p{Ll}\d,;] )(?=\p{Lu}\p{Ll})", _NAME_MARK)
    return F.filter(F.split(F.lower(marked), rf"[^\p{{L}}\p{{N}}{_NAME_MARK}]+"), lambda w: w != "")


def kinds(parts: Column) -> Column:
    """Per word 64-bit code: a placeholder's number, or the hash of a plain word."""
    coded = F.transform(parts, lambda w: F.when(F.ascii(w).between(48, 57), F.lit(NUMBER).cast("long"))
                        .when(F.ascii(w) == 2, F.lit(NAME).cast("long")).otherwise(F.xxhash64(w)))
    before = F.concat(F.array(F.lit(0).cast("long")), coded)
    units = F.array(*[F.xxhash64(F.lit(u)) for u in UNITS])
    return F.zip_with(coded, F.slice(before, 1, F.size(coded)), lambda code, last: F.when(
        (last == NUMBER) & F.array_contains(units, code), F.lit(UNIT).cast("long")).otherwise(code))


def _pairwise(left: Column, right: Column, shift: int) -> Column:
    """Hashes of left[i] and right[i + shift], as far as both exist."""
    count = F.greatest(F.size(right) - shift, F.lit(0))
    return F.zip_with(F.slice(left, 1, count), F.slice(right, shift + 1, count), lambda a, b: F.xxhash64(a, b))


def with_windows(texts: DataFrame) -> DataFrame:
    """Adds codes and windows (hashes of WINDOW_WORDS codes from each word on) to rows with parts.

    Windows of two, four and five words are built from each other. Explode them with an outer generator: for
    the others Spark infers a filter on the array's size, which repeats every step that made it.
    """
    return (
        texts.withColumn("codes", kinds(F.col("parts")))
        .withColumn("two", _pairwise(F.col("codes"), F.col("codes"), 1))
        .withColumn("four", _pairwise(F.col("two"), F.col("two"), 2))
        .withColumn("windows", _pairwise(F.col("four"), F.col("codes"), 4))
        .drop("two", "four")
    )


def item_windows(benchmark: DataFrame) -> DataFrame:
    """item_id, item_at, window and total (the item's number of windows), without windows of mostly placeholders."""
    parts = with_windows(benchmark.select("item_id", words(F.coalesce("text", F.lit(""))).alias("parts")))
    plain = F.size(F.filter(F.slice("codes", F.col("item_at") + 1, WINDOW_WORDS), lambda c: ~c.isin(NUMBER, NAME, UNIT)))
    rows = (
        parts.select("item_id", "codes", F.posexplode_outer("windows").alias("item_at", "window"))
        .where((plain >= MIN_PLAIN_WORDS) & F.col("window").isNotNull()).drop("codes").distinct()
    )
    return rows.join(rows.groupBy("item_id").agg(F.count("*").alias("total")), "item_id")


def _maybe_among(rows: DataFrame, wanted: DataFrame, how: str = "left_semi") -> DataFrame:
    """``rows`` whose text's hash shares a bucket with one in ``wanted``: all wanted texts and few others.

    The buckets in use are a list of bounded size for every task, so the other texts are passed over without a shuffle.
    """
    used = wanted.select(F.pmod("text_hash", F.lit(HASH_BUCKETS)).alias("_bucket")).distinct()
    return rows.join(F.broadcast(used), F.pmod(F.xxhash64("text"), F.lit(HASH_BUCKETS)) == F.col("_bucket"), how)


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """doc_id, item_id, coverage and first_word (where the item begins in the document) for each item held.

    The items' windows go to every task if there are at most BROADCAST_WINDOWS; else both sides are shuffled.
    """
    spark = documents.sparkSession
    items = write_table(item_windows(benchmark), fresh_path(spark, "item-windows"))
    small = items.count() <= BROADCAST_WINDOWS
    rows = documents.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    found = (
        with_windows(rows.select("doc_id", "text_hash", words(F.col("text")).alias("parts")))
        .select("doc_id", "text_hash", F.posexplode_outer("windows").alias("at", "window"))
        .join(F.broadcast(items) if small else items, "window")
    )
    pair = ["doc_id", "text_hash", "item_id"]
    hits = found.select(*pair, "item_at", "at", "total").distinct()
    likely = (
        hits.groupBy(*pair, "total")
        .agg(F.countDistinct("item_at").alias("covered"), F.collect_set(F.struct("item_at", "at")).alias("hits"))
        .where(F.col("covered") >= min_coverage * F.col("total"))
    )
    likely = write_table(likely, fresh_path(spark, "likely-leaks"))

    # Slots: the words of each matching window, side by side. Of the texts, only those that may be among the likely
    # ones are shuffled; a merge join finds these, so that no list of leaking documents has to fit into a task.
    rows = _maybe_among(rows, likely)
    item_words = benchmark.select("item_id", words(F.coalesce("text", F.lit(""))).alias("item_parts"))
    item_codes = item_words.withColumn("item_codes", kinds(F.col("item_parts")))
    sides = (
        likely.hint("merge").join(rows, (likely.doc_id.eqNullSafe(rows.doc_id)) & (likely.text_hash == rows.text_hash))
        .select(likely.doc_id, likely.text_hash, "item_id", "total", "hits", words(F.col("text")).alias("doc_parts"))
        .join(item_codes, "item_id")
    )
    slots = F.filter(
        F.transform(F.sequence(F.lit(1), F.lit(WINDOW_WORDS)), lambda i: F.struct(
            F.get("item_codes", F.col("hit.item_at") + i - 1).alias("kind"),
            F.get("item_parts", F.col("hit.item_at") + i - 1).alias("asked"),
            F.get("doc_parts", F.col("hit.at") + i - 1).alias("given"))),
        lambda s: s["kind"].isin(NUMBER, NAME, UNIT))
    windows = (
        sides.withColumn("hit", F.explode("hits"))
        .select(*pair, "total", "hit.item_at", "hit.at", (F.col("hit.at") - F.col("hit.item_at")).alias("shift"),
                slots.alias("slots"))
        .distinct()
    )
    windows = write_table(windows, fresh_path(spark, "matching-windows"))
    slot_rows = windows.select(*pair, "shift", "item_at", F.explode("slots").alias("slot"))
    broken = (
        slot_rows.groupBy(*pair, "shift", "slot.kind", "slot.asked")
        .agg(F.min("slot.given").alias("least"), F.max("slot.given").alias("most"),
             F.collect_set("item_at").alias("ats"))
        .where("least <> most")
        .select(*pair, "shift", F.explode("ats").alias("item_at")).distinct()
    )
    key = [*pair, "shift", "item_at"]
    left, right = windows.alias("w"), broken.alias("b")
    same = [F.col(f"w.{c}").eqNullSafe(F.col(f"b.{c}")) for c in key]
    good = left.join(right, same, "left_anti")
    return (
        good.groupBy(*pair, "total")
        .agg(F.countDistinct("item_at").alias("covered"), F.min("at").alias("first_word"))
        .withColumn("coverage", F.col("covered") / F.col("total"))
        .where(F.col("coverage") >= min_coverage)
        .select("doc_id", "item_id", "coverage", "first_word", "text_hash")
    )


def drop_leaking(documents: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``documents`` without those that hold a benchmark item; columns stay as they are."""
    spark = documents.sparkSession
    leaks = find_leaks(documents, benchmark, min_coverage).select("doc_id", "text_hash").distinct()
    leaks = write_table(leaks, fresh_path(spark, "leaks"))
    known = leaks.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    checked = _maybe_among(documents, leaks).join(known.hint("merge"), same, "left_anti")
    return _maybe_among(documents, leaks, "left_anti").unionByName(checked)
