"""Repeated passages, wherever they begin in a line; later copies are deleted.

A passage counts if it holds ``min_words`` words or more, so it is enough to
find the windows of exactly that many words which occur earlier, by doc_id and
word. Most windows need no row of their own: each has a smallest hash among
the short word groups inside it, which equal windows share, and neighbouring
windows with the same smallest hash form a stretch. A stretch that occurs
earlier as a whole is a copy. Only first stretches which share their smallest
hash with a different one are compared window by window.

Words are what stands between blanks, tabs and line breaks. Everything runs as
DataFrame operations; texts move once to cut out windows and once to delete.
Null texts count as empty. Rows equal in doc_id and text count as one document.
Where a copy overlaps the passage it repeats, the words of the first stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamdex.llm.line_dedup import MIN_WORDS, merged_runs
from streamdex.plans.workspace import fresh_path, write_table

BLANKS = " \t\n\r\f\u000b"
DOCUMENT = ["doc_id", "text_hash"]


def _identified(documents: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def _words(text: Column) -> Column:
    return F.split(F.btrim(text, F.lit(BLANKS)), r"\s+")


def _digest(words: Column, start: Column, count: Column | int) -> Column:
    return F.unhex(F.md5(F.array_join(F.slice(words, start + 1, count), " ")))


def _shifted(rows: DataFrame, name: str, shift: int, join) -> DataFrame:
    """``name`` with each element joined to the one ``shift`` places on, as far as both exist."""
    count = F.greatest(F.size(name) - shift, F.lit(0))
    return rows.withColumn(name, F.zip_with(F.slice(name, 1, count), F.slice(name, shift + 1, count), join))


def _stretches(documents: DataFrame, min_words: int) -> DataFrame:
    """doc_id, text_hash, word (first window), windows, least (their smallest hash) and digest of all their words."""
    rows = _identified(documents).select(*DOCUMENT, _words(F.col("text")).alias("words")).where(F.size("words") >= min_words)
    rows = rows.withColumn("least", F.transform("words", lambda w: F.xxhash64(w)))
    group = 1
    while group * 12 <= min_words:
        rows = _shifted(rows, "least", group, lambda a, b: F.xxhash64(a, b))
        group *= 2
    inside, covered = min_words - group + 1, 1
    while covered < inside:
        step = min(covered, inside - covered)
        rows = _shifted(rows, "least", step, lambda a, b: F.least(a, b))
        covered += step
    changes = F.filter(F.sequence(F.lit(0), F.size("least") - 1),
                       lambda i: (i == 0) | (F.get("least", i) != F.get("least", i - 1)))
    rows = rows.withColumn("starts", changes)
    ends = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("least")))
    stretches = F.zip_with("starts", ends, lambda start, end: F.struct(
        start.alias("word"), (end - start).alias("windows"), F.get("least", start).alias("least"),
        _digest(F.col("words"), start, end - start + min_words - 1).alias("digest")))
    return rows.select(*DOCUMENT, F.inline_outer(stretches))


def _copies(rows: DataFrame, firsts: DataFrame, min_words: int) -> DataFrame:
    """doc_id, text_hash, word and length of the ``rows`` whose digest occurs earlier, without words of that first place."""
    place, first = F.struct(*DOCUMENT, "word"), F.col("first")
    same = F.struct(*DOCUMENT).eqNullSafe(F.struct(*[first[c].alias(c) for c in DOCUMENT]))
    start = F.when(same, F.greatest(F.col("word"), first["word"] + min_words)).otherwise(F.col("word"))
    return (
        rows.join(firsts.where("n > 1").select("digest", "first"), "digest")
        .where(~place.eqNullSafe(first))
        .select(*DOCUMENT, start.alias("word"), (F.col("word") + F.col("windows") + min_words - 1 - start).alias("length"))
    )


def _firsts(rows: DataFrame, *more: Column) -> DataFrame:
    return rows.groupBy("digest").agg(F.min(F.struct(*DOCUMENT, "word")).alias("first"), F.count("*").alias("n"), *more)


def later_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, text_hash, word and length of the passages that repeat an earlier one."""
    spark = documents.sparkSession
    stretches = write_table(_stretches(documents, min_words), fresh_path(spark, "stretches"))
    firsts = write_table(_firsts(stretches, F.min("least").alias("least"), F.min("windows").alias("windows")),
                         fresh_path(spark, "first-stretches"))

    shared = firsts.groupBy("least").count().where("count > 1").select("least")
    compared = (
        firsts.join(shared, "least").groupBy("first.doc_id", "first.text_hash")
        .agg(F.collect_list(F.struct("first.word", "windows")).alias("compared"))
        .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "compared")
    )
    texts = _identified(documents)
    found = texts.join(compared.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
    places = F.flatten(F.transform("compared", lambda s: F.sequence(s["word"], s["word"] + s["windows"] - 1)))
    cut = found.select(*DOCUMENT, _words(F.col("text")).alias("words"), places.alias("places"))
    windows = write_table(
        cut.select(*DOCUMENT, F.inline_outer(F.transform("places", lambda at: F.struct(
            at.alias("word"), _digest(F.col("words"), at, min_words).alias("digest"))))),
        fresh_path(spark, "windows"))
    copies = _copies(stretches, firsts, min_words).unionByName(
        _copies(windows.withColumn("windows", F.lit(1)), _firsts(windows), min_words))
    return merged_runs(copies, "word")


def delete_repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with later copies of repeated passages taken out of text.

    Adds deleted_runs, an array of (word, length) counted from 0 in the old text, and deleted_words, their sum.
    Columns of ``documents`` with these names are replaced.
    """
    place = "_" + max(documents.columns, key=len)  # longer than all names, so it clashes with none
    copies = (
        later_passages(documents, min_words)
        .groupBy(*DOCUMENT)
        .agg(F.sort_array(F.collect_list(F.struct("word", "length"))).alias("deleted_runs"))
        .select(F.struct("doc_id", "text_hash").alias(place), "deleted_runs")
    )
    clean = documents.drop("deleted_runs", "deleted_words")
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col(f"`{place}`.doc_id")) & (text_hash == F.col(f"`{place}`.text_hash"))
    joined = clean.join(copies.hint("merge"), same, "left")
    # Each word keeps the blanks behind it; those in front of the first word stay as they are.
    body = F.ltrim("text", F.lit(BLANKS))
    margin = F.left("text", F.length("text") - F.length(body))
    words = F.split(body, r"(?<=\s)(?=\S)")
    starts = F.concat(F.array(F.lit(0)), F.transform("deleted_runs", lambda r: r["word"] + r["length"]))
    ends = F.concat(F.transform("deleted_runs", lambda r: r["word"]), F.array(F.size(words)))
    kept = F.flatten(F.zip_with(starts, ends, lambda start, end: F.slice(words, start + 1, end - start)))
    return joined.select(
        *[F.when(F.col(f"`{place}`").isNull(), F.col("text")).otherwise(F.concat(margin, F.array_join(kept, ""))).alias("text")
          if c == "text" else F.col(f"`{c}`") for c in clean.columns],
        F.coalesce("deleted_runs", F.array().cast("array<struct<word:int,length:int>>")).alias("deleted_runs"),
        F.coalesce(F.aggregate("deleted_runs", F.lit(0), lambda n, r: n + r["length"]), F.lit(0)).alias("deleted_words"),
    )
