"""Repeated runs of lines, found with a suffix array over line numbers; later copies are deleted.

Lines that occur once end every repeated run, so only stretches of repeated
lines matter. Prefix doubling ranks each position of these stretches by its
first 1, 2, 4, ... lines: a round sorts the distinct pairs of ranks of both
halves, and positions whose prefix occurs once drop out. Positions with equal
ranks over a length form an interval of the suffix array with at least that
common prefix.

A run counts if it holds ``min_words`` words or more. Each line of a maximal
repeated run lies in the shortest run of that many words which starts or which
ends at one of the run's lines, so it is enough to look up these shortest runs.
Any length is covered by two overlapping powers of two, whose ranks together
name its interval. The copy that comes first, by doc_id and line, stays.

Everything runs as DataFrame operations on line hashes and positions; texts
move only when the deleted lines are taken out. Null texts count as empty.
Rows equal in doc_id and text count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamdex.plans.workspace import fresh_path, write_table

MIN_WORDS = 50
PLACE = ["doc_id", "text_hash", "line"]


def _lines(documents: DataFrame) -> DataFrame:
    """doc_id, text_hash, line (from 0), hash and words for every line."""
    text = F.coalesce("text", F.lit(""))
    return (
        documents.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"),
                         F.posexplode_outer(F.split(text, "\n")).alias("line", "content"))
        .select(*PLACE, F.unhex(F.md5("content")).alias("hash"),
                F.size(F.filter(F.split("content", r"\s+"), lambda w: w != "")).alias("words"))
        .dropDuplicates(PLACE)
    )


def _ranked(rows: DataFrame, by: list[str]) -> DataFrame:
    """Rows whose ``by`` columns occur more than once, with their order-preserving ``rank`` in place of them."""
    repeated = rows.groupBy(*by).count().where("count > 1").orderBy(*by)
    ranks = write_table(repeated.select(*by, F.monotonically_increasing_id().alias("rank")),
                        fresh_path(rows.sparkSession, "ranks"))
    return rows.join(ranks, by).drop(*by)


def _shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """doc_id, text_hash, line and length of the shortest runs with ``min_words`` words from and up to each line.

    ``lines`` are repeated lines; runs stay within their unbroken stretches.
    """
    ordered = Window.partitionBy("doc_id", "text_hash").orderBy("line")
    stretch = lines.withColumn("stretch", F.col("line") - F.row_number().over(ordered))
    within = ["doc_id", "text_hash", "stretch"]
    summed = stretch.withColumn("up_to", F.sum("words").over(Window.partitionBy(*within).orderBy("line")))
    before = F.col("up_to") - F.col("words")

    def entry(key: Column, kind: int) -> Column:
        return F.struct(key.alias("key"), F.lit(kind).alias("kind"))

    # From each line: the first line at which the sum reaches the goal. Up to each line: the last start that does.
    ends = summed.select(*within, "line", F.inline(F.array(entry(before + min_words, 0), entry(F.col("up_to"), 1))))
    starts = summed.select(*within, "line", F.inline(F.array(entry(F.col("up_to") - min_words, 1), entry(before, 0))))
    falling = Window.partitionBy(*within).orderBy(F.desc("key"), F.desc("kind"), F.desc("line"))
    rising = Window.partitionBy(*within).orderBy("key", "kind", "line")
    seen = Window.unboundedPreceding, Window.currentRow
    forward = (
        ends.withColumn("end", F.last(F.when(F.col("kind") == 1, F.col("line")), True).over(falling.rowsBetween(*seen)))
        .where("kind = 0 AND end IS NOT NULL")
        .select(*PLACE, (F.col("end") - F.col("line") + 1).alias("length"))
    )
    backward = (
        starts.withColumn("start", F.last(F.when(F.col("kind") == 0, F.col("line")), True).over(rising.rowsBetween(*seen)))
        .where("kind = 1 AND start IS NOT NULL")
        .select("doc_id", "text_hash", F.col("start").alias("line"), (F.col("line") - F.col("start") + 1).alias("length"))
    )
    return forward.unionByName(backward).where("length > 0").distinct()


def merged_runs(runs: DataFrame, unit: str = "line") -> DataFrame:
    """Overlapping or touching runs of a document joined into one; ``unit`` names the column of their first place."""
    ordered = Window.partitionBy("doc_id", "text_hash").orderBy(unit, "length")
    end = F.col(unit) + F.col("length")
    reach = F.max(end).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    return (
        runs.withColumn("new", F.when(F.col(unit) > reach, 1).otherwise(0))
        .withColumn("number", F.sum("new").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("doc_id", "text_hash", "number")
        .agg(F.min(unit).alias(unit), F.max(end).alias("end"))
        .select("doc_id", "text_hash", unit, (F.col("end") - F.col(unit)).alias("length"))
    )


def later_copies(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, text_hash, line and length of the runs that repeat an earlier one."""
    spark = documents.sparkSession
    repeated = write_table(_ranked(_lines(documents), ["hash"]), fresh_path(spark, "repeated-lines"))
    runs = write_table(_shortest_runs(repeated, min_words), fresh_path(spark, "runs"))
    longest = runs.agg(F.max("length")).first()[0] or 0

    level, ranks = 0, repeated.select(*PLACE, "rank")
    levels = ranks.withColumn("level", F.lit(0))
    while 2 ** (level + 1) <= longest:
        half = 2**level
        ahead = Window.partitionBy("doc_id", "text_hash").orderBy("line").rangeBetween(half, half)
        pairs = ranks.withColumn("next", F.first("rank").over(ahead)).where("next IS NOT NULL")
        ranks = write_table(_ranked(pairs.withColumnRenamed("rank", "first"), ["first", "next"]),
                            fresh_path(spark, "prefixes"))
        level += 1
        levels = levels.unionByName(ranks.withColumn("level", F.lit(level)))

    power = F.floor(F.log2("length")).cast("int")
    second = F.col("line") + F.col("length") - F.pow(F.lit(2), F.col("level")).cast("int")
    halves = runs.withColumn("level", power)
    named = (
        halves.join(levels.withColumnRenamed("rank", "head"), [*PLACE, "level"])
        .withColumn("at", second)
        .join(levels.select("doc_id", "text_hash", F.col("line").alias("at"), "level", F.col("rank").alias("tail")),
              ["doc_id", "text_hash", "at", "level"])
    )
    interval = ["length", "head", "tail"]
    place = F.struct(*PLACE)
    first = named.groupBy(*interval).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = named.join(first, interval).where(place != F.col("first")).select(*PLACE, "length")
    return merged_runs(copies)


def delete_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with later copies of repeated runs taken out of text.

    Adds deleted_runs, an array of (line, length) counted from 0 in the old text, and deleted_lines, their sum.
    Columns of ``documents`` with these names are replaced.
    """
    place = "_" + max(documents.columns, key=len)  # longer than all names, so it clashes with none
    copies = (
        later_copies(documents, min_words)
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_list(F.struct("line", "length"))).alias("deleted_runs"))
        .select(F.struct("doc_id", "text_hash").alias(place), "deleted_runs")
    )
    clean = documents.drop("deleted_runs", "deleted_lines")
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col(f"`{place}`.doc_id")) & (text_hash == F.col(f"`{place}`.text_hash"))
    joined = clean.join(copies.hint("merge"), same, "left")
    lines = F.split("text", "\n")
    starts = F.concat(F.array(F.lit(0)), F.transform("deleted_runs", lambda r: r["line"] + r["length"]))
    ends = F.concat(F.transform("deleted_runs", lambda r: r["line"]), F.array(F.size(lines)))
    kept = F.flatten(F.transform(F.arrays_zip(starts.alias("start"), ends.alias("end")),
                                 lambda r: F.slice(lines, r["start"] + 1, r["end"] - r["start"])))
    return joined.select(
        *[F.when(F.col(f"`{place}`").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")
          if c == "text" else F.col(f"`{c}`") for c in clean.columns],
        F.coalesce("deleted_runs", F.array().cast("array<struct<line:int,length:int>>")).alias("deleted_runs"),
        F.coalesce(F.aggregate("deleted_runs", F.lit(0), lambda n, r: n + r["length"]), F.lit(0)).alias("deleted_lines"),
    )
