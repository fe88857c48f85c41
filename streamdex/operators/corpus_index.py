"""A saved corpus index: postings sorted by term plus corpus statistics.

Built once, searched many times. The postings are written range-sorted by term,
so a query's ``term IN (...)`` filter reaches the Parquet scan and row-group
statistics skip everything that cannot hold a query term: a search reads the
postings of its terms, not the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamdex.functions.text import query_terms
from streamdex.operators.postings import text_postings

K1, B = 1.2, 0.75


def build_corpus_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``{path}/postings`` (term, doc_id, tf, dl; sorted by term) and
    ``{path}/stats`` (one row: N documents with a term, avgdl)."""
    post = text_postings(docs, id_col, text_col).withColumnRenamed(id_col, "doc_id")
    post.orderBy("term", "doc_id").write.mode("errorifexists").parquet(f"{path}/postings")
    saved = docs.sparkSession.read.parquet(f"{path}/postings")
    lengths = saved.groupBy("doc_id").agg(F.max("dl").alias("dl"))
    lengths.agg(F.count(F.lit(1)).alias("big_n"), F.avg("dl").alias("avgdl")).write.mode("errorifexists").parquet(
        f"{path}/stats"
    )


def bm25_search(spark: SparkSession, path: str, text: str) -> DataFrame:
    """Documents holding a query term, scored by BM25 from the saved index.

    Document frequencies come from a partially aggregated count per query term
    (one row per term, collected and inlined), so a frequent term is never
    gathered into one task; the score is then summed per document.
    """
    terms = query_terms(spark, text, distinct=True)
    stats = spark.read.parquet(f"{path}/stats").first()
    if not terms or stats is None or not stats["big_n"]:
        return spark.createDataFrame([], "doc_id long, score double")
    hits = spark.read.parquet(f"{path}/postings").where(F.col("term").isin(*terms))
    df = {r["term"]: r["n"] for r in hits.groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not df:
        return spark.createDataFrame([], "doc_id long, score double")
    big_n, avgdl = float(stats["big_n"]), float(stats["avgdl"])
    pairs = []
    for t, n in df.items():
        pairs += [F.lit(t), F.lit(float(n))]
    n = F.element_at(F.create_map(*pairs), F.col("term"))
    idf = F.log(F.lit(1.0) + (F.lit(big_n) - n + F.lit(0.5)) / (n + F.lit(0.5)))
    tf = F.col("tf").cast("double")
    w = idf * tf * F.lit(K1 + 1) / (tf + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("dl") / F.lit(avgdl)))
    return hits.select("doc_id", w.alias("w")).groupBy("doc_id").agg(F.sum("w").alias("score"))
