"""Search jobs over the current index documents, with their default queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamdex.operators import search as S
from streamdex.operators.batch_search import regexp_hits, search_requests
from streamdex.functions.text import analyze
from streamdex.operators.near_terms import near_terms
from streamdex.operators.postings import analyze_fields, term_postings
from streamdex.operators.saved_index import SavedIndex, best_hits, build_index, hit_totals
from streamdex.operators.sequence import rank_within
from streamdex.plans.indexes import snapshot
from streamdex.plans.reports import request_logs
from streamdex.plans.workspace import fresh_path, write_table
from streamdex.sources.tables import read_table

SCORE_DECIMALS = 6


def _docs(spark, folder, indexes):
    return S.in_indexes(snapshot(spark, folder), indexes)


def run(spark: SparkSession, folder: str, clause: S.Clause, indexes: Sequence[str] | None = None,
        with_score: bool = True) -> DataFrame:
    return S.search(_docs(spark, folder, indexes), clause, S.INDEX_SPEC, with_score=with_score)


def search_any_field_job(spark, folder, text: str = "SD9990000001", indexes=None) -> DataFrame:
    """Documents holding a query term in any field (query-string search)."""
    return run(spark, folder, S.AnyField(text), indexes, with_score=False)


def term_search_job(spark, folder, field: str = "id", term: str = "sd9990000001", indexes=None) -> DataFrame:
    return run(spark, folder, S.Term(field, term), indexes)


def match_search_job(spark, folder, field: str = "currency", text: str = "usd EUR", operator: str = "or",
                     indexes=None) -> DataFrame:
    return run(spark, folder, S.Match(field, text, operator), indexes)


def multi_match_search_job(spark, folder, fields: Sequence[str] = ("id", "isin", "cusip"),
                           text: str = "SD9990000001 SD0000000001", operator: str = "or", indexes=None) -> DataFrame:
    return run(spark, folder, S.MultiMatch(list(fields), text, operator), indexes)


def phrase_search_job(spark, folder, field: str = "cusip", text: str = "cusip is", indexes=None) -> DataFrame:
    return run(spark, folder, S.Phrase(field, text), indexes)


def phrase_prefix_search_job(spark, folder, field: str = "id", text: str = "SD99900000", indexes=None) -> DataFrame:
    return run(spark, folder, S.PhrasePrefix(field, text), indexes)


def fuzzy_search_job(spark, folder, field: str = "id", text: str = "sd9990000001", max_edits: int = 1,
                     indexes=None) -> DataFrame:
    return run(spark, folder, S.Fuzzy(field, text, max_edits), indexes)


def bool_search_job(spark, folder, must=None, should=None, must_not=None, indexes=None) -> DataFrame:
    if must is None and should is None and must_not is None:
        must = [S.PhrasePrefix("id", "SD99900000")]
        must_not = [S.Term("id", "sd9990000001")]
    return run(spark, folder, S.Bool(must or (), should or (), must_not or ()), indexes)


def bm25_scores_job(spark, folder, field: str = "currency", text: str = "usd", indexes=None) -> DataFrame:
    return run(spark, folder, S.Match(field, text, "or"), indexes)


def tfidf_scores_job(spark, folder, field: str = "currency", text: str = "usd eur", indexes=None) -> DataFrame:
    return run(spark, folder, S.tfidf_match(field, text), indexes)


def boosted_search_job(spark, folder, clause: S.Clause | None = None, weight: float = 2.0, indexes=None) -> DataFrame:
    clause = clause or S.Match("id", "SD9990000001")
    return run(spark, folder, S.Boost(clause, weight), indexes)


def common_terms_search_job(spark, folder, field: str = "cusip", text: str = "cusip is ka", cutoff: float = 0.001,
                            indexes=None) -> DataFrame:
    return run(spark, folder, S.CommonTerms(field, text, cutoff), indexes)


def source_filtered_search_job(spark, folder, field: str = "id", text: str = "SD9990000001",
                               source_fields: Sequence[str] = ("id", "value"), indexes=None) -> DataFrame:
    """Hits of a match search with only the listed document fields."""
    docs = _docs(spark, folder, indexes)
    spec = S.SearchSpec(S.INDEX_SPEC.id_cols, S.INDEX_SPEC.group_cols, S.INDEX_SPEC.fields,
                        S.INDEX_SPEC.text_fields)
    extra = []
    for name in source_fields:
        col = S.INDEX_SPEC.fields.get(name)
        extra.append(F.col(col) if col else F.lit(None).cast("string"))
    docs = docs.select("*", *[e.alias(f"_keep_{i}") for i, e in enumerate(extra)])
    spec.keep = tuple(f"_keep_{i}" for i in range(len(extra)))
    hits = S.search(docs, S.Match(field, text, "or"), spec)
    return hits.select("index_name", "doc_id", "score",
                       *[F.col(f"_keep_{i}").alias(name) for i, name in enumerate(source_fields)])


def sorted_search_job(spark, folder, field: str = "currency", text: str = "USD", sort_field: str = "value",
                      descending: bool = True, indexes=None) -> DataFrame:
    """Match hits ordered by a document field; the score becomes null."""
    docs = _docs(spark, folder, indexes)
    col = S.INDEX_SPEC.fields.get(sort_field, sort_field)
    spec = S.SearchSpec(S.INDEX_SPEC.id_cols, S.INDEX_SPEC.group_cols, S.INDEX_SPEC.fields,
                        S.INDEX_SPEC.text_fields, keep=(col,))
    hits = S.search(docs, S.Match(field, text, "or"), spec, with_score=False)
    key = F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()
    ranked = rank_within(hits, [], [key, F.col("index_name"), F.col("doc_id")], out="rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "index_name", "doc_id",
                         F.col(col).alias(sort_field), F.lit(None).cast("double").alias("score"))


def paged_search_job(spark, folder, field: str = "currency", text: str = "usd", start: int = 0, size: int = 10,
                     indexes=None) -> DataFrame:
    """One page of match hits ranked by rounded score, then index and id."""
    hits = run(spark, folder, S.Match(field, text, "or"), indexes)
    return page(hits, start, size)


def page(hits: DataFrame, start: int, size: int) -> DataFrame:
    """Rows ranked start+1 .. start+size by rounded score desc, index_name, doc_id; only the page is numbered."""
    order = [F.round("score", SCORE_DECIMALS).desc_nulls_last(), F.col("index_name").asc(), F.col("doc_id").asc()]
    rows = hits.orderBy(*order).offset(start).limit(max(size, 0))
    rank = F.row_number().over(Window.orderBy(*order)) + F.lit(start)
    return rows.select(rank.alias("rank"), "index_name", "doc_id", "score")


def regexp_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents found by each regular-expression request of both request logs."""
    requests = request_logs(spark, folder).where("kind = 'regexp'").select(
        F.struct("log", "request_id").alias("request_id"), F.col("index_name").alias("target"), "query",
        F.explode("fields").alias("field"))
    hits = regexp_hits(requests, term_postings(analyze_fields(snapshot(spark, folder))))
    return hits.select("request_id.*", "index_name", "doc_id")


def batch_search_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every request of the search request log answered against the current indexes."""
    return search_requests(read_table(spark, folder, "search_requests"), snapshot(spark, folder))


def saved_index(spark: SparkSession, folder: str, path: str | None = None) -> SavedIndex:
    """The index of the current documents, saved under ``path``."""
    return build_index(snapshot(spark, folder), path or fresh_path(spark, "search-index"))


def indexed_paged_search_job(spark: SparkSession, folder: str, fields: Sequence[str] = ("currency",), text: str = "usd",
                             start: int = 0, size: int = 10, operator: str = "or", indexes: Sequence[str] | None = None,
                             index: SavedIndex | None = None) -> DataFrame:
    """One page of match hits from a saved index, which is built first unless given."""
    index = index or saved_index(spark, folder)
    return page(best_hits(index, fields, text, start + size, operator, indexes), start, size)


def search_hit_totals_job(spark: SparkSession, folder: str, index: SavedIndex | None = None) -> DataFrame:
    """How many documents every request of the search request log finds, from a saved index."""
    return hit_totals(index or saved_index(spark, folder), read_table(spark, folder, "search_requests"))


def ranked_hits_export_job(spark: SparkSession, folder: str, field: str = "currency", text: str = "usd", size: int = 10,
                           indexes: Sequence[str] | None = None, path: str | None = None) -> DataFrame:
    """All match hits as numbered pages of ``size`` hits, written in the order of their rank.

    Each file holds a run of pages, so a filter on ``page`` reads only the row groups around it.
    """
    hits = run(spark, folder, S.Match(field, text, "or"), indexes)
    ranked = rank_within(hits, [], [F.round("score", SCORE_DECIMALS).desc(), "index_name", "doc_id"], out="rank")
    pages = ranked.select("rank", (F.floor((F.col("rank") - 1) / size) + 1).alias("page"), "index_name", "doc_id", "score")
    out = path or fresh_path(spark, "ranked-hits")
    pages.orderBy("rank").write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


ANALYZED_KINDS = ("match", "multi_match", "match_phrase", "fuzzy", "query_string")


def search_term_suggestions_job(spark: SparkSession, folder: str, max_edits: int = 2) -> DataFrame:
    """The closest stored term for every searched term that no document holds."""
    requests = read_table(spark, folder, "search_requests").where(F.col("kind").isin(*ANALYZED_KINDS))
    searched = requests.select(F.explode(F.array_distinct(analyze("query"))).alias("term")).groupBy("term").agg(F.count("*").alias("requests"))
    held = write_table(analyze_fields(snapshot(spark, folder)).select("index_name", "doc_id", F.explode("terms").alias("term")).distinct()
                       .groupBy("term").agg(F.count("*").alias("documents")), fresh_path(spark, "terms"))
    missing = write_table(searched.join(held, "term", "left_anti"), fresh_path(spark, "unknown-terms"))
    # Terms with a nearer suggestion take no part in the wider search.
    best, left = None, missing.select(F.col("term").alias("query"))
    for edits in range(min(1, max_edits), max_edits + 1):
        near = near_terms(left, held, edits).join(held, "term")
        found = write_table(near.groupBy("query").agg(F.min(F.struct("distance", -F.col("documents"), "term")).alias("best")),
                            fresh_path(spark, "suggestions"))
        best, left = found if best is None else best.unionByName(found), left.join(found, "query", "left_anti")
    return missing.join(best.withColumnRenamed("query", "term"), "term", "left").select(
        "term", "requests", F.col("best.term").alias("suggestion"), F.col("best.distance").alias("distance"),
        (-F.col("best.col2")).alias("documents"))
