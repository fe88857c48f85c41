"""Search jobs over free-text corpora and product parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from streamdex.operators import search as S
from streamdex.operators.partitioning import spread_for_cpu
from streamdex.operators.postings import text_postings, write_sorted
from streamdex.plans.workspace import fresh_path
from streamdex.sources.tables import read_table

CORPUS_SPEC = S.SearchSpec(id_cols=("doc_id",), group_cols=(), fields={"text": "text"}, text_fields=("text",))
PART_FIELDS = ("p_name", "p_brand", "p_type")
PART_SPEC = S.SearchSpec(
    id_cols=("p_partkey",),
    group_cols=(),
    fields={f: f for f in PART_FIELDS},
    text_fields=PART_FIELDS,
)


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus (doc_id, text), spread over the cores when its files are few."""
    return spread_for_cpu(read_table(spark, folder, "documents").select("doc_id", "text"), "doc_id")


def documents_postings_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Term postings of the corpus, written sorted by term."""
    out = path or fresh_path(spark, "corpus-postings")
    write_sorted(text_postings(corpus(spark, folder)), out, sort=("term", "doc_id"))
    return spark.read.parquet(out)


def documents_indexed_bm25_search_job(spark: SparkSession, folder: str, text: str = "in the of",
                                      path: str | None = None) -> DataFrame:
    """Build the saved corpus index, then rank documents for a query from it,
    reading only the postings of the query terms."""
    from streamdex.operators.corpus_index import bm25_search, build_corpus_index

    out = path or fresh_path(spark, "corpus-index")
    build_corpus_index(corpus(spark, folder), out)
    return bm25_search(spark, out, text)


def documents_bm25_search_job(spark: SparkSession, folder: str, text: str = "in the of") -> DataFrame:
    """Corpus documents ranked for a free-text query by BM25 over the whole corpus."""
    return S.search(corpus(spark, folder), S.Match("text", text, "or"), CORPUS_SPEC)


def documents_phrase_search_job(spark: SparkSession, folder: str, text: str = "in the") -> DataFrame:
    """Corpus documents containing a phrase, scored by BM25 of its terms."""
    return S.search(corpus(spark, folder), S.Phrase("text", text), CORPUS_SPEC)


def documents_common_terms_search_job(spark: SparkSession, folder: str, text: str = "the of en xylo",
                                      cutoff: float = 0.1) -> DataFrame:
    """Corpus search where common words only add score."""
    return S.search(corpus(spark, folder), S.CommonTerms("text", text, cutoff), CORPUS_SPEC)


def part_multi_field_search_job(spark: SparkSession, folder: str, text: str = "red widget",
                                fields: Sequence[str] = PART_FIELDS, operator: str = "or") -> DataFrame:
    """Parts matching over name, brand and type, scored by the best field."""
    parts = read_table(spark, folder, "part")
    return S.search(parts, S.MultiMatch(list(fields), text, operator), PART_SPEC)


def part_fuzzy_search_job(spark: SparkSession, folder: str, text: str = "widgit", max_edits: int = 1) -> DataFrame:
    """Parts whose name holds a word within ``max_edits`` edits of a query word."""
    parts = read_table(spark, folder, "part")
    spec = S.SearchSpec(("p_partkey",), (), PART_SPEC.fields, PART_SPEC.text_fields, keep=("p_name",))
    return S.search(parts, S.Fuzzy("p_name", text, max_edits), spec, with_score=False)


# Expected results stated in SQL (DuckDB) over the same tables, for tests.
_CORPUS_TERMS = r"""
WITH t AS (
  SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS terms FROM documents WHERE text IS NOT NULL
)"""

DOCUMENTS_POSTINGS_SQL = _CORPUS_TERMS + """
SELECT term, doc_id, count(*)::BIGINT AS tf, CAST(any_value(len(terms)) AS INTEGER) AS dl
FROM (SELECT doc_id, terms, unnest(terms) AS term FROM t) GROUP BY term, doc_id
"""

_BM25 = """
, p AS (
  SELECT term, doc_id, count(*)::DOUBLE AS tf, any_value(len(terms))::DOUBLE AS dl
  FROM (SELECT doc_id, terms, unnest(terms) AS term FROM t) GROUP BY term, doc_id
), corpus AS (SELECT count(*)::DOUBLE AS big_n, avg(len(terms)) AS avgdl FROM t WHERE len(terms) > 0),
df AS (SELECT term, count(*)::DOUBLE AS n FROM p GROUP BY term),
w AS (
  SELECT p.doc_id, p.term,
         ln(1 + (big_n - n + 0.5e0) / (n + 0.5e0)) * tf * (1.2e0 + 1) / (tf + 1.2e0 * (1 - 0.75e0 + 0.75e0 * dl / avgdl)) AS s
  FROM p JOIN df USING (term) CROSS JOIN corpus
)"""

DOCUMENTS_BM25_SEARCH_SQL = _CORPUS_TERMS + _BM25 + """
SELECT doc_id, sum(s) AS score FROM w WHERE term IN ('in', 'the', 'of') GROUP BY doc_id
"""

DOCUMENTS_PHRASE_SEARCH_SQL = _CORPUS_TERMS + _BM25 + """
SELECT w.doc_id, sum(s) AS score FROM w JOIN t USING (doc_id)
WHERE term IN ('in', 'the') AND contains(' ' || array_to_string(t.terms, ' ') || ' ', ' in the ')
GROUP BY w.doc_id
"""

DOCUMENTS_COMMON_TERMS_SEARCH_SQL = _CORPUS_TERMS + _BM25 + """
, q AS (SELECT unnest(['the', 'of', 'en', 'xylo']) AS term),
qs AS (
  SELECT q.term, coalesce(df.n, 0) AS n, coalesce(df.n, 0) / big_n > 0.1 AS common
  FROM q LEFT JOIN df USING (term) CROSS JOIN corpus
), held AS (
  SELECT w.doc_id, w.term, w.s, qs.common FROM w JOIN qs USING (term)
)
SELECT doc_id, sum(s) AS score FROM held GROUP BY doc_id
HAVING bool_or(NOT common)
    OR ((SELECT bool_and(common) FROM qs) AND count(*) = (SELECT count(*) FROM qs))
"""

PART_FUZZY_SEARCH_SQL = r"""
SELECT p_partkey, p_name FROM part
WHERE p_name IS NOT NULL
  AND len(list_filter(regexp_extract_all(lower(p_name), '[\p{L}\p{N}]+'), lambda x: levenshtein(x, 'widgit') <= 1)) > 0
"""

PART_MULTI_FIELD_SEARCH_SQL = r"""
WITH f AS (
  SELECT p_partkey, 'p_name' AS field, regexp_extract_all(lower(p_name), '[\p{L}\p{N}]+') AS terms FROM part WHERE p_name IS NOT NULL
  UNION ALL
  SELECT p_partkey, 'p_brand', regexp_extract_all(lower(p_brand), '[\p{L}\p{N}]+') FROM part WHERE p_brand IS NOT NULL
  UNION ALL
  SELECT p_partkey, 'p_type', regexp_extract_all(lower(p_type), '[\p{L}\p{N}]+') FROM part WHERE p_type IS NOT NULL
), st AS (
  SELECT field, count(*) FILTER (WHERE len(terms) > 0)::DOUBLE AS big_n,
         avg(len(terms)) FILTER (WHERE len(terms) > 0) AS avgdl FROM f GROUP BY field
), p AS (
  SELECT field, p_partkey, term, count(*)::DOUBLE AS tf, any_value(len(terms))::DOUBLE AS dl
  FROM (SELECT field, p_partkey, terms, unnest(terms) AS term FROM f) GROUP BY 1, 2, 3
), df AS (SELECT field, term, count(*)::DOUBLE AS n FROM p GROUP BY 1, 2),
w AS (
  SELECT p.field, p.p_partkey,
         sum(ln(1 + (big_n - n + 0.5e0) / (n + 0.5e0)) * tf * 2.2e0 / (tf + 1.2e0 * (0.25e0 + 0.75e0 * dl / avgdl))) AS s
  FROM p JOIN df USING (field, term) JOIN st USING (field)
  WHERE term IN ('red', 'widget') GROUP BY 1, 2
)
SELECT p_partkey, max(s) AS score FROM w GROUP BY p_partkey
"""
