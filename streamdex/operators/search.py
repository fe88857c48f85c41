"""Full-text search over document tables.

A query is a tree of clauses. Each clause compiles to two column expressions
over a document row: whether it hits and its relevance score. Search is then a
single filter-and-project over the documents, with no joins and no shuffle:
Catalyst keeps it inside whole-stage code generation, and the only other work is
one aggregation for the corpus statistics the scores need.

Statistics are per group (per index for index documents, global for a corpus)
and per field: ``N`` documents with at least one term, ``avgdl`` their mean
term count, and ``n`` documents holding each query term. They are computed over
all documents of the group before any filter.

Scores: BM25 with k1 = 1.2 and b = 0.75 (Robertson and Zaragoza, 2009):
``ln(1 + (N - n + 0.5) / (n + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl))``
summed over the distinct query terms a document holds; or classic TF-IDF,
``tf * ln(N / n)``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamdex.functions.text import analyze, query_terms, whole_number

K1 = 1.2
B = 0.75
# Statistics rows (groups) up to this count are inlined into the plan as
# literals; beyond it they are joined.
MAX_INLINE_GROUPS = 10_000


def _any(cols: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols) if cols else F.lit(False)


def _all(cols: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, cols) if cols else F.lit(True)


def _safe(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


class Context:
    """Columns available to clauses while a search is evaluated."""

    def __init__(self, spark: SparkSession, fields: Mapping[str, str], text_fields: set[str]):
        self.spark = spark
        self.fields = fields
        self.text_fields = text_fields
        self._stats: dict[str, dict] = {}

    # document columns
    def column(self, name: str) -> Column:
        col = self.fields.get(name)
        return F.col(col) if col else F.lit(None)

    def is_text(self, name: str) -> bool:
        return name in self.text_fields

    def tokens(self, name: str) -> Column:
        return F.col(f"_t_{name}")

    def dl(self, name: str) -> Column:
        return F.col(f"_dl_{name}")

    def tf(self, name: str, term: str) -> Column:
        toks = self.tokens(name)
        return F.coalesce(F.size(toks) - F.size(F.array_remove(toks, F.lit(term))), F.lit(0))

    def holds(self, name: str, term: str) -> Column:
        return _safe(F.array_contains(self.tokens(name), F.lit(term)))

    # statistics
    def stat(self, name: str, key: str) -> Column:
        return F.col(f"_s_{name}_{key}")

    def n(self, name: str, term: str) -> Column:
        return F.col(self._stats[name]["n"][term])

    def bm25(self, name: str, term: str) -> Column:
        tf = self.tf(name, term).cast("double")
        big_n = self.stat(name, "N").cast("double")
        n = self.n(name, term).cast("double")
        avgdl = self.stat(name, "avgdl")
        idf = F.log(F.lit(1.0) + (big_n - n + F.lit(0.5)) / (n + F.lit(0.5)))
        norm = tf + F.lit(K1) * (F.lit(1.0 - B) + F.lit(B) * self.dl(name).cast("double") / avgdl)
        return F.when(tf > 0, idf * tf * F.lit(K1 + 1.0) / norm).otherwise(F.lit(0.0))

    def tfidf(self, name: str, term: str) -> Column:
        tf = self.tf(name, term).cast("double")
        big_n = self.stat(name, "N").cast("double")
        n = self.n(name, term).cast("double")
        return F.when(tf > 0, tf * F.log(big_n / n)).otherwise(F.lit(0.0))


class Clause:
    """A search clause: ``hit`` and ``score`` columns over a document row."""

    def prepare(self, spark: SparkSession) -> None:
        """Analyse query texts (runs on the driver over the query only)."""

    def token_fields(self) -> set[str]:
        return set()

    def stat_terms(self, ctx_text_fields: set[str]) -> dict[str, set[str]]:
        """Terms per field whose statistics the score needs."""
        return {}

    def hit_stat_terms(self, ctx_text_fields: set[str]) -> dict[str, set[str]]:
        """Terms per field whose statistics decide hits."""
        return {}

    def hit(self, ctx: Context) -> Column:
        raise NotImplementedError

    def score(self, ctx: Context) -> Column:
        return F.lit(1.0)


def _bm25_sum(ctx: Context, name: str, terms: Sequence[str]) -> Column:
    if not terms:
        return F.lit(0.0)
    return reduce(lambda a, b: a + b, [ctx.bm25(name, t) for t in terms])


@dataclass
class Term(Clause):
    """Exact stored term; the term is not analysed."""

    field: str
    term: str

    def token_fields(self):
        return {self.field}

    def stat_terms(self, text_fields):
        return {self.field: {self.term}} if self.field in text_fields else {}

    def hit(self, ctx):
        if ctx.is_text(self.field):
            return ctx.holds(self.field, self.term)
        num = whole_number(self.term)
        return _safe(ctx.column(self.field) == F.lit(num)) if num is not None else F.lit(False)

    def score(self, ctx):
        return ctx.bm25(self.field, self.term) if ctx.is_text(self.field) else F.lit(1.0)


@dataclass
class Match(Clause):
    """Analysed query; any ('or') or all ('and') of its terms in the field."""

    field: str
    text: str | None
    operator: str = "or"
    terms: list[str] | None = None

    def prepare(self, spark):
        self.terms = query_terms(spark, self.text, distinct=True)

    def token_fields(self):
        return {self.field}

    def stat_terms(self, text_fields):
        return {self.field: set(self.terms)} if self.field in text_fields else {}

    def hit(self, ctx):
        if ctx.is_text(self.field):
            holds = [ctx.holds(self.field, t) for t in self.terms]
            if not holds:
                return F.lit(False)
            return _all(holds) if (self.operator or "or").lower() == "and" else _any(holds)
        num = whole_number(self.text)
        return _safe(ctx.column(self.field) == F.lit(num)) if num is not None else F.lit(False)

    def score(self, ctx):
        return _bm25_sum(ctx, self.field, self.terms) if ctx.is_text(self.field) else F.lit(1.0)


@dataclass
class MultiMatch(Clause):
    """One match over several fields; scored by the best field that hits."""

    fields: Sequence[str]
    text: str | None
    operator: str = "or"

    def __post_init__(self):
        self.parts = [Match(f, self.text, self.operator) for f in self.fields]

    def prepare(self, spark):
        terms = query_terms(spark, self.text, distinct=True)
        for p in self.parts:
            p.terms = terms

    def token_fields(self):
        return set().union(*[p.token_fields() for p in self.parts]) if self.parts else set()

    def stat_terms(self, text_fields):
        out: dict[str, set[str]] = {}
        for p in self.parts:
            for k, v in p.stat_terms(text_fields).items():
                out.setdefault(k, set()).update(v)
        return out

    def hit(self, ctx):
        return _any([p.hit(ctx) for p in self.parts])

    def score(self, ctx):
        scores = [F.when(p.hit(ctx), p.score(ctx)) for p in self.parts]
        return F.greatest(*scores) if len(scores) > 1 else scores[0]


def _padded(ctx: Context, name: str) -> Column:
    return F.concat(F.lit(" "), F.array_join(ctx.tokens(name), " "), F.lit(" "))


@dataclass
class Phrase(Clause):
    """Query terms adjacent and in order; scored as the sum of their BM25 weights."""

    field: str
    text: str | None

    def prepare(self, spark):
        self.terms = query_terms(spark, self.text)

    def token_fields(self):
        return {self.field}

    def stat_terms(self, text_fields):
        return {self.field: set(self.terms)} if self.field in text_fields else {}

    def hit(self, ctx):
        if not self.terms or not ctx.is_text(self.field):
            return F.lit(False)
        needle = " " + " ".join(self.terms) + " "
        return _safe(_padded(ctx, self.field).contains(needle))

    def score(self, ctx):
        if not ctx.is_text(self.field):
            return F.lit(1.0)
        return _bm25_sum(ctx, self.field, list(dict.fromkeys(self.terms)))


@dataclass
class PhrasePrefix(Clause):
    """As a phrase, with the last query term only a prefix of a stored term."""

    field: str
    text: str | None

    def prepare(self, spark):
        self.terms = query_terms(spark, self.text)

    def token_fields(self):
        return {self.field}

    def hit(self, ctx):
        if not self.terms or not ctx.is_text(self.field):
            return F.lit(False)
        needle = " " + " ".join(self.terms)
        return _safe(_padded(ctx, self.field).contains(needle))


@dataclass
class Fuzzy(Clause):
    """A stored term within ``max_edits`` Levenshtein edits (code points) of a query term."""

    field: str
    text: str | None
    max_edits: int = 1

    def prepare(self, spark):
        self.terms = query_terms(spark, self.text, distinct=True)

    def token_fields(self):
        return {self.field}

    def hit(self, ctx):
        if not self.terms or not ctx.is_text(self.field):
            return F.lit(False)
        k = int(self.max_edits)
        toks = ctx.tokens(self.field)

        def near(q: str):
            return lambda t: F.levenshtein(t, F.lit(q), k) >= 0

        return _safe(_any([F.exists(toks, near(q)) for q in self.terms]))


@dataclass
class CommonTerms(Clause):
    """Frequency cutoff: rare query terms decide hits, common ones only add score."""

    field: str
    text: str | None
    cutoff: float = 0.001

    def prepare(self, spark):
        self.terms = query_terms(spark, self.text, distinct=True)

    def token_fields(self):
        return {self.field}

    def stat_terms(self, text_fields):
        return {self.field: set(self.terms)} if self.field in text_fields else {}

    def hit_stat_terms(self, text_fields):
        return self.stat_terms(text_fields)

    def hit(self, ctx):
        if not self.terms or not ctx.is_text(self.field):
            return F.lit(False)
        big_n = ctx.stat(self.field, "N").cast("double")
        common = {
            t: _safe((big_n > 0) & (ctx.n(self.field, t).cast("double") / big_n > F.lit(float(self.cutoff))))
            for t in self.terms
        }
        holds = {t: ctx.holds(self.field, t) for t in self.terms}
        rare_hit = _any([~common[t] & holds[t] for t in self.terms])
        all_common = _all([common[t] for t in self.terms]) & _all([holds[t] for t in self.terms])
        return rare_hit | all_common

    def score(self, ctx):
        return _bm25_sum(ctx, self.field, self.terms)


@dataclass
class AnyField(Clause):
    """A query-string search without a field name: any term in any text field,
    or the trimmed text equal to a numeric field."""

    text: str | None
    numeric_fields: Sequence[str] = ("value",)

    def prepare(self, spark):
        self.terms = query_terms(spark, self.text, distinct=True)

    def token_fields(self):
        return {"*"}

    def hit(self, ctx):
        hits = []
        if self.terms:
            q = F.array(*[F.lit(t) for t in self.terms])
            hits += [_safe(F.arrays_overlap(ctx.tokens(f), q)) for f in sorted(ctx.text_fields)]
        num = whole_number(self.text)
        if num is not None:
            hits += [_safe(ctx.column(f) == F.lit(num)) for f in self.numeric_fields]
        return _any(hits)

    def score(self, ctx):
        return F.lit(None).cast("double")


@dataclass
class Boost(Clause):
    """A clause with its score multiplied by ``weight``."""

    clause: Clause
    weight: float = 1.0

    def prepare(self, spark):
        self.clause.prepare(spark)

    def token_fields(self):
        return self.clause.token_fields()

    def stat_terms(self, text_fields):
        return self.clause.stat_terms(text_fields)

    def hit_stat_terms(self, text_fields):
        return self.clause.hit_stat_terms(text_fields)

    def hit(self, ctx):
        return self.clause.hit(ctx)

    def score(self, ctx):
        return self.clause.score(ctx) * F.lit(float(self.weight))


def _merged_terms(parts: Iterable[dict[str, set[str]]]) -> dict[str, set[str]]:
    out: dict[str, set[str]] = {}
    for part in parts:
        for field, terms in part.items():
            out.setdefault(field, set()).update(terms)
    return out


@dataclass
class Bool(Clause):
    """must: all required; must_not: none may hit; should: optional, but one is
    required when there are should clauses and no must clause."""

    must: Sequence[Clause] = ()
    should: Sequence[Clause] = ()
    must_not: Sequence[Clause] = ()

    def _all_clauses(self):
        return [*self.must, *self.should, *self.must_not]

    def prepare(self, spark):
        for c in self._all_clauses():
            c.prepare(spark)

    def token_fields(self):
        out: set[str] = set()
        for c in self._all_clauses():
            out |= c.token_fields()
        return out

    def stat_terms(self, text_fields):
        return _merged_terms(c.stat_terms(text_fields) for c in [*self.must, *self.should])

    def hit_stat_terms(self, text_fields):
        return _merged_terms(c.hit_stat_terms(text_fields) for c in self._all_clauses())

    def hit(self, ctx):
        conds = [_safe(c.hit(ctx)) for c in self.must]
        conds += [~_safe(c.hit(ctx)) for c in self.must_not]
        if self.should and not self.must:
            conds.append(_any([_safe(c.hit(ctx)) for c in self.should]))
        return _all(conds)

    def score(self, ctx):
        parts = [F.when(_safe(c.hit(ctx)), c.score(ctx)).otherwise(F.lit(0.0)) for c in [*self.must, *self.should]]
        return reduce(lambda a, b: a + b, parts) if parts else F.lit(0.0)


class _TfIdf(Match):
    def score(self, ctx):
        if not self.terms or not ctx.is_text(self.field):
            return F.lit(0.0)
        return reduce(lambda a, b: a + b, [ctx.tfidf(self.field, t) for t in self.terms])


def tfidf_match(field: str, text: str | None) -> Clause:
    """Match with operator 'or', scored by classic TF-IDF."""
    return _TfIdf(field, text, "or")


@dataclass
class SearchSpec:
    """How to read a document table: its id columns, group columns and fields."""

    id_cols: Sequence[str]
    group_cols: Sequence[str]
    fields: Mapping[str, str]
    text_fields: Sequence[str]
    keep: Sequence[str] = field(default_factory=tuple)


def _statistics(docs: DataFrame, spec: SearchSpec, needs: Mapping[str, set[str]]):
    """Per group: N, avgdl and n per term, for each field in ``needs``."""
    aggs = []
    names: dict[str, dict] = {}
    for f, terms in needs.items():
        dl = F.col(f"_dl_{f}")
        toks = F.col(f"_t_{f}")
        aggs += [
            F.count_if(dl > 0).alias(f"_s_{f}_N"),
            (F.sum(F.when(dl > 0, dl)) / F.count_if(dl > 0)).alias(f"_s_{f}_avgdl"),
        ]
        names[f] = {"n": {}}
        for i, t in enumerate(sorted(terms)):
            col = f"_s_{f}_n{i}"
            names[f]["n"][t] = col
            aggs.append(F.count_if(_safe(F.array_contains(toks, F.lit(t)))).alias(col))
    stats = docs.groupBy(*spec.group_cols).agg(*aggs)
    return stats, names


def _attach_statistics(docs: DataFrame, stats: DataFrame, spec: SearchSpec) -> DataFrame:
    """Add the statistics columns to each document row.

    Small statistics tables are collected (size-checked) and inlined as literal
    maps keyed by the group, which needs no join; larger ones are joined.
    """
    stat_cols = [c for c in stats.columns if c not in spec.group_cols]
    rows = stats.limit(MAX_INLINE_GROUPS + 1).collect()
    if len(rows) > MAX_INLINE_GROUPS:
        return docs.join(stats, list(spec.group_cols), "left")
    if not spec.group_cols:
        row = rows[0] if rows else None
        return docs.select("*", *[F.lit(row[c] if row else None).alias(c) for c in stat_cols])
    key = F.struct(*[F.col(g) for g in spec.group_cols]) if len(spec.group_cols) > 1 else F.col(spec.group_cols[0])
    out = []
    for c in stat_cols:
        pairs = []
        for r in rows:
            k = F.struct(*[F.lit(r[g]) for g in spec.group_cols]) if len(spec.group_cols) > 1 else F.lit(r[spec.group_cols[0]])
            pairs += [k, F.lit(r[c])]
        out.append((F.try_element_at(F.create_map(*pairs), key) if pairs else F.lit(None)).alias(c))
    return docs.select("*", *out)


def search(docs: DataFrame, clause: Clause, spec: SearchSpec, *, with_score: bool = True) -> DataFrame:
    """Rows of ``docs`` the clause hits: id columns, ``score`` and the kept columns."""
    spark = docs.sparkSession
    clause.prepare(spark)
    text_fields = set(spec.text_fields)
    ctx = Context(spark, spec.fields, text_fields)
    wanted = clause.token_fields()
    if "*" in wanted:
        wanted = (wanted - {"*"}) | text_fields
    wanted = {f for f in wanted if f in text_fields}
    work = docs
    if wanted:
        # Terms are produced by a generator so that hit filters, which the
        # optimizer would otherwise push below the projection, read them
        # instead of re-analysing the text once per query term.
        terms = F.struct(*[analyze(ctx.column(f)).alias(f"_t_{f}") for f in sorted(wanted)])
        work = work.select("*", F.inline(F.array(terms)))
        work = work.withColumns({f"_dl_{f}": F.coalesce(F.size(F.col(f"_t_{f}")), F.lit(0)) for f in sorted(wanted)})
    needs = _merged_terms([clause.hit_stat_terms(text_fields), clause.stat_terms(text_fields) if with_score else {}])
    needs = {f: t for f, t in needs.items() if f in wanted}
    if needs:
        stats, names = _statistics(work, spec, needs)
        ctx._stats = names
        work = _attach_statistics(work, stats, spec)
    hits = work.where(clause.hit(ctx))
    cols = [F.col(c) for c in spec.id_cols]
    if with_score:
        cols.append(clause.score(ctx).cast("double").alias("score"))
    cols += [F.col(c) for c in spec.keep]
    return hits.select(*cols)


# Index documents as the snapshot lays them out: text fields by source name.
INDEX_SPEC = SearchSpec(
    id_cols=("index_name", "doc_id"),
    group_cols=("index_name",),
    fields={"id": "id", "cusip": "cusip", "isin": "isin", "securityType": "security_type",
            "currency": "currency", "value": "value"},
    text_fields=("id", "cusip", "isin", "securityType", "currency"),
)


def in_indexes(docs: DataFrame, indexes: Sequence[str] | None) -> DataFrame:
    """Restrict to target indexes (all when None); the filter reaches the scan."""
    return docs if not indexes else docs.where(F.col("index_name").isin(*indexes))
