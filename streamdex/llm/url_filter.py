"""Allow or block URLs: curated host and path rules first, a character n-gram classifier for the rest.

A rule fits its host and every subdomain of it if the URL's path starts with
the rule's path; the rule with the longest text wins. URLs that no rule fits
are judged by a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs.

A null URL, or one without ``://``, has an empty host and path and is judged by
the classifier like any other. Where the labelled URLs do not hold both labels
there is nothing to learn, and the classifier allows everything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_GRAMS = (2, 3, 4)
HASH_BUCKETS = 1 << 16


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host with its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """From behind the first ``://`` to the next ``/``, ``?``, ``#`` or the end; only A-Z are lower-cased."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """From behind the host to the next ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The winning rule as struct(rule, verdict), null where none fits."""
    if not rules:
        return F.lit(None).cast("struct<rule:string,verdict:string>")
    fits = [
        F.when(
            ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
            F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(r.text), r.text))
    ]
    return F.coalesce(*fits)


def with_rule(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """Adds host, path, rule and verdict to rows with a url column; the last two are null where no rule fits."""
    parts = urls.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    fit = longest_rule(F.col("host"), F.col("path"), rules)
    return parts.withColumn("_fit", fit).withColumns(
        {"rule": F.col("_fit.rule"), "verdict": F.col("_fit.verdict")}).drop("_fit")


def train_url_model(labelled: DataFrame) -> PipelineModel | None:
    """Logistic regression on hashed n-grams; ``labelled`` has host, path and label (1 block, 0 allow).

    None if ``labelled`` lacks one of the labels.
    """
    rows = labelled.where(F.col("label").isin(0, 1)).withColumn("label", F.col("label").cast("double"))
    if rows.select("label").distinct().count() < 2:
        return None
    grams = [NGram(n=n, inputCol="characters", outputCol=f"grams{n}") for n in N_GRAMS]
    joined = ", ".join(f"grams{n}" for n in N_GRAMS)
    return Pipeline(stages=[
        SQLTransformer(statement="SELECT *, split(concat('^', host, ' ', path, '$'), '') AS characters FROM __THIS__"),
        *grams,
        SQLTransformer(statement=f"SELECT *, concat({joined}) AS grams FROM __THIS__"),
        HashingTF(numFeatures=HASH_BUCKETS, binary=True, inputCol="grams", outputCol="features"),
        LogisticRegression(regParam=1e-3, maxIter=50),
    ]).fit(rows)


def judge_urls(urls: DataFrame, rules: list[Rule], model: PipelineModel | None, block_from: float = 0.5) -> DataFrame:
    """Adds host, path, rule, block_score and verdict to ``urls``.

    ``block_score`` is the classifier's probability of block, null without a
    model. Columns of ``urls`` with one of these names are replaced.
    """
    clean = urls.drop("host", "path", "rule", "verdict", "block_score")
    kept = with_rule(clean.select(F.struct("*").alias("_row"), "url"), rules)
    if model is None:
        scored = kept.withColumn("block_score", F.lit(None).cast("double"))
    else:
        scored = model.transform(kept).withColumn("block_score", vector_to_array("probability")[1])
    learned = F.when(F.col("block_score") >= block_from, "block").otherwise("allow")
    return scored.select("_row.*", "host", "path", "rule", "block_score",
                         F.coalesce("verdict", learned).alias("verdict"))
