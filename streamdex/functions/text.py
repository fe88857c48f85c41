"""Text analysis as the indexes store it.

The terms of a text are the maximal runs of Unicode letters and numbers
(general categories L and N) of its lower-case form, in order, repeats kept.
Everything else separates terms. 'Isin is MS98' -> ['isin', 'is', 'ms98'].
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

TERM_PATTERN = r"[\p{L}\p{N}]+"
_WHOLE_NUMBER = re.compile(r"([+-]?[0-9]+)(?:\.0*)?")


def analyze(col: Column | str) -> Column:
    """Array of terms of a text column; null text gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(F.lower(c), F.lit(TERM_PATTERN), 0)


def query_terms(spark: SparkSession, text: str | None, *, distinct: bool = False) -> list[str]:
    """Terms of a query text, analysed by the same Spark expression as the documents.

    The projection over a one-row local relation is folded by the optimizer and
    evaluated on the driver without launching tasks.
    """
    if text is None:
        return []
    row = spark.sql("SELECT :text AS t", args={"text": text}).select(analyze("t").alias("terms")).first()
    terms = list(row["terms"] or [])
    if distinct:
        terms = list(dict.fromkeys(terms))
    return terms


def whole_number(text: str | None) -> int | None:
    """The integer a query text denotes after trimming, or None if it is no whole number in int range."""
    found = _WHOLE_NUMBER.fullmatch((text or "").strip())
    number = int(found[1]) if found and len(found[1]) <= 32 else None
    return number if number is not None and -(2**31) <= number < 2**31 else None
