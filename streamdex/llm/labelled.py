"""Labelled documents for the text classifiers: the held-out split, bounded samples, and a logistic curve."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that classifiers never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0


def training_texts(documents: DataFrame, labels: DataFrame, max_documents: int) -> tuple[list[str], list[int]]:
    """Distinct texts and labels of at most ``max_documents`` labelled documents that are not held out.

    ``labels`` has doc_id and label (0 or 1). Each label gets up to half of the
    places, chosen by a hash of the id, so the sample does not depend on row
    order. Its size is bounded by ``max_documents``, not by the corpus.
    """
    known = labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(*order).limit(max_documents // 2)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .groupBy(F.coalesce("text", F.lit("")).alias("text"))
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("text"), "text")
        .collect()
    )
    return [r["text"] for r in rows], [r["label"] for r in rows]


def logistic_curve(x: np.ndarray, label: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of P(label = 1 | x), by Newton steps with a little shrinkage."""
    design = np.column_stack((x, np.ones(len(x))))
    weights = logistic_weights(design, label, steps)
    return float(weights[0]), float(weights[1])


def logistic_weights(design: np.ndarray, label: np.ndarray, steps: int = 50, shrink: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression on the columns of ``design``, by Newton steps."""
    weights = np.zeros(design.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (label - p) - shrink * weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + shrink * np.eye(len(weights))
        change = np.linalg.solve(curve, slope)
        weights += np.clip(change, -5, 5)
        if np.abs(change).max() < 1e-6:
            break
    return weights
