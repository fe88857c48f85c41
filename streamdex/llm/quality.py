"""Document quality from a linear-chain conditional random field over lines.

Every line of a document is labelled good or bad. A line's evidence is its own
shape (case, symbols, digits, repeated words, word and line length) and that of
the lines next to it; the chain's transition weights carry evidence further.
The forward-backward marginals, weighted by line length, add up to the
document's share of good text, and a logistic curve turns that share into the
probability that a reader would mark the document as good.

Only documents carry labels. The field is first fitted with every line taking
its document's label; lines of bad documents that then look good are relabelled
(at least half of such a document stays bad) and the field is fitted again.

Null and empty texts have one empty line and get a score like any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamdex.llm.labelled import logistic_curve, training_texts

GOOD_FROM = 0.3
PART_BYTES = 1 << 20
SHAPE_FEATURES = 12
FEATURES = 3 * SHAPE_FEATURES + 3

_UPPER, _LOWER, _DIGIT, _SPACE, _STOP, _SYMBOL = 1, 2, 3, 4, 5, 6


def _byte_classes() -> np.ndarray:
    kinds = np.full(256, _SYMBOL, np.uint8)
    kinds[128:] = _LOWER
    kinds[ord("A"):ord("Z") + 1] = _UPPER
    kinds[ord("a"):ord("z") + 1] = _LOWER
    kinds[ord("0"):ord("9") + 1] = _DIGIT
    kinds[[9, 10, 13, 32]] = _SPACE
    kinds[[ord(c) for c in ".,;:?'\"-()"]] = _STOP
    return kinds


_KINDS = _byte_classes()


def line_shapes(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per line of all texts: shape features and byte length; and the number of lines of each text.

    Texts are taken in parts, as the working arrays need many times their size.
    """
    parts, part, size = [], [], 0
    for text in texts:
        part.append((text or "").encode("utf-8", "replace"))
        size += len(part[-1])
        if size >= PART_BYTES:
            parts.append(_line_shapes(part))
            part, size = [], 0
    if part or not parts:
        parts.append(_line_shapes(part))
    shapes, length, lines = zip(*parts)
    return np.concatenate(shapes), np.concatenate(length), np.concatenate(lines)


def _line_shapes(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if not encoded:
        return np.zeros((0, SHAPE_FEATURES)), np.zeros(0), np.zeros(0, np.int64)
    lines = np.array([t.count(b"\n") + 1 for t in encoded], np.int64)
    data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    kinds = _KINDS[data]
    length = (ends - starts).astype(np.float64)

    def count(kind: int) -> np.ndarray:
        at = np.concatenate(([0], np.cumsum(kinds == kind, dtype=np.int32)))
        return (at[ends] - at[starts]).astype(np.float64)

    upper, lower, digit, stop, symbol = (count(k) for k in (_UPPER, _LOWER, _DIGIT, _STOP, _SYMBOL))

    gap = kinds == _SPACE
    first = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1])))
    last = np.flatnonzero(~gap & np.concatenate((gap[1:], [True])))
    words = np.zeros(len(ends))
    repeats = np.zeros(len(ends))
    neighbours = np.zeros(len(ends))
    if len(first):
        # A word's fingerprint: byte sums weighted by position, from running sums.
        place = np.arange(len(data), dtype=np.uint64)
        plain = np.concatenate((place[:1], np.cumsum(data, dtype=np.uint64)))
        weighted = np.concatenate((place[:1], np.cumsum(data * place, dtype=np.uint64)))
        total = plain[last + 1] - plain[first]
        key = (weighted[last + 1] - weighted[first] - total * place[first]) * np.uint64(1_000_003) + total
        line = np.searchsorted(ends, first)
        words = np.bincount(line, minlength=len(ends)).astype(np.float64)
        same = (key[1:] == key[:-1]) & (line[1:] == line[:-1])
        neighbours = np.bincount(line[1:][same], minlength=len(ends)).astype(np.float64)
        mixed = np.sort((line.astype(np.uint64) << np.uint64(36)) | (key & np.uint64((1 << 36) - 1)))
        again = mixed[1:] == mixed[:-1]
        repeats = np.bincount((mixed[1:][again] >> np.uint64(36)).astype(np.int64), minlength=len(ends))
    some, letters, tokens = np.maximum(length, 1), np.maximum(upper + lower, 1), np.maximum(words, 1)
    shapes = np.column_stack((
        np.log1p(length) / 8,
        length == 0,
        upper / letters,
        upper / letters > 0.5,
        np.minimum(symbol / tokens, 4) / 4,
        symbol / some > 0.08,
        digit / some,
        stop / some,
        neighbours / tokens,
        repeats / tokens,
        np.minimum(length / tokens, 30) / 30,
        words < 4,
    )).astype(np.float64)
    return shapes, length + 1, lines


def line_features(shapes: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Each line's own shape, its neighbours' shapes (zero beyond the ends), and constants."""
    ends = np.cumsum(lines)
    first, last = np.zeros(len(shapes), bool), np.zeros(len(shapes), bool)
    first[ends - lines] = True
    last[ends - 1] = True
    before, after = np.roll(shapes, 1, axis=0), np.roll(shapes, -1, axis=0)
    before[first] = 0
    after[last] = 0
    return np.column_stack((shapes, before, after, first, last, np.ones(len(shapes))))


class _Chains:
    """Lines of many documents laid out so that step t of all chains is one array operation."""

    def __init__(self, lines: np.ndarray):
        order = np.argsort(-lines, kind="stable")
        starts = (np.cumsum(lines) - lines)[order]
        sizes = lines[order]
        alive = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
        self.steps = [starts[:n] + t for t, n in enumerate(alive)]

    def marginals(self, emission: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """P(line is good) for each line, and the expected count of each transition.

        ``emission`` is the log-odds of good per line, ``transition`` a 2 x 2 table of log weights.
        """
        good = 1 / (1 + np.exp(-np.clip(emission, -30, 30)))
        weight = np.column_stack((1 - good, good))
        move = np.exp(transition)
        forward, backward = np.empty_like(weight), np.ones_like(weight)
        for t, at in enumerate(self.steps):
            value = weight[at] if t == 0 else weight[at] * (forward[self.steps[t - 1][:len(at)]] @ move)
            forward[at] = value / value.sum(1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t in range(len(self.steps) - 1, 0, -1):
            at = self.steps[t]
            before = self.steps[t - 1][:len(at)]
            ahead = weight[at] * backward[at]
            value = ahead @ move.T
            joint = forward[before][:, :, None] * move * ahead[:, None, :]
            pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
            backward[before] = value / value.sum(1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(1), pairs


@dataclass(frozen=True)
class QualityModel:
    """Weights of the line field and of the curve from good share to probability."""

    emission: np.ndarray
    transition: np.ndarray
    curve: tuple[float, float]

    def good_share(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Length-weighted share of good text, and the number of lines, per text."""
        shapes, length, lines = line_shapes(texts)
        good, _ = _Chains(lines).marginals(line_features(shapes, lines) @ self.emission, self.transition)
        return _share(good, length, lines), lines

    def score(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        share, lines = self.good_share(texts)
        slope, offset = self.curve
        return 1 / (1 + np.exp(-(slope * share + offset))), lines


def _share(good: np.ndarray, length: np.ndarray, lines: np.ndarray) -> np.ndarray:
    starts = np.cumsum(lines) - lines
    return np.add.reduceat(good * length, starts) / np.add.reduceat(length, starts)


def _fit_field(x: np.ndarray, target: np.ndarray, chains: _Chains, weight: np.ndarray, steps: int,
               start: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Adam ascent on the chain's log likelihood; its gradient is observed minus expected counts."""
    emission, transition = start or (np.zeros(x.shape[1]), np.zeros((2, 2)))
    seen = np.zeros((2, 2))
    for t in range(1, len(chains.steps)):
        at = chains.steps[t]
        np.add.at(seen, (target[chains.steps[t - 1][:len(at)]].astype(int), target[at].astype(int)), 1)
    values = np.concatenate((emission, transition.ravel()))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        good, pairs = chains.marginals(x @ values[:-4], values[-4:].reshape(2, 2))
        slope = np.concatenate((x.T @ (weight * (target - good)), (seen - pairs).ravel())) / len(x) - 1e-4 * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        values[-4:] = np.clip(values[-4:], -2, 2)
    return values[:-4], values[-4:].reshape(2, 2)


def fit_quality(texts: list[str | None], good: list[int], steps: int = 120) -> QualityModel:
    """Fit the line field and the document curve on texts marked 1 (good) or 0 (bad)."""
    label = np.asarray(good, np.float64)
    if len(texts) == 0:
        return QualityModel(np.zeros(FEATURES), np.zeros((2, 2)), (0.0, 0.0))
    shapes, length, lines = line_shapes(texts)
    x, chains = line_features(shapes, lines), _Chains(lines)
    target = np.repeat(label, lines)
    weight = np.where(target == 1, 1.0, min(4.0, max(1.0, target.sum() / max(1.0, (1 - target).sum()))))
    emission, transition = _fit_field(x, target, chains, weight, steps)
    marginal, _ = chains.marginals(x @ emission, transition)
    ends = np.cumsum(lines)
    for document in np.flatnonzero(label == 0):
        at = slice(ends[document] - lines[document], ends[document])
        order = np.argsort(-marginal[at])
        allowed = np.cumsum(length[at][order]) <= length[at].sum() / 2
        target[at][order[allowed & (marginal[at][order] > 0.5)]] = 1
    emission, transition = _fit_field(x, target, chains, weight, steps, (emission, transition))
    marginal, _ = chains.marginals(x @ emission, transition)
    return QualityModel(emission, transition, logistic_curve(_share(marginal, length, lines), label))


def train_quality_model(documents: DataFrame, labels: DataFrame, max_documents: int = 6000) -> QualityModel:
    """Fit on at most ``max_documents`` labelled documents, an even share of them per label where there are enough.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows with a null in either are skipped.
    """
    texts, good = training_texts(documents, labels.select("doc_id", F.col("quality").alias("label")), max_documents)
    return fit_quality(texts, good)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score (0 to 1), n_lines and predicted (1 from GOOD_FROM on) for every document."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000]
                value, lines = model.score(part["text"])
                yield pd.DataFrame({"doc_id": part["doc_id"], "score": value, "n_lines": lines,
                                    "predicted": (value >= GOOD_FROM).astype("int32")})

    # Pandas would round large ids beside a null one, so they travel as text.
    scored = documents.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        score, "doc_id string, score double, n_lines long, predicted int")
    return scored.withColumn("doc_id", F.col("doc_id").cast("long"))
