"""Toxic documents found by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, one on toxic
passages. Toxic documents are ordinary text for the most part, so the passages
are the spans of words whose character n-grams are far more frequent, over
distinct contexts, in toxic than in ordinary documents. A window of words is
compressed twice: with the ordinary dictionary alone, and with the toxic one in
front of it. The bytes saved by the toxic dictionary measure how close the
window lies to toxic text. Thresholds on a document's savings (largest, mean,
spread over windows) are calibrated as a logistic curve on labelled documents
that took no part in training the dictionaries.

Whole texts are scored. A null or empty text has no window and gets the score
of a text without savings. Without labels of both kinds every score is 0.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamdex.llm.labelled import logistic_weights, training_texts

TOXIC_FROM = 0.5
GRAM = 5
WINDOW_WORDS = 16
ORDINARY_DICTIONARY_BYTES = 65536
TOXIC_DICTIONARY_BYTES = 16384
LEVEL = 6


def _grams(word: str) -> set[str]:
    padded = f" {word} "
    return {padded[i:i + GRAM] for i in range(max(1, len(padded) - GRAM + 1))}


def _gram_counts(texts: Iterable[str]) -> tuple[Counter, int]:
    """n-gram counts over distinct (previous word, word) pairs, so that copied text counts once."""
    pairs: set[tuple[str, str]] = set()
    for text in texts:
        words = text.split()
        pairs.update(zip(["", *words], words))
    counts: Counter = Counter()
    for _, word in pairs:
        counts.update(_grams(word))
    return counts, len(pairs)


def toxic_spans(toxic: list[str], ordinary: list[str], evidence: float = 12.0, lift: float = 6.0) -> list[str]:
    """Word spans typical of toxic texts, most frequent first.

    An n-gram is typical if it is ``lift`` times as frequent as in ordinary
    text and its log-likelihood ratio reaches ``evidence``.
    """
    inside, total = _gram_counts(toxic)
    outside, other = _gram_counts(ordinary)
    typical = set()
    for gram, count in inside.items():
        expected = (outside[gram] + 1) / max(1, other) * total
        if count >= lift * expected and count * math.log(count / expected) - (count - expected) >= evidence:
            typical.add(gram)
    found: Counter = Counter()
    for word, count in Counter(w for t in toxic for w in t.split()).items():
        padded, start, end = f" {word} ", 0, 0
        for i in range(len(padded) - GRAM + 1):
            if padded[i:i + GRAM] in typical:
                if i > end:
                    found[padded[start:end]] += count
                    start = i
                elif not end:
                    start = i
                end = i + GRAM
        found[padded[start:end]] += count
    del found[""]
    return [span for span, _ in found.most_common()]


def _windows(text: str | None) -> list[bytes]:
    words = (text or "").lower().split()
    return [f" {' '.join(words[i:i + WINDOW_WORDS])} ".encode("utf-8", "replace")
            for i in range(0, len(words), WINDOW_WORDS)]


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary; the samples themselves where there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(reversed(samples))[-size:]


@dataclass
class ToxicityModel:
    """Both dictionaries and the calibrated weights of a document's savings; travels to the tasks by pickle."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def __post_init__(self) -> None:
        self._compress = None

    def __getstate__(self) -> dict:
        return {"ordinary": self.ordinary, "toxic": self.toxic, "weights": self.weights, "_compress": None}

    def _compressors(self) -> tuple:
        if self._compress is None:
            made = []
            for content in (self.ordinary, self.toxic + self.ordinary):
                known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(level=LEVEL)
                made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False,
                                                     write_checksum=False, write_dict_id=False).compress)
            self._compress = tuple(made)
        return self._compress

    def savings(self, texts: Iterable[str | None]) -> np.ndarray:
        """Per text: largest, mean and spread of the bytes saved per window, and a constant."""
        plain, toxic = self._compressors()
        rows = []
        for text in texts:
            saved = np.array([len(plain(w)) - len(toxic(w)) for w in _windows(text)] or [0], np.float64)
            hits = np.maximum(saved - 1, 0)
            rows.append((min(saved.max(), 20) / 5, saved.mean(), hits.sum() / math.sqrt(len(saved)),
                         math.log1p(hits.sum()), 1.0))
        return np.array(rows).reshape(-1, 5)

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.savings(texts) @ self.weights, -30, 30)))


def fit_toxicity(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Train the dictionaries on two thirds of the texts and calibrate on the rest."""
    learn = [(t.lower(), y) for i, (t, y) in enumerate(zip(texts, toxic)) if i % 3]
    calibrate = [(t, y) for i, (t, y) in enumerate(zip(texts, toxic)) if i % 3 == 0]
    bad = [t for t, y in learn if y]
    fine = [t for t, y in learn if not y]
    if not bad or not fine or len({y for _, y in calibrate}) < 2:
        return ToxicityModel(b"", b"", np.array([0, 0, 0, 0, -30.0]))
    samples = [w for t in fine for w in _windows(t)]
    random.Random(0).shuffle(samples)
    model = ToxicityModel(
        _dictionary(samples[:60_000], ORDINARY_DICTIONARY_BYTES),
        _dictionary([s.encode("utf-8", "replace") for s in toxic_spans(bad, fine)], TOXIC_DICTIONARY_BYTES),
        np.zeros(5),
    )
    model.weights = logistic_weights(model.savings(t for t, _ in calibrate), np.array([y for _, y in calibrate], float))
    return model


def train_toxicity_model(documents: DataFrame, labels: DataFrame, max_documents: int = 6000) -> ToxicityModel:
    """Fit on at most ``max_documents`` labelled documents, up to half of them toxic.

    ``labels`` has doc_id and toxic (0 or 1); rows with a null in either are skipped.
    """
    return fit_toxicity(*training_texts(documents, labels.select("doc_id", F.col("toxic").alias("label")),
                                        max_documents))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from TOXIC_FROM on) for every document."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            value = model.score(batch["text"])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": value,
                                "predicted": (value >= TOXIC_FROM).astype("int32")})

    # Pandas would round large ids beside a null one, so they travel as text.
    scored = documents.select(F.col("doc_id").cast("string"), "text").mapInPandas(score, "doc_id string, score double, predicted int")
    return scored.withColumn("doc_id", F.col("doc_id").cast("long"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Rows of ``documents`` whose text scores below TOXIC_FROM; columns stay as they are.

    The text is scored in place, so rows need no join and no unique id.
    """
    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(model.score(text))

    return documents.where(score("text") < TOXIC_FROM)
