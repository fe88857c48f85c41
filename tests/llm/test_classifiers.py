import numpy as np
import pytest

from streamdex.llm import quality, toxicity
from streamdex.llm.labelled import held_out
from streamdex.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = f"{data_root}/sf0.1"
    return read_table(spark, folder, "documents"), read_table(spark, folder, "labels")


def _held_out(scores, labels, column):
    rows = scores.join(labels, "doc_id").where(held_out(scores["doc_id"])).select("predicted", column).toPandas()
    right = rows["predicted"] == rows[column]
    return right[rows[column] == 1].mean(), right[rows[column] == 0].mean()


def test_quality_on_held_out_documents(tables):
    documents, labels = tables
    good, bad = _held_out(quality.score_quality(documents, quality.train_quality_model(documents, labels)), labels, "quality")
    assert good > 0.98 and bad > 0.95


def test_toxicity_on_held_out_documents(tables):
    documents, labels = tables
    toxic, clean = _held_out(toxicity.score_toxicity(documents, toxicity.train_toxicity_model(documents, labels)), labels, "toxic")
    assert toxic > 0.45 and clean > 0.98


def test_chain_marginals_equal_enumeration():
    chance = np.random.default_rng(0)
    lines = np.array([3, 1, 4])
    emission, transition = chance.normal(size=8), chance.normal(size=(2, 2))
    found, _ = quality._Chains(lines).marginals(emission, transition)
    at = 0
    for n in lines:
        weights = np.zeros((n, 2))
        for labels in np.ndindex(*[2] * n):
            w = np.exp(sum(emission[at + i] * y for i, y in enumerate(labels)) + sum(transition[a, b] for a, b in zip(labels, labels[1:])))
            for i, y in enumerate(labels):
                weights[i, y] += w
        assert np.allclose(found[at:at + n], weights[:, 1] / weights.sum(1))
        at += n


@pytest.mark.parametrize("train, score", [(quality.train_quality_model, quality.score_quality),
                                          (toxicity.train_toxicity_model, toxicity.score_toxicity)])
def test_odd_texts_and_missing_labels(spark, documents, train, score):
    docs = documents([(1, None), (2**60 + 1, ""), (None, "x" * 300_000), (4, "\n\n\n"), (4, "\n\n\n")]).coalesce(1)
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    rows = score(docs, train(docs, labels)).collect()
    assert [r["doc_id"] for r in rows] == [1, 2**60 + 1, None, 4, 4] and all(0 <= r["score"] <= 1 for r in rows)
    assert score(documents([]), train(docs, labels)).count() == 0
