"""Attention over passages: gradients, held-out accuracy and odd rows. All texts are made up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from netwatch.llm import passage_quality as quality

DOCS, LABELS = "doc_id long, text string, label string, place int", "doc_id long, quality int, text string"  # names clash


def made_up_text(rng, good, passages):
    """Plain words throughout, or one passage of signs among them."""
    words = ["".join(rng.choice(list("aeinrst"), 5)) for _ in range(64 * passages)]
    if not good:
        at = 64 * int(rng.integers(passages))
        words[at:at + 64] = [f"{w}$$%" for w in words[at:at + 64]]
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    rng = np.random.default_rng(3)
    return [(i, made_up_text(rng, i % 3 > 0, int(rng.integers(1, 9))), int(i % 3 > 0)) for i in range(600)]


def test_gradients():
    rng = np.random.default_rng(4)
    passages, labels, importance = np.array([1, 3, 2]), np.array([1.0, 0, 1]), np.array([1.0, 2, 1])
    inputs, w = rng.normal(size=(6, quality.INPUTS)), quality.start_weights()

    def loss(w):
        chance = quality._sigmoid(quality.attend(quality.encode(inputs, w), passages, w)[3])
        return -(importance * np.log(np.where(labels == 1, chance, 1 - chance))).sum() / importance.sum()

    for name, gradient in quality._gradients(inputs, passages, labels, importance, w).items():
        at = tuple(n // 2 for n in gradient.shape)
        moved = []
        for step in (1e-5, -1e-5):
            other = w[name].copy()
            other[at] += step
            moved.append(loss({**w, name: other}))
        assert (moved[0] - moved[1]) / 2e-5 == pytest.approx(gradient[at], rel=1e-4, abs=1e-9)


def test_passages_do_not_depend_on_their_neighbours(corpus):
    texts = [None, "", " \n ", "one", "x" * 3000, " lead", "tail \n", "日本 é", *(t for _, t, _ in corpus[:20]), "a b " * 60_000]
    together, parts = quality.read_passages(pa.array(texts, pa.string()))
    features, at = np.concatenate(list(parts)), 0
    for text, many in zip(texts, together, strict=True):
        alone, parts = quality.read_passages(pa.array([text], pa.string()))
        assert alone[0] == many == max(1, -(-len((text or "").split()) // quality.PASSAGE))
        np.testing.assert_array_equal(np.concatenate(list(parts)), features[at:at + many])
        at += many


def test_held_out_documents(spark, corpus):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t, _ in corpus], DOCS)
    labels = spark.createDataFrame([(i, y, "") for i, _, y in corpus if i % 5] + [(None, 1, ""), (3, None, ""), (10**6, 0, "")], LABELS)
    model = quality.fit_quality(docs, labels, sample=150)
    got = {r["doc_id"]: r for r in quality.score_quality(docs, model).collect()}
    assert np.mean([(got[i]["score"] > 0.5) == y for i, _, y in corpus if not i % 5]) > 0.97
    bad = [(got[i]["main_passage"], t.split().index(next(w for w in t.split() if "$" in w)) // 64) for i, t, y in corpus if not y and not i % 5]
    assert np.mean([a == b for a, b in bad]) > 0.9  # attention finds the passage that spoils the document


def test_odd_rows(spark, corpus):
    docs = spark.createDataFrame([(None, "some text", "", 0), (1, None, "", 0), (1, "", "", 0), (2**60 + 1, "some text", "", 0)], DOCS)
    empty_docs, no_labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert quality.fit_quality(docs, no_labels) is None
    assert {r["score"] for r in quality.score_quality(docs, None).collect()} == {0.5}
    model = quality.fit_quality(docs, spark.createDataFrame([(1, 1, "")], LABELS))
    got = [(r["doc_id"], r["score"]) for r in quality.score_quality(docs, model).collect()]
    assert got[0][1] == got[3][1] and got[1][1] == got[2][1] and got[3][0] == 2**60 + 1 and all(0 <= s <= 1 for _, s in got)
    assert quality.score_quality(empty_docs, model).count() == 0
