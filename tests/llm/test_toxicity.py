"""Toxicity learned from document labels; texts and words are made up for the test."""

import random

import numpy as np
import pytest

from tradeflow.llm import toxicity as X
from tradeflow.llm.samples import labelled_sample

SOUNDS = ["ba", "de", "ki", "lo", "mu", "na", "po", "ri", "su", "ta"]


def document(rng, toxic):
    sentences = [" ".join("".join(rng.choices(SOUNDS, k=rng.randint(1, 4))) for _ in range(rng.randint(3, 12)))
                 for _ in range(rng.randint(1, 8))]
    if toxic:
        place = rng.randrange(len(sentences))
        sentences[place] += " grolk" + rng.choice(SOUNDS) + " zwemp"
    return ". ".join(sentences) + "."


@pytest.fixture(scope="module")
def learned(spark):
    rng = random.Random(5)
    docs = [(i, document(rng, i % 5 == 0), i % 5 == 0) for i in range(1500)]
    frame = spark.createDataFrame([(i, t, "x") for i, t, _ in docs], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in docs if i < 1000], "doc_id long, toxic int")
    return docs, frame, X.fit_toxicity(labelled_sample(frame, labels, "toxic", 400))


def test_unseen_documents(learned):
    docs, frame, model = learned
    score = {r.doc_id: r for r in X.score_documents(model, frame).collect()}
    right = [(score[i].score >= 0.5) == toxic for i, _, toxic in docs[1000:]]
    assert sum(right) >= 0.98 * len(right)
    assert all("grolk" in score[i].sentence for i, _, toxic in docs[1000:] if toxic and score[i].score > 0.5)


def test_offending_sentences_are_located(learned):
    docs, frame, model = learned
    texts = {i: t for i, t, _ in docs}
    found = X.toxic_sentences(model, frame).collect()
    assert len(found) > 200
    for r in found:
        assert texts[r.doc_id].encode()[r.begin:r.end].decode() == r.sentence


def test_score_joins_sentences_by_noisy_or(learned):
    docs, frame, model = learned
    parts = {}
    for r in X.toxic_sentences(model, frame, least=0.0).collect():
        parts.setdefault(r.doc_id, []).append(1 - r.sentence_score)
    for r in X.score_documents(model, frame).collect():
        assert r.score == pytest.approx(1 - np.prod(parts[r.doc_id]), abs=1e-9)


def test_odd_texts(spark, learned):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " !!\n."), (4, "zwemp " * 200000), (5, "é"), (5, "é")],
                                "doc_id long, text string")
    got = X.score_documents(learned[2], odd).collect()
    assert [(r.score, r.sentence) for r in got if r.doc_id < 4] == [(0.0, None)] * 3
    assert sorted(r.doc_id for r in got) == [1, 2, 3, 4, 5, 5] and all(0 <= r.score <= 1 for r in got)


def test_no_labels_and_one_class(spark):
    docs = spark.createDataFrame([(1, "ba de"), (2, "ki. lo")], "doc_id long, text string")
    labels = lambda *rows: spark.createDataFrame(list(rows), "doc_id long, toxic int")
    none = X.fit_toxicity(labelled_sample(docs, labels((9, 1), (1, None)), "toxic", 10))
    assert all(r.score < 0.01 for r in X.score_documents(none, docs).collect())
    clean = X.fit_toxicity(labelled_sample(docs, labels((1, 0), (2, 0)), "toxic", 10))
    assert all(r.score < 0.01 for r in X.score_documents(clean, docs).collect())


def test_sample_is_bounded_and_weighted(spark):
    docs = spark.createDataFrame([(i % 50, f"text {i}") for i in range(100)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 10)) for i in range(60)] + [(3, 0)], "doc_id long, toxic int")
    got = labelled_sample(docs, labels, "toxic", 8).collect()
    assert sorted((r.label, r.weight) for r in got) == [(0, 5.0)] * 8 + [(1, 1.25)] * 8
    assert len({r.doc_id for r in got}) == 16
