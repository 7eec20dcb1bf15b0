"""The quality model: gradients against differences, accuracy on documents it has not seen, odd rows."""

import random
import zlib

import numpy as np
import pytest

from tillsight.llm.quality import FEATURES, fit_quality, good_documents, learn, passage_features, score_quality


def test_gradients_equal_differences():
    draw = np.random.default_rng(0)
    bags = [draw.standard_normal((n, FEATURES)) for n in (1, 3, 2, 5)]
    labels = np.array([0.0, 1.0, 1.0, 0.0])
    model = learn(bags, labels, width=5, epochs=1)
    rows, starts = np.concatenate(bags), np.array([0, 1, 4, 6])

    def loss():
        score = model.forward(rows, starts)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, gradient in model.gradients(rows, starts, labels).items():
        place = tuple(0 for _ in gradient.shape)
        model.weights[name] = np.array(model.weights[name], dtype=float)
        kept = float(model.weights[name][place])
        values = []
        for shift in (1e-5, -1e-5):
            model.weights[name][place] = kept + shift
            values.append(loss())
        model.weights[name][place] = kept
        assert gradient[place] == pytest.approx((values[0] - values[1]) / 2e-5, rel=1e-3, abs=1e-8)


def corpus():
    draw = random.Random(6)
    prose = lambda n: " ".join("".join(draw.choice("etaoinshrdlu") for _ in range(draw.randrange(2, 9))) for _ in range(n))
    rows, labels = [], []
    for i in range(600):
        text, good = prose(draw.randrange(20, 500)), i % 3 > 0
        rows.append((i, text if good else text + " " + " ".join(f"{w.upper()}!!" for w in prose(150).split())))
        labels.append((i, int(good)))
    return rows, labels


def test_unseen_documents_are_told_apart(spark, documents):
    rows, labels = corpus()
    table = spark.createDataFrame([*labels, (None, 1), (5, None)], "doc_id long, quality int")
    found = score_quality(documents(rows), fit_quality(documents(rows), table)).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3) for r in found)
    unseen = [r.predicted == dict(labels)[r.doc_id] for r in found if r.held_out]
    assert len(found) == len(rows) and np.mean(unseen) > 0.95
    kept = good_documents(documents(rows), table)
    assert kept.columns == documents([]).columns and kept.count() == sum(r.predicted for r in found)


def test_odd_rows_and_missing_labels(spark, documents):
    rows = [(1, None), (1, ""), (None, " "), (2, "x" * 100_000), (3, "word " * 50_000)]
    none = spark.createDataFrame([], "doc_id long, quality int")
    found = score_quality(documents(rows), fit_quality(documents(rows), none)).collect()
    assert [(r.score, r.predicted) for r in found] == [(0.5, 1)] * 5
    assert score_quality(documents([]), fit_quality(documents([]), none)).count() == 0
    assert passage_features("a b").shape == passage_features(None).shape == (1, FEATURES)
