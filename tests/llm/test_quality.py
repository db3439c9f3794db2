"""The attention model: its slopes, and held-out accuracy on made-up texts."""

import random

import numpy as np

from contrail.llm.quality import AttentionModel, fit_quality, keep_good, score_quality


def test_slopes_equal_finite_differences():
    draw = np.random.default_rng(1)
    x, before, labels = draw.normal(size=(9, 5)), np.array([0, 1, 5, 9]), np.array([0, 1, 1])
    model = AttentionModel.fit(x, before, labels, width=3, epochs=2)

    def loss():
        p = model.score(x, before)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, slope in model._slopes(x, before, labels).items():
        for at in np.ndindex(slope.shape):
            held = model.weights[name][at]
            model.weights[name][at] = held + 1e-5
            up = loss()
            model.weights[name][at] = held - 1e-5
            assert abs((up - loss()) / 2e-5 - slope[at]) < 1e-6, name
            model.weights[name][at] = held


def test_learns_from_labels_and_keeps_good_texts(spark):
    # Made-up prose and made-up junk: only some passages of the junk are bad.
    draw = random.Random(4)
    prose = lambda n: " ".join("".join(draw.choices("aeinrst", k=5)) for _ in range(n))
    rows = []
    for i in range(400):
        bad = i % 4 == 0
        rows.append((i, prose(150) + (" $$ BUY!! " * 40 if bad else "") + prose(100), int(not bad), "x"))
    docs = spark.createDataFrame([(r[0], r[1], r[3]) for r in rows] + [(900, None, None), (901, "", "x"), (902, "Ok.", "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 300] + [(5, None), (950, 1), (7, 1)],
                                   "doc_id long, quality int")
    model = fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in score_quality(docs, model, keep=["doc_id"]).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 != 0) for i in range(300, 400))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 403
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {i for i in range(400) if i % 4} | {902} <= ids and not ids & set(range(0, 400, 4))


def test_without_labels_nothing_is_rejected(spark):
    docs = spark.createDataFrame([(1, "a"), (1, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert keep_good(docs, labels).count() == 2
