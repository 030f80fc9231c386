"""The quality classifier on held-out rows, its solver, and odd rows, all made up for the test."""

from __future__ import annotations

import random

import numpy as np

from timberline.llm import quality_classifier as qc


def made_up(i: int) -> tuple[int, str, int]:
    rnd = random.Random(i)
    words = [rnd.choice(["river", "stone", "light", "quiet", "forest", "meadow", "walks"]) for _ in range(60)]
    if i % 3:
        return i, " ".join(words) + ".", 1
    return i, " ".join(w + rnd.choice(["###", "$$$", "%%%"]) for w in words) if i % 2 else " ".join(words[:1] * 60), 0


def test_held_out_accuracy_and_odd_rows(spark):
    rows = [made_up(i) for i in range(600)]
    texts = [(i, t) for i, t, _ in rows] + [(1000, None), (1001, ""), (None, "river"), (5, "twice"), (5, "twice"), (1002, "long text " * 200_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (1000, None)], "doc_id long, quality int")
    model = qc.fit_on_labels(docs, labels)
    got = qc.score(docs.withColumn("held", qc.held_out("doc_id")), model).collect()
    truth = {i: y for i, _, y in rows}
    assert len(got) == len(texts) and all(0 <= r["score"] <= 1 for r in got)
    unseen = [r for r in got if r["held"] and r["doc_id"] in truth and r["doc_id"] != 5]
    assert np.mean([(r["score"] >= 0.5) == truth[r["doc_id"]] for r in unseen]) > 0.98
    kept = qc.keep_good_documents(docs.withColumnRenamed("doc_id", "score"), model)
    assert kept.columns == ["score", "text"] and 380 < kept.count() < 420


def test_one_class_or_no_labels_keeps_all(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert qc.keep_good_documents(docs, qc.fit_on_labels(docs, labels)).count() == 2
    assert qc.score(docs.limit(0), qc.fit_on_labels(docs, labels)).count() == 0


def test_descent_reaches_the_optimum():
    """Compares the hinge objective with subgradient descent on a small dense problem."""
    order = np.random.default_rng(1)
    rows = [np.sort(order.choice(12, 5, replace=False)) for _ in range(60)]
    y = np.array([1.0 if 3 in r or 7 in r else -1.0 for r in rows])
    ratio = np.ones(12, np.float32)
    weight, bias = qc.dual_coordinate_descent(rows, ratio, y, passes=500)
    x = np.zeros((60, 13))
    for i, r in enumerate(rows):
        x[i, r], x[i, 12] = 1 / np.sqrt(5), 1
    loss = lambda w: w @ w / 2 + np.maximum(0, 1 - y * (x @ w)).sum()
    w = np.zeros(13)
    best = loss(w)
    for k in range(1, 20_000):
        w = w - (w - x.T @ (y * (y * (x @ w) < 1))) / k
        best = min(best, loss(w))
    assert loss(np.append(weight, bias)) <= best + 0.05


def test_repetition_marks_match_word_lists():
    text = "  a b a c\n\nc d é é   x y z w v x a "
    words = text.split()
    assert qc.repetition_marks(text).tolist() == [w in words[max(0, i - 4) : i] for i, w in enumerate(words)]


def test_labels_of_one_class():
    """Texts score below a half if only class 0 is known, above it if only class 1 is."""
    rows = [np.array([1, 2]), np.array([3])]
    for label in (0, 1):
        model = qc.fit(rows, np.full(2, float(label)))
        assert (model.probability(np.array([model.margin(r) for r in rows])) > 0.5).all() == bool(label)
    assert qc.fit([], np.zeros(0)).probability(np.zeros(1))[0] == 0.5
