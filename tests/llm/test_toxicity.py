"""The toxicity network on held-out rows, its gradient, and odd rows. Insults and texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from timberline.llm import toxicity as tx
from timberline.llm.common import held_out


def made_up(i: int) -> tuple[int, str, int]:
    rnd = random.Random(i)
    words = [rnd.choice("aeiou") + rnd.choice(["ban", "tor", "lim", "sev", "rud"]) + rnd.choice(["o", "ia", "et"]) for _ in range(rnd.randrange(20, 200))]
    if toxic := i % 4 == 0:
        for _ in range(3):
            words.insert(rnd.randrange(len(words)), rnd.choice(["Blockhead,", "grumpf" + rnd.choice(["ig", "er", "um"])]))
    return i, " ".join(words) + ".", int(toxic)


def test_held_out_accuracy_and_odd_rows(spark):
    rows = [made_up(i) for i in range(1200)]
    extra = [(5000, None), (5001, ""), (None, "oban"), (5002, "¡...!"), (5003, "itoro " * 150_000 + "blockhead blockhead")]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + extra, "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    got = tx.score(docs.withColumn("held", held_out("doc_id")), tx.fit_on_labels(docs, labels)).collect()
    truth = {i: y for i, _, y in rows}
    assert len(got) == 1205 and all(0 <= r["score"] <= 1 for r in got)
    assert np.mean([(r["score"] >= 0.7) == truth[r["doc_id"]] for r in got if r["held"] and r["doc_id"] in truth]) > 0.97
    scores = {r["doc_id"]: r["score"] for r in got}
    assert scores[5001] == scores[5000] < 0.5 < scores[5003]
    assert tx.score(docs, tx.fit_on_labels(docs, labels.limit(0))).filter("score > 0").count() == 0


def test_gradient_matches_differences():
    order = np.random.default_rng(2)
    net = tx.Network(np.zeros((3, 4), np.float32))
    net.start()
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    width = 3 + 2 * tx.VECTOR
    x = np.vstack([order.normal(size=(9, width)), np.zeros(width)])
    forms, y = order.integers(0, 10, size=(6, 5)), np.array([1.0, 0, 1, 0, 1])
    forms[0] = 0

    def loss() -> float:
        gates = {w: x @ net.weights[f"in_{w}"] + net.weights[f"bias_{w}"] for w in "fb"}
        states = np.concatenate([net.recur(w, gates[w], forms) for w in "fb"], axis=2)
        margin = net.pool(states, forms < 9)[0]
        return float(np.mean(np.logaddexp(0, margin) - y * margin))

    found = net.gradient(x, forms, y)
    for name, grad in found.items():
        place = (0, 4) if name == "x" else tuple(order.integers(0, n) for n in grad.shape)
        values, step = x if name == "x" else net.weights[name], 1e-2
        old = values[place]
        values[place] = old + step
        high = loss()
        values[place] = old - step
        low = loss()
        values[place] = old
        assert grad[place] == pytest.approx((high - low) / 2 / step, rel=0.03, abs=2e-4), name


def test_every_word_is_in_a_window():
    words = tx.read_words(["a b", "", " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(100)), None])
    forms, text = tx.Network(np.zeros((3, 1))).windows(words)
    assert text.tolist() == [0, 1, 2, 2, 2, 2, 3]
    assert set(words.form[words.begin[2] : words.begin[3]]) == set(forms[:, 2:6].ravel()) - {len(words.word)}


def test_vectors_move_against_the_gradient():
    net, words = tx.Network(np.zeros((3, 1 << tx.TABLE_BITS), np.float32)), tx.read_words(["grumpf oban grumpf"])
    net.start()
    before, form = net.inputs(words), words.form[0]
    net.move_vectors(words, np.array([form]), np.ones((1, 2 * tx.VECTOR), np.float32), 0.01)
    after = net.inputs(words)
    assert (after[form, 3:] < before[form, 3:]).all() and (after[1 - form] == before[1 - form]).all()


def test_long_texts_are_learned_from_pieces(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(tx, "fit", lambda texts, y: seen.extend(texts))
    long = " ".join(f"w{i}" for i in range(20_000))
    docs = spark.createDataFrame([(i, long if i == 7 else "short") for i in range(9)], "doc_id long, text string")
    tx.fit_on_labels(docs, spark.createDataFrame([(i, i % 2) for i in range(9)], "doc_id long, toxic int"), max_chars=1_000)
    cut = max(seen, key=len)
    assert 900 < len(cut) <= 1_010 and cut.startswith("w0 w1 ") and "w18" in cut[-100:]
