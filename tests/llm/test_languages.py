"""Language prediction: n-grams and counts against plain versions, held-out accuracy, and odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from timberline.llm import languages as lg

# Sentences made up for the test, from which training texts are drawn word by word.
WORDS = {
    "en": "the river runs through the old forest and they were walking with their friends towards this house".split(),
    "de": "der Fluss läuft durch den alten Wald und sie gingen mit ihren Freunden über die Straße nach Hause".split(),
    "el": "το ποτάμι τρέχει μέσα από το παλιό δάσος και περπατούσαν με τους φίλους τους προς το σπίτι".split(),
}


def plain_ngrams(text):
    """The n-grams as strings with gaps as blanks."""
    text = "  " + "".join(c if c.isalpha() else " " for c in (text or "").lower()) + " "
    for end in range(3, len(text) + 1):
        for n in (1, 2, 3):
            gram = text[end - n : end]
            if gram.strip() and (n < 3 or gram[1] != " "):
                yield gram


def made_up(i):
    rnd = random.Random(i)
    lang = list(WORDS)[i % 3]
    return i, " ".join(rnd.choice(WORDS[lang]) for _ in range(12)), lang


def test_ngrams_match_strings_and_do_not_depend_on_pieces(monkeypatch):
    texts = ["Ab, c", None, "", "é" * 50 + " Straße 12x", "  ", "a"]
    plain = [Counter(plain_ngrams(t)) for t in texts]
    found = []
    for piece in (7, 1 << 18):
        monkeypatch.setattr(lg, "PIECE", piece)
        counts = [Counter() for _ in texts]
        for buckets, of in lg.Ngrams().pieces(texts):
            for b, k in zip(buckets.tolist(), of.tolist()):
                counts[k][b] += 1
        found.append(counts)
    assert found[0] == found[1]
    assert [sorted(c.values()) for c in found[0]] == [sorted(c.values()) for c in plain]


def test_model_equals_plain_bayes(spark):
    rows = [made_up(i) for i in range(30)]
    model = lg.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3))
    counts = {lang: Counter(g for _, t, of in rows if of == lang for g in plain_ngrams(t)) for lang in sorted(WORDS)}
    text = "through the house, über"
    logs = []
    for lang, own in counts.items():
        total = sum(own.values()) + lg.SMOOTHING * lg.BUCKETS
        logs.append(math.log(1 / 3) + sum(math.log((own[g] + lg.SMOOTHING) / total) for g in plain_ngrams(text)))
    expected = 1 / sum(math.exp(x - max(logs)) for x in logs)
    lang, score = lg.predicted([text], model, lg.Ngrams())
    assert lang[0] == list(counts)[int(np.argmax(logs))] and abs(score[0] - expected) < 1e-3


def test_held_out_accuracy_and_odd_rows(spark):
    rows = [made_up(i) for i in range(400)]
    odd = [(1000, None, "en"), (1001, "", "en"), (1002, "12 -- 34", None), (None, "the forest", None), (5, "x", "en"), (5, "x", "en")]
    odd += [(1003, "der alte Wald und die Straße " * 60_000, None)]
    docs = spark.createDataFrame([(*r, "mine") for r in rows + odd], "doc_id long, text string, lang string, score string")
    model = lg.fit(docs.filter(~lg.held_out_quarter("doc_id")))
    got = lg.predict(docs.withColumn("held", lg.held_out_quarter("doc_id")), model).collect()
    assert len(got) == len(rows + odd) and all(0 <= r["score"] <= 1 for r in got)
    unseen = [r for r in got if r["held"] and r["doc_id"] < 400 and r["text"] != "x"]
    assert len(unseen) > 50 and np.mean([r["lang"] == r["lang_pred"] for r in unseen]) > 0.98
    by_id = {r["doc_id"]: r["lang_pred"] for r in got}
    assert [by_id[i] for i in (1000, 1001, 1002, 1003, None)] == ["und", "und", "und", "de", "en"]


def test_no_documents_or_no_languages(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    model = lg.fit(docs)
    assert [tuple(r) for r in lg.predict(docs, model).select("lang_pred", "score").collect()] == [("und", 0.0)]
    assert lg.predict(docs.limit(0), model).count() == 0
