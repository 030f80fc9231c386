"""Packing: exact round trip of the token ids, and cuts against a search over all of them."""

from __future__ import annotations

import random
from functools import cache

import numpy as np
import pytest

from timberline.llm import packing


def test_cuts_cost_as_little_as_any():
    rnd = random.Random(1)
    for _ in range(200):
        at = [0, *sorted(rnd.sample(range(1, 60), 14)), 60]
        penalty = [rnd.randrange(4) for _ in at]

        @cache
        def least(j: int) -> float:
            costs = [least(i) + 20 - (at[j] - at[i]) + penalty[j] for i in range(j) if at[j] - at[i] <= 20]
            return min(costs, default=10**9) if j else 0

        if max(b - a for a, b in zip(at, at[1:])) <= 20:
            cuts = packing.best_cuts(at, penalty, 20)
            parts = list(zip([0, *cuts], cuts))
            assert all(0 < b - a <= 20 for a, b in parts) and cuts[-1] == 60
            assert sum(20 - (b - a) + penalty[at.index(b)] for a, b in parts) == least(len(at) - 1)


@pytest.mark.parametrize("chunk", [1 << 20, 5000])
def test_round_trip_against_the_tokenizer(spark, monkeypatch, chunk):
    monkeypatch.setattr(packing, "CHUNK", chunk)
    monkeypatch.setattr(packing, "KNOWN_WORDS", 100)
    rnd = random.Random(2)
    text = lambda n: "".join(rnd.choice(["The ", "river ", "don't ", "x\t", "\n", "É, ", "end. ", "42 ", "so*** ", "(é);-) ", "it's!\n", "<|endoftext|> ", "日本 ", "  "]) for _ in range(n))
    rows = [(i, text(rnd.randrange(400))) for i in range(150)] + [(150, None), (151, ""), (152, "word" * 4000), (153, text(9000)), (None, "x")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, length int").repartition(2)
    pieces = packing.pack(docs, packing.tokenizer_file()).toPandas()
    model = packing.WordTokenizer(packing.tokenizer_file()).model
    for doc, group in pieces.assign(doc_id=pieces["doc_id"].fillna(-1)).groupby("doc_id"):
        group = group.sort_values("start")
        ids = np.frombuffer(b"".join(group["ids"]), "<u4").tolist()
        assert ids == [*model.encode(dict(rows)[None if doc < 0 else int(doc)] or "", add_special_tokens=False).ids, 1]
        assert (group["start"] == group["length"].cumsum() - group["length"]).all() and (group["doc_tokens"] == len(ids)).all()
    assert pieces["doc_id"].nunique(dropna=False) == len(rows)
    sizes = []
    for _, group in pieces.groupby("sequence_id"):
        group = group.sort_values("offset")
        assert (group["offset"] == group["length"].cumsum() - group["length"]).all()
        sizes.append(group["length"].sum())
    assert max(sizes) <= 2048 and len(sizes) <= sum(sizes) / 2048 * 1.01 + 2
    assert packing.pack(docs.limit(0), packing.tokenizer_file()).count() == 0


def test_a_waiting_worker_keeps_few_words(monkeypatch):
    monkeypatch.setattr(packing, "LASTING_WORDS", 1000)
    encode = packing.WordTokenizer(packing.tokenizer_file())
    model, asked = encode.model, []

    class Counted:
        def encode_batch_fast(self, words, **options):
            asked.append(len(words))
            return model.encode_batch_fast(words, **options)

    encode.model = Counted()
    text = " ".join(f"name{k}" for k in range(10_000))
    right = model.encode(text, add_special_tokens=False).ids
    assert encode([text])[0].tolist() == right and max(asked) <= packing.ENCODED_AT_ONCE
    encode.forget_rare_words()
    assert len(encode.known) == 1000 and encode([text])[0].tolist() == right
