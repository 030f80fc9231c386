"""Piece ids against the SentencePiece library, and exact round trips, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
from sentencepiece import SentencePieceProcessor

from timberline.llm import pieces


def test_ids_match_the_library_and_decode_back(spark, monkeypatch):
    monkeypatch.setattr(pieces, "KNOWN_WORDS", 50)
    rnd = random.Random(1)
    syllables = ["the", "ing", "tion", "é", "ü", "er", "  ", " ", "\n", "\t", "日本", "𝔘", "\x00", "<s>", "</s>", "123", ",", ".", "'", "ß", "WH", "\r\n"]
    texts = ["".join(rnd.choice(syllables) for _ in range(rnd.randrange(60))) for _ in range(400)]
    texts += [None, "", " ", "   ", "word " * 30_000, "x" * 3000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, back int")
    model = SentencePieceProcessor(model_file=pieces.model_file())
    coded = pieces.encode(docs, pieces.model_file())
    for r in pieces.decode(coded, pieces.model_file(), into="again").collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == model.encode(r["text"] or "")
        assert r["again"] == (r["text"] or "")
    assert pieces.encode(docs.limit(0), pieces.model_file()).count() == 0
