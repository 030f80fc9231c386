"""Removal of repeated strings against a window count in plain Python, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from timberline.llm import repeated_passages as rp


def brute(texts: list[str | None], length: int = 400) -> list[tuple[int, int, int, str]]:
    datas = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in datas for i in range(len(d) - length + 1))
    out = []
    for d in datas:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        out.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def corpus() -> list[str | None]:
    rnd = random.Random(2)
    text = lambda n: "".join(rnd.choice("abcdefghij éß\n") for _ in range(n))
    passage, other = text(900), text(395)
    out = [text(rnd.randrange(0, 3000)) for _ in range(30)]
    out += [text(rnd.randrange(300)) + passage[rnd.randrange(300) : rnd.randrange(600, 900)] + text(rnd.randrange(300)) for _ in range(30)]
    out += [text(50) + other + text(60), text(70) + other + text(20), "ab" * 900, "x" * 399, "x" * 399, "y" * 401, None, "", ""]
    base = text(2500)
    out += [base, base, base[:1200] + "!" + base[1201:], base[:800] + base[100:700] + base[800:], passage[:400], passage[1:400]]
    return out


@pytest.mark.parametrize("limit, length", [(1 << 22, 400), (2_000, 400), (1 << 22, 200), (2_000, 200)])
def test_matches_window_count(spark, monkeypatch, limit, length):
    monkeypatch.setattr(rp, "GROUP_BYTES", limit)
    texts = corpus()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = rp.remove_repeats(docs, length).withColumn("sha", F.sha2("kept", 256)).orderBy("doc_id").collect()
    assert [(r["n_bytes"], r["n_removed"], r["n_spans"], r["sha"]) for r in rows] == brute(texts, length)


def test_long_texts_are_hashed_by_parts(monkeypatch):
    import numpy as np

    data = np.frombuffer(random.Random(4).randbytes(9000), np.uint8)
    whole = rp.window_runs(data)
    monkeypatch.setattr(rp, "PART", 1000)
    parts = rp.window_runs(data)
    spread = lambda runs: [int(k) for k, _, n, _ in zip(*runs) for _ in range(n)]
    assert spread(whole) == spread(parts) and len(spread(whole)) == 9000 - 399


def test_long_runs_of_one_character(spark):
    """Made-up texts with 5 MB of dashes, which all share one key."""
    texts = [chr(65 + k) + "-" * 250_000 + chr(65 + k) for k in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = rp.remove_repeats(docs).select("doc_id", "kept", "n_removed", "n_spans").collect()
    assert sorted((r[0], bytes(r[1]).decode(), r[2], r[3]) for r in rows) == [(k, chr(65 + k) * 2, 250_000, 1) for k in range(20)]


def test_stage_keeps_columns(spark):
    rnd = random.Random(8)
    shared = "".join(rnd.choice("abcdefgh ") for _ in range(500))
    rows = [(1, "é\uFFFD" + shared + " one", 1, "k"), (2, "two " + shared, 2, "k"), (3, shared, 3, "k"), (None, None, None, None), (5, "short", 5, "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, kept string")
    left = rp.drop_repeated_text(docs)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"], r["n_chars"]) for r in left.collect()) == [(0, "", 0), (1, "é\uFFFD one", 6), (2, "two ", 4), (5, "short", 5)]
    assert rp.drop_repeated_text(docs.limit(0)).count() == 0
