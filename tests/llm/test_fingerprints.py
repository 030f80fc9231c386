"""Fingerprints on texts made up for the test: edited texts, order of documents, and likeness."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from timberline.llm import fingerprints as fp


def expected(rows: list[tuple]) -> dict:
    rows = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    out = {}
    for k, (i, text) in enumerate(rows):
        half = len(text) // 2
        edited = text[: len(text) - half] + rows[(k + 1) % len(rows)][1][:half]
        out.setdefault(i, []).append((len(text), hashlib.sha256(edited.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("blocks", [1, 7, 64])
def test_edits_follow_the_order_of_ids(spark, blocks):
    rnd = random.Random(6)
    text = lambda n: " ".join(f"w{rnd.randrange(500)}" for _ in range(n))
    rows = [(i * i - 40, text(rnd.randrange(200))) for i in range(60)]
    rows += [(None, "nobody"), (9000, None), (9001, ""), (9002, "é\U0001f600 x"), (9002, "tie"), (9003, "w " * 30_000), (9004, rows[3][1])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, block int")
    got, prints = {}, {}
    for r in fp.compare_with_edits(docs, blocks).collect():
        got.setdefault(r["doc_id"], []).append((r["n_chars"], r["edited_sha256"]))
        prints[r["doc_id"]] = r
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected(rows).items()}
    assert prints[9004]["fingerprint"] == prints[rows[3][0]]["fingerprint"]
    long = [prints[i] for i, t in rows[:60] if len(t) > 300]
    assert sum(r["near_edited"] > r["near_next"] for r in long) >= 0.95 * len(long)
    assert fp.compare_with_edits(docs.limit(0), blocks).count() == 0


def test_likeness_falls_with_edits_and_order(spark):
    rnd = random.Random(7)
    words = [f"w{rnd.randrange(900)}" for _ in range(400)]
    one = words[:200] + ["new"] + words[201:]
    blocks = [words[i : i + 20] for i in range(0, 400, 20)]
    rnd.shuffle(blocks)
    texts = [words, one, sum(blocks, []), words[:200] + [f"v{i}" for i in range(200)], [f"v{i}" for i in range(400)], words * 3]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "i int, text string")
    df = fp.with_fingerprint(df, "text", "fp")
    pairs = df.alias("a").join(df.alias("b"), F.lit(True)).select("a.i", "b.i", fp.likeness(F.col("a.fp"), F.col("b.fp")).alias("l"))
    near = {(r[0], r[1]): r[2] for r in pairs.collect()}
    assert near[0, 0] == 1 and near[0, 1] > 0.85 and near[0, 4] == 0
    assert 0.25 < near[0, 3] < 0.65 and near[0, 2] < near[0, 1] and near[0, 5] < 0.7
