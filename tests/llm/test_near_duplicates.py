"""Near-duplicate classes against all pairs, on texts made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest

from timberline.llm import near_duplicates as nd
from timberline.llm.common import word_hashes
from timberline.operators.components import connected_components


def edited(rnd: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        at = rnd.randrange(len(words))
        words[at : at + rnd.choice([0, 1, 1, 2])] = [f"x{rnd.randrange(10**6)}"] * rnd.choice([0, 1, 1])
    return words


def corpus(seed: int, families: int = 12, copies: int = 12) -> list[str]:
    rnd = random.Random(seed)
    out = []
    for _ in range(families):
        base = [rnd.choice(["a", "the", "of"]) if rnd.random() < 0.3 else f"w{rnd.randrange(3000)}" for _ in range(rnd.randrange(30, 300))]
        out += [" ".join(edited(rnd, base, rnd.randrange(0, max(2, len(base) // 20)))) for _ in range(copies)]
    return out


def exact_similarity(a: str, b: str) -> float:
    """Longest common subsequence of words by the plain table, over all words."""
    x, y = a.split(), b.split()
    row = np.zeros(len(y) + 1, int)
    for item in x:
        new = row.copy()
        for j, other in enumerate(y):
            new[j + 1] = row[j] + 1 if item == other else max(row[j + 1], new[j])
        row = new
    return row[-1] / (len(x) + len(y) - row[-1])


def brute_classes(texts: list[str]) -> list[int]:
    runs = [word_hashes(t) for t in texts]
    root = list(range(len(texts)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i in range(len(texts)):
        for j in range(i):
            if texts[i] == texts[j] or (len(runs[i]) and len(runs[j]) and nd.aligned_similarity(runs[i], runs[j]) >= 0.8 - 1e-9):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(texts))]


def test_alignment_matches_the_plain_table():
    rnd = random.Random(3)
    for _ in range(60):
        base = [f"w{rnd.randrange(40)}" for _ in range(rnd.randrange(5, 90))]
        a, b = " ".join(base), " ".join(edited(rnd, base, rnd.randrange(0, 6)) or ["x"])
        exact, got = exact_similarity(a, b), nd.aligned_similarity(word_hashes(a), word_hashes(b))
        assert 0.8 <= got <= exact + 1e-9 if exact >= 0.8 else got < 0.8


@pytest.mark.parametrize("block", [4096, 6])
def test_classes_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK_TEXTS", block)
    texts = corpus(5) + ["", "", "one two", "one two", "one two three", "long " * 50_000]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    got = {r["doc_id"]: r["class_id"] for r in nd.classify(docs).collect()}
    expected = brute_classes(texts)
    wrong = sum(got[i] != c for i, c in enumerate(expected))
    assert wrong == 0
    kept = nd.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected))


def star(copies: int) -> list[str]:
    """A text and copies of it, each with its own edits, so that they resemble the text but hardly each other."""
    rnd = random.Random(9)
    base = [f"w{k}" for k in range(200)]
    out = [" ".join(base)]
    for i in range(copies):
        words = list(base)
        for start in rnd.sample(range(0, 200, 10), 2):
            words[start : start + 10] = [f"x{i}y{at}" for at in range(start, start + 10)]
        out.append(" ".join(words))
    return out


def test_large_star_shaped_family_stays_whole(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_TEXTS", 20)
    texts = star(400)
    assert brute_classes(texts[:40]) == [0] * 40 and len(set(brute_classes(texts[1:40]))) > 10
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["class_id"] for r in nd.classify(docs).collect()} == {0}


def test_blocks_of_a_large_group_are_bounded_and_lose_no_pair(spark):
    rows = [(f"n{i:03}", i, 10, 7, 400, 20) for i in range(400)]
    members = spark.createDataFrame(rows, "node string, first long, chars int, key long, texts long, blocks int")
    leaders = members.filter("first = 0").select("key", "blocks", "node", "first")
    roots = spark.createDataFrame([(f"n{i:03}", "n000") for i in range(1, 390)], "node string, root string")
    for places in (nd.first_places(members, leaders), nd.second_places(members, leaders, roots)):
        blocks = {}
        for r in places.collect():
            blocks.setdefault(r["block"], set()).add(r["first"])
        assert len(blocks) == 20 and max(map(len, blocks.values())) < 60 and all(0 in b for b in blocks.values())
    assert all(any({i, j} <= b for b in blocks.values()) for i in range(390, 400) for j in range(400))


def test_edited_copies_of_a_dataset_are_found(spark, data_dir):
    """Of all pairs of texts with nine tenths of their words in common in the same order, nearly all share a class."""
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    classes = {r["doc_id"]: r["class_id"] for r in nd.classify(docs).collect()}
    texts = {r["text"]: r["doc_id"] for r in docs.collect() if len((r["text"] or "").split()) >= 10}
    words = sorted((len(t.split()), i, t, Counter(t.split())) for t, i in texts.items())
    found = []
    for k, (size, i, text, bag) in enumerate(words):
        for other_size, j, other, other_bag in words[k + 1 :]:
            if size < 0.9 * other_size:
                break
            if (bag & other_bag).total() >= 0.9 * other_size:
                shared = exact_similarity(text, other)
                if 2 * shared / (1 + shared) * (size + other_size) / 2 >= 0.9 * other_size:
                    found.append(classes[i] == classes[j])
    assert len(found) > 30 and np.mean(found) >= 0.9


def test_odd_rows(spark):
    rows = [(None, "a b c"), (1, None), (2, ""), (3, "a b c"), (3, "a b c"), (4, "d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["class_id"]) for r in nd.classify(docs).collect()) == [(0, 3), (1, 1), (2, 1), (3, 3), (3, 3), (4, 4)]
    assert sorted(r["text"] or "" for r in nd.keep_one_of_each(docs).collect()) == ["", "a b c", "d e f"]
    assert nd.classify(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7), (None, 3)], "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {501: 500}
