"""Vector codes against a plain version that computes every distance, on vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from timberline.llm import vector_codes as vc

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows, parts=4, entries=256, rounds=4):
    """Codes, errors and codebooks by comparing every part with every entry, in Python integers."""
    kept = sorted((i, v) for i, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    whole = [[math.floor(1024 * float(np.float32(x))) for x in v] for _, v in kept]
    width = len(whole[0]) // parts
    cut = [[v[p * width : p * width + width] for p in range(parts)] for v in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def assign():
        far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
        return [[min((far(v[p], e), k) for k, e in enumerate(books[p])) for p in range(parts)] for v in cut]

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [v[p] for v, f in zip(cut, found) if f[p][1] == k]
                if own:
                    books[p][k] = [sum(c) // len(own) for c in zip(*own)]
    return [(i, "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for (i, _), f in zip(kept, assign())], books


def made_up(n, seed=0, spread=0.05):
    order = np.random.default_rng(seed)
    middles = order.normal(0, 0.2, (7, 8))
    return [(i, (middles[i % 7] + order.normal(0, spread, 8)).tolist(), i % 3 or None, "x") for i in range(n)]


@pytest.mark.parametrize("entries", [5, 40, 256])
def test_equal_to_comparing_all(spark, entries):
    rows = made_up(300)
    rows += [(1000 + i, rows[3][1], 1, "x") for i in range(60)]  # a common vector
    rows += [(-5, None, 1, None), (-4, [0.1] * 7 + [None], 1, None), (-3, [math.nan] * 8, 1, None), (-2, [math.inf] * 8, 1, None)]
    rows += [(-1, rows[3][1], 1, "x"), (0, rows[0][1], 1, "x"), (0, rows[0][1], 1, "x")]  # repeated rows; equal entries
    expected, books = plain(rows, entries=entries)
    codes, found = vc.compress(spark.createDataFrame(rows, SCHEMA).repartition(3), entries=entries)
    assert found.tolist() == books
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in codes.collect()) == sorted(expected)


def test_restored_vectors_are_near(spark):
    rows = made_up(100)
    codes, books = vc.compress(spark.createDataFrame(rows, SCHEMA))
    got = {r["vec_id"]: r["embedding"] for r in vc.restore(codes, books).collect()}
    assert max(abs(a - b) for i, v, *_ in rows for a, b in zip(v, got[i])) < 1 / 1024


def test_label_errors(spark):
    rows = [(i, i % 4 or None if i < 900 else i, "00", i) for i in range(2500)]
    got = vc.with_label_errors(spark.createDataFrame(rows, "vec_id long, label int, code string, error long")).collect()
    sums: dict = {}
    for _, label, _, error in rows:
        sums[label] = sums.get(label, 0) + error
    assert len(got) == len(rows) and all(r["label_error"] == sums[r["label"]] for r in got)


def test_empty_table_and_odd_lengths(spark):
    codes, _ = vc.compress(spark.createDataFrame([(1, None, 1, None), (2, [], 1, None)], SCHEMA))
    assert vc.with_label_errors(codes).count() == 0
    codes, _ = vc.compress(spark.createDataFrame([(1, [0.5] * 4, 1, None), (2, [0.5] * 8, 1, None)], SCHEMA))
    assert [r["vec_id"] for r in codes.collect()] == [1]
    with pytest.raises(ValueError):
        vc.compress(spark.createDataFrame([(1, [0.5] * 6, 1, None)], SCHEMA))


def test_bounds_spare_searches():
    """In later rounds most parts are settled without a search of the whole codebook."""
    order = np.random.default_rng(3)
    middles = order.integers(-4000, 4000, (30, 4))
    points = (middles[order.integers(0, 30, 2000)] + order.integers(-50, 50, (2000, 4))).astype(float)
    entries = middles.astype(float)
    near, bounds = vc.search_all(points, entries, 8)
    moved = entries + order.integers(-5, 5, entries.shape)
    near, _, depth = vc.search_again(points, moved, np.sqrt(((moved - entries) ** 2).sum(1)), near, bounds, 4)
    assert (near[:, 0] == vc.squared_distances(points, moved).argmin(1)).all()
    assert (depth == 1).mean() > 0.9
