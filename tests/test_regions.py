"""Connected regions against a flood fill, on cells made up for the test."""

from __future__ import annotations

import random

import numpy as np

from timberline import jobs
from timberline.operators.regions import connected_regions, joined_nodes


def flood_fill(cells):
    """(first col, first row, value, size) of each region, by visiting neighbours."""
    left, out = dict(cells), []
    for col, row in sorted(cells, key=lambda c: (c[1], c[0])):
        if (col, row) not in left:
            continue
        value, queue, size = left.pop((col, row)), [(col, row)], 1
        while queue:
            c, r = queue.pop()
            for near in [(c + i, r + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]:
                if left.get(near) == value:
                    del left[near]
                    queue.append(near)
                    size += 1
        out.append((col, row, value, size))
    return sorted(out)


def regions(spark, cells, tile):
    df = spark.createDataFrame([(c, r, v, 1) for (c, r), v in cells.items()], "col int, row int, kind string, cells int")
    return sorted(tuple(r) for r in connected_regions(df.repartition(3), "kind", tile).select("col", "row", "kind", "cells").collect())


def test_random_cells(spark):
    rnd = random.Random(2)
    cells = {(c, r): rnd.choice("aab") for c in range(-9, 14) for r in range(-5, 17) if rnd.random() < 0.7}
    for tile in (2, 5, 64):
        assert regions(spark, cells, tile) == flood_fill(cells)


def test_winding_region_over_many_tiles(spark):
    snake = {}
    for row in range(0, 30, 2):
        snake |= {(col, row): "a" for col in range(30)}
        snake[29 if row % 4 == 0 else 0, row + 1] = "a"
    diagonal = {(40 + k, 30 - k): "b" for k in range(20)}
    assert regions(spark, snake | diagonal, 4) == flood_fill(snake | diagonal)
    assert len(regions(spark, snake | diagonal, 4)) == 2


def test_no_cells(spark):
    assert regions(spark, {}, 4) == []


def test_long_chain_of_nodes():
    order = np.random.default_rng(0).permutation(5000)
    assert (joined_nodes(5000, order[:-1], order[1:]) == 0).all()


def test_stands_cover_the_mosaic(spark, odd):
    stands = jobs.contiguous_forest_stands(spark, odd).toPandas()
    mosaic = jobs.forest_type_mosaic(spark, odd)
    assert stands["cells"].sum() == mosaic.count() and set(stands["forest_class"]) <= {"pine", "mixed_conifer", "other"}
    assert np.allclose(stands["hectares"], stands["cells"] * 0.09)
