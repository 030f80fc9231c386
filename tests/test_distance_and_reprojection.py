"""Joins by distance against all pairs, and resampling onto grids of other coordinate systems."""

from __future__ import annotations

import math
import random

import pytest

from timberline import jobs
from timberline.functions.crs import CALIFORNIA_ALBERS, forward_point
from timberline.operators.distance import within_distance
from timberline.operators.grid import Grid
from timberline.operators.raster import reproject_nearest

SOURCE = Grid("source", "EPSG:3310", -100_000.0, 50_000.0, 30.0, 30.0, 4000, 4000)


def test_within_distance_equals_all_pairs(spark):
    rnd = random.Random(4)
    points = [(i, rnd.uniform(-50, 50), rnd.uniform(-50, 50)) for i in range(300)] + [(300, 3.0, 4.0), (301, -5.0, 0.0), (302, None, 1.0)]
    centres = [(i, rnd.uniform(-60, 60), rnd.uniform(-60, 60)) for i in range(40)] + [(40, 0.0, 0.0), (41, None, None)]
    found = within_distance(
        spark.createDataFrame(points, "p int, x double, y double"), spark.createDataFrame(centres, "c int, centre_x double, centre_y double"), 5.0
    )
    want = {
        (p, c) for p, x, y in points for c, cx, cy in centres if None not in (x, y, cx, cy) and math.hypot(x - cx, y - cy) <= 5
    }
    assert {(300, 40), (301, 40)} <= want  # exactly at the limit
    assert sorted((r["p"], r["c"]) for r in found.collect()) == sorted(want)
    assert "CartesianProduct" not in found._jdf.queryExecution().toString()


def made_up_cells(spark, n=25):
    rows = [(c + 700, r + 900, float(c * 100 + r), None if c == r else c) for c in range(n) for r in range(n)]
    return spark.createDataFrame(rows, "col int, row int, elevation_m double, fcid int"), {(c, r): (e, f) for c, r, e, f in rows}


def test_same_and_finer_grid_keep_every_cell(spark):
    cells, want = made_up_cells(spark)
    same = {(r[0], r[1]): (r[2], r[3]) for r in reproject_nearest(cells, SOURCE, SOURCE).collect()}
    assert same == want
    third = Grid("third", "EPSG:3310", SOURCE.x0, SOURCE.y0, 10.0, 10.0, 12_000, 12_000)
    got = reproject_nearest(cells, SOURCE, third).collect()
    assert len(got) == 9 * len(want) and all(want[r["col"] // 3, r["row"] // 3] == (r["elevation_m"], r["fcid"]) for r in got)


@pytest.mark.parametrize("step", [0.00025, 0.0001, 0.002])
def test_lonlat_grid_looks_up_every_centre(spark, step):
    cells, known = made_up_cells(spark)
    target = Grid("lonlat", "EPSG:4326", -122.0, 39.0, step, step * 0.8, 100_000, 100_000)
    got = {(r["col"], r["row"]): (r["elevation_m"], r["fcid"]) for r in reproject_nearest(cells, SOURCE, target).collect()}
    cols, rows = [c for c, _ in got], [r for _, r in got]
    want = {}
    for col in range(min(cols) - 3, max(cols) + 4):
        for row in range(min(rows) - 3, max(rows) + 4):
            x, y = forward_point(CALIFORNIA_ALBERS, target.x0 + (col + 0.5) * target.dx, target.y0 - (row + 0.5) * target.dy)
            at = (math.floor((x - SOURCE.x0) / 30), math.floor((SOURCE.y0 - y) / 30))
            if at in known:
                want[col, row] = known[at]
    assert got == want


def test_default_grid_on_a_dataset(spark, odd):
    got = jobs.reproject_raster(spark, odd)
    cells = spark.read.parquet(f"{odd}/terrain_cells.parquet").select("col", "row").distinct().count()
    assert got.select("col", "row").distinct().count() == got.count() and 0.9 * cells < got.count() < 2 * cells
