"""Projection, polygon measures and cell coverage against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from timberline import jobs
from timberline.functions.crs import CALIFORNIA_ALBERS, with_forward, with_inverse
from timberline.operators.grid import load_grid
from timberline.plans.stages import CELL_GRID

# a cell centre this close to a polygon edge may fall either way
EDGE_TOLERANCE_M = 1e-6


def test_projection_origin(spark):
    df = spark.createDataFrame([(-120.0, 0.0), (-120.0, 37.0)], "lon double, lat double")
    rows = with_forward(df, "lon", "lat", "x", "y").collect()
    assert rows[0]["x"] == pytest.approx(0.0, abs=1e-6)
    assert rows[0]["y"] == pytest.approx(-4000000.0, abs=1e-6)
    assert rows[1]["x"] == pytest.approx(0.0, abs=1e-6)


def test_projection_matches_numpy_and_round_trips(spark):
    rng = np.random.default_rng(7)
    lon = rng.uniform(-124.5, -114.0, 500)
    lat = rng.uniform(32.5, 42.0, 500)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(lon, lat)], "lon double, lat double")
    out = with_inverse(with_forward(df, "lon", "lat", "x", "y"), "x", "y", "lon2", "lat2").toPandas()
    bx, by = brute.albers_forward(out["lon"].to_numpy(), out["lat"].to_numpy())
    assert np.max(np.abs(out["x"] - bx)) < 1e-6
    assert np.max(np.abs(out["y"] - by)) < 1e-6
    assert np.max(np.abs(out["lon2"] - out["lon"])) < 1e-10
    assert np.max(np.abs(out["lat2"] - out["lat"])) < 1e-10


def test_projection_is_the_default_crs():
    assert CALIFORNIA_ALBERS.code == "EPSG:3310"


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_cluster_area_and_centroid(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    clusters = spark.read.parquet(f"{root}/harvest_clusters.parquet").dropDuplicates(["cluster_no"]).collect()
    area = {r["cluster_no"]: r["hectares"] for r in jobs.cluster_area_hectares(spark, root).collect()}
    cent = {r["cluster_no"]: r for r in jobs.cluster_centroids(spark, root).collect()}
    assert set(area) == {r["cluster_no"] for r in clusters}
    for r in clusters:
        a, c = brute.ring_area_centroid(brute.project_geom(r["geom"]))
        assert area[r["cluster_no"]] == pytest.approx(a / 10000.0, rel=1e-9, abs=1e-9)
        if c is None:
            assert cent[r["cluster_no"]]["x"] is None
        else:
            assert cent[r["cluster_no"]]["x"] == pytest.approx(c[0], abs=1e-6)
            assert cent[r["cluster_no"]]["y"] == pytest.approx(c[1], abs=1e-6)


def _centres(grid, cols, rows):
    return np.column_stack([grid.x0 + (cols + 0.5) * grid.dx, grid.y0 - (rows + 0.5) * grid.dy])


def _assert_cover(expected: set, actual: set, near_edge: set):
    assert not ((expected ^ actual) - near_edge), sorted((expected ^ actual) - near_edge)[:10]


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_cluster_pixels_match_point_in_polygon(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    grid = load_grid(spark.read.parquet(f"{root}/raster_grids.parquet"), CELL_GRID)
    cells = spark.read.parquet(f"{root}/terrain_cells.parquet").select("col", "row").distinct().toPandas()
    cols, rows = cells["col"].to_numpy(), cells["row"].to_numpy()
    pts = _centres(grid, cols, rows)
    expected, near = set(), set()
    clusters = spark.read.parquet(f"{root}/harvest_clusters.parquet").dropDuplicates(["cluster_no"]).collect()
    for r in clusters:
        ins, dist = brute.inside(pts, brute.project_geom(r["geom"]))
        for i in np.nonzero(ins)[0]:
            expected.add((r["cluster_no"], int(cols[i]), int(rows[i])))
        for i in np.nonzero(dist < EDGE_TOLERANCE_M)[0]:
            near.add((r["cluster_no"], int(cols[i]), int(rows[i])))
    px = jobs.cluster_pixels(spark, root).toPandas()
    covered = px[px["col"].notna()]
    actual = {(int(a), int(b), int(c)) for a, b, c in zip(covered["cluster_no"], covered["col"], covered["row"])}
    _assert_cover(expected, actual, near)
    empty = set(px[px["col"].isna()]["cluster_no"].astype(int))
    assert empty == {r["cluster_no"] for r in clusters} - {k[0] for k in actual}
    assert (px[px["col"].isna()]["fcid"] == -2147483648).all()


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_rasterized_boundaries_match_point_in_polygon(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    grid = load_grid(spark.read.parquet(f"{root}/raster_grids.parquet"), CELL_GRID)
    cc, rr = np.meshgrid(np.arange(grid.ncol), np.arange(grid.nrow))
    cols, rows = cc.ravel(), rr.ravel()
    pts = _centres(grid, cols, rows)
    polys = spark.read.parquet(f"{root}/boundary_polygons.parquet").orderBy("fid").collect()
    best: dict = {}
    near = set()
    for r in polys:
        ins, dist = brute.inside(pts, brute.project_geom(r["geom"]))
        for i in np.nonzero(ins)[0]:
            best[(r["layer"], int(cols[i]), int(rows[i]))] = r["fid"]
        for i in np.nonzero(dist < EDGE_TOLERANCE_M)[0]:
            near.add((r["layer"], int(cols[i]), int(rows[i])))
    out = jobs.rasterize_boundaries(spark, root).toPandas()
    actual = {(a, int(b), int(c)): int(f) for a, b, c, f in zip(out["layer"], out["col"], out["row"], out["fid"])}
    _assert_cover(set(best), set(actual), near)
    wrong = [k for k in set(best) & set(actual) if best[k] != actual[k] and k not in near]
    assert not wrong, wrong[:10]
    by_fid = {r["fid"]: r for r in polys}
    for (layer, _, _), fid in list(actual.items())[:2000]:
        row = by_fid[fid]
        assert row["layer"] == layer
    values = {(a, int(b), int(c)): v for a, b, c, v in zip(out["layer"], out["col"], out["row"], out["value"])}
    for key, fid in list(actual.items())[:2000]:
        row = by_fid[fid]
        want = None if row["layer"] == "fire_hazard" and row["code"] is None else (
            str(row["code"]) if row["layer"] == "fire_hazard" else row["name"]
        )
        assert values[key] == want


def test_cover_of_made_up_shapes(spark):
    """Hole, two parts, shared edge, overlap and a shape smaller than a cell, on a 20 x 20 grid."""
    from timberline.operators.grid import Grid
    from timberline.operators.spatial import cover_intervals, rasterize

    grid = Grid("g", "EPSG:3310", 0.0, 200.0, 10.0, 10.0, 20, 20)

    def ring(*pts):
        return [{"x": float(x), "y": float(y)} for x, y in (*pts, pts[0])]

    shapes = [
        (1, [[ring((10, 10), (90, 10), (90, 90), (10, 90)), ring((30, 30), (30, 70), (70, 70), (70, 30))]]),
        (2, [[ring((100, 100), (130, 100), (130, 130))], [ring((150, 150), (190, 150), (190, 190), (150, 190))]]),
        (3, [[ring((90, 10), (120, 10), (120, 90), (90, 90))]]),
        (4, [[ring((50, 50), (110, 50), (110, 60), (50, 60))]]),
        (5, [[ring((41, 141), (43, 141), (43, 143))]]),
        (6, [[ring((3, 197), (197, 3), (197, 197))]]),
    ]
    df = spark.createDataFrame(
        [(i, g) for i, g in shapes], "id long, geom array<array<array<struct<x:double,y:double>>>>"
    )
    runs = cover_intervals(df, grid, ["id"])
    got = {(r["id"], r["col"], r["row"]) for r in rasterize(runs, ["id"]).collect()}
    cc, rr = np.meshgrid(np.arange(20), np.arange(20))
    cols, rows = cc.ravel(), rr.ravel()
    pts = _centres(grid, cols, rows)
    want = set()
    for i, g in shapes:
        parts = [[np.array([[v["x"], v["y"]] for v in r]) for r in p] for p in g]
        ins, _ = brute.inside(pts, parts)
        want |= {(i, int(c), int(r)) for c, r in zip(cols[ins], rows[ins])}
    assert got == want
    assert not any(k[0] == 5 for k in got)
    hole = {(c, r) for i, c, r in got if i == 1}
    assert (4, 15) not in hole and (1, 18) in hole


def _star(cx, cy, radii, turn):
    n = len(radii)
    pts = [
        (cx + r * np.cos(turn + 2 * np.pi * k / n), cy + r * np.sin(turn + 2 * np.pi * k / n))
        for k, r in enumerate(radii)
    ]
    return [{"x": float(x), "y": float(y)} for x, y in pts + pts[:1]]


def test_cover_runs_match_brute_force_on_random_shapes(spark):
    """Random star-shaped polygons, some with a hole or a second part, on a 40 x 30 grid."""
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from timberline.operators.grid import Grid
    from timberline.operators.spatial import cover_intervals, rasterize

    grid = Grid("g", "EPSG:3310", 0.0, 300.0, 10.0, 10.0, 40, 30)
    cc, rr = np.meshgrid(np.arange(40), np.arange(30))
    cols, rows = cc.ravel(), rr.ravel()
    pts = _centres(grid, cols, rows)
    shape = st.tuples(
        st.floats(20, 380), st.floats(20, 280),
        st.lists(st.floats(3, 90), min_size=3, max_size=12), st.floats(0, 6.28),
        st.booleans(), st.booleans(),
    )

    @settings(max_examples=15, deadline=None)
    @given(st.lists(shape, min_size=1, max_size=4))
    def check(shapes):
        feats = []
        for i, (cx, cy, radii, turn, hole, second) in enumerate(shapes, start=1):
            part = [_star(cx, cy, radii, turn)]
            if hole:
                part.append(_star(cx, cy, [min(radii) * 0.4] * 5, turn))
            parts = [part]
            if second:
                parts.append([_star(cx + 150, cy - 100, radii[:3], turn)])
            feats.append((i, parts))
        df = spark.createDataFrame(feats, "id long, geom array<array<array<struct<x:double,y:double>>>>")
        got = {(r["id"], r["col"], r["row"]) for r in rasterize(cover_intervals(df, grid, ["id"]), ["id"]).collect()}
        want, near = set(), set()
        for i, g in feats:
            parts = [[np.array([[v["x"], v["y"]] for v in r]) for r in p] for p in g]
            ins, dist = brute.inside(pts, parts)
            want |= {(i, int(c), int(r)) for c, r in zip(cols[ins], rows[ins])}
            near |= {(i, int(c), int(r)) for c, r in zip(cols[dist < 1e-6], rows[dist < 1e-6])}
        assert not ((got ^ want) - near)

    check()


def test_highest_runs_settle_overlaps_before_cells(spark):
    """Made-up runs: many copies of one stretch, random overlaps, and a gap, over three column blocks."""
    from timberline.operators.spatial import highest_runs

    rng = np.random.default_rng(4)
    rows = [(k, 0, 10, 700) for k in range(2000)]
    rows += [(k, 1, int(lo), int(lo + n)) for k, (lo, n) in enumerate(zip(rng.integers(0, 500, 60), rng.integers(0, 90, 60)))]
    runs = spark.createDataFrame(rows, "fid long, row int, col_lo int, col_hi int")
    got = [(r["row"], r["col_lo"], r["col_hi"], r["fid"]) for r in highest_runs(runs, "fid", 3).collect()]
    assert sorted(g for g in got if g[0] == 0) == [(0, 10, 255, 1999), (0, 256, 511, 1999), (0, 512, 700, 1999)]
    want = {}
    for fid, row, lo, hi in rows:
        want.update({(row, c): max(fid, want.get((row, c), -1)) for c in range(lo, hi + 1)})
    cells = [((row, c), fid) for row, lo, hi, fid in got for c in range(lo, hi + 1)]
    assert len(cells) == len(want) and dict(cells) == want
