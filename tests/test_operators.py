"""Table and grid operators against brute force on small made-up inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from timberline.functions.names import db_safe_names, short_band_name
from timberline.operators.grid import Grid
from timberline.operators.nearest import nearest_neighbour
from timberline.operators.raster import disaggregate, slope_degrees, warp_nearest
from timberline.operators.table import dense_ids
from timberline.sources.geotiff import with_band


def test_short_band_names():
    assert short_band_name("TotalG7v2_Stem4to6Biomass_NoMGT_2016") == "stem4to6biomass"
    assert short_band_name("Fl_sit") == "fl_sit"
    assert short_band_name("col") == "col"
    assert short_band_name("abcNoMGT") == ""


def test_db_safe_names():
    got = db_safe_names(["Col A", "col-a", "1x", "if", "_z", "ok", "ok"])
    assert got == ["col_a", "col_a_1", "X1x", "if_", "X_z", "ok", "ok_1"]


def test_dense_ids_match_rank(spark):
    rng = np.random.default_rng(3)
    keys = rng.choice(10**9, size=3000, replace=False).tolist()
    keys = keys + keys[:200]  # repeated ids count once
    df = spark.createDataFrame([(int(k),) for k in keys], "k long")
    got = {r["k"]: r["id"] for r in dense_ids(df, "k", "id", range_rows=20).collect()}
    want = {k: i for i, k in enumerate(sorted(set(keys)), start=1)}
    assert got == want


def test_nearest_neighbour_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    pts = rng.uniform(0, 1000, size=(400, 2)).round(0)
    pts[5] = pts[6]  # equal points are neighbours at distance 0
    pts = np.vstack([pts, [[5000.0, 5000.0]]])  # a far outlier
    rows = [(i + 1, float(x), float(y)) for i, (x, y) in enumerate(pts)]
    rows.append((10_000, None, None))
    df = spark.createDataFrame(rows, "id long, x double, y double")
    got = {r["id"]: (r["nearest_id"], r["d2"]) for r in nearest_neighbour(df, "id").collect()}
    d2 = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1)
    np.fill_diagonal(d2, np.inf)
    for i in range(len(pts)):
        best = d2[i].min()
        j = int(np.nonzero(d2[i] == best)[0].min())
        assert got[i + 1] == (j + 1, pytest.approx(best)), i
    assert got[10_000] == (None, None)


def test_nearest_neighbour_with_a_dense_spot_and_copies(spark):
    rng = np.random.default_rng(12)
    sparse = rng.uniform(0, 10_000, size=(150, 2))
    dense = 5000 + rng.uniform(0, 1e-3, size=(200, 2))  # a third of the points in one tiny spot
    copies = np.repeat([[2500.0, 2500.0]], 5, axis=0)  # the same point five times
    pts = np.vstack([sparse, dense, copies])
    order = rng.permutation(len(pts))
    ids = np.arange(1, len(pts) + 1)[order]
    df = spark.createDataFrame([(int(i), float(x), float(y)) for i, (x, y) in zip(ids, pts)], "id long, x double, y double")
    got = {r["id"]: (r["nearest_id"], r["d2"]) for r in nearest_neighbour(df, "id", leaf_rows=8).collect()}
    d2 = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1)
    np.fill_diagonal(d2, np.inf)
    for a in range(len(pts)):
        best = d2[a].min()
        cands = ids[np.nonzero(d2[a] == best)[0]]
        assert got[int(ids[a])] == (int(cands.min()), pytest.approx(best, abs=1e-12)), a


def test_lone_point_has_no_neighbour(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0)], "id long, x double, y double")
    assert [tuple(r) for r in nearest_neighbour(df, "id").collect()] == [(1, None, None)]


def test_slope_matches_numpy(spark):
    rng = np.random.default_rng(5)
    z = rng.uniform(100, 200, size=(6, 7))
    z[2, 3] = np.nan
    grid = Grid("g", "EPSG:3310", 0.0, 0.0, 30.0, 30.0, 7, 6)
    rows = [(c, r, None if np.isnan(z[r, c]) else float(z[r, c])) for r in range(6) for c in range(7)]
    df = spark.createDataFrame(rows, "col int, row int, v double")
    got = {(r["col"], r["row"]): r["slope_deg"] for r in slope_degrees(df, "v", grid).collect()}
    for r in range(6):
        for c in range(7):
            if np.isnan(z[r, c]):
                assert (c, r) not in got
                continue
            win = z[r - 1:r + 2, c - 1:c + 2] if 0 < r < 5 and 0 < c < 6 else None
            if win is None or np.isnan(win).any():
                assert got[(c, r)] is None
                continue
            a, b, cc, d, _, f, g, h, i = win.ravel()
            p = ((cc + 2 * f + i) - (a + 2 * d + g)) / (8 * 30.0)
            q = ((g + 2 * h + i) - (a + 2 * b + cc)) / (8 * 30.0)
            assert got[(c, r)] == pytest.approx(np.degrees(np.arctan(np.hypot(p, q))))


def test_warp_takes_the_cell_under_each_target_centre(spark):
    src = Grid("s", "EPSG:3310", 0.0, 0.0, 30.0, 30.0, 9, 6)
    dst = Grid("d", "EPSG:3310", 0.0, 0.0, 90.0, 90.0, 3, 2)
    rows = [(c, r, float(100 * r + c)) for r in range(6) for c in range(9)]
    df = spark.createDataFrame(rows, "col int, row int, v double")
    got = {(r["col"], r["row"]): r["v"] for r in warp_nearest(df, "v", src, dst).collect()}
    assert got == {(c, r): float(100 * (3 * r + 1) + 3 * c + 1) for r in range(2) for c in range(3)}


def test_disaggregate(spark):
    df = spark.createDataFrame([(2, 1, 5.0)], "col int, row int, v double")
    got = sorted(tuple(r) for r in disaggregate(df, "v", 3).collect())
    assert got == sorted((6 + i, 3 + j, 5.0) for i in range(3) for j in range(3))
    assert disaggregate(df, "v", 3).where(F.col("v") != 5.0).count() == 0


def test_join_on_rounded_coords(spark):
    from timberline.operators.table import join_on_rounded_coords

    a = spark.createDataFrame([(1, -120.12344, 40.123456), (2, -120.5, 40.5)], "id int, lng double, lat double")
    b = spark.createDataFrame([("x", -120.12341, 40.123458), ("y", -120.1234, 40.12346)], "tag string, lng double, lat double")
    got = sorted((r["id"], r["tag"]) for r in join_on_rounded_coords(a, b).collect())
    assert got == [(1, "x"), (1, "y"), (2, None)]


def test_dedupe_first_keeps_smallest_priority(spark):
    from timberline.operators.table import dedupe_first

    df = spark.createDataFrame([(1, 1, "south", 2), (1, 1, "north", 1), (2, 1, "ni", 3)], "col int, row int, m string, p int")
    got = sorted(tuple(r) for r in dedupe_first(df, ["col", "row"], F.col("p")).collect())
    assert got == [(1, 1, "north", 1), (2, 1, "ni", 3)]


def test_sample_at_points_and_masks(spark):
    from timberline.operators.grid import mask, raster_to_points, sample_at_points

    grid = Grid("g", "EPSG:3310", 0.0, 100.0, 10.0, 10.0, 10, 10)
    cells = spark.createDataFrame([(0, 0, 1.0), (3, 2, 2.0), (9, 9, None)], "col int, row int, v double")
    pts = spark.createDataFrame([(1, 5.0, 95.0), (2, 35.0, 75.0), (3, 35.0, 5.0), (4, -1.0, 50.0)], "id int, x double, y double")
    got = {r["id"]: r["v"] for r in sample_at_points(pts, cells, grid).collect()}
    assert got == {1: 1.0, 2: 2.0, 3: None, 4: None}
    centres = {(r["col"], r["row"]): (r["x"], r["y"]) for r in raster_to_points(cells, grid).collect()}
    assert centres[(3, 2)] == (35.0, 75.0)
    by = spark.createDataFrame([(0, 0)], "col int, row int")
    assert [(r["col"], r["row"]) for r in mask(cells, by).collect()] == [(0, 0)]
    assert sorted((r["col"], r["row"]) for r in mask(cells, by, inverse=True).collect()) == [(3, 2), (9, 9)]


def test_region_writes_split_a_hot_region(spark, tmp_path):
    """A region holding most rows is written by several tasks, each file sorted; rewrites replace only it."""
    import os

    from timberline.sources.sinks import read_region, write_by_region

    rows = [("big", i, float(i)) for i in range(6000)] + [("small", i, float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "region string, k int, v double").repartition(6)
    path = str(tmp_path / "out")
    # at this size adaptive execution would merge all ranges into one task; keep them apart
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_by_region(df, path, "region", [F.col("k").desc()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    big_files = [f for f in os.listdir(os.path.join(path, "region=big")) if f.endswith(".parquet")]
    assert len(big_files) > 1
    for f in big_files:
        ks = [r["k"] for r in spark.read.parquet(os.path.join(path, "region=big", f)).collect()]
        assert ks == sorted(ks, reverse=True)
    write_by_region(df.where(F.col("region") == "small").withColumn("v", F.lit(-1.0)), path, "region", ["k"])
    assert read_region(spark, path, "region", "big", ["k", "v"]).count() == 6000
    assert {r["v"] for r in read_region(spark, path, "region", "small", ["v"]).collect()} == {-1.0}


def test_slope_does_not_depend_on_tiles(spark):
    import numpy as np

    from timberline.operators.grid import Grid
    from timberline.operators.raster import slope_degrees

    grid = Grid("g", "EPSG:3310", 0.0, 0.0, 30.0, 30.0, 50, 50)
    height = np.random.default_rng(8).normal(500, 40, (21, 23))
    height[4, 7] = np.nan
    rows = [(c - 5, r - 3, None if np.isnan(v) else float(v)) for (r, c), v in np.ndenumerate(height)]
    cells = spark.createDataFrame(rows, "col int, row int, v double")
    want = {}
    for r, c in np.argwhere(~np.isnan(height)):
        near = height[max(r - 1, 0) : r + 2, max(c - 1, 0) : c + 2]
        if near.size < 9 or np.isnan(near).any():
            want[c - 5, r - 3] = None
        else:
            across, down = near @ [-1, 0, 1] @ [1, 2, 1], [-1, 0, 1] @ near @ [1, 2, 1]
            want[c - 5, r - 3] = np.degrees(np.arctan(np.hypot(across, down) / 240))
    for tile in (3, 8, 256):
        got = {(r["col"], r["row"]): r["slope_deg"] for r in slope_degrees(cells, "v", grid, tile).collect()}
        assert got.keys() == want.keys() and all(got[k] == v or abs(got[k] - v) < 1e-9 for k, v in want.items())


def test_band_comes_from_the_file_name_alone(spark):
    bands = {
        "/data/a_1_2.tif/elevation_3_0.tif": "elevation",
        "hdfs://store/x/Total_2016_10_4.tiff": "Total_2016",
        "Fl_sit.tif": "Fl_sit",
        "/data/_1_2.tif": "_1_2",
        "/data/two words_7.tif": "two words_7",
        "/data/a.tif_1_2.tif": "a.tif",
        "/data/elevation.tif/notes.txt": "",
        "/data/.tif": "",
        "/data/": "",
        "": "",
        None: None,
    }
    found = with_band(spark.createDataFrame([(path,) for path in bands], "path string"))
    assert {r["path"]: r["band"] for r in found.collect()} == bands
    # the pattern is not searched in the folders, which every row would pay for
    assert "regexp_extract(path#" not in found._jdf.queryExecution().optimizedPlan().toString()
