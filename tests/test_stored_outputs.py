"""Written tables stay right across restarts, changed inputs and other jobs."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import types as T

from timberline import jobs
from timberline.operators.grid import Grid
from timberline.operators.raster import warp_nearest
from timberline.plans.clusters import geometry_checks
from timberline.plans.stages import Inputs
from timberline.sources.dbf import _value
from timberline.sources.sinks import read_written_csv, write_csv


def _copy(source: str, target) -> str:
    shutil.copytree(source, target)
    os.chmod(target, 0o755)
    return str(target)


def test_batches_follow_the_input_and_the_batch_size(spark, small, tmp_path):
    root = _copy(small, tmp_path / "data")
    count = lambda **k: jobs.residue_batches_resumable(spark, root, **k).select("cluster_no").distinct().count()
    whole = count()
    assert count(batch_size=2) == whole > 2
    few = spark.read.parquet(f"{small}/harvest_clusters.parquet").orderBy("cluster_no").dropDuplicates(["cluster_no"]).limit(2)
    os.remove(f"{root}/harvest_clusters.parquet")
    few.write.parquet(f"{root}/harvest_clusters.parquet")
    assert count() == 2


def test_a_table_held_across_jobs_stays_readable(spark, small):
    held = jobs.combine_residue_batches(spark, small)
    jobs.combine_residue_batches(spark, small)
    rows = [r["cluster_no"] for r in held.collect()]
    assert rows and rows == sorted(rows)


def test_counties_written_one_by_one(spark, small, tmp_path):
    root = _copy(small, tmp_path / "data")
    sizes = {r["county_name"]: r["count"] for r in jobs.regional_pixel_table(spark, root).groupBy("county_name").count().collect()}
    first, second = sorted(sizes)[:2]
    assert jobs.county_pixel_tables(spark, root, [first]).count() == sizes[first]
    assert jobs.read_county_partition(spark, root, second).count() == sizes[second]
    assert jobs.read_county_partition(spark, root, first).count() == sizes[first]
    assert jobs.county_pixel_tables(spark, root, ["Nowhere"]).count() == 0
    assert jobs.read_county_partition(spark, root, "Nowhere").count() == 0


def test_csv_gives_every_text_back(spark, tmp_path):
    texts = [" padded ", "NA", "", None, 'two\nlines, "quoted"', "back\\slash", "plain"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    write_csv(df, str(tmp_path / "t"), ["i"])
    assert [r["t"] for r in read_written_csv(spark, str(tmp_path / "t"), df.schema).orderBy("i").collect()] == texts


def test_warp_onto_a_finer_and_a_shifted_grid(spark):
    src = Grid("s", "EPSG:3310", 0.0, 60.0, 30.0, 30.0, 2, 2)
    df = spark.createDataFrame([(c, r, 10 * c + r) for c in range(2) for r in range(2)], "col int, row int, v int")
    fine = {(r["col"], r["row"]): r["v"] for r in warp_nearest(df, "v", src, Grid("d", "EPSG:3310", 0.0, 60.0, 10.0, 10.0, 6, 6)).collect()}
    assert fine == {(c, r): 10 * (c // 3) + r // 3 for c in range(6) for r in range(6)}
    moved = warp_nearest(df, "v", src, Grid("d", "EPSG:3310", -10.0, 70.0, 20.0, 20.0, 4, 4)).collect()
    assert {(r["col"], r["row"]): r["v"] for r in moved} == {
        (c, r): 10 * int(x // 30) + int(y // 30) for c in range(4) for r in range(4) if 0 <= (x := 20 * c) < 60 and 0 <= (y := 20 * r) < 60
    }


def test_geometry_checks_on_broken_shapes(spark):
    ring = lambda *points: [{"x": x, "y": y} for x, y in points]
    square = ring((0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0))
    shapes = {
        1: [[]], 2: [[[]]], 3: [[square]],
        4: [[ring((0.1, 0.1), (0.2, 0.2), (0.3, 0.3), (0.7, 0.7), (0.1, 0.1))]],
        5: [[ring((0.0, 0.0), (1.0, None), (1.0, 1.0), (0.0, 0.0))]],
    }
    df = spark.createDataFrame(list(shapes.items()), "cluster_no long, geom array<array<array<struct<x double, y double>>>>")
    found = {}
    for r in geometry_checks(df).collect():
        found.setdefault(r["cluster_no"], set()).add(r["reason"])
    assert found == {1: {"zero_area"}, 2: {"short_ring", "zero_area"}, 4: {"zero_area"}, 5: {"out_of_range"}}


def test_large_whole_numbers_of_attribute_tables():
    assert _value(b" 123456789012345678", "N", T.LongType()) == 123456789012345678
    assert _value(b"1.2E3", "N", T.LongType()) == 1200
