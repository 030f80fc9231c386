"""Quarantine checks on made-up shapes, approximate statistics against exact ones, stored projections."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from timberline import jobs
from timberline.functions.crs import with_inverse
from timberline.plans.clusters import geometry_checks

GEOM = "array<array<array<struct<x:double,y:double>>>>"


def _ring(*pts):
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def test_geometry_checks_on_made_up_shapes(spark):
    # made-up cluster shapes, each broken in one way
    good = [[_ring((-120, 40), (-120, 40.01), (-119.99, 40.01), (-120, 40))]]
    rows = [
        (1, "a", 1, good),
        (2, "a", 1, None),
        (3, "a", 1, []),
        (4, "a", 1, [[_ring((-120, 40), (-120, 40.01), (-119.99, 40.01))]]),
        (5, "a", 1, [[_ring((-120, 40), (-120, 40.01), (-120, 40))]]),
        (6, "a", 1, [[_ring((-200, 40), (-120, 40.01), (-119.99, 40.01), (-200, 40))]]),
        (7, "a", 1, [[_ring((-120, 40), (-120, 40.01), (-120, 40.02), (-120, 40))]]),
        (8, "a", 1, good),
        (8, "a", 1, good),
        (9, "a", 1, good),
        (9, "b", 1, good),
    ]
    df = spark.createDataFrame(rows, f"cluster_no long, own_group string, haz_code int, geom {GEOM}")
    got = {(r["cluster_no"], r["reason"]) for r in geometry_checks(df).collect()}
    assert got == {
        (2, "empty"), (3, "empty"), (4, "open_ring"), (4, "short_ring"), (5, "short_ring"), (5, "zero_area"),
        (6, "out_of_range"), (7, "zero_area"), (8, "duplicate"), (9, "id_conflict"),
    }


def test_quantiles_within_one_percent_of_rank(spark, odd):
    out = jobs.biomass_quantiles_by_county(spark, odd).toPandas()
    table = jobs.pixel_biomass_table(spark, odd).toPandas()
    table["v"] = [dict(b).get("stem9plusbiomass") for b in table["bands"]]
    for _, r in out.iterrows():
        vals = table[(table["county_name"] == r["county_name"]) & table["v"].notna()]["v"].to_numpy()
        assert r["n"] == len(vals)
        if len(vals) == 0:
            assert pd.isna(r["p50"])
            continue
        s = np.sort(vals)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            exact = max(1, math.ceil(q * len(s)))
            ranks = np.nonzero(s == r[col])[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - exact)) <= max(1, 0.01 * len(s)), (r["county_name"], col)


def test_distinct_classes_within_five_percent(spark, odd):
    out = {r["county_name"]: r["classes"] for r in jobs.approx_distinct_classes_by_county(spark, odd).collect()}
    table = jobs.pixel_biomass_table(spark, odd).select("col", "row", "county_name")
    terrain = spark.read.parquet(f"{odd}/terrain_cells.parquet").dropDuplicates(["col", "row"]).select("col", "row", "fcid")
    exact = {
        r["county_name"]: r["n"]
        for r in table.join(terrain, ["col", "row"]).groupBy("county_name").agg(F.countDistinct("fcid").alias("n")).collect()
    }
    assert set(out) == set(exact)
    for k, v in exact.items():
        assert abs(out[k] - v) <= 0.05 * v + 1e-9, k


def test_saved_projection_inverts_to_the_input(spark, small):
    saved = jobs.save_projected_polygons(spark, small)
    assert saved.schema["geom"].metadata.get("crs") == "EPSG:3310"
    src = spark.read.parquet(f"{small}/boundary_polygons.parquet")

    def vertices(df, geom):
        return df.select(
            "fid", F.posexplode(F.flatten(F.flatten(F.col(geom)))).alias("i", "v")
        ).select("fid", "i", F.col("v.x").alias("x"), F.col("v.y").alias("y"))

    back = with_inverse(vertices(saved, "geom"), "x", "y", "lon", "lat").select("fid", "i", "lon", "lat")
    j = back.join(vertices(src, "geom"), ["fid", "i"]).toPandas()
    assert len(j) == vertices(src, "geom").count()
    assert np.max(np.abs(j["lon"] - j["x"])) < 1e-9
    assert np.max(np.abs(j["lat"] - j["y"])) < 1e-9


def test_validations_pass_the_valid_rows_on(spark, odd):
    from timberline.session import dataset_key, work_root

    q = jobs.terrain_cells_validation(spark, odd).toPandas()
    folder = f"{work_root(spark)}/{dataset_key(odd)}"
    passed = spark.read.parquet(f"{folder}/terrain_cells_passed").toPandas()
    terrain = spark.read.parquet(f"{odd}/terrain_cells.parquet").dropDuplicates(["col", "row"]).toPandas()
    bad = set(zip(q[q["reason"] != "repeated"]["col"], q[q["reason"] != "repeated"]["row"]))
    assert set(zip(passed["col"], passed["row"])) == set(zip(terrain["col"], terrain["row"])) - bad
    assert not passed.duplicated(["col", "row"]).any()

    rq = jobs.residue_rates_validation(spark, odd).toPandas()
    rpassed = spark.read.parquet(f"{folder}/residue_rates_passed").toPandas()
    rates = spark.read.parquet(f"{odd}/residue_rates.parquet").toPandas()
    assert set(rpassed["row_name"]) == set(rates["row_name"]) - set(rq["row_name"])
