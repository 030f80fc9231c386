"""Per-pixel tables against brute-force county and cluster assignment on the dirty dataset."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

import brute
from frames import sql_rows
from timberline import jobs
from timberline.functions.names import short_band_name
from timberline.operators.grid import load_grid
from timberline.plans.forest_types import MOSAIC_LABELS_SQL
from timberline.plans.stages import CELL_GRID


def _owner(spark, pts, polys, key, order):
    """Highest-``order`` polygon containing each point, and the points too close to an edge to decide."""
    best = np.full(len(pts), None, dtype=object)
    best_order = np.full(len(pts), -np.inf)
    unsure = np.zeros(len(pts), dtype=bool)
    for r in polys:
        ins, dist = brute.inside(pts, brute.project_geom(r["geom"]))
        take = ins & (r[order] > best_order)
        best[take] = r[key]
        best_order[take] = r[order]
        unsure |= dist < 1e-6
    return best, unsure


@pytest.fixture(scope="module")
def truth(spark, odd):
    grid = load_grid(spark.read.parquet(f"{odd}/raster_grids.parquet"), CELL_GRID)
    t = spark.read.parquet(f"{odd}/terrain_cells.parquet").dropDuplicates(["col", "row"]).toPandas()
    t = t[t["elevation_m"].notna()].reset_index(drop=True)
    pts = np.column_stack([grid.x0 + (t["col"] + 0.5) * grid.dx, grid.y0 - (t["row"] + 0.5) * grid.dy])
    counties = spark.read.parquet(f"{odd}/boundary_polygons.parquet").where("layer = 'county'").collect()
    fid, unsure_c = _owner(spark, pts, counties, "fid", "fid")
    names = {r["fid"]: r["name"] for r in counties}
    t["county_name"] = [names.get(f) if f is not None else None for f in fid]
    clusters = spark.read.parquet(f"{odd}/harvest_clusters.parquet").dropDuplicates(["cluster_no"]).collect()
    cno, unsure_k = _owner(spark, pts, clusters, "cluster_no", "cluster_no")
    attrs = {r["cluster_no"]: (r["own_group"], r["haz_code"]) for r in clusters}
    t["cluster_no"] = cno
    t["land_use"] = [attrs[c][0] if c is not None else None for c in cno]
    t["haz_class"] = [attrs[c][1] if c is not None else None for c in cno]
    t["unsure"] = unsure_c | unsure_k
    bio = spark.read.parquet(f"{odd}/biomass_bands.parquet").toPandas()
    return t, bio


def _keys(df):
    return set(zip(df["col"].astype(int), df["row"].astype(int)))


def test_pixel_biomass_table(spark, odd, truth):
    t, bio = truth
    out = jobs.pixel_biomass_table(spark, odd).toPandas()
    want = t[t["county_name"].notna()]
    unsure = _keys(t[t["unsure"]])
    assert not (_keys(out) ^ _keys(want)) - unsure
    merged = out.merge(want, on=["col", "row"], suffixes=("", "_want"))
    merged = merged[~merged["unsure"]]
    assert (merged["county_name"] == merged["county_name_want"]).all()
    assert np.allclose(merged["elevation"], merged["elevation_m"])
    bands = [c for c in bio.columns if c not in ("col", "row", "Fl_sit")]
    byc = bio.set_index(["col", "row"])
    for _, r in merged.head(300).iterrows():
        m = dict(r["bands"])
        assert sorted(m) == sorted(short_band_name(b) for b in bands)
        if (r["col"], r["row"]) in byc.index:
            src = byc.loc[(r["col"], r["row"])]
            for b in bands:
                v = src[b]
                assert (m[short_band_name(b)] is None and pd.isna(v)) or m[short_band_name(b)] == pytest.approx(v)
        else:
            assert all(v is None for v in m.values())


def test_pixel_cluster_and_regional_tables(spark, odd, truth):
    t, bio = truth
    want = t[t["county_name"].notna() & t["cluster_no"].notna() & t["land_use"].notna() & t["haz_class"].notna()]
    unsure = _keys(t[t["unsure"]])
    pca = jobs.pixel_cluster_attributes(spark, odd).toPandas()
    assert not (_keys(pca) ^ _keys(want)) - unsure
    m = pca.merge(want, on=["col", "row"], suffixes=("", "_want"))
    m = m[~m["unsure"]]
    assert (m["cluster_no"] == m["cluster_no_want"].astype(int)).all()
    assert (m["land_use"] == m["land_use_want"]).all()
    assert (m["haz_class"] == m["haz_class_want"].astype(int)).all()

    reg = jobs.regional_pixel_table(spark, odd).toPandas()
    assert _keys(reg) == _keys(pca)
    assert list(reg["cluster_no"]) == sorted(reg["cluster_no"], reverse=True)
    labels = sql_rows(odd, MOSAIC_LABELS_SQL).set_index(["col", "row"])["REGIONAL_D"].to_dict()
    for _, r in reg.iterrows():
        assert r["reg_d"] == labels.get((r["col"], r["row"]))
        assert r["year"] == "2016"
        assert all(v is not None for v in dict(r["bands"]).values())
        assert len(dict(r["bands"])) == 60
    assert reg["site_class"].notna().all()


def test_county_outputs_round_trip(spark, odd):
    reg = jobs.regional_pixel_table(spark, odd).toPandas()
    per_county = jobs.county_pixel_tables(spark, odd).toPandas()
    assert _keys(per_county) == _keys(reg)
    name = reg["county_name"].value_counts().index[0]
    back = jobs.read_county_partition(spark, odd, name).toPandas()
    assert _keys(back) == _keys(reg[reg["county_name"] == name])
    assert (back["county_name"] == name).all()
    assert jobs.read_county_partition(spark, odd, "No Such County").count() == 0
    one = jobs.single_county_pixel_table(spark, odd, name).toPandas()
    assert _keys(one) == _keys(reg[reg["county_name"] == name])
    assert one[["elevation", "site_class", "lng", "lat", "haz_class"]].notna().all().all()
    # rewriting one county leaves the others in place
    other = reg["county_name"].value_counts().index[1]
    jobs.county_pixel_tables(spark, odd, [name])
    kept = jobs.read_county_partition(spark, odd, other).toPandas()
    assert _keys(kept) == _keys(reg[reg["county_name"] == other])
