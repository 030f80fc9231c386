"""Areas shared by polygons, and the most similar pixel, against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from timberline import jobs
from timberline.functions.geometry import GEOMETRY
from timberline.operators.closest import closest
from timberline.operators.overlay import shared_areas


def signed(ring):
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:] + ring[:1])) / 2


def cut(ring, triangle):
    """The part of a convex ring inside a triangle, by cutting along each side."""
    for a, b in zip(triangle, triangle[1:] + triangle[:1]):
        side = lambda p: (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])
        out = []
        for p, q in zip(ring, ring[1:] + ring[:1]):
            if side(p) >= 0:
                out.append(p)
            if (side(p) > 0 > side(q)) or (side(p) < 0 < side(q)):
                t = side(p) / (side(p) - side(q))
                out.append((p[0] + t * (q[0] - p[0]), p[1] + t * (q[1] - p[1])))
        ring = out
    return ring


def triangles(geometry):
    """Signed triangles that add up to a feature: fans of its rings, holes negative."""
    for part in geometry:
        for number, ring in enumerate(part):
            weight = math.copysign(1, signed(ring)) * (-1 if number else 1)
            for p, q in zip(ring[1:], ring[2:]):
                t = [ring[0], p, q]
                if signed(t):
                    yield weight * math.copysign(1, signed(t)), t if signed(t) > 0 else t[::-1]


def brute_area(a, b):
    return sum(s * t * abs(signed(ring)) for s, p in triangles(a) for t, q in triangles(b) if len(ring := cut(p, q)) > 2)


def star(order, x, y, size, corners):
    angles = np.sort(order.uniform(0, 2 * np.pi, corners))
    far = order.uniform(0.4, 1, corners) * size
    ring = [(float(x + r * np.cos(t)), float(y + r * np.sin(t))) for t, r in zip(angles, far)]
    return ring if order.random() < 0.5 else ring[::-1]


def closed(geometry):
    return [[[{"x": p[0], "y": p[1]} for p in ring + ring[:1]] for ring in part] for part in geometry]


def test_shared_areas_match_clipped_triangles(spark):
    order = np.random.default_rng(4)
    own = {k: [[star(order, *order.uniform(-50, 50, 2), 20, 7)] for _ in range(1 + k % 2)] for k in range(12)}
    other = {k: [[star(order, *order.uniform(-50, 50, 2), 60, 9)]] for k in range(5)}
    square = lambda x, y, side: [(x, y), (x + side, y), (x + side, y + side), (x, y + side)]
    own[12], own[13] = [[square(-5.0, -5.0, 10.0)]], [[square(-1.0, -1.0, 2.0)]]
    other[5] = [[square(-20.0, -20.0, 40.0), square(-2.0, -2.0, 4.0)]]  # a hole that holds all of 13 and a part of 12
    frame = lambda features, key: spark.createDataFrame([(k, closed(g)) for k, g in features.items()], f"{key} int, geom {GEOMETRY.simpleString()}")
    got = {(r["a"], r["b"]): r["area"] for r in shared_areas(frame(own, "a"), frame(other, "b"), "a", "b", strip=9.0).collect()}
    assert got[12, 5] == pytest.approx(84) and got.get((13, 5), 0) == pytest.approx(0)
    for a in own:
        for b in other:
            assert got.get((a, b), 0.0) == pytest.approx(brute_area(own[a], other[b]), abs=1e-6), (a, b)


def test_shares_of_clusters(spark, odd):
    rows = jobs.cluster_boundary_overlay(spark, odd).collect()
    assert rows and len({(r["cluster_no"], r["fid"]) for r in rows}) == len(rows)
    assert all(0 < r["share"] <= 1 + 1e-9 and r["shared_ha"] >= 1e-4 for r in rows)


@pytest.mark.parametrize("case", ["spread", "lumps", "few distinct", "one", "none"])
def test_closest_matches_brute_force(spark, case):
    order = np.random.default_rng(8)
    known, rows = order.normal(size=(900, 3)), order.normal(size=(300, 3))
    if case == "lumps":
        known[100:] = known[100:] * 1e-3 + 5
        rows[::7] *= 1000
    if case == "few distinct":
        known, rows = np.round(known), np.round(rows)
    if case in ("one", "none"):
        known = known[: case == "one"]
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(rows)], "id int, position array<double>")
    there = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(known)], "donor int, position array<double>")
    got = {r["id"]: (r["donor"], r["apart"]) for r in closest(df, there, ["id"], ["donor"], leaf_rows=20).collect()}
    if case == "none":
        assert got == {}
        return
    apart = sum(np.square(rows[:, k, None] - known[None, :, k]) for k in range(3))
    assert got == {i: (int(apart[i].argmin()), float(apart[i].min())) for i in range(len(rows))}


def test_bounding_the_search_moves_positions_only(spark, monkeypatch):
    moved, apply = [], PandasCogroupedOps.applyInPandas

    def noted(self, *args):
        moved.append(set(self._gd2._df.columns) - {"_leaf", "_task"})
        return apply(self, *args)

    monkeypatch.setattr(PandasCogroupedOps, "applyInPandas", noted)
    rows = spark.createDataFrame([(1, [0.0, 0.0]), (1, [0.0, 0.0]), (2, [9.0, 1.0])], "id int, position array<double>")
    known = [(7, "b", [1.0, 0.0]), (5, "c", [-1.0, 0.0]), (5, "a", [0.0, 1.0]), (4, "d", [9.0, 3.0]), (3, "e", [9.0, 3.0])]
    there = spark.createDataFrame(known, "donor int, kind string, position array<double>")
    got = closest(rows, there, ["id"], ["donor", "kind"], leaf_rows=2).collect()
    # of equally near rows the one smallest in the carried columns is taken; rows with the same key give one row
    assert sorted(map(tuple, got)) == [(1, 1.0, 5, "a"), (2, 4.0, 3, "e")]
    assert moved == [{"position"}, {"position", "donor", "kind"}]


def test_imputed_classes_of_a_dataset(spark, odd):
    got = jobs.impute_forest_class(spark, odd).toPandas()
    cells = spark.read.parquet(f"{odd}/terrain_cells.parquet").where("elevation_m is not null").dropDuplicates(["col", "row"]).toPandas()
    assert len(got) == cells["fcid"].isna().sum() and got["fcid"].notna().all()
    donors = got.merge(cells, left_on=["donor_col", "donor_row"], right_on=["col", "row"], suffixes=("", "_there"))
    assert (donors["fcid"] == donors["fcid_there"]).all() and len(donors) == len(got)


def test_county_areas_count_no_cell_twice(spark, small, monkeypatch):
    """Counties are counted by runs: no step lists their cells."""
    from timberline.operators import spatial
    from timberline.plans import boundaries, stages

    inp = stages.Inputs(spark, small)
    cells = boundaries.rasterize_boundaries(inp).where("layer = 'county'").groupBy("fid").count()
    want = {r["fid"]: r["count"] for r in cells.collect()}

    def listed(*_):
        raise AssertionError("cells were listed")

    monkeypatch.setattr(spatial, "rasterize", listed)
    monkeypatch.setattr(boundaries, "rasterize", listed)
    got = {r["fid"]: r["cells"] for r in boundaries.county_area_check(inp).collect()}
    assert {k: n for k, n in got.items() if n} == want
