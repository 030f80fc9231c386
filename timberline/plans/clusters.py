"""Harvest-cluster reports: geometry, checks, coverage statistics and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timberline.functions import forest
from timberline.functions.geometry_sql import cells_inside_sql, edges_sql, moments_sql, vertices_sql
from timberline.functions.projection_sql import albers_inverse_sql
from timberline.plans.boundaries import POLYGON_EDGES_SQL, polygon_owner_sql
from timberline.plans.forest_types import MOSAIC_LABELS_SQL
from timberline.plans.rasters import SLOPE_DEGREES_SQL
from timberline.functions.geometry import polygon_area
from timberline.operators.grid import sample_at_points
from timberline.operators.nearest import nearest_neighbour
from timberline.operators.overlay import shared_areas
from timberline.operators.raster import slope_degrees
from timberline.operators.spatial import (
    DEFAULT_BLOCK,
    CoverLayer,
    attach_cover,
    blocked_runs,
    covered_cells,
    points_in_polygons,
)
from timberline.operators.table import bounded_broadcast, dense_ids
from timberline.plans.stages import (
    Inputs,
    bands_of,
    boundary_runs,
    centroid_attributes,
    centroid_cells,
    cluster_centroids,
    cluster_pixels,
    all_cluster_runs,
    cluster_table,
    cover_cells,
    distinct_cells,
    forest_type_mosaic,
    projected,
)


def centroids_table(inp: Inputs) -> DataFrame:
    return cluster_centroids(inp).select("cluster_no", "x", "y", "lng", "lat")


def area_hectares(inp: Inputs) -> DataFrame:
    cl = cluster_table(inp)
    return cl.select("cluster_no", (polygon_area(F.col("geom")) / F.lit(10000.0)).alias("hectares"))


def rounded_centroids(inp: Inputs, digits: int = 2) -> DataFrame:
    """Centroid longitude/latitude rounded half-to-even."""
    c = cluster_centroids(inp)
    return c.select("cluster_no", F.bround("lng", digits).alias("lng"), F.bround("lat", digits).alias("lat"))


def cluster_ids(inp: Inputs) -> DataFrame:
    return dense_ids(inp.table("harvest_clusters"), "cluster_no", "id")


def nearest_cluster(inp: Inputs) -> DataFrame:
    c = cluster_centroids(inp).select("cluster_no", "x", "y")
    return nearest_neighbour(c, "cluster_no")


def geometry_checks(clusters: DataFrame) -> DataFrame:
    """Failed checks per cluster: ``cluster_no, reason``.

    Identical repeated rows are checked once and reported as ``duplicate``;
    differing rows under one id are an ``id_conflict``.
    """
    counted = clusters.groupBy(*clusters.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_id = counted.groupBy("cluster_no").agg(F.count(F.lit(1)).alias("__variants"))
    rings = F.flatten(F.coalesce(F.col("geom"), F.array()))
    verts = F.flatten(rings)
    empty = F.col("geom").isNull() | (F.size(F.col("geom")) == 0)
    open_ring = F.exists(
        rings,
        lambda r: (F.size(r) > 0) & ~F.try_element_at(r, F.lit(1)).eqNullSafe(F.try_element_at(r, F.lit(-1))),
    )
    short_ring = F.exists(rings, lambda r: F.size(r) < 4)
    out_of_range = F.exists(
        verts,
        lambda v: v.isNull() | v["x"].isNull() | v["y"].isNull()
        | ~v["x"].between(-180.0, 180.0) | ~v["y"].between(-90.0, 90.0),
    )
    zero_area = F.exists(
        F.coalesce(F.col("geom"), F.array()),
        lambda part: encloses_nothing(F.coalesce(F.try_element_at(part, F.lit(1)), F.array())),
    )
    flagged = counted.join(per_id, "cluster_no").select(
        "cluster_no",
        F.array_compact(
            F.array(
                F.when(empty, F.lit("empty")),
                F.when(~empty & open_ring, F.lit("open_ring")),
                F.when(~empty & short_ring, F.lit("short_ring")),
                F.when(~empty & out_of_range, F.lit("out_of_range")),
                F.when(~empty & zero_area, F.lit("zero_area")),
                F.when(F.col("__copies") > 1, F.lit("duplicate")),
                F.when(F.col("__variants") > 1, F.lit("id_conflict")),
            )
        ).alias("__r"),
    )
    return flagged.select("cluster_no", F.explode("__r").alias("reason")).distinct()


def encloses_nothing(ring: Column) -> Column:
    """Whether a ring's area is 0 up to rounding, measured against its extent.

    A ring with a null coordinate has no known area and does not count.
    """
    known = ~F.exists(ring, lambda v: v.isNull() | v["x"].isNull() | v["y"].isNull())
    side = lambda c: F.array_max(F.transform(ring, lambda v: v[c])) - F.array_min(F.transform(ring, lambda v: v[c]))
    extent = F.pow(F.greatest(side("x"), side("y")), 2)
    area = F.when(F.size(ring) > 0, F.abs(polygon_area(F.array(F.array(ring)))))
    return known & (F.coalesce(area, F.lit(0.0)) <= F.coalesce(extent, F.lit(0.0)) * 1e-12)


def overlap_pairs(inp: Inputs, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Pairs of clusters sharing covered grid-cell centres, with the shared count.

    Works on cover runs, not cells: runs are cut at column-block borders and
    joined on ``(row, block)``; two runs that intersect contribute the length
    of their intersection.  Runs of one cluster in one row never overlap, so
    the sum is the exact number of shared cell centres, and no cell is ever
    materialised.
    """
    runs = all_cluster_runs(inp).select("cluster_no", "row", "col_lo", "col_hi")
    cut = blocked_runs(runs, block).select(
        "cluster_no",
        "row",
        "__blk",
        F.greatest("col_lo", F.col("__blk") * block).alias("lo"),
        F.least("col_hi", F.col("__blk") * block + (block - 1)).alias("hi"),
    )
    a = cut.select(F.col("cluster_no").alias("cluster_a"), "row", "__blk", F.col("lo").alias("alo"), F.col("hi").alias("ahi"))
    b = cut.select(F.col("cluster_no").alias("cluster_b"), "row", "__blk", F.col("lo").alias("blo"), F.col("hi").alias("bhi"))
    j = a.join(b, ["row", "__blk"]).where(
        (F.col("cluster_a") < F.col("cluster_b")) & (F.col("alo") <= F.col("bhi")) & (F.col("blo") <= F.col("ahi"))
    )
    shared = F.least("ahi", "bhi") - F.greatest("alo", "blo") + 1
    return j.groupBy("cluster_a", "cluster_b").agg(F.sum(shared).cast("long").alias("shared_cells"))


def cluster_boundary_overlay(inp: Inputs) -> DataFrame:
    """Hectares that each cluster shares with every boundary polygon, from one square metre, and their share of the cluster."""
    clusters = cluster_table(inp).select(F.struct("cluster_no", polygon_area(F.col("geom")).alias("area")).alias("cluster"), "geom")
    boundaries = inp.table("boundary_polygons")
    shared = shared_areas(clusters, projected(boundaries.select("fid", "geom"), inp.grid), "cluster", "fid").filter("area >= 1")
    named = bounded_broadcast(boundaries.select("fid", "layer", "name", "code"), bound_by=boundaries)
    return shared.join(named, "fid").select(
        "cluster.cluster_no", "fid", "layer", "name", "code",
        (F.col("area") / 10_000).alias("shared_ha"), F.try_divide("area", "cluster.area").alias("share"),
    )


def elevation_stats(inp: Inputs) -> DataFrame:
    cells = cover_cells(inp.table("terrain_cells"), "fcid", "elevation_m")
    px = cluster_pixels(inp, cells)
    e = F.col("elevation_m")
    return px.groupBy("cluster_no").agg(
        F.count("col").alias("pixels"),
        F.count(e).alias("valued"),
        F.min(e).alias("min_m"),
        F.max(e).alias("max_m"),
        F.avg(e).alias("mean_m"),
    )


def slope_mean(inp: Inputs) -> DataFrame:
    terrain = distinct_cells(inp.table("terrain_cells"))
    slope = slope_degrees(terrain, "elevation_m", inp.grid)
    cells = terrain.select("col", "row", "fcid").join(slope, ["col", "row"], "left")
    px = cluster_pixels(inp, cells)
    return px.groupBy("cluster_no").agg(
        F.count("slope_deg").alias("cells"), F.avg("slope_deg").alias("mean_slope_deg")
    )


def class_coverage(inp: Inputs) -> DataFrame:
    px = cluster_pixels(inp)
    counts = px.groupBy("cluster_no", "fcid").agg(F.count(F.lit(1)).alias("pixels"))
    total = F.sum("pixels").over(Window.partitionBy("cluster_no"))
    return counts.select("cluster_no", "fcid", "pixels", (F.col("pixels") / total).alias("share"))


def ownership_mix(inp: Inputs) -> DataFrame:
    """Owner agency shares among each cluster's covered cells (null owner is a group)."""
    px = cluster_pixels(inp).where(F.col("col").isNotNull())
    cells = px.select("col", "row").distinct()
    owned = attach_cover(cells, [CoverLayer("ownership", boundary_runs(inp, "ownership"), "fid", {"owner": "name"})])
    j = px.join(owned, ["col", "row"], "left")
    counts = j.groupBy("cluster_no", "owner").agg(F.count(F.lit(1)).alias("cells"))
    total = F.sum("cells").over(Window.partitionBy("cluster_no"))
    return counts.select("cluster_no", "owner", "cells", (F.col("cells") / total).alias("share"))


def centroid_biomass(inp: Inputs) -> DataFrame:
    """The 60 layers (as a map) and site class at each cluster centroid's cell."""
    cents = cluster_centroids(inp).select("cluster_no", "x", "y")
    biomass = inp.table("biomass_bands")
    sampled = sample_at_points(cents, biomass, inp.grid)
    return sampled.select("cluster_no", bands_of(biomass).alias("bands"), F.col("Fl_sit").alias("site_class"))


def forest_types_at_centroids(inp: Inputs) -> DataFrame:
    """Label point and forest class per cluster from the mosaic at its centroid cell."""
    cells = centroid_cells(cluster_centroids(inp), inp.grid).select("cluster_no", "lng", "lat", "col", "row")
    mosaic = forest_type_mosaic(inp, restrict=cells.where(F.col("col").isNotNull()))
    j = cells.join(mosaic, ["col", "row"], "left")
    return j.select(
        "cluster_no", "lng", "lat", F.col("REGIONAL_D").alias("reg_d"),
        forest.classify_code(F.col("REGIONAL_D")).alias("forest_class"),
    )


def forest_class_share(inp: Inputs) -> DataFrame:
    """Cells per cluster and forest class; cells outside the mosaic have the class ``none``."""
    px = cluster_pixels(inp).where(F.col("col").isNotNull())
    cells = px.select("col", "row").distinct()
    mosaic = forest_type_mosaic(inp, restrict=cells)
    j = px.join(mosaic, ["col", "row"], "left")
    cls = F.when(F.col("REGIONAL_D").isNotNull(), forest.classify_code(F.col("REGIONAL_D"))).otherwise("none")
    return j.groupBy("cluster_no", cls.alias("forest_class")).agg(F.count(F.lit(1)).alias("cells"))


def county_summary(inp: Inputs) -> DataFrame:
    """Clusters and covered pixels per county of the cluster centroid."""
    cents = centroid_cells(cluster_centroids(inp), inp.grid).select("cluster_no", "col", "row")
    attrs = centroid_attributes_county(inp, cents)
    px = cluster_pixels(inp).groupBy("cluster_no").agg(F.count(F.lit(1)).alias("pixels"))
    j = attrs.join(px, "cluster_no", "left")
    return j.groupBy("County").agg(F.count(F.lit(1)).alias("clusters"), F.sum("pixels").alias("pixels"))


def centroid_attributes_county(inp: Inputs, cents: DataFrame) -> DataFrame:
    """``cluster_no, County`` from the rasterized county lookup at the centroid cell."""
    cells = cents.select("col", "row").where(F.col("col").isNotNull()).distinct()
    cov = attach_cover(cells, [CoverLayer("county", boundary_runs(inp, "county"), "fid", {"County": "name"})])
    return cents.join(cov, ["col", "row"], "left").select("cluster_no", "County")


def border_disagreements(inp: Inputs) -> DataFrame:
    """Clusters whose centroid county differs between the cell lookup and the exact point test."""
    cents = centroid_cells(cluster_centroids(inp), inp.grid)
    grid_county = centroid_attributes_county(inp, cents.select("cluster_no", "col", "row")).withColumnRenamed(
        "County", "grid_county"
    )
    counties = projected(
        inp.table("boundary_polygons").where(F.col("layer") == "county").select("fid", "name", "geom"), inp.grid
    )
    hits = points_in_polygons(
        cents.select("cluster_no", "x", "y"), ["cluster_no"], "x", "y", counties, ["fid"], band=inp.grid.dy
    )
    names = counties.select("fid", "name")
    exact = hits.join(names, "fid").groupBy("cluster_no").agg(F.max_by("name", "fid").alias("exact_county"))
    j = grid_county.join(exact, "cluster_no", "left")
    return j.where(~F.col("grid_county").eqNullSafe(F.col("exact_county"))).select(
        "cluster_no", "grid_county", "exact_county"
    )


def centroid_lookup(inp: Inputs) -> DataFrame:
    """County, hazard, owner, forest type and elevation once per distinct centroid location."""
    cents = centroid_cells(cluster_centroids(inp), inp.grid)
    locs = cents.select("lng", "lat", "col", "row").dropDuplicates(["lng", "lat"])
    attrs = centroid_attributes(inp, locs)
    return locs.join(attrs, ["col", "row"], "left").select(
        "lng", "lat", "County", "Hazard_Class", "Land_Ownership", "Forest_type", "Elevation_m"
    )


DENSE_CLUSTER_IDS_SQL = """
SELECT cluster_no, CAST(row_number() OVER (ORDER BY cluster_no) AS BIGINT) AS id
FROM (SELECT DISTINCT cluster_no FROM harvest_clusters)
"""


# Reference SQL of the cluster jobs, over the input tables registered by name.

_CLUSTERS = "SELECT DISTINCT cluster_no, own_group, haz_code, geom FROM harvest_clusters"
_CLUSTER_VERTICES = vertices_sql(_CLUSTERS, "cluster_no")
_CLUSTER_EDGES = edges_sql(_CLUSTER_VERTICES, ["cluster_no"])
_CLUSTER_MOMENTS = moments_sql(_CLUSTER_VERTICES, ["cluster_no"])

CLUSTER_CENTROIDS_SQL = albers_inverse_sql(
    f"""
    SELECT d.cluster_no, m.cx AS x, m.cy AS y
    FROM (SELECT DISTINCT cluster_no FROM harvest_clusters) AS d
    LEFT JOIN ({_CLUSTER_MOMENTS}) AS m ON m.cluster_no = d.cluster_no
    """,
    "x",
    "y",
    "cluster_no, x, y",
)

CLUSTER_AREA_HECTARES_SQL = f"""
SELECT d.cluster_no, CASE WHEN d.geom IS NULL THEN NULL ELSE COALESCE(m.area, 0.0) / 10000 END AS hectares
FROM ({_CLUSTERS}) AS d
LEFT JOIN ({_CLUSTER_MOMENTS}) AS m ON m.cluster_no = d.cluster_no
"""

ROUND_COORDS_SQL = f"""
SELECT cluster_no, round_even(lng, 2) AS lng, round_even(lat, 2) AS lat FROM ({CLUSTER_CENTROIDS_SQL})
"""

# cells of ``{cells}`` (a query of col, row) with each cluster whose polygon holds the centre
CLUSTER_INSIDE_SQL = cells_inside_sql("{cells}", _CLUSTER_EDGES.replace("{", "{{").replace("}", "}}"), ["cluster_no"])

# one row per cluster and covered terrain cell; a cluster covering no centre keeps one no-data row
CLUSTER_CELLS_SQL = f"""
WITH terr AS (SELECT DISTINCT col, row, fcid FROM terrain_cells),
inside AS ({cells_inside_sql("SELECT col, row FROM terr", _CLUSTER_EDGES, ["cluster_no"])})
SELECT i.cluster_no, i.col, i.row, COALESCE(t.fcid, -2147483648) AS fcid
FROM inside AS i JOIN terr AS t ON t.col = i.col AND t.row = i.row
UNION ALL
SELECT d.cluster_no, NULL, NULL, -2147483648
FROM (SELECT DISTINCT cluster_no FROM harvest_clusters) AS d
WHERE d.cluster_no NOT IN (SELECT cluster_no FROM inside)
"""

CLUSTER_PIXELS_SQL = f"""
SELECT p.cluster_no, CAST(p.col AS INTEGER) AS col, CAST(p.row AS INTEGER) AS row, CAST(p.fcid AS INTEGER) AS fcid,
       c.lng, c.lat
FROM ({CLUSTER_CELLS_SQL}) AS p JOIN ({CLUSTER_CENTROIDS_SQL}) AS c ON c.cluster_no = p.cluster_no
"""

CLASS_COVERAGE_BY_CLUSTER_SQL = f"""
SELECT cluster_no, CAST(fcid AS INTEGER) AS fcid, COUNT(*) AS pixels,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY cluster_no) AS share
FROM ({CLUSTER_CELLS_SQL}) GROUP BY cluster_no, fcid
"""

CLUSTER_ELEVATION_STATS_SQL = f"""
WITH terr AS (SELECT DISTINCT col, row, elevation_m FROM terrain_cells)
SELECT p.cluster_no, COUNT(p.col) AS pixels, COUNT(t.elevation_m) AS valued,
       MIN(t.elevation_m) AS min_m, MAX(t.elevation_m) AS max_m, AVG(t.elevation_m) AS mean_m
FROM ({CLUSTER_CELLS_SQL}) AS p LEFT JOIN terr AS t ON t.col = p.col AND t.row = p.row
GROUP BY p.cluster_no
"""

_COVERED_CELLS = f"SELECT * FROM ({CLUSTER_CELLS_SQL}) WHERE col IS NOT NULL"
_FOREST_CLASS = """
  CASE WHEN {c} IN ('EP', 'JP', 'KP', 'LP', 'PP', 'PD', 'PL', 'WW', 'WB', 'PW') THEN 'pine'
       WHEN {c} IN ('MB', 'MD', 'MF', 'MH', 'MP', 'RF', 'WF') THEN 'mixed_conifer'
       ELSE 'other' END
"""


def _centroid_cells_sql() -> str:
    return f"""
    SELECT c.cluster_no, c.x, c.y, c.lng, c.lat,
      CASE WHEN floor((c.x - g.x0) / g.dx) BETWEEN 0 AND g.ncol - 1 AND floor((g.y0 - c.y) / g.dy) BETWEEN 0 AND g.nrow - 1
           THEN CAST(floor((c.x - g.x0) / g.dx) AS INTEGER) END AS col,
      CASE WHEN floor((c.x - g.x0) / g.dx) BETWEEN 0 AND g.ncol - 1 AND floor((g.y0 - c.y) / g.dy) BETWEEN 0 AND g.nrow - 1
           THEN CAST(floor((g.y0 - c.y) / g.dy) AS INTEGER) END AS row
    FROM ({CLUSTER_CENTROIDS_SQL}) AS c CROSS JOIN (SELECT * FROM raster_grids WHERE grid_name = 'fl_ele_30m') AS g
    """


def _more_cluster_sql() -> dict[str, str]:
    cc = _centroid_cells_sql()
    county_at_cell = f"""
    WITH cc AS ({cc}),
    co AS ({polygon_owner_sql("SELECT DISTINCT col, row FROM cc WHERE col IS NOT NULL", "county")})
    SELECT cc.cluster_no, b.name AS county
    FROM cc LEFT JOIN co ON co.col = cc.col AND co.row = cc.row LEFT JOIN boundary_polygons AS b ON b.fid = co.fid
    """
    county_edges = (
        f"SELECT e.* FROM ({POLYGON_EDGES_SQL}) AS e JOIN boundary_polygons AS b ON b.fid = e.fid "
        "WHERE b.layer = 'county'"
    )
    exact = f"""
    WITH p AS (SELECT cluster_no, x AS px, y AS py FROM ({CLUSTER_CENTROIDS_SQL}) WHERE x IS NOT NULL),
    hits AS (
      SELECT p.cluster_no, e.fid FROM p JOIN ({county_edges}) AS e
        ON p.py >= least(e.y1, e.y2) AND p.py < greatest(e.y1, e.y2)
      WHERE e.x1 + (p.py - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) > p.px
      GROUP BY p.cluster_no, e.fid HAVING COUNT(*) % 2 = 1
    )
    SELECT h.cluster_no, b.name AS county FROM (SELECT cluster_no, MAX(fid) AS fid FROM hits GROUP BY cluster_no) AS h
    JOIN boundary_polygons AS b ON b.fid = h.fid
    """
    grid_cells = f"""
    WITH g AS (SELECT * FROM raster_grids WHERE grid_name = 'fl_ele_30m')
    SELECT CAST(c.col AS INTEGER) AS col, CAST(r.row AS INTEGER) AS row FROM g
    CROSS JOIN LATERAL (SELECT range AS col FROM range(g.ncol)) AS c
    CROSS JOIN LATERAL (SELECT range AS row FROM range(g.nrow)) AS r
    """
    all_inside = cells_inside_sql(grid_cells, _CLUSTER_EDGES, ["cluster_no"])
    return {
        "county_summary": f"""
            WITH px AS (SELECT cluster_no, COUNT(*) AS pixels FROM ({CLUSTER_CELLS_SQL}) GROUP BY cluster_no)
            SELECT c.county AS County, COUNT(*) AS clusters, SUM(px.pixels) AS pixels
            FROM ({county_at_cell}) AS c LEFT JOIN px ON px.cluster_no = c.cluster_no
            GROUP BY c.county
        """,
        "polygon_forest_types": f"""
            SELECT cc.cluster_no, cc.lng, cc.lat, m.REGIONAL_D AS reg_d, {_FOREST_CLASS.format(c="m.REGIONAL_D")} AS forest_class
            FROM ({cc}) AS cc LEFT JOIN ({MOSAIC_LABELS_SQL}) AS m ON m.col = cc.col AND m.row = cc.row
        """,
        "forest_class_share": f"""
            SELECT p.cluster_no,
              CASE WHEN m.REGIONAL_D IS NULL THEN 'none' ELSE {_FOREST_CLASS.format(c="m.REGIONAL_D")} END AS forest_class,
              COUNT(*) AS cells
            FROM ({_COVERED_CELLS}) AS p LEFT JOIN ({MOSAIC_LABELS_SQL}) AS m ON m.col = p.col AND m.row = p.row
            GROUP BY 1, 2
        """,
        "ownership_mix": f"""
            WITH p AS ({_COVERED_CELLS}),
            o AS ({polygon_owner_sql("SELECT DISTINCT col, row FROM p", "ownership")})
            SELECT p.cluster_no, b.name AS owner, COUNT(*) AS cells,
                   COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY p.cluster_no) AS share
            FROM p LEFT JOIN o ON o.col = p.col AND o.row = p.row LEFT JOIN boundary_polygons AS b ON b.fid = o.fid
            GROUP BY p.cluster_no, b.name
        """,
        "overlap_pairs": f"""
            WITH i AS ({all_inside})
            SELECT a.cluster_no AS cluster_a, b.cluster_no AS cluster_b, COUNT(*) AS shared_cells
            FROM i AS a JOIN i AS b ON a.col = b.col AND a.row = b.row AND a.cluster_no < b.cluster_no
            GROUP BY 1, 2
        """,
        "border": f"""
            SELECT g.cluster_no, g.county AS grid_county, e.county AS exact_county
            FROM ({county_at_cell}) AS g LEFT JOIN ({exact}) AS e ON e.cluster_no = g.cluster_no
            WHERE g.county IS DISTINCT FROM e.county
        """,
        "slope_mean": f"""
            SELECT d.cluster_no, COUNT(s.slope_deg) AS cells, AVG(s.slope_deg) AS mean_slope_deg
            FROM (SELECT DISTINCT cluster_no FROM harvest_clusters) AS d
            LEFT JOIN ({_COVERED_CELLS}) AS p ON p.cluster_no = d.cluster_no
            LEFT JOIN ({SLOPE_DEGREES_SQL}) AS s ON s.col = p.col AND s.row = p.row
            GROUP BY d.cluster_no
        """,
    }


_MORE = _more_cluster_sql()
COUNTY_CLUSTER_SUMMARY_SQL = _MORE["county_summary"]
POLYGON_FOREST_TYPES_SQL = _MORE["polygon_forest_types"]
FOREST_CLASS_SHARE_BY_CLUSTER_SQL = _MORE["forest_class_share"]
CLUSTER_OWNERSHIP_MIX_SQL = _MORE["ownership_mix"]
CLUSTER_OVERLAP_PAIRS_SQL = _MORE["overlap_pairs"]
BORDER_LOOKUP_DISAGREEMENTS_SQL = _MORE["border"]
CLUSTER_SLOPE_MEAN_SQL = _MORE["slope_mean"]

# every other cluster's centroid distance, the nearest kept (ties: smaller id)
NEAREST_CLUSTER_SQL = f"""
WITH c AS (SELECT cluster_no, x, y FROM ({CLUSTER_CENTROIDS_SQL})),
d AS (
  SELECT a.cluster_no, b.cluster_no AS other, pow(a.x - b.x, 2) + pow(a.y - b.y, 2) AS d2
  FROM c AS a JOIN c AS b ON a.cluster_no <> b.cluster_no
  WHERE a.x IS NOT NULL AND b.x IS NOT NULL
),
best AS (
  SELECT cluster_no, other, d2 FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_no ORDER BY d2, other) AS k FROM d
  ) WHERE k = 1
)
SELECT c.cluster_no, best.other AS nearest_cluster_no, best.d2
FROM c LEFT JOIN best ON best.cluster_no = c.cluster_no
"""
