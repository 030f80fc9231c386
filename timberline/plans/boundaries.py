"""Boundary layers (counties, fire hazard zones, ownership parcels) on the grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timberline.functions.geometry import polygon_area
from timberline.functions.geometry_sql import (
    CELL_GRID_SQL,
    all_grid_cells_sql,
    cells_inside_sql,
    edges_sql,
    moments_sql,
    vertices_sql,
)
from timberline.functions.projection_sql import albers_inverse_sql
from timberline.operators.grid import Grid
from timberline.operators.spatial import CoverLayer, attach_cover, highest_runs, rasterize
from timberline.plans.forest_types import MOSAIC_LABELS_SQL
from timberline.plans.stages import Inputs, boundary_runs, cover_cells, projected

LAYERS = ("county", "fire_hazard", "ownership")
CELL_HECTARES = 0.09
CELLS_PER_TASK = 1_000_000


def layer_value(layer: str):
    """The attribute burnt for a layer: the name, or the hazard code as text."""
    return F.col("code").cast("string") if layer == "fire_hazard" else F.col("name")


def tasks_for(grid: Grid) -> int:
    """Tasks that share out the cells of a whole grid."""
    return 1 + grid.ncol * grid.nrow // CELLS_PER_TASK


def rasterize_boundaries(inp: Inputs) -> DataFrame:
    """Every grid cell covered by each layer, with the highest covering fid and its value."""
    out = None
    for layer in LAYERS:
        runs = boundary_runs(inp, layer).withColumn("top", F.struct("fid", layer_value(layer).alias("value")))
        best = rasterize(highest_runs(runs, "top", tasks_for(inp.grid)), ["top"])
        best = best.select(F.lit(layer).alias("layer"), "col", "row", "top.fid", "top.value")
        out = best if out is None else out.unionByName(best)
    return out


def county_area_check(inp: Inputs) -> DataFrame:
    """Polygon area versus the area of grid cells assigned to each county."""
    counties = projected(inp.table("boundary_polygons").where(F.col("layer") == "county"), inp.grid)
    area = counties.select("fid", "name", (polygon_area(F.col("geom")) / F.lit(10000.0)).alias("polygon_ha"))
    owned = highest_runs(boundary_runs(inp, "county"), "fid", tasks_for(inp.grid))
    counts = owned.groupBy("fid").agg(F.sum(F.col("col_hi") - F.col("col_lo") + 1).alias("cells"))
    j = area.join(counts, "fid", "left").fillna(0, ["cells"])
    return j.select("fid", "name", "polygon_ha", "cells", (F.col("cells") * F.lit(CELL_HECTARES)).alias("cell_ha"))


def hazard_ownership_forest_area(inp: Inputs) -> DataFrame:
    """Forest cells and hectares per fire hazard class and owner agency."""
    cells = cover_cells(inp.table("terrain_cells"), forest_only=True)
    cov = attach_cover(
        cells,
        [
            CoverLayer("fire_hazard", boundary_runs(inp, "fire_hazard"), "fid", {"hazard": "code"}),
            CoverLayer("ownership", boundary_runs(inp, "ownership"), "fid", {"owner": "name"}),
        ],
    )
    return cov.groupBy("hazard", "owner").agg(F.count(F.lit(1)).alias("cells")).withColumn(
        "hectares", F.col("cells") * F.lit(CELL_HECTARES)
    )


def exclude_park_land(inp: Inputs, park_name: str = "FED_PARK") -> DataFrame:
    """Forest cells whose centre lies in no park ownership polygon."""
    cells = cover_cells(inp.table("terrain_cells"), "elevation_m", "fcid", forest_only=True)
    runs = boundary_runs(inp, "ownership", where=F.col("name") == park_name)
    cov = attach_cover(cells, [CoverLayer("park", runs, "fid", {"__park": "fid"})])
    return cov.where(F.col("__park").isNull()).select("col", "row", "elevation_m", "fcid")


def projected_boundaries(inp: Inputs) -> DataFrame:
    """Boundary polygons with every vertex projected to the grid CRS."""
    b = inp.table("boundary_polygons").select("fid", "layer", "name", "code", "geom")
    return projected(b, inp.grid)


# Reference SQL of the boundary jobs, over the input tables registered by name.

_POLYGONS = "SELECT fid, layer, name, code, geom FROM boundary_polygons"
POLYGON_EDGES_SQL = edges_sql(vertices_sql(_POLYGONS, "fid"), ["fid"])
_FOREST = "SELECT DISTINCT col, row FROM terrain_cells WHERE elevation_m IS NOT NULL"


def polygon_owner_sql(cells: str, layer: str) -> str:
    """``col, row, fid``: the highest-fid polygon of one layer containing each cell centre."""
    edges = f"SELECT e.* FROM ({POLYGON_EDGES_SQL}) AS e JOIN boundary_polygons AS b ON b.fid = e.fid WHERE b.layer = '{layer}'"
    return f"SELECT col, row, MAX(fid) AS fid FROM ({cells_inside_sql(cells, edges, ['fid'])}) GROUP BY col, row"


RASTERIZE_BOUNDARIES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{layer}' AS layer, o.col, o.row, o.fid,
      {"CAST(b.code AS VARCHAR)" if layer == "fire_hazard" else "b.name"} AS value
    FROM ({polygon_owner_sql(all_grid_cells_sql(), layer)}) AS o JOIN boundary_polygons AS b ON b.fid = o.fid
    """
    for layer in LAYERS
)

UNCOUNTED_FOREST_CELLS_SQL = albers_inverse_sql(
    f"""
    SELECT f.col, f.row, g.x0 + (f.col + 0.5) * g.dx AS x, g.y0 - (f.row + 0.5) * g.dy AS y
    FROM ({_FOREST}) AS f CROSS JOIN ({CELL_GRID_SQL}) AS g
    WHERE NOT EXISTS (
      SELECT 1 FROM ({polygon_owner_sql(_FOREST, "county")}) AS o WHERE o.col = f.col AND o.row = f.row
    )
    """,
    "x",
    "y",
    "col, row",
)

HAZARD_OWNERSHIP_FOREST_AREA_SQL = f"""
WITH h AS ({polygon_owner_sql(_FOREST, "fire_hazard")}),
o AS ({polygon_owner_sql(_FOREST, "ownership")})
SELECT hb.code AS hazard, ob.name AS owner, COUNT(*) AS cells, COUNT(*) * {CELL_HECTARES} AS hectares
FROM ({_FOREST}) AS f
LEFT JOIN h ON h.col = f.col AND h.row = f.row LEFT JOIN boundary_polygons AS hb ON hb.fid = h.fid
LEFT JOIN o ON o.col = f.col AND o.row = f.row LEFT JOIN boundary_polygons AS ob ON ob.fid = o.fid
GROUP BY hb.code, ob.name
"""

EXCLUDE_PARK_LAND_SQL = f"""
WITH park_edges AS (
  SELECT e.* FROM ({POLYGON_EDGES_SQL}) AS e JOIN boundary_polygons AS b ON b.fid = e.fid
  WHERE b.layer = 'ownership' AND b.name = 'FED_PARK'
),
t AS (SELECT DISTINCT col, row, elevation_m, fcid FROM terrain_cells WHERE elevation_m IS NOT NULL),
parked AS ({cells_inside_sql("SELECT col, row FROM t", "SELECT * FROM park_edges", ["fid"])})
SELECT col, row, elevation_m, fcid FROM t
WHERE NOT EXISTS (SELECT 1 FROM parked AS p WHERE p.col = t.col AND p.row = t.row)
"""

COUNTY_AREA_CHECK_SQL = f"""
WITH m AS ({moments_sql(vertices_sql(_POLYGONS, "fid"), ["fid"])}),
owned AS ({polygon_owner_sql(all_grid_cells_sql(), "county")}),
n AS (SELECT fid, COUNT(*) AS cells FROM owned GROUP BY fid)
SELECT b.fid, b.name, m.area / 10000 AS polygon_ha, COALESCE(n.cells, 0) AS cells,
       COALESCE(n.cells, 0) * {CELL_HECTARES} AS cell_ha
FROM boundary_polygons AS b LEFT JOIN m ON m.fid = b.fid LEFT JOIN n ON n.fid = b.fid
WHERE b.layer = 'county'
"""

FOREST_TYPE_AREA_BY_COUNTY_SQL = f"""
WITH o AS ({polygon_owner_sql(_FOREST, "county")})
SELECT b.name AS county_name,
  CASE WHEN m.REGIONAL_D IN ('EP', 'JP', 'KP', 'LP', 'PP', 'PD', 'PL', 'WW', 'WB', 'PW') THEN 'pine'
       WHEN m.REGIONAL_D IN ('MB', 'MD', 'MF', 'MH', 'MP', 'RF', 'WF') THEN 'mixed_conifer'
       ELSE 'other' END AS forest_class,
  COUNT(*) AS cells, COUNT(*) * {CELL_HECTARES} AS hectares
FROM ({MOSAIC_LABELS_SQL}) AS m
LEFT JOIN o ON o.col = m.col AND o.row = m.row LEFT JOIN boundary_polygons AS b ON b.fid = o.fid
GROUP BY 1, 2
"""
