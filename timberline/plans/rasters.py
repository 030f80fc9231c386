"""Grid jobs on the terrain and biomass rasters: points, resampling, slope, stacks, checks.

Every job is keyed by the cell ``(col, row)``.  Each constant ending in
``_SQL`` states what the job of the same name returns, as plain SQL over the
input tables (registered under their names); the tests compare the Spark
plans with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timberline.functions.crs import WGS84
from timberline.functions.names import db_safe_names, short_band_name
from timberline.functions.projection_sql import ALBERS_CONSTANTS_SQL, albers_forward_sql, albers_inverse_sql
from timberline.operators import raster as rops
from timberline.operators.grid import Grid
from timberline.plans.stages import (
    Inputs,
    bands_of,
    distinct_cells,
    forest_cells,
    with_centre_lonlat,
)

# The band sampled by the overwrite job: stems of 9 inches and more.
LARGE_STEM_BAND = "TotalG7v2_Stem9PlusBiomass_NoMGT_2016"

# The clip box of the crop job: longitude -125..-114, latitude 32..42 (WGS84).
CROP_BOX = (-125.0, 32.0, -114.0, 42.0)

# Factor of the disaggregation job: 30 m cells into 10 m cells.
DISAGGREGATE_FACTOR = 3


def lonlat_points(inp: Inputs) -> DataFrame:
    """Centre of every forest cell in grid metres and in WGS84 degrees."""
    cells = forest_cells(inp.table("terrain_cells")).select("col", "row")
    return with_centre_lonlat(cells, inp.grid, keep_xy=True).select("col", "row", "x", "y", "lng", "lat")


RASTER_TO_LONLAT_POINTS_SQL = albers_inverse_sql(
    """
    SELECT t.col, t.row, g.x0 + (t.col + 0.5) * g.dx AS x, g.y0 - (t.row + 0.5) * g.dy AS y
    FROM (SELECT DISTINCT col, row FROM terrain_cells WHERE elevation_m IS NOT NULL) AS t
    CROSS JOIN (SELECT * FROM raster_grids WHERE grid_name = 'fl_ele_30m') AS g
    """,
    "x",
    "y",
    "col, row, x, y",
)


def overwrite_valid_band(inp: Inputs) -> DataFrame:
    """The large-stem band wherever the elevation raster has data, else null."""
    terrain = distinct_cells(inp.table("terrain_cells"))
    return rops.overwrite_valid(terrain, "elevation_m", inp.table("biomass_bands"), LARGE_STEM_BAND)


OVERWRITE_VALID_SQL = f"""
SELECT t.col, t.row, CASE WHEN t.elevation_m IS NOT NULL THEN b."{LARGE_STEM_BAND}" END AS value
FROM (SELECT DISTINCT col, row, elevation_m FROM terrain_cells) AS t
LEFT JOIN biomass_bands AS b ON b.col = t.col AND b.row = t.row
"""


def warp_to_coarse_grid(inp: Inputs) -> DataFrame:
    """Elevation resampled onto the 90 m grid by nearest neighbour."""
    terrain = distinct_cells(inp.table("terrain_cells")).where(F.col("elevation_m").isNotNull())
    return rops.warp_nearest(terrain, "elevation_m", inp.grid, inp.coarse_grid())


# every target cell of the coarse grid looks up the source cell holding its centre
WARP_TO_COARSE_GRID_SQL = """
WITH src AS (SELECT * FROM raster_grids WHERE grid_name = 'fl_ele_30m'),
dst AS (SELECT * FROM raster_grids WHERE grid_name = 'dem_90m'),
targets AS (
  SELECT c.col, r.row,
         CAST(floor((dst.x0 + (c.col + 0.5) * dst.dx - src.x0) / src.dx) AS BIGINT) AS scol,
         CAST(floor((src.y0 - (dst.y0 - (r.row + 0.5) * dst.dy)) / src.dy) AS BIGINT) AS srow
  FROM dst CROSS JOIN src
  CROSS JOIN LATERAL (SELECT range AS col FROM range(dst.ncol)) AS c
  CROSS JOIN LATERAL (SELECT range AS row FROM range(dst.nrow)) AS r
),
cells AS (SELECT DISTINCT col, row, elevation_m FROM terrain_cells WHERE elevation_m IS NOT NULL)
SELECT CAST(t.col AS INTEGER) AS col, CAST(t.row AS INTEGER) AS row, s.elevation_m
FROM targets AS t JOIN cells AS s ON s.col = t.scol AND s.row = t.srow
"""


#: Cells of a quarter of a thousandth of a degree over the whole world, about as large as the source cells.
LONLAT_GRID = Grid("lonlat", WGS84, -180.0, 90.0, 0.00025, 0.00025, 1_440_000, 720_000)


def reprojected_terrain(inp: Inputs, target: Grid = LONLAT_GRID) -> DataFrame:
    """Elevation and forest class on another grid, in the same or another coordinate system."""
    return rops.reproject_nearest(distinct_cells(inp.table("terrain_cells")), inp.grid, target)


def crop_to_extent(inp: Inputs, box: tuple[float, float, float, float] = CROP_BOX) -> DataFrame:
    """Distinct terrain cells whose square meets the projected bounds of a lon/lat box."""
    grid = inp.grid
    xmin, ymin, xmax, ymax = rops.projected_box(grid.projection, *box)
    cells = rops.crop(inp.table("terrain_cells"), grid, xmin, ymin, xmax, ymax)
    return distinct_cells(cells)


def terrain_slope(inp: Inputs) -> DataFrame:
    """Horn slope in degrees for every cell with an elevation."""
    return rops.slope_degrees(distinct_cells(inp.table("terrain_cells")), "elevation_m", inp.grid)


SLOPE_DEGREES_SQL = """
WITH g AS (SELECT dx, dy FROM raster_grids WHERE grid_name = 'fl_ele_30m'),
c AS (SELECT DISTINCT col, row, elevation_m AS v FROM terrain_cells),
w AS (
  SELECT e.col, e.row, a.v AS a, b.v AS b, cc.v AS c, d.v AS d, f.v AS f, gg.v AS g, h.v AS h, i.v AS i
  FROM c AS e
  LEFT JOIN c AS a ON a.col = e.col - 1 AND a.row = e.row - 1
  LEFT JOIN c AS b ON b.col = e.col AND b.row = e.row - 1
  LEFT JOIN c AS cc ON cc.col = e.col + 1 AND cc.row = e.row - 1
  LEFT JOIN c AS d ON d.col = e.col - 1 AND d.row = e.row
  LEFT JOIN c AS f ON f.col = e.col + 1 AND f.row = e.row
  LEFT JOIN c AS gg ON gg.col = e.col - 1 AND gg.row = e.row + 1
  LEFT JOIN c AS h ON h.col = e.col AND h.row = e.row + 1
  LEFT JOIN c AS i ON i.col = e.col + 1 AND i.row = e.row + 1
  WHERE e.v IS NOT NULL
)
SELECT col, row,
  degrees(atan(sqrt(
    pow(((c + 2 * f + i) - (a + 2 * d + g)) / (8 * (SELECT dx FROM g)), 2)
    + pow(((g + 2 * h + i) - (a + 2 * b + c)) / (8 * (SELECT dy FROM g)), 2)
  ))) AS slope_deg
FROM w
"""


def disaggregate_cells(inp: Inputs, factor: int = DISAGGREGATE_FACTOR) -> DataFrame:
    cells = forest_cells(inp.table("terrain_cells")).select("col", "row", "elevation_m")
    return rops.disaggregate(cells, "elevation_m", factor)


DISAGGREGATE_CELLS_SQL = f"""
SELECT CAST({DISAGGREGATE_FACTOR} * c.col + i.range AS INTEGER) AS col10,
       CAST({DISAGGREGATE_FACTOR} * c.row + j.range AS INTEGER) AS row10, c.elevation_m
FROM (SELECT DISTINCT col, row, elevation_m FROM terrain_cells WHERE elevation_m IS NOT NULL) AS c
CROSS JOIN range({DISAGGREGATE_FACTOR}) AS i CROSS JOIN range({DISAGGREGATE_FACTOR}) AS j
"""


def stack_biomass_layers(inp: Inputs) -> DataFrame:
    """Elevation, forest class, the 60 layers (as a map under short names) and site class per cell."""
    terrain = distinct_cells(inp.table("terrain_cells"))
    biomass = inp.table("biomass_bands")
    j = terrain.join(biomass, ["col", "row"], "full")
    return j.select(
        "col",
        "row",
        F.col("elevation_m").alias("elevation"),
        "fcid",
        bands_of(biomass).alias("bands"),
        F.col("Fl_sit").alias("site_class"),
    )


def terrain_cells_checks(inp: Inputs) -> DataFrame:
    """Failing terrain cells: ``col, row, reason, rows`` (outside, repeated, conflicting)."""
    grid = inp.grid
    t = inp.table("terrain_cells")
    g = t.groupBy("col", "row").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("elevation_m", "fcid")).alias("__variants"),
    )
    reasons = F.array_compact(
        F.array(
            F.when(~grid.on_grid(F.col("col"), F.col("row")), F.lit("outside")),
            F.when((F.col("rows") > 1) & (F.col("__variants") == 1), F.lit("repeated")),
            F.when(F.col("__variants") > 1, F.lit("conflicting")),
        )
    )
    return g.select("col", "row", "rows", F.explode(reasons).alias("reason")).select("col", "row", "reason", "rows")


TERRAIN_CELLS_VALIDATION_SQL = """
WITH g AS (SELECT ncol, nrow FROM raster_grids WHERE grid_name = 'fl_ele_30m'),
n AS (SELECT col, row, COUNT(*) AS rows FROM terrain_cells GROUP BY col, row),
v AS (
  SELECT col, row, COUNT(*) AS variants
  FROM (SELECT DISTINCT col, row, elevation_m, fcid FROM terrain_cells) GROUP BY col, row
),
j AS (SELECT n.col, n.row, n.rows, v.variants FROM n JOIN v ON n.col = v.col AND n.row = v.row)
SELECT col, row, 'outside' AS reason, rows FROM j CROSS JOIN g
WHERE col < 0 OR col > g.ncol - 1 OR row < 0 OR row > g.nrow - 1
UNION ALL SELECT col, row, 'repeated' AS reason, rows FROM j WHERE rows > 1 AND variants = 1
UNION ALL SELECT col, row, 'conflicting' AS reason, rows FROM j WHERE variants > 1
"""


def biomass_band_profile(bio: DataFrame) -> DataFrame:
    """Rows, nulls, zeros and value range of every biomass layer, in one scan.

    One aggregation computes the statistics of all layers side by side; the
    single result row is then unpivoted, instead of unpivoting every cell.
    """
    cols = [c for c in bio.columns if c not in ("col", "row")]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [
            F.count(F.when(v.isNull(), 1)).alias(f"n{i}"),
            F.count(F.when(v == 0, 1)).alias(f"z{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
            F.avg(v).alias(f"m{i}"),
        ]
    one = bio.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("band"),
                F.col("__rows").alias("rows"),
                F.col(f"n{i}").alias("nulls"),
                F.col(f"z{i}").alias("zeros"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
                F.col(f"m{i}").alias("mean"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return one.select(F.explode(rows).alias("r")).select("r.*")


BIOMASS_BAND_PROFILE_SQL = """
SELECT band, COUNT(*) AS rows, COUNT(*) FILTER (WHERE v IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE v = 0) AS zeros, MIN(v) AS min, MAX(v) AS max, AVG(v) AS mean
FROM (SELECT * EXCLUDE (col, row) FROM biomass_bands)
UNPIVOT INCLUDE NULLS (v FOR band IN (COLUMNS(*)))
GROUP BY band
"""


def layer_short_names(bio: DataFrame) -> DataFrame:
    """``raw_name, short_name`` for every column of the layer table.

    The schema of a table is metadata held by Spark, not data, so the names
    are read from it and returned as a small DataFrame.
    """
    rows = [(c, short_band_name(c)) for c in bio.columns]
    return bio.sparkSession.createDataFrame(rows, "raw_name string, short_name string")


SHORTEN_LAYER_NAMES_SQL = """
SELECT column_name AS raw_name,
  CASE WHEN strpos(column_name, 'NoMGT') > 0 THEN
    CASE WHEN strpos(column_name, 'NoMGT') - 1 > 11
         THEN lower(substr(column_name, 11, strpos(column_name, 'NoMGT') - 1 - 11)) ELSE '' END
  ELSE lower(column_name) END AS short_name
FROM (DESCRIBE biomass_bands)
"""


def layer_safe_names(bio: DataFrame) -> DataFrame:
    """``position, raw_name, safe_name`` for every column of the layer table."""
    safe = db_safe_names(bio.columns)
    rows = [(i, c, s) for i, (c, s) in enumerate(zip(bio.columns, safe), start=1)]
    return bio.sparkSession.createDataFrame(rows, "position int, raw_name string, safe_name string")


def _crop_box_sql(box: tuple[float, float, float, float] = CROP_BOX, steps: int = 200) -> str:
    """The box's outline, densified and projected, and the cells whose squares meet its bounds."""
    lon0, lat0, lon1, lat1 = box
    fx, fy = albers_forward_sql("p.lon", "p.lat")
    outline = f"""
    SELECT {lon0} + ({lon1} - {lon0}) * k.range / {steps} AS lon, lat FROM range({steps + 1}) AS k, (VALUES ({lat0}), ({lat1})) AS v(lat)
    UNION ALL
    SELECT lon, {lat0} + ({lat1} - {lat0}) * k.range / {steps} AS lat FROM range({steps + 1}) AS k, (VALUES ({lon0}), ({lon1})) AS v(lon)
    UNION ALL
    SELECT -120.0 AS lon, lat FROM (VALUES ({lat0}), ({lat1})) AS v(lat) WHERE {lon0} < -120.0 AND -120.0 < {lon1}
    """
    return f"""
    WITH b AS (
      SELECT MIN({fx}) AS xmin, MAX({fx}) AS xmax, MIN({fy}) AS ymin, MAX({fy}) AS ymax
      FROM ({outline}) AS p CROSS JOIN ({ALBERS_CONSTANTS_SQL}) AS k
    ),
    g AS (SELECT * FROM raster_grids WHERE grid_name = 'fl_ele_30m')
    SELECT DISTINCT t.col, t.row, t.elevation_m, t.fcid
    FROM terrain_cells AS t CROSS JOIN b CROSS JOIN g
    WHERE g.x0 + (t.col + 1) * g.dx >= b.xmin AND g.x0 + t.col * g.dx <= b.xmax
      AND g.y0 - t.row * g.dy >= b.ymin AND g.y0 - (t.row + 1) * g.dy <= b.ymax
    """


CROP_TO_EXTENT_SQL = _crop_box_sql()
