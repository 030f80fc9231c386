"""Per-pixel tables: elevation, county, cluster, land use, hazard, biomass layers, forest type.

Every table here is keyed by the cell ``(col, row)``.  Polygon attributes are
attached in one cover join per table (see :func:`attach_cover`), biomass and
forest type by equi-joins on the cell key, and centre coordinates are computed
once from the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timberline.functions import forest
from timberline.functions.names import short_band_name
from timberline.functions.projection_sql import albers_inverse_sql
from timberline.plans.boundaries import polygon_owner_sql
from timberline.plans.clusters import CLUSTER_INSIDE_SQL
from timberline.operators.spatial import CoverLayer, attach_cover
from timberline.plans.stages import (
    Inputs,
    band_columns,
    bands_of,
    boundary_runs,
    all_cluster_runs,
    cluster_table,
    cover_cells,
    forest_cells,
    first_map_labels,
    mosaic_label,
    null_bands_map,
    with_centre_lonlat,
)

YEAR = "2016"

# acres in one 30 m cell, as SQL text
CELL_ACRES_TEXT = repr(900.0 / forest.SQUARE_METRES_PER_ACRE)

PIXEL_BIOMASS_COLUMNS = ["col", "row", "elevation", "county_name", "bands", "site_class", "lng", "lat"]
PIXEL_CLUSTER_COLUMNS = [
    "col", "row", "elevation", "county_name", "cluster_no", "land_use", "haz_class", "lng", "lat",
]
REGIONAL_COLUMNS = [
    "col", "row", "elevation", "county_name", "cluster_no", "land_use", "haz_class",
    "bands", "site_class", "lng", "lat", "reg_d", "year",
]


def county_forest_cells(inp: Inputs, with_cluster: bool = False) -> DataFrame:
    """Forest cells inside a county (highest fid wins), optionally with their cluster.

    Returns ``col, row, elevation, county_name`` and, with ``with_cluster``,
    ``cluster_no, land_use, haz_class`` of the highest-numbered covering
    cluster (null when none).  One cover join serves both layers.
    """
    cells = cover_cells(inp.table("terrain_cells"), "elevation_m", forest_only=True).withColumnRenamed(
        "elevation_m", "elevation"
    )
    layers = [CoverLayer("county", boundary_runs(inp, "county"), "fid", {"county_name": "name", "__county_fid": "fid"})]
    if with_cluster:
        layers.append(
            CoverLayer(
                "cluster",
                all_cluster_runs(inp),
                "cluster_no",
                {"cluster_no": "cluster_no", "land_use": "own_group", "haz_class": "haz_code"},
            )
        )
    out = attach_cover(cells, layers)
    return out.where(F.col("__county_fid").isNotNull()).drop("__county_fid")


def pixel_biomass_table(inp: Inputs) -> DataFrame:
    """Elevation, county, the 60 biomass layers as a map and site class per forest pixel in a county."""
    base = county_forest_cells(inp)
    biomass = inp.table("biomass_bands")
    out = base.join(biomass, ["col", "row"], "left").select(
        *base.columns, bands_of(biomass).alias("bands"), F.col("Fl_sit").alias("site_class")
    )
    return with_centre_lonlat(out, inp.grid).select(*PIXEL_BIOMASS_COLUMNS)


def pixel_cluster_attributes(inp: Inputs) -> DataFrame:
    """Cluster, land use and hazard of every forest pixel in a county and a cluster; no nulls."""
    base = county_forest_cells(inp, with_cluster=True)
    base = base.dropna(subset=["elevation", "county_name", "cluster_no", "land_use", "haz_class"])
    return with_centre_lonlat(base, inp.grid).select(*PIXEL_CLUSTER_COLUMNS)


def regional_pixel_table(inp: Inputs, order: Sequence | None = None) -> DataFrame:
    """Per clustered pixel: attributes, biomass map (nulls as 0), site class, forest type, year.

    The three per-pixel inputs describe the same cells, so they are joined on
    the cell key; their rounded centre coordinates are distinct per cell, which
    makes this the same match as a join on rounded longitude/latitude.  A
    covered pixel whose first map has no label gets a null ``reg_d``, as it
    has no mosaic row.  A
    clustered pixel always lies in the biomass pixel table, whose nulls are
    zeros here: a cell without a biomass row gets all 60 layers and the site
    class as 0.  With ``order`` the rows are sorted before their biomass
    becomes a map, so the sort moves plain numbers and not 60 names a row.
    """
    base = county_forest_cells(inp, with_cluster=True).dropna(
        subset=["elevation", "county_name", "cluster_no", "land_use", "haz_class"]
    )
    biomass = inp.table("biomass_bands")
    out = base.join(biomass, ["col", "row"], "left")
    # every pixel here is a forest cell, so its mosaic label follows from the
    # first covering map alone: no second pass over the terrain table
    first = first_map_labels(inp).withColumn("__covered", F.lit(True))
    out = out.join(first, ["col", "row"], "left")
    if order:
        out = out.orderBy(*order)
    out = out.select(
        *base.columns,
        bands_of(biomass, fill=0.0).alias("bands"),
        F.coalesce(F.col("Fl_sit"), F.lit(0)).alias("site_class"),
        mosaic_label(F.col("__label")).alias("reg_d"),
        F.lit(YEAR).alias("year"),
    )
    return with_centre_lonlat(out, inp.grid).select(*REGIONAL_COLUMNS)


def select_counties(df: DataFrame, counties: Sequence[str] | None) -> DataFrame:
    """Keep the rows of the named counties (exact match); ``None`` keeps all."""
    if counties is None:
        return df
    return df.where(F.col("county_name").isin(*counties))


def zero_filled(df: DataFrame, biomass: DataFrame) -> DataFrame:
    """Null numbers become 0, a null bands map becomes all-zero, text stays null."""
    numeric = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "integer", "long")]
    out = df.fillna(0, subset=numeric)
    zero_map = null_bands_map(biomass, 0.0)
    return out.withColumn(
        "bands",
        F.when(F.col("bands").isNull(), zero_map).otherwise(
            F.transform_values("bands", lambda k, v: F.coalesce(v, F.lit(0.0)))
        ),
    )


def uncounted_forest_cells(inp: Inputs) -> DataFrame:
    """Forest pixels in no county: ``col, row, lng, lat``."""
    cells = cover_cells(inp.table("terrain_cells"), forest_only=True)
    cov = attach_cover(cells, [CoverLayer("county", boundary_runs(inp, "county"), "fid", {"__fid": "fid"})])
    return with_centre_lonlat(cov.where(F.col("__fid").isNull()).select("col", "row"), inp.grid)


def short_band_names(inp: Inputs) -> list[str]:
    return [short_band_name(b) for b in band_columns(inp.table("biomass_bands"))]


# Reference SQL of the pixel jobs that return no map, over the input tables registered by name.

_COUNTY_CELLS = f"""
WITH f AS (SELECT DISTINCT col, row, elevation_m FROM terrain_cells WHERE elevation_m IS NOT NULL),
o AS ({polygon_owner_sql("SELECT col, row FROM f", "county")})
SELECT f.col, f.row, f.elevation_m AS elevation, b.name AS county_name
FROM f JOIN o ON o.col = f.col AND o.row = f.row JOIN boundary_polygons AS b ON b.fid = o.fid
"""

PIXEL_CLUSTER_ATTRIBUTES_SQL = albers_inverse_sql(
    f"""
    WITH p AS ({_COUNTY_CELLS}),
    k AS (SELECT col, row, MAX(cluster_no) AS cluster_no FROM ({CLUSTER_INSIDE_SQL.format(cells="SELECT col, row FROM p")}) GROUP BY col, row),
    cl AS (SELECT DISTINCT cluster_no, own_group, haz_code FROM harvest_clusters)
    SELECT p.col, p.row, p.elevation, p.county_name, k.cluster_no, cl.own_group AS land_use, cl.haz_code AS haz_class,
           g.x0 + (p.col + 0.5) * g.dx AS x, g.y0 - (p.row + 0.5) * g.dy AS y
    FROM p JOIN k ON k.col = p.col AND k.row = p.row JOIN cl ON cl.cluster_no = k.cluster_no
    CROSS JOIN (SELECT * FROM raster_grids WHERE grid_name = 'fl_ele_30m') AS g
    WHERE cl.own_group IS NOT NULL AND cl.haz_code IS NOT NULL
    """,
    "x",
    "y",
    "col, row, elevation, county_name, cluster_no, land_use, haz_class",
)

_SHORT = (
    "CASE WHEN strpos(band, 'NoMGT') > 12 THEN lower(substr(band, 11, strpos(band, 'NoMGT') - 12)) "
    "WHEN strpos(band, 'NoMGT') > 0 THEN '' ELSE lower(band) END"
)

BIOMASS_TOTALS_BY_COUNTY_SQL = f"""
WITH p AS ({_COUNTY_CELLS}),
u AS (
  SELECT col, row, band, v FROM (SELECT * EXCLUDE (Fl_sit) FROM biomass_bands)
  UNPIVOT INCLUDE NULLS (v FOR band IN (COLUMNS(* EXCLUDE (col, row))))
),
bands AS (SELECT DISTINCT band FROM u),
agg AS (
  SELECT p.county_name, u.band, COUNT(u.v) AS cells, AVG(u.v) AS mean, SUM(u.v) * {CELL_ACRES_TEXT} AS total
  FROM p JOIN u ON u.col = p.col AND u.row = p.row GROUP BY p.county_name, u.band
)
SELECT c.county_name, {_SHORT.replace("band", "b.band")} AS band, COALESCE(a.cells, 0) AS cells, a.mean, a.total
FROM (SELECT DISTINCT county_name FROM p) AS c CROSS JOIN bands AS b
LEFT JOIN agg AS a ON a.county_name = c.county_name AND a.band = b.band
"""

ELEVATION_BAND_BIOMASS_SQL = f"""
SELECT CAST(floor(p.elevation / 500) * 500 AS INTEGER) AS band_m, COUNT(*) AS cells,
       AVG(b."TotalG7v2_Stem9PlusBiomass_NoMGT_2016") AS stem9plusbiomass,
       AVG(b."TotalG7v2_BranchBiomass_NoMGT_2016") AS branchbiomass
FROM ({_COUNTY_CELLS}) AS p LEFT JOIN biomass_bands AS b ON b.col = p.col AND b.row = p.row
GROUP BY 1
"""

SITE_CLASS_DISTRIBUTION_BY_COUNTY_SQL = f"""
SELECT p.county_name, b.Fl_sit AS site_class, COUNT(*) AS cells
FROM ({_COUNTY_CELLS}) AS p LEFT JOIN biomass_bands AS b ON b.col = p.col AND b.row = p.row
GROUP BY 1, 2
"""
