"""Where biomass is concentrated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timberline.operators.windows import TILE, window_sums
from timberline.plans.stages import Inputs, forest_cells
from timberline.session import work_root

BAND = "TotalG7v2_Stem9PlusBiomass_NoMGT_2016"
#: Cells to each side, about 1 km.
REACH = 33


def hotspots(pixels: DataFrame, value: str, reach: int = REACH, tile: int = TILE) -> DataFrame:
    """``col, row, near_pixels, near_mean, z_score`` (Getis-Ord Gi*) for each cell.

    ``pixels`` is distinct on ``(col, row)``, without null values. The score is null where all pixels are near, or
    all values equal. Windows sum the distances from the mean, so large values cost no precision.
    """
    work_root(pixels.sparkSession)
    pixels = pixels.select("col", "row", F.col(value).alias("v")).checkpoint()
    n, mean, spread = pixels.agg(F.count("*"), F.coalesce(F.avg("v"), F.lit(0.0)), F.coalesce(F.stddev_pop("v"), F.lit(0.0))).first()
    sums = window_sums(pixels.select("col", "row", (F.col("v") - mean).alias("above")), "above", reach, tile)
    width = spread * F.sqrt(F.col("near").cast("double") * (n - F.col("near")) / max(n - 1, 1))
    return sums.select(
        "col",
        "row",
        F.col("near").alias("near_pixels"),
        (F.col("total") / F.col("near") + mean).alias("near_mean"),
        F.when(width > 0, F.col("total") / width).alias("z_score"),
    )


def biomass_hotspots(inp: Inputs, reach: int = REACH) -> DataFrame:
    """How far the large-stem biomass around each forest pixel exceeds the mean of all."""
    stems = inp.table("biomass_bands").select("col", "row", BAND).where(F.col(BAND).isNotNull())
    return hotspots(forest_cells(inp.table("terrain_cells")).join(stems, ["col", "row"]), BAND, reach)


BIOMASS_HOTSPOTS_SQL = f"""
WITH p AS (
  SELECT t.col, t.row, b.{BAND} AS v
  FROM (SELECT DISTINCT col, row FROM terrain_cells WHERE elevation_m IS NOT NULL) AS t
  JOIN biomass_bands AS b ON b.col = t.col AND b.row = t.row WHERE b.{BAND} IS NOT NULL
),
k AS (SELECT COUNT(*) AS n, AVG(v) AS m, stddev_pop(v) AS s FROM p),
w AS (
  SELECT a.col, a.row, COUNT(*) AS near_pixels, AVG(b.v) AS near_mean, SUM(b.v) AS total
  FROM p AS a JOIN p AS b ON abs(a.col - b.col) <= {REACH} AND abs(a.row - b.row) <= {REACH} GROUP BY a.col, a.row
)
SELECT col, row, near_pixels, near_mean, CASE WHEN n > near_pixels AND s > 0 THEN
  (total - near_pixels * m) / (s * sqrt((CAST(n AS DOUBLE) * near_pixels - near_pixels * near_pixels) / (n - 1))) END AS z_score
FROM w CROSS JOIN k
"""
