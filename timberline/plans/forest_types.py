"""Forest-type maps: label lookups, the regional mosaic and its checks.

Three regional maps label forest cells with regional codes.  The mosaic takes,
per forest cell, the label of the first map that covers it (north, south,
north interior) and labels forest cells no map covers ``other``.  Every step
is an aggregation or equi-join on the cell key; the code tables are small and
broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timberline.functions import forest
from timberline.functions.projection_sql import albers_inverse_sql
from timberline.operators.regions import connected_regions
from timberline.plans.stages import Inputs, forest_cells, forest_type_mosaic, labels_table, with_centre_lonlat


def classify_forest(labels: DataFrame) -> DataFrame:
    """Each code-table row with its forest class (pine, mixed_conifer, other)."""
    return labels.select(
        "map_name", "value", "regional_d", forest.classify_code(F.col("regional_d")).alias("forest_class")
    )


def forest_type_masks(labels: DataFrame) -> DataFrame:
    """Rows of the pine mask, the mixed-conifer mask and the rest, each labelled.

    A null code belongs to both masks, as in the original mask definitions, so
    it appears twice; every other row appears once.
    """
    rd = F.col("regional_d")
    in_pine = rd.isNull() | rd.isin(*forest.PINE_CODES)
    in_mixed = rd.isNull() | rd.isin(*forest.MIXED_CONIFER_CODES)
    tags = F.array_compact(
        F.array(
            F.when(in_pine, F.lit(forest.PINE)),
            F.when(in_mixed, F.lit(forest.MIXED_CONIFER)),
            F.when(~in_pine & ~in_mixed, F.lit(forest.OTHER)),
        )
    )
    return labels.select("map_name", "value", "regional_d", F.explode(tags).alias("forest_type"))


def lookup_regional_labels(inp: Inputs) -> DataFrame:
    """Every regional map cell with its label; null codes are ``other``."""
    cells = inp.table("regional_forest_cells")
    labels = labels_table(inp)
    j = cells.join(
        labels.withColumnRenamed("map_name", "__lmap"),
        (cells["map_name"] == F.col("__lmap")) & (cells["code"] == F.col("value")),
        "left",
    )
    return j.select(
        "map_name",
        "col",
        "row",
        "code",
        F.when(F.col("code").isNull(), F.lit(forest.OTHER)).otherwise(F.col("regional_d")).alias("label"),
    )


def mosaic_with_coords(inp: Inputs) -> DataFrame:
    """The forest-type mosaic with centre longitude/latitude ``xi, yi``."""
    m = forest_type_mosaic(inp)
    m = with_centre_lonlat(m, inp.grid, "xi", "yi")
    return m.select("col", "row", "xi", "yi", "REGIONAL_D")


def coverage_flags(inp: Inputs) -> DataFrame:
    """Per forest cell, ``uncovered`` = 1 when no regional map has a code there."""
    cells = forest_cells(inp.table("terrain_cells")).select("col", "row")
    covered = (
        inp.table("regional_forest_cells")
        .where(F.col("code").isNotNull())
        .groupBy("col", "row")
        .agg(F.lit(1).alias("__c"))
    )
    return cells.join(covered, ["col", "row"], "left").select(
        "col", "row", F.when(F.col("__c").isNull(), 1).otherwise(0).cast("int").alias("uncovered")
    )


def forest_stands(inp: Inputs) -> DataFrame:
    """``col, row, forest_class, cells, hectares`` of each connected stand in the mosaic, at its first cell."""
    mosaic = forest_type_mosaic(inp).select("col", "row", forest.classify_code(F.col("REGIONAL_D")).alias("forest_class"))
    return connected_regions(mosaic, "forest_class").withColumn("hectares", F.col("cells") * F.lit(0.09))


def mosaic_overlap_report(inp: Inputs) -> DataFrame:
    """Shared covered forest cells and label disagreements per pair of regional maps.

    Each cell's three map labels are gathered in one aggregation on the cell
    key, then every pair is scored from that row; no self-join is needed.
    """
    cells = forest_cells(inp.table("terrain_cells")).select("col", "row")
    labels = labels_table(inp).withColumnRenamed("map_name", "__lmap")
    reg = inp.table("regional_forest_cells").where(F.col("code").isNotNull())
    reg = reg.join(labels, (reg["map_name"] == F.col("__lmap")) & (reg["code"] == F.col("value")), "left")
    per_cell = reg.groupBy("col", "row").agg(
        *[
            F.max(F.when(F.col("map_name") == m, F.struct(F.col("regional_d").alias("label")))).alias(m)
            for m in forest.MAP_PRIORITY
        ]
    )
    per_cell = per_cell.join(cells, ["col", "row"], "left_semi")
    pairs = []
    maps = list(forest.MAP_PRIORITY)
    for i, a in enumerate(maps):
        for b in maps[i + 1:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            differ = both & ~F.col(f"{a}.label").eqNullSafe(F.col(f"{b}.label"))
            pairs.append(F.struct(F.lit(a).alias("map_a"), F.lit(b).alias("map_b"), both.alias("both"), differ.alias("differ")))
    exploded = per_cell.select(F.explode(F.array(*pairs)).alias("p")).where("p.both")
    return exploded.groupBy("p.map_a", "p.map_b").agg(
        F.count(F.lit(1)).alias("shared_cells"), F.sum(F.col("p.differ").cast("long")).alias("differing")
    )


# Reference SQL of the jobs above, over the input tables registered by name.

CLASSIFY_FOREST_SQL = """
SELECT map_name, value, regional_d,
  CASE WHEN regional_d IN ('EP', 'JP', 'KP', 'LP', 'PP', 'PD', 'PL', 'WW', 'WB', 'PW') THEN 'pine'
       WHEN regional_d IN ('MB', 'MD', 'MF', 'MH', 'MP', 'RF', 'WF') THEN 'mixed_conifer'
       ELSE 'other' END AS forest_class
FROM forest_code_labels
"""

FOREST_TYPE_MASKS_SQL = """
SELECT map_name, value, regional_d, 'pine' AS forest_type FROM forest_code_labels
WHERE regional_d IS NULL OR regional_d IN ('EP', 'JP', 'KP', 'LP', 'PP', 'PD', 'PL', 'WW', 'WB', 'PW')
UNION ALL
SELECT map_name, value, regional_d, 'mixed_conifer' AS forest_type FROM forest_code_labels
WHERE regional_d IS NULL OR regional_d IN ('MB', 'MD', 'MF', 'MH', 'MP', 'RF', 'WF')
UNION ALL
SELECT map_name, value, regional_d, 'other' AS forest_type FROM forest_code_labels
WHERE regional_d NOT IN ('EP', 'JP', 'KP', 'LP', 'PP', 'PD', 'PL', 'WW', 'WB', 'PW',
                         'MB', 'MD', 'MF', 'MH', 'MP', 'RF', 'WF')
"""

LOOKUP_REGIONAL_LABELS_SQL = """
SELECT c.map_name, c.col, c.row, c.code,
  CASE WHEN c.code IS NULL THEN 'other' ELSE l.regional_d END AS label
FROM regional_forest_cells AS c
LEFT JOIN forest_code_labels AS l ON l.map_name = c.map_name AND l.value = c.code
"""

RASTER_EQUAL_COVERAGE_SQL = """
WITH forest AS (SELECT DISTINCT col, row FROM terrain_cells WHERE elevation_m IS NOT NULL),
covered AS (SELECT DISTINCT col, row FROM regional_forest_cells WHERE code IS NOT NULL)
SELECT f.col, f.row, CAST(CASE WHEN c.col IS NULL THEN 1 ELSE 0 END AS INTEGER) AS uncovered
FROM forest AS f LEFT JOIN covered AS c ON c.col = f.col AND c.row = f.row
"""

MOSAIC_OVERLAP_REPORT_SQL = """
WITH forest AS (SELECT DISTINCT col, row FROM terrain_cells WHERE elevation_m IS NOT NULL),
lab AS (
  SELECT r.map_name, r.col, r.row, l.regional_d AS label
  FROM regional_forest_cells AS r
  JOIN forest AS f ON f.col = r.col AND f.row = r.row
  LEFT JOIN forest_code_labels AS l ON l.map_name = r.map_name AND l.value = r.code
  WHERE r.code IS NOT NULL
),
pairs AS (SELECT * FROM (VALUES ('north', 'south'), ('north', 'north_interior'), ('south', 'north_interior')) AS p(a, b))
SELECT p.a AS map_a, p.b AS map_b, COUNT(*) AS shared_cells,
       SUM(CASE WHEN x.label IS NOT DISTINCT FROM y.label THEN 0 ELSE 1 END) AS differing
FROM pairs AS p
JOIN lab AS x ON x.map_name = p.a
JOIN lab AS y ON y.map_name = p.b AND y.col = x.col AND y.row = x.row
GROUP BY p.a, p.b
"""

# the mosaic label per forest cell, before coordinates
MOSAIC_LABELS_SQL = """
WITH forest AS (SELECT DISTINCT col, row FROM terrain_cells WHERE elevation_m IS NOT NULL),
first_map AS (
  SELECT col, row, map_name, code FROM (
    SELECT col, row, map_name, code,
      row_number() OVER (PARTITION BY col, row ORDER BY
        CASE map_name WHEN 'north' THEN 1 WHEN 'south' THEN 2 WHEN 'north_interior' THEN 3 ELSE 4 END) AS k
    FROM regional_forest_cells WHERE code IS NOT NULL
  ) WHERE k = 1
)
SELECT f.col, f.row,
  CASE WHEN m.col IS NULL THEN 'other' ELSE l.regional_d END AS REGIONAL_D
FROM forest AS f
LEFT JOIN first_map AS m ON m.col = f.col AND m.row = f.row
LEFT JOIN forest_code_labels AS l ON l.map_name = m.map_name AND l.value = m.code
WHERE m.col IS NULL OR l.regional_d IS NOT NULL
"""

FOREST_TYPE_MOSAIC_SQL = (
    "SELECT col, row, lng AS xi, lat AS yi, REGIONAL_D FROM ("
    + albers_inverse_sql(
        f"""
        SELECT m.col, m.row, m.REGIONAL_D, g.x0 + (m.col + 0.5) * g.dx AS x, g.y0 - (m.row + 0.5) * g.dy AS y
        FROM ({MOSAIC_LABELS_SQL}) AS m
        CROSS JOIN (SELECT * FROM raster_grids WHERE grid_name = 'fl_ele_30m') AS g
        """,
        "x",
        "y",
        "col, row, REGIONAL_D",
    )
    + ")"
)
