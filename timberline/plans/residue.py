"""Harvest residue per cluster and treatment.

The residue table gives tons per acre of five residue components for each
forest class and treatment.  A cluster's residue under a treatment is the mean
over its pixels, where a pixel without a class (or an empty cluster's single
placeholder pixel) counts as zero under every treatment, and a pixel whose
class has no residue row for that treatment leaves that treatment's mean.

Plan shape: pixels are first counted per ``(cluster, class)``; only those
counts meet the (bounded, broadcast) residue table, so the 13-fold treatment
fan-out multiplies class counts instead of pixels, and each mean is a
count-weighted sum.  A null measure anywhere in a group nulls that measure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timberline.functions import forest
from timberline.functions.measures import is_decimal, is_missing, parse_measure
from timberline.operators.spatial import CoverLayer, attach_cover, covered_cells
from timberline.operators.table import all_zero_or_null, bounded_broadcast
from timberline.plans.boundaries import polygon_owner_sql
from timberline.plans.clusters import CLUSTER_CELLS_SQL, CLUSTER_CENTROIDS_SQL
from timberline.plans.forest_types import MOSAIC_LABELS_SQL
from timberline.plans.stages import (
    Inputs,
    all_cluster_runs,
    boundary_runs,
    centroid_attributes,
    centroid_cells,
    class_counts,
    cluster_centroids,
    cover_cells,
)

MEASURES = list(forest.MEASURES)
CELL_ACRES = 900.0 / forest.SQUARE_METRES_PER_ACRE
RESULT_COLUMNS = ["cluster_no", "lng", "lat", "treat_name", *MEASURES]


def residue_rates_clean(rates: DataFrame) -> DataFrame:
    """Typed residue table plus a zero row per treatment for the no-data class.

    Measures are trimmed text read as decimals (anything else is null); the
    CSV row-name column is dropped and identical rows collapse.
    """
    typed = rates.select(
        F.col("FCID2018").cast("int").alias("FCID2018"),
        *[parse_measure(F.col(m)).alias(m) for m in MEASURES],
        F.col("treat_name"),
    ).distinct()
    spark = rates.sparkSession
    nodata = spark.createDataFrame(
        [(forest.NODATA_CLASS, *([0.0] * len(MEASURES)), t) for t in forest.TREATMENTS],
        "FCID2018 int, " + ", ".join(f"{m} double" for m in MEASURES) + ", treat_name string",
    )
    return typed.unionByName(nodata)


def residue_rates_validation(rates: DataFrame) -> DataFrame:
    """Rows of the residue CSV that fail a check: ``row_name, reason``.

    Reasons: ``bad_number`` (a measure that is neither empty, NA nor a
    decimal), ``missing`` (an empty or NA measure), ``unknown_treatment`` and
    ``repeated`` (an earlier row, by numeric row name, has the same class and
    treatment).
    """
    bad = F.lit(False)
    missing = F.lit(False)
    for m in MEASURES:
        c = F.col(m)
        bad = bad | (~is_missing(c) & ~is_decimal(c))
        missing = missing | is_missing(c)
    order = F.col("row_name").try_cast("long")
    first = rates.groupBy("FCID2018", "treat_name").agg(
        F.min_by(F.col("row_name"), F.struct(order, F.col("row_name"))).alias("__first")
    )
    flagged = rates.join(first, ["FCID2018", "treat_name"], "left").select(
        "row_name",
        F.array_compact(
            F.array(
                F.when(bad, F.lit("bad_number")),
                F.when(missing, F.lit("missing")),
                F.when(~F.col("treat_name").isin(*forest.TREATMENTS) | F.col("treat_name").isNull(), F.lit("unknown_treatment")),
                F.when(F.col("row_name") != F.col("__first"), F.lit("repeated")),
            )
        ).alias("__reasons"),
    )
    return flagged.select("row_name", F.explode("__reasons").alias("reason"))


def residue_means(
    pixels: DataFrame, cents: DataFrame, residue: DataFrame, raw_rates: DataFrame | None = None
) -> DataFrame:
    """Mean residue per cluster and treatment, all-zero rows included.

    ``pixels``: ``cluster_no, fcid`` rows (no-data as the no-data class);
    ``cents``: ``cluster_no, lng, lat``; ``residue``: the clean residue table,
    made from ``raw_rates`` when given (whose row count then bounds it).
    """
    counts = pixels.groupBy("cluster_no", "fcid").agg(F.count(F.lit(1)).alias("n"))
    return residue_means_of_counts(counts, cents, residue, raw_rates)


def residue_means_of_counts(
    counts: DataFrame, cents: DataFrame, residue: DataFrame, raw_rates: DataFrame | None = None
) -> DataFrame:
    """:func:`residue_means` from pixels already counted as ``cluster_no, fcid, n``."""
    counts = counts.select("cluster_no", "fcid", F.col("n").alias("__n"))
    res = bounded_broadcast(residue, bound_by=raw_rates, extra_rows=len(forest.TREATMENTS))
    paired = counts.join(res, counts["fcid"] == res["FCID2018"])
    aggs = [F.sum("__n").alias("__total")]
    for m in MEASURES:
        aggs.append(F.sum(F.col("__n") * F.col(m)).alias(f"__s_{m}"))
        aggs.append(F.max(F.col(m).isNull().cast("int")).alias(f"__null_{m}"))
    means = paired.groupBy("cluster_no", "treat_name").agg(*aggs)
    means = means.select(
        "cluster_no",
        "treat_name",
        *[
            F.when(F.col(f"__null_{m}") == 0, F.col(f"__s_{m}") / F.col("__total")).alias(m)
            for m in MEASURES
        ],
    )
    return means.join(cents.select("cluster_no", "lng", "lat"), "cluster_no").select(*RESULT_COLUMNS)


def cluster_residue(inp: Inputs) -> DataFrame:
    """Mean residue per cluster and treatment before attributes and filters."""
    raw = inp.table("residue_rates")
    return residue_means_of_counts(class_counts(inp), cluster_centroids(inp), residue_rates_clean(raw), raw)


def with_centroid_attributes(inp: Inputs, means: DataFrame, cents: DataFrame | None = None) -> DataFrame:
    """Add County, Hazard_Class, Land_Ownership, Forest_type and Elevation_m at each centroid cell."""
    if cents is None:
        cents = cluster_centroids(inp)
    cells = centroid_cells(cents, inp.grid).select("cluster_no", "col", "row")
    attrs = centroid_attributes(inp, cells)
    per_cluster = cells.join(attrs, ["col", "row"], "left").drop("col", "row")
    return means.join(per_cluster, "cluster_no", "left")


def finish_residue(df: DataFrame) -> DataFrame:
    """Drop all-zero rows and number treatments alphabetically."""
    return df.where(~all_zero_or_null(MEASURES)).withColumn(
        "treatmentid", forest.treatment_id(F.col("treat_name")).cast("int")
    )


RESIDUE_TABLE_COLUMNS = [
    *RESULT_COLUMNS,
    "County",
    "Hazard_Class",
    "Land_Ownership",
    "Forest_type",
    "treatmentid",
]


def residue_by_treatment(inp: Inputs) -> DataFrame:
    """Residue per cluster and treatment with centroid attributes, zero rows dropped."""
    df = with_centroid_attributes(inp, cluster_residue(inp))
    return finish_residue(df).select(*RESIDUE_TABLE_COLUMNS)


def residue_with_elevation(inp: Inputs, combined: DataFrame) -> DataFrame:
    """Combined batch means enriched with centroid attributes and elevation."""
    df = with_centroid_attributes(inp, combined)
    return finish_residue(df).select(*RESIDUE_TABLE_COLUMNS, "Elevation_m")


def treatment_rates(rates: DataFrame) -> DataFrame:
    """``fcid, treat_name, per_acre``: tons of all five components, one row per class and treatment.

    Each measure is the mean of its readable values over repeated rows, 0 without any.
    """
    typed = rates.select(F.col("FCID2018").alias("fcid"), "treat_name", *[parse_measure(F.col(m)).alias(m) for m in MEASURES])
    per_acre = sum(F.coalesce(F.avg(m), F.lit(0.0)) for m in MEASURES)
    return typed.groupBy("fcid", "treat_name").agg(per_acre.alias("per_acre"))


def supply_by_hazard(inp: Inputs) -> DataFrame:
    """Counted pixels and tons per hazard class of the cluster and treatment.

    A pixel counts once for each treatment that its class has, a pixel without a class for all of them, with no tons.
    """
    raw = inp.table("residue_rates")
    bare = [(forest.NODATA_CLASS, name, 0.0) for name in forest.TREATMENTS]
    rates = treatment_rates(raw).unionByName(inp.spark.createDataFrame(bare, "fcid int, treat_name string, per_acre double"))
    joined = class_counts(inp).join(bounded_broadcast(rates, bound_by=raw, extra_rows=len(bare)), "fcid")
    return joined.groupBy("haz_code", "treat_name").agg(
        F.sum("n").alias("pixels"), (F.sum(F.col("n") * F.col("per_acre")) * CELL_ACRES).alias("tons")
    )


def county_treatment_totals(inp: Inputs) -> DataFrame:
    """Tons per county and treatment over all cells that lie in a cluster, each cell counted once.

    Cells are reduced to counts per county and class before they meet the treatments. Cells outside all
    counties form a group with a null name.
    """
    cells = attach_cover(
        cover_cells(inp.table("terrain_cells"), "fcid"),
        [
            CoverLayer("cluster", all_cluster_runs(inp), "cluster_no", {"cluster": "cluster_no"}),
            CoverLayer("county", boundary_runs(inp, "county"), "fid", {"county_name": "name"}),
        ],
    )
    counts = cells.where("cluster is not null").groupBy("county_name", "fcid").agg(F.count(F.lit(1)).alias("n"))
    raw = inp.table("residue_rates")
    rates = bounded_broadcast(treatment_rates(raw), bound_by=raw)
    names = F.array(*[F.lit(r["treat_name"]) for r in raw.select("treat_name").distinct().collect()])
    spread = counts.select("county_name", "fcid", "n", F.explode(names.cast("array<string>")).alias("treat_name"))
    paired = spread.join(rates, ["fcid", "treat_name"], "left")
    return paired.groupBy("county_name", "treat_name").agg(
        F.sum("n").alias("pixels"),
        F.sum(F.when(F.col("fcid").isNotNull() & F.col("per_acre").isNull(), F.col("n")).otherwise(0)).alias("unrated"),
        (F.sum(F.col("n") * F.coalesce("per_acre", F.lit(0.0))) * CELL_ACRES).alias("tons"),
    )


def ranked_supply(found: DataFrame, range_rows: int = 500_000) -> DataFrame:
    """Adds each cluster's rank and running total of tons within its treatment, by falling tons per hectare.

    Rows are ranked inside ranges of tons per hectare of about ``range_rows``, which are offset by the rows
    and tons of the ranges before them (a table with one row per range and treatment). Equal values share a range.
    """
    ranges = -(-found.count() // range_rows)
    shares = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(found.approxQuantile("tons_per_hectare", shares, min(0.001, 0.1 / ranges)))) if shares else []
    known = F.array(*[F.lit(b) for b in bounds]).cast("array<double>")
    found = found.withColumn("__range", F.size(F.filter(known, lambda b: b > F.col("tons_per_hectare"))))
    sizes = found.groupBy("treat_name", "__range").agg(F.count(F.lit(1)).alias("__n"), F.sum("tons").alias("__sum"))
    before = Window.partitionBy("treat_name").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "treat_name",
        "__range",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__rows"),
        F.coalesce(F.sum("__sum").over(before), F.lit(0.0)).alias("__tons"),
    )
    order = Window.partitionBy("treat_name", "__range").orderBy(F.col("tons_per_hectare").desc(), "cluster_no")
    ranked = found.withColumns(
        {
            "supply_rank": F.row_number().over(order).cast("long"),
            "cumulative_tons": F.sum("tons").over(order.rowsBetween(Window.unboundedPreceding, 0)),
        }
    )
    return ranked.join(F.broadcast(offsets), ["treat_name", "__range"]).select(
        *[c for c in found.columns if c != "__range"],
        (F.col("supply_rank") + F.col("__rows")).alias("supply_rank"),
        (F.col("cumulative_tons") + F.col("__tons")).alias("cumulative_tons"),
    )


def cluster_supply(inp: Inputs) -> DataFrame:
    """Tons, hectares and tons per hectare for each cluster and treatment that yields any.

    Cells without a class add area but no tons; cells whose class lacks the treatment add neither.
    """
    pairs = covered_cells(cover_cells(inp.table("terrain_cells"), "fcid"), all_cluster_runs(inp), ["cluster_no"])
    counts = pairs.groupBy("cluster_no", "fcid").agg(F.count(F.lit(1)).alias("n"))
    raw = inp.table("residue_rates")
    rated = counts.join(bounded_broadcast(treatment_rates(raw), bound_by=raw), "fcid")
    rated = rated.groupBy("cluster_no", "treat_name").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("per_acre")).alias("sum"))
    bare = counts.where("fcid is null").select("cluster_no", F.col("n").alias("bare"))
    tons, hectares = F.col("sum") * CELL_ACRES, (F.col("n") + F.coalesce("bare", F.lit(0))) * F.lit(0.09)
    return (
        rated.join(bare, "cluster_no", "left")
        .select("cluster_no", "treat_name", tons.alias("tons"), hectares.alias("hectares"))
        .where("tons != 0")
        .withColumn("tons_per_hectare", F.round(F.col("tons") / F.col("hectares"), 6))
    )


def supply_curve(inp: Inputs) -> DataFrame:
    """Supply of each cluster and treatment, ranked within the treatment by tons per hectare, with running totals.

    The table of clusters and treatments is written once, because its ranking reads it several times.
    """
    return ranked_supply(cluster_supply(inp).checkpoint())


def unmatched_forest_classes(terrain: DataFrame, rates: DataFrame) -> DataFrame:
    """Class ids of the raster that the residue table lacks, with their distinct-cell counts."""
    cells = terrain.select("col", "row", "fcid").dropDuplicates(["col", "row"]).where(F.col("fcid").isNotNull())
    counts = cells.groupBy("fcid").agg(F.count(F.lit(1)).alias("cells"))
    known = rates.select(F.col("FCID2018").alias("fcid")).distinct()
    return counts.join(known, "fcid", "left_anti")


# Reference SQL of the jobs above, over the input tables registered by name.

_TREATMENT_VALUES = ", ".join(f"('{t}')" for t in forest.TREATMENTS)
_TREATMENT_LIST = ", ".join(f"'{t}'" for t in forest.TREATMENTS)
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _parsed(c: str) -> str:
    t = _TRIM.format(c=c)
    return f"CASE WHEN regexp_full_match({t}, '{_DECIMAL}') THEN TRY_CAST({t} AS DOUBLE) END AS {c}"


_RATES_SQL = f"""
SELECT FCID2018 AS fcid, treat_name, {" + ".join(f"COALESCE(AVG({m}), 0)" for m in MEASURES)} AS per_acre
FROM (SELECT FCID2018, treat_name, {", ".join(_parsed(m) for m in MEASURES)} FROM residue_rates)
GROUP BY FCID2018, treat_name
"""

RESIDUE_RATES_CLEAN_SQL = f"""
SELECT DISTINCT CAST(FCID2018 AS INTEGER) AS FCID2018, {", ".join(_parsed(m) for m in MEASURES)}, treat_name
FROM residue_rates
UNION ALL
SELECT CAST({forest.NODATA_CLASS} AS INTEGER), {", ".join("0.0" for _ in MEASURES)}, t
FROM (VALUES {_TREATMENT_VALUES}) AS v(t)
"""

RESIDUE_RATES_VALIDATION_SQL = f"""
WITH t AS (
  SELECT row_name, FCID2018, treat_name,
    list_transform([{", ".join(MEASURES)}], lambda m: {_TRIM.format(c="m")}) AS ms
  FROM residue_rates
),
r AS (
  SELECT row_name,
    len(list_filter(ms, lambda m: m IS NOT NULL AND m NOT IN ('', 'NA') AND NOT regexp_full_match(m, '{_DECIMAL}'))) > 0
      AS bad,
    len(list_filter(ms, lambda m: m IS NULL OR m IN ('', 'NA'))) > 0 AS missing,
    treat_name IS NULL OR treat_name NOT IN ({_TREATMENT_LIST}) AS unknown,
    EXISTS (
      SELECT 1 FROM residue_rates AS o
      WHERE o.FCID2018 = t.FCID2018 AND o.treat_name = t.treat_name
        AND TRY_CAST(o.row_name AS BIGINT) < TRY_CAST(t.row_name AS BIGINT)
    ) AS repeated
  FROM t
)
SELECT row_name, 'bad_number' AS reason FROM r WHERE bad
UNION ALL SELECT row_name, 'missing' AS reason FROM r WHERE missing
UNION ALL SELECT row_name, 'unknown_treatment' AS reason FROM r WHERE unknown
UNION ALL SELECT row_name, 'repeated' AS reason FROM r WHERE repeated
"""

UNMATCHED_FOREST_CLASSES_SQL = """
SELECT fcid, COUNT(*) AS cells
FROM (SELECT DISTINCT col, row, fcid FROM terrain_cells WHERE fcid IS NOT NULL) AS c
WHERE NOT EXISTS (SELECT 1 FROM residue_rates AS r WHERE r.FCID2018 = c.fcid)
GROUP BY fcid
"""


def _residue_sql() -> dict[str, str]:
    """The residue chain's reference SQL, built on the cluster, boundary and mosaic SQL."""
    owner, cells, centroids, mosaic = polygon_owner_sql, CLUSTER_CELLS_SQL, CLUSTER_CENTROIDS_SQL, MOSAIC_LABELS_SQL
    means_cols = ", ".join(f"CASE WHEN COUNT({m}) = COUNT(*) THEN AVG({m}) END AS {m}" for m in MEASURES)
    means = f"""
    WITH px AS ({cells}), rates AS ({RESIDUE_RATES_CLEAN_SQL}),
    m AS (
      SELECT px.cluster_no, r.treat_name, {means_cols}
      FROM px JOIN rates AS r ON r.FCID2018 = px.fcid
      GROUP BY px.cluster_no, r.treat_name
    )
    SELECT m.cluster_no, c.lng, c.lat, m.treat_name, {", ".join(f"m.{x}" for x in MEASURES)}
    FROM m JOIN ({centroids}) AS c ON c.cluster_no = m.cluster_no
    """
    nonzero = " OR ".join(f"COALESCE({m}, 0) <> 0" for m in MEASURES)
    ids = " ".join(f"WHEN '{t}' THEN {i}" for i, t in enumerate(sorted(forest.TREATMENTS), start=1))
    at_centroid = f"""
    WITH g AS (SELECT * FROM raster_grids WHERE grid_name = 'fl_ele_30m'),
    cc AS (
      SELECT c.cluster_no, c.lng, c.lat,
        CAST(floor((c.x - g.x0) / g.dx) AS INTEGER) AS col, CAST(floor((g.y0 - c.y) / g.dy) AS INTEGER) AS row
      FROM ({centroids}) AS c CROSS JOIN g
      WHERE floor((c.x - g.x0) / g.dx) BETWEEN 0 AND g.ncol - 1 AND floor((g.y0 - c.y) / g.dy) BETWEEN 0 AND g.nrow - 1
    ),
    cells AS (SELECT DISTINCT col, row FROM cc),
    co AS ({owner("SELECT * FROM cells", "county")}),
    ha AS ({owner("SELECT * FROM cells", "fire_hazard")}),
    ow AS ({owner("SELECT * FROM cells", "ownership")}),
    terr AS (SELECT DISTINCT col, row, elevation_m FROM terrain_cells)
    SELECT cc.cluster_no, cc.lng, cc.lat, cb.name AS County, hb.code AS Hazard_Class, ob.name AS Land_Ownership,
           mo.REGIONAL_D AS Forest_type, t.elevation_m AS Elevation_m
    FROM cc
    LEFT JOIN co ON co.col = cc.col AND co.row = cc.row LEFT JOIN boundary_polygons AS cb ON cb.fid = co.fid
    LEFT JOIN ha ON ha.col = cc.col AND ha.row = cc.row LEFT JOIN boundary_polygons AS hb ON hb.fid = ha.fid
    LEFT JOIN ow ON ow.col = cc.col AND ow.row = cc.row LEFT JOIN boundary_polygons AS ob ON ob.fid = ow.fid
    LEFT JOIN ({mosaic}) AS mo ON mo.col = cc.col AND mo.row = cc.row
    LEFT JOIN terr AS t ON t.col = cc.col AND t.row = cc.row
    """
    table = f"""
    SELECT m.*, a.County, a.Hazard_Class, a.Land_Ownership, a.Forest_type,
           CAST(CASE m.treat_name {ids} END AS INTEGER) AS treatmentid, a.Elevation_m
    FROM ({means}) AS m LEFT JOIN ({at_centroid}) AS a ON a.cluster_no = m.cluster_no
    WHERE {nonzero}
    """
    by_treatment = f"SELECT * EXCLUDE (Elevation_m) FROM ({table})"
    avg_cols = ", ".join(f"AVG({m}) AS {m}" for m in MEASURES)
    total = " + ".join(f"COALESCE({m}, 0)" for m in MEASURES)
    acres = 900.0 / forest.SQUARE_METRES_PER_ACRE
    return {
        "means": means,
        "combined": f"SELECT * FROM ({means}) WHERE {nonzero}",
        "by_treatment": by_treatment,
        "with_elevation": table,
        "centroid_attributes": f"""
            SELECT DISTINCT c.lng, c.lat, a.County, a.Hazard_Class, a.Land_Ownership, a.Forest_type, a.Elevation_m
            FROM ({centroids}) AS c LEFT JOIN ({at_centroid}) AS a ON a.cluster_no = c.cluster_no
        """,
        "by_county": f"""
            SELECT County, treat_name, COUNT(*) AS clusters, {avg_cols} FROM ({by_treatment}) GROUP BY County, treat_name
        """,
        "by_forest_type": f"""
            SELECT Forest_type, treat_name, COUNT(*) AS clusters, {avg_cols}
            FROM ({by_treatment}) GROUP BY Forest_type, treat_name
        """,
        "best": f"""
            SELECT cluster_no, treat_name, treatmentid, total FROM (
              SELECT cluster_no, treat_name, treatmentid, {total} AS total,
                row_number() OVER (PARTITION BY cluster_no ORDER BY {total} DESC, treatmentid) AS k
              FROM ({by_treatment})
            ) WHERE k = 1
        """,
        "supply": f"""
            WITH px AS ({cells}),
            cl AS (SELECT DISTINCT cluster_no, haz_code FROM harvest_clusters),
            rates AS ({_RATES_SQL} UNION ALL SELECT {forest.NODATA_CLASS}, t, 0 FROM (VALUES {_TREATMENT_VALUES}) AS v(t))
            SELECT cl.haz_code, r.treat_name, COUNT(*) AS pixels, SUM(r.per_acre) * {acres!r} AS tons
            FROM px JOIN cl ON cl.cluster_no = px.cluster_no JOIN rates AS r ON r.fcid = px.fcid
            GROUP BY cl.haz_code, r.treat_name
        """,
        "profile": f"""
            SELECT 'clusters' AS stage, (SELECT COUNT(DISTINCT cluster_no) FROM harvest_clusters) AS rows
            UNION ALL SELECT 'pixels', (SELECT COUNT(*) FROM ({cells}))
            UNION ALL SELECT 'residue', (SELECT COUNT(*) FROM ({RESIDUE_RATES_CLEAN_SQL}))
            UNION ALL SELECT 'aggregated', (SELECT COUNT(*) FROM ({means}))
            UNION ALL SELECT 'final', (SELECT COUNT(*) FROM ({by_treatment}))
        """,
    }


_RESIDUE_SQL = _residue_sql()
RESIDUE_MEANS_SQL = _RESIDUE_SQL["means"]
COMBINED_RESIDUE_SQL = _RESIDUE_SQL["combined"]
RESIDUE_BY_TREATMENT_SQL = _RESIDUE_SQL["by_treatment"]
RESIDUE_WITH_ELEVATION_SQL = _RESIDUE_SQL["with_elevation"]
CENTROID_ATTRIBUTES_SQL = _RESIDUE_SQL["centroid_attributes"]
RESIDUE_BY_COUNTY_TREATMENT_SQL = _RESIDUE_SQL["by_county"]
RESIDUE_BY_FOREST_TYPE_TREATMENT_SQL = _RESIDUE_SQL["by_forest_type"]
BEST_TREATMENT_PER_CLUSTER_SQL = _RESIDUE_SQL["best"]
RESIDUE_SUPPLY_BY_HAZARD_SQL = _RESIDUE_SQL["supply"]
PROFILE_STAGES_SQL = _RESIDUE_SQL["profile"]

COUNTY_TREATMENT_TOTALS_SQL = f"""
WITH cells AS (SELECT DISTINCT col, row, fcid FROM ({CLUSTER_CELLS_SQL}) WHERE col IS NOT NULL),
owner AS ({polygon_owner_sql("SELECT col, row FROM cells", "county")}),
named AS (
  SELECT c.fcid, b.name AS county_name FROM cells AS c
  LEFT JOIN owner AS o ON o.col = c.col AND o.row = c.row LEFT JOIN boundary_polygons AS b ON b.fid = o.fid
)
SELECT n.county_name, t.treat_name, COUNT(*) AS pixels,
       SUM(CASE WHEN n.fcid <> {forest.NODATA_CLASS} AND r.fcid IS NULL THEN 1 ELSE 0 END) AS unrated,
       SUM(COALESCE(r.per_acre, 0)) * 900 / {forest.SQUARE_METRES_PER_ACRE} AS tons
FROM named AS n CROSS JOIN (SELECT DISTINCT treat_name FROM residue_rates) AS t
LEFT JOIN ({_RATES_SQL}) AS r ON r.fcid = n.fcid AND r.treat_name = t.treat_name
GROUP BY n.county_name, t.treat_name
"""

SUPPLY_CURVE_SQL = f"""
WITH sums AS (
  SELECT c.cluster_no, t.treat_name, SUM(COALESCE(r.per_acre, 0)) * 900 / {forest.SQUARE_METRES_PER_ACRE} AS tons,
         COUNT(*) * 0.09 AS hectares
  FROM ({CLUSTER_CELLS_SQL}) AS c CROSS JOIN (SELECT DISTINCT treat_name FROM residue_rates) AS t
  LEFT JOIN ({_RATES_SQL}) AS r ON r.fcid = c.fcid AND r.treat_name = t.treat_name
  WHERE c.col IS NOT NULL AND (c.fcid = {forest.NODATA_CLASS} OR r.fcid IS NOT NULL)
  GROUP BY c.cluster_no, t.treat_name
),
rated AS (SELECT *, round(tons / hectares, 6) AS tons_per_hectare FROM sums WHERE tons <> 0)
SELECT *, row_number() OVER w AS supply_rank, SUM(tons) OVER (w ROWS UNBOUNDED PRECEDING) AS cumulative_tons
FROM rated WINDOW w AS (PARTITION BY treat_name ORDER BY tons_per_hectare DESC, cluster_no)
"""
