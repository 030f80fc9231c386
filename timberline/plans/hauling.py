"""What a bioenergy plant could haul in from the harvest clusters around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timberline.operators.distance import within_distance
from timberline.operators.selection import choose_by_gain
from timberline.plans.clusters import CLUSTER_CENTROIDS_SQL
from timberline.plans.residue import SUPPLY_CURVE_SQL, cluster_supply
from timberline.plans.stages import Inputs, cluster_centroids

#: Plant sites are the centres of squares of this side, in metres.
SITE_SQUARE = 10_000
RADIUS_KM = 50.0


def plant_sites(centroids: DataFrame) -> DataFrame:
    """``site_x, site_y``: the centre of every square that holds a cluster's centroid."""
    middle = lambda c: (F.floor(F.col(c) / SITE_SQUARE) * SITE_SQUARE + SITE_SQUARE // 2).cast("long")
    return centroids.select(middle("x").alias("site_x"), middle("y").alias("site_y")).distinct()


def supply_by_site(inp: Inputs, radius_km: float = RADIUS_KM) -> DataFrame:
    """Clusters, tons and mean haul for each plant site and treatment, within a straight-line distance.

    Distances are taken between clusters and sites before the treatments join in.
    """
    centroids = cluster_centroids(inp).select("cluster_no", "x", "y")
    reached = within_distance(centroids, plant_sites(centroids), radius_km * 1000, centre=("site_x", "site_y"))
    hauls = reached.select("cluster_no", "site_x", "site_y", "distance").join(cluster_supply(inp), "cluster_no")
    haul = F.try_divide(F.sum(F.col("distance") * F.col("tons")), F.sum("tons")) / 1000
    return hauls.groupBy(F.col("site_x").alias("x"), F.col("site_y").alias("y"), "treat_name").agg(
        F.count("*").alias("clusters"), F.sum("tons").alias("tons"), haul.alias("haul_km")
    )


def plants_in_order(inp: Inputs, radius_km: float = RADIUS_KM) -> DataFrame:
    """Sites chosen one after another for each treatment, each reaching the most tons that no earlier one reaches.

    Clusters reached by the same sites are added up first, so the choice works on areas instead of clusters.
    """
    centroids = cluster_centroids(inp).select("cluster_no", "x", "y")
    reached = within_distance(centroids, plant_sites(centroids), radius_km * 1000, centre=("site_x", "site_y"))
    site = F.struct(F.col("site_x").alias("x"), F.col("site_y").alias("y"))
    areas = reached.groupBy("cluster_no").agg(F.sort_array(F.collect_list(site)).alias("places"))
    supply = cluster_supply(inp).select("cluster_no", F.col("treat_name").alias("scope"), "tons").checkpoint()
    offers = supply.join(areas, "cluster_no").groupBy("scope", "places").agg(F.count("*").alias("items"), F.sum("tons").alias("gain"))
    chosen = choose_by_gain(offers)
    order = Window.partitionBy("scope").orderBy(F.round("gain", 3).desc(), "place")
    totals = supply.groupBy("scope").agg(F.sum("tons").alias("total"))
    return chosen.join(totals, "scope").select(
        F.col("scope").alias("treat_name"),
        F.row_number().over(order).alias("site_rank"),
        "place.x",
        "place.y",
        F.col("items").alias("clusters"),
        F.col("gain").alias("added_tons"),
        (F.sum("gain").over(order.rowsBetween(Window.unboundedPreceding, 0)) / F.col("total")).alias("covered_share"),
    )


SUPPLY_BY_SITE_SQL = f"""
WITH centroids AS ({CLUSTER_CENTROIDS_SQL}), supply AS ({SUPPLY_CURVE_SQL}),
sites AS (
  SELECT DISTINCT CAST(floor(x / {SITE_SQUARE}) * {SITE_SQUARE} + {SITE_SQUARE // 2} AS BIGINT) AS site_x,
         CAST(floor(y / {SITE_SQUARE}) * {SITE_SQUARE} + {SITE_SQUARE // 2} AS BIGINT) AS site_y FROM centroids
),
hauls AS (
  SELECT s.site_x AS x, s.site_y AS y, p.treat_name, p.tons,
         sqrt(pow(c.x - s.site_x, 2) + pow(c.y - s.site_y, 2)) / 1000 AS km
  FROM sites AS s CROSS JOIN centroids AS c JOIN supply AS p ON p.cluster_no = c.cluster_no
)
SELECT x, y, treat_name, COUNT(*) AS clusters, SUM(tons) AS tons, SUM(km * tons) / SUM(tons) AS haul_km
FROM hauls WHERE km <= {RADIUS_KM} GROUP BY x, y, treat_name
"""
