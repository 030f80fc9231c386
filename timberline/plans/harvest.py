"""Harvest plans: which clusters to cut when some of them share ground."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timberline.operators.regions import ROW, ZERO
from timberline.operators.selection import choose_apart
from timberline.operators.spatial import covered_cells
from timberline.plans.residue import supply_curve
from timberline.plans.stages import Inputs, all_cluster_runs, cluster_centroids, cover_cells

#: Clusters with centroids in one square of this side, in metres, are settled together.
SQUARE = 10_000


def shared_ground(inp: Inputs) -> DataFrame:
    """``spot, item``: the clusters of every area that belongs to more than one; a spot is the area's first cell."""
    cells = covered_cells(cover_cells(inp.table("terrain_cells")), all_cluster_runs(inp), ["cluster_no"])
    number = F.col("row").cast("long") * ROW + F.col("col") + ZERO
    areas = cells.groupBy(number.alias("cell")).agg(F.sort_array(F.collect_set("cluster_no")).alias("items")).filter(F.size("items") > 1)
    return areas.groupBy("items").agg(F.min("cell").alias("spot")).select("spot", F.explode("items").alias("item"))


def plan_without_overlap(inp: Inputs) -> DataFrame:
    """Which clusters to cut under each treatment, richest first, so that no cell is cut twice."""
    supply = supply_curve(inp).select("cluster_no", "treat_name", "supply_rank", "tons").checkpoint()
    square = F.floor(F.col("x") / SQUARE) * ROW + F.floor(F.col("y") / SQUARE)
    tiles = cluster_centroids(inp).select("cluster_no", F.coalesce(square, F.lit(0)).alias("tile"))
    candidates = supply.join(tiles, "cluster_no").select(
        F.col("treat_name").alias("scope"), F.col("cluster_no").alias("item"), F.col("supply_rank").alias("rank"), "tile"
    )
    found = choose_apart(candidates, shared_ground(inp))
    found = found.select(F.col("item").alias("cluster_no"), F.col("scope").alias("treat_name"), "chosen", "blocked_by")
    return supply.join(found, ["cluster_no", "treat_name"])
