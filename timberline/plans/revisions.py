"""Bringing a written residue table up to date after the forest class map changed.

Only the clusters on changed cells are computed again. A revision is a folder beside the table with these clusters
and their new rows; reading the table takes its other rows as they stand. The rows are written last, so a
revision counts from the moment they are committed, and a stopped one is written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timberline.functions import forest
from timberline.operators.spatial import blocked_cells, covered_cells
from timberline.plans.batches import exists
from timberline.plans.residue import residue_means_of_counts, residue_rates_clean
from timberline.plans.stages import Inputs, all_cluster_runs, cluster_centroids


def changed_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """``col, row`` of the cells whose class differs between two maps; two nulls are equal, as are a null and no cell."""
    sides = [m.select("col", "row", F.col("fcid").alias(name)).dropDuplicates(["col", "row"]) for m, name in ((old, "was"), (new, "is"))]
    return sides[0].join(sides[1], ["col", "row"], "full").filter(~F.col("was").eqNullSafe(F.col("is"))).select("col", "row")


def revise(inp: Inputs, table: DataFrame, revised: DataFrame, folder: str) -> DataFrame:
    """The rows of a residue table for a revised class map, and whether each row's cluster was `revised`.

    ``table`` holds the rows for the map in ``inp``, ``revised`` has ``col, row, fcid``. ``folder`` belongs to this
    table and this revised map: once its rows are committed, another call only reads them.
    """
    spark = inp.spark
    if not exists(spark, f"{folder}/rows/_SUCCESS"):
        changed = blocked_cells(changed_cells(inp.table("terrain_cells"), revised))
        covered_cells(changed, all_cluster_runs(inp), ["cluster_no"]).select("cluster_no").distinct().write.mode("overwrite").parquet(
            f"{folder}/clusters"
        )
        clusters = spark.read.parquet(f"{folder}/clusters")
        runs = all_cluster_runs(inp).join(clusters, "cluster_no", "left_semi")
        pixels = covered_cells(blocked_cells(revised.select("col", "row", "fcid")), runs, ["cluster_no"])
        counts = pixels.groupBy("cluster_no", F.coalesce("fcid", F.lit(forest.NODATA_CLASS)).alias("fcid")).agg(F.count("*").alias("n"))
        raw = inp.table("residue_rates")
        rows = residue_means_of_counts(counts, cluster_centroids(inp), residue_rates_clean(raw), raw)
        rows.write.mode("overwrite").parquet(f"{folder}/rows")
    kept = table.join(spark.read.parquet(f"{folder}/clusters"), "cluster_no", "left_anti")
    new = spark.read.schema(table.schema).parquet(f"{folder}/rows")
    return kept.withColumn("revised", F.lit(False)).unionByName(new.withColumn("revised", F.lit(True)))
