"""Exact nearest neighbour between points of one table.

Points sharing one location are settled first: each is the nearest of the
others at distance 0, found with two aggregations on the location.  The
search then runs over distinct locations only, so no number of copies of a
point can make a join emit all pairs of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timberline.operators.closest import LEAF_ROWS, closest
from timberline.session import work_root


def nearest_neighbour(
    points: DataFrame, key: str, x: str = "x", y: str = "y", leaf_rows: int = LEAF_ROWS
) -> DataFrame:
    """For each point, the other point with the least squared distance.

    Returns ``key, nearest_<key>, d2``; ties go to the smaller key, points
    with equal coordinates are neighbours at distance 0, a lone point (or one
    with null coordinates) gets nulls.  ``key`` is unique.
    """
    out_name = f"nearest_{key}"
    pts = points.select(key, F.col(x).alias("__x"), F.col(y).alias("__y"))
    valid = pts.where(F.col("__x").isNotNull() & F.col("__y").isNotNull())
    work_root(points.sparkSession)
    locs = valid.groupBy("__x", "__y").agg(F.min(key).cast("long").alias("__k1"), F.count(F.lit(1)).alias("__copies")).checkpoint()
    # at a location with copies, the smallest id's neighbour is the second smallest, everyone else's the smallest
    shared = valid.join(locs.where(F.col("__copies") > 1), ["__x", "__y"])
    second = shared.where(F.col(key) != F.col("__k1")).groupBy("__x", "__y").agg(F.min(key).cast("long").alias("__k2"))
    places = locs.select("__x", "__y", F.array("__x", "__y").alias("position"), F.col("__k1").alias("__nk"))
    far = closest(places, places, ["__x", "__y"], ["__nk"], others=True, leaf_rows=leaf_rows).withColumnRenamed("apart", "__d2")
    j = (
        valid.join(locs, ["__x", "__y"])
        .join(second, ["__x", "__y"], "left")
        .join(far, ["__x", "__y"], "left")
    )
    key_type = points.schema[key].dataType
    nearest = F.when(
        F.col("__copies") > 1,
        F.when(F.col(key) == F.col("__k1"), F.col("__k2")).otherwise(F.col("__k1")),
    ).otherwise(F.col("__nk"))
    d2 = F.when(F.col("__copies") > 1, F.lit(0.0)).otherwise(F.col("__d2"))
    found = j.select(key, nearest.cast(key_type).alias(out_name), d2.alias("d2"))
    return pts.select(key).join(found, key, "left")
