"""Harvest units: forest pixels grouped by place, elevation and large-stem biomass."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timberline.plans.rasters import LARGE_STEM_BAND
from timberline.plans.stages import Inputs, forest_cells
from timberline.session import work_root

UNITS = 100
#: How far the pixels' squared distances to their unit may exceed those to the nearest unit, as a share.
EXCESS = 0.005
#: Squared distances up to this are rounding errors between equal pixels.
NOTHING = 1e-18


def pixel_features(inp: Inputs) -> DataFrame:
    """``col, row, features`` of each forest pixel: place, elevation and large-stem biomass, each scaled to variance 1."""
    cells = forest_cells(inp.table("terrain_cells")).select("col", "row", "elevation_m")
    biomass = inp.table("biomass_bands").select("col", "row", F.col(LARGE_STEM_BAND).cast("double").alias("biomass"))
    raw = cells.join(biomass, ["col", "row"], "left").select(
        "col", "row", inp.grid.centre_x(F.col("col")).alias("x"), inp.grid.centre_y(F.col("row")).alias("y"),
        F.col("elevation_m").cast("double").alias("elevation"), F.coalesce(F.nanvl("biomass", F.lit(0.0)), F.lit(0.0)).alias("biomass"),
    ).checkpoint()
    return raw.select("col", "row", scaled(raw, ["x", "y", "elevation", "biomass"]).alias("features"))


def scaled(df: DataFrame, columns: list[str]) -> F.Column:
    """An array of the columns with mean 0 and standard deviation 1; a constant column becomes 0."""
    stats = df.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.avg, F.stddev_pop, F.min, F.max)]).first()
    value = lambda c: (F.col(c) - stats[f"avg_{c}"]) / stats[f"stddev_pop_{c}"]
    return F.array(*[F.lit(0.0) if stats[f"min_{c}"] == stats[f"max_{c}"] else value(c) for c in columns])


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point and the squared distance to it."""
    best = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
    return best, ((points - centres[best]) ** 2).sum(1)


def assigned(pixels: DataFrame, centres: np.ndarray) -> DataFrame:
    """Adds `unit`, the number of the nearest centre from 1, and `apart`, the squared distance to it."""

    @F.pandas_udf("unit int, apart double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best, apart = _nearest(np.stack(batch), centres) if len(batch) else ([], [])
            yield pd.DataFrame({"unit": np.asarray(best, np.int32) + np.int32(1), "apart": np.asarray(apart, float)})

    return pixels.withColumn("_near", nearest("features")).select(*pixels.columns, "_near.*")


def unit_means(units: DataFrame, count: int, width: int) -> dict[int, np.ndarray]:
    """The mean features of each unit that has pixels."""
    means = units.groupBy("unit").agg(F.array(*[F.avg(F.col("features")[k]) for k in range(width)]).alias("mean"))
    return {r["unit"]: np.array(r["mean"]) for r in means.collect()}


def grouped(pixels: DataFrame, count: int = UNITS) -> DataFrame:
    """``col, row, unit``: the pixels in `count` units, numbered from 1, none of them empty.

    K-means finds the units. It can leave some empty, above all if many pixels are equal; each of these then takes
    one of the pixels farthest from their units as its centre, and assigning and averaging go on. It ends when the
    squared distances of pixels to their units exceed those to the nearest units by at most ``EXCESS``. If units
    are still missing when no pixel lies apart from its unit, equal pixels are split between units. With fewer
    pixels than units, every pixel is a unit.
    """
    work_root(pixels.sparkSession)
    pixels = pixels.checkpoint()
    count = min(count, pixels.count())
    if not count:
        return pixels.select("col", "row", F.lit(1).alias("unit"))
    width = len(pixels.first()["features"])
    if count == 1:
        return pixels.select("col", "row", F.lit(1).alias("unit"))
    vectors = pixels.select(array_to_vector("features").alias("features"))
    centres = np.array(KMeans(k=count, seed=1, maxIter=30, tol=1e-3).fit(vectors).clusterCenters())
    while True:
        units = assigned(pixels, centres)
        means = unit_means(units, count, width)
        missing = count - len(means)
        if missing:
            far = units.filter(F.col("apart") > NOTHING).groupBy("features").agg(F.max("apart").alias("apart"))
            far = [r["features"] for r in far.orderBy(F.desc("apart"), "features").limit(missing).collect()]
            if not far:
                return split_equal_pixels(units, sorted(means), count)
            centres = np.array(list(means.values()) + far)
            continue
        following = np.array([means[k] for k in sorted(means)])
        own = F.aggregate(
            F.zip_with("features", F.element_at(F.lit(following.tolist()), F.col("unit")), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0), lambda total, x: total + x,
        )
        again = assigned(units.select("features", own.alias("own")), following)
        own_sum, least = again.agg(F.sum("own"), F.sum("apart")).first()
        if own_sum <= least * (1 + EXCESS) + NOTHING:
            return units.select("col", "row", "unit")
        centres = following


def split_equal_pixels(units: DataFrame, used: list[int], count: int) -> DataFrame:
    """Gives each unused unit one pixel of a unit that has several; all pixels are as good as equal to their unit's mean."""
    numbers = {old: new for new, old in enumerate(used, start=1)}
    units = units.select("col", "row", F.element_at(F.lit([numbers.get(k, 0) for k in range(1, max(used) + 1)]), F.col("unit")).alias("unit"))
    stays = units.groupBy(F.col("unit").alias("of")).agg(F.min(F.struct("col", "row")).alias("first"))
    spare = units.join(stays, F.struct("col", "row") == F.col("first"), "left_anti")
    moved = [(r["col"], r["row"], k) for k, r in enumerate(spare.orderBy("col", "row").limit(count - len(used)).collect(), start=len(used) + 1)]
    moved = units.sparkSession.createDataFrame(moved, "col int, row int, new int")
    return units.join(F.broadcast(moved), ["col", "row"], "left").select("col", "row", F.coalesce("new", "unit").alias("unit"))
