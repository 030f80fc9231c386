"""Joins of points by distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Squares along a radius. More squares mean fewer points compared in vain, and more copies of each centre.
PIECES = 4


def within_distance(
    points: DataFrame, centres: DataFrame, radius: float, at: tuple[str, str] = ("x", "y"), centre: tuple[str, str] = ("centre_x", "centre_y")
) -> DataFrame:
    """All columns of both tables and `distance`, for each point and centre at most `radius` apart.

    An equi-join on squares of a fraction of the radius: every centre goes to the squares around it, every point
    only to its own. The column names of the two tables must differ. Points and centres without coordinates
    match nothing.
    """
    side = radius / PIECES
    square = lambda c: F.floor(c / F.lit(side))
    reach = F.lit(radius * (1 + 1e-12))
    around = lambda c: F.explode(F.sequence(square(F.col(c) - reach), square(F.col(c) + reach)))
    spread = centres.select("*", around(centre[0]).alias("_across")).select("*", around(centre[1]).alias("_down"))
    own = points.select("*", square(F.col(at[0])).alias("_across"), square(F.col(at[1])).alias("_down"))
    apart = F.hypot(F.col(at[0]) - F.col(centre[0]), F.col(at[1]) - F.col(centre[1]))
    return own.join(spread, ["_across", "_down"]).drop("_across", "_down").withColumn("distance", apart).filter(F.col("distance") <= radius)
