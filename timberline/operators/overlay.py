"""Exact areas that polygons of two tables share.

A polygon is the sum of the strips below its upper edges less those below its lower edges. The area shared by two
polygons is therefore a sum over pairs of their edges: how much lies below both edges, where they lie above one
another. Any shape works, with holes and several parts, and no polygon is ever cut into pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timberline.functions.geometry import directed_edges
from timberline.operators.table import bounded_broadcast

#: Width of the north-south strips on which edges meet, in units of the coordinates.
STRIP = 2_000.0


def _edges(polygons: DataFrame, key: str, prefix: str, strip: float) -> DataFrame:
    """One row per edge and strip: the edge from west to east, its sign, and how far its polygon reaches north and south."""
    heights = F.transform(F.flatten(F.flatten("geom")), lambda p: p["y"])
    edges = polygons.select(
        key, F.array_min(heights).alias(f"{prefix}low"), F.array_max(heights).alias(f"{prefix}high"), F.explode(directed_edges(F.col("geom"))).alias("_e")
    ).select("*", *[F.col(f"_e.{c}").alias(prefix + c) for c in ("x1", "y1", "x2", "y2", "sign")])
    square = lambda c: F.floor(F.col(prefix + c) / strip)
    return edges.drop("_e").withColumn("_strip", F.explode(F.sequence(square("x1"), square("x2"))))


def _above(start: Column, end: Column) -> Column:
    """Mean of the positive part of a line that runs from `start` to `end`."""
    return (
        F.when((start >= 0) & (end >= 0), (start + end) / 2)
        .when((start <= 0) & (end <= 0), 0.0)
        .otherwise(F.greatest(start, end) * F.greatest(start, end) / (2 * F.abs(start - end)))
    )


def shared_areas(polygons: DataFrame, others: DataFrame, key: str, other_key: str, strip: float = STRIP) -> DataFrame:
    """``key, other_key, area`` of all pairs of polygons whose heights overlap and that may share some area.

    Both tables hold `geom` in the same plane coordinates. The area can be 0, up to rounding. `others` is sent to
    every task if it has few edges. Areas of several parts add up over all pairs of parts.
    """
    a = _edges(polygons, key, "a_", strip)
    b = bounded_broadcast(_edges(others, other_key, "b_", strip).withColumnRenamed("_strip", "_other_strip"))
    west, east = F.greatest("a_x1", "b_x1"), F.least("a_x2", "b_x2")
    meet = (
        (F.col("_strip") == F.col("_other_strip"))
        & (west < east)
        & (F.floor(west / strip) == F.col("_strip"))  # edges that share several strips count in the first
        & (F.col("a_high") > F.col("b_low"))
        & (F.greatest("b_y1", "b_y2") > F.col("a_low"))
    )
    height = lambda e, x: F.col(f"{e}_y1") - F.col("a_low") + (x - F.col(f"{e}_x1")) * (F.col(f"{e}_y2") - F.col(f"{e}_y1")) / (F.col(f"{e}_x2") - F.col(f"{e}_x1"))
    pairs = a.join(b, meet).select(
        key, other_key, (F.col("a_sign") * F.col("b_sign") * (east - west)).alias("_width"),
        *[height(e, x).alias(f"_{e}{n}") for e in "ab" for n, x in enumerate((west, east))],
    )
    below_both = _above(F.col("_b0"), F.col("_b1")) - _above(F.col("_b0") - F.col("_a0"), F.col("_b1") - F.col("_a1"))
    return pairs.groupBy(key, other_key).agg(F.sum(F.col("_width") * below_both).alias("area"))
