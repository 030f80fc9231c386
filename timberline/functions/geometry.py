"""Polygon geometry as Spark Column expressions.

A geometry column has type ``array<array<array<struct<x double, y double>>>>``:
parts, rings, vertices.  The first ring of a part is its exterior, later rings
are holes, and every ring repeats its first vertex at the end.  All functions
here are higher-order array expressions evaluated per row inside the JVM, so a
feature never leaves its executor and no Python runs per vertex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timberline.functions.crs import AlbersEqualArea

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))


def bind(value: Column, fn) -> Column:
    """Evaluate ``value`` once and pass it to ``fn`` as a lambda variable.

    Reusing a Column object several times in one expression copies its whole
    tree into each place; binding keeps one evaluation and a small plan.
    """
    return F.element_at(F.transform(F.array(value), fn), 1)


def project_geometry(geom: Column, crs: AlbersEqualArea) -> Column:
    """Project every vertex of a WGS84 geometry, keeping parts, rings and vertex order."""

    def vertex(v: Column) -> Column:
        return crs.forward_struct(v["x"], v["y"])

    return F.transform(geom, lambda part: F.transform(part, lambda ring: F.transform(ring, vertex)))


def _ring_moments(ring: Column) -> Column:
    """Signed area and first moments of one ring, as ``struct(a, mx, my)``.

    The ring is closed implicitly.  Vertices are taken relative to the ring's
    first vertex, which keeps the shoelace products small for projected coordinates far from the origin;
    the moments are shifted back to absolute coordinates at the end.
    """

    def with_origin(o: Column) -> Column:
        n = F.size(ring)

        def step(acc: Column, pair: Column) -> Column:
            px, py = pair["p"]["x"] - o["x"], pair["p"]["y"] - o["y"]
            qx, qy = pair["q"]["x"] - o["x"], pair["q"]["y"] - o["y"]
            return bind(
                px * qy - qx * py,
                lambda cross: F.struct(
                    (acc["a"] + cross).alias("a"),
                    (acc["mx"] + (px + qx) * cross).alias("mx"),
                    (acc["my"] + (py + qy) * cross).alias("my"),
                ),
            )

        # every vertex with its successor, the last one with the first: an open
        # ring is closed implicitly, a closed ring adds one zero-length pair
        pairs = F.zip_with(
            ring,
            F.concat(F.slice(ring, 2, F.greatest(n - 1, F.lit(1))), F.slice(ring, 1, 1)),
            lambda p, q: F.struct(p.alias("p"), q.alias("q")),
        )
        zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
        return bind(
            F.aggregate(pairs, zero, step),
            lambda s: bind(
                s["a"] / F.lit(2.0),
                lambda a: F.struct(
                    a.alias("a"),
                    (s["mx"] / F.lit(6.0) + a * o["x"]).alias("mx"),
                    (s["my"] / F.lit(6.0) + a * o["y"]).alias("my"),
                ),
            ),
        )

    return bind(F.element_at(ring, 1), with_origin)


def _feature_moments(geom: Column) -> Column:
    """Area and first moments of a feature: exteriors add, holes subtract."""

    def part_moments(part: Column) -> Column:
        def ring_contrib(ring: Column, idx: Column) -> Column:
            def signed(m: Column) -> Column:
                return bind(
                    F.when(idx == 0, F.lit(1.0)).otherwise(F.lit(-1.0)) * F.signum(m["a"]),
                    lambda sign: F.struct(
                        (sign * m["a"]).alias("a"), (sign * m["mx"]).alias("mx"), (sign * m["my"]).alias("my")
                    ),
                )

            return bind(_ring_moments(ring), signed)

        return F.transform(part, ring_contrib)

    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    return F.aggregate(
        F.flatten(F.transform(geom, part_moments)),
        zero,
        lambda acc, m: F.struct(
            (acc["a"] + m["a"]).alias("a"), (acc["mx"] + m["mx"]).alias("mx"), (acc["my"] + m["my"]).alias("my")
        ),
    )


def polygon_area(geom: Column) -> Column:
    """Planar area (units of the coordinates squared); holes subtracted, null geometry null."""
    return F.when(geom.isNotNull(), _feature_moments(geom)["a"])


def polygon_centroid(geom: Column) -> Column:
    """Area centroid ``struct(x, y)`` of all parts, holes subtracted.

    Null for a null geometry or one that encloses no area.
    """
    return F.when(
        geom.isNotNull(),
        bind(
            _feature_moments(geom),
            lambda m: F.when(
                m["a"] != 0,
                F.struct(F.try_divide(m["mx"], m["a"]).alias("x"), F.try_divide(m["my"], m["a"]).alias("y")),
            ),
        ),
    )


def ring_edges(geom: Column) -> Column:
    """All edges of all rings as ``array<struct<x1, y1, x2, y2>>``.

    Each ring is closed implicitly (last vertex back to the first), so an open
    ring still yields a closed boundary; the repeated closing vertex of a
    well-formed ring adds one zero-length edge that callers ignore.
    """

    def edges(ring: Column) -> Column:
        nxt = F.concat(F.slice(ring, 2, F.greatest(F.size(ring), F.lit(1))), F.slice(ring, 1, 1))
        return F.zip_with(
            ring,
            nxt,
            lambda p, q: F.struct(
                p["x"].alias("x1"), p["y"].alias("y1"), q["x"].alias("x2"), q["y"].alias("y2")
            ),
        )

    return F.flatten(F.transform(F.flatten(geom), edges))


def directed_edges(geom: Column) -> Column:
    """All edges that are not vertical, from west to east, as ``array<struct<x1, y1, x2, y2, sign>>``.

    `sign` is 1 where the polygon lies below the edge and -1 where it lies above, however its rings are directed.
    """

    def edges(ring: Column, number: Column) -> Column:
        turn = F.signum(_ring_moments(ring)["a"]) * F.when(number == 0, 1.0).otherwise(-1.0)

        def edge(e: Column) -> Column:
            swap = e["x1"] > e["x2"]
            pick = lambda a, b: F.when(swap, e[b]).otherwise(e[a])
            return F.struct(
                pick("x1", "x2").alias("x1"), pick("y1", "y2").alias("y1"), pick("x2", "x1").alias("x2"), pick("y2", "y1").alias("y2"),
                F.when(swap, e["turn"]).otherwise(-e["turn"]).alias("sign"),
            )

        following = F.concat(F.slice(ring, 2, F.greatest(F.size(ring), F.lit(1))), F.slice(ring, 1, 1))
        return bind(
            turn,
            lambda t: F.transform(
                F.zip_with(ring, following, lambda p, q: F.struct(p["x"].alias("x1"), p["y"].alias("y1"), q["x"].alias("x2"), q["y"].alias("y2"), t.alias("turn"))),
                edge,
            ),
        )

    every = F.flatten(F.flatten(F.transform(geom, lambda part: F.transform(part, edges))))
    return F.filter(every, lambda e: (e["x1"] < e["x2"]) & ~F.isnan(e["x2"] + e["y1"] + e["y2"]) & (e["sign"] != 0))
