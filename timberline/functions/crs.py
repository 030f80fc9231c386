"""Coordinate reference systems as Spark Column expressions.

Only two systems matter for forest inventory work on the grid used here:
WGS84 longitude/latitude degrees and an ellipsoidal Albers equal-area
projection (California Albers, EPSG:3310, by default).  Both directions are
built from plain ``pyspark.sql.functions`` math so that projecting billions of
vertices or cell centres stays inside the JVM and whole-stage code generation.

Formulas follow Snyder, *Map Projections - A Working Manual* (USGS Professional
Paper 1395, 1987), equations 3-12, 3-16, 14-3 to 14-19.  The inverse solves the
latitude from the authalic ``q`` with a fixed number of Newton steps; five
steps converge to below 1e-15 rad anywhere in the valid range.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

WGS84 = "EPSG:4326"


@dataclass(frozen=True)
class AlbersEqualArea:
    """An ellipsoidal Albers conic equal-area projection.

    Angles are degrees, false easting/northing are metres.  ``forward`` maps
    longitude/latitude columns to projected x/y columns, ``inverse`` goes back.
    """

    code: str
    lat_0: float
    lon_0: float
    lat_1: float
    lat_2: float
    x_0: float
    y_0: float
    a: float
    inv_f: float
    newton_steps: int = 5

    # derived constants -------------------------------------------------
    @property
    def e2(self) -> float:
        f = 1.0 / self.inv_f
        return 2 * f - f * f

    @property
    def e(self) -> float:
        return math.sqrt(self.e2)

    def _m(self, phi: float) -> float:
        s = math.sin(phi)
        return math.cos(phi) / math.sqrt(1 - self.e2 * s * s)

    def _q(self, phi: float) -> float:
        e, e2 = self.e, self.e2
        s = math.sin(phi)
        return (1 - e2) * (s / (1 - e2 * s * s) - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))

    @property
    def _consts(self) -> tuple[float, float, float]:
        p1, p2, p0 = (math.radians(v) for v in (self.lat_1, self.lat_2, self.lat_0))
        m1, m2 = self._m(p1), self._m(p2)
        q1, q2, q0 = self._q(p1), self._q(p2), self._q(p0)
        n = (m1 * m1 - m2 * m2) / (q2 - q1)
        c = m1 * m1 + n * q1
        rho0 = self.a * math.sqrt(c - n * q0) / n
        return n, c, rho0

    # Column expressions -------------------------------------------------
    def _q_col(self, sin_phi: Column) -> Column:
        e, e2 = self.e, self.e2
        return F.lit(1 - e2) * (
            sin_phi / (F.lit(1.0) - F.lit(e2) * sin_phi * sin_phi)
            - F.lit(1 / (2 * e)) * F.log((F.lit(1.0) - F.lit(e) * sin_phi) / (F.lit(1.0) + F.lit(e) * sin_phi))
        )

    def forward(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        """(lon, lat) degrees -> (x, y) metres."""
        n, c, rho0 = self._consts
        sin_phi = F.sin(F.radians(lat))
        rho = F.lit(self.a / n) * F.sqrt(F.lit(c) - F.lit(n) * self._q_col(sin_phi))
        theta = F.lit(n) * (F.radians(lon) - F.lit(math.radians(self.lon_0)))
        x = rho * F.sin(theta) + F.lit(self.x_0)
        y = F.lit(rho0) - rho * F.cos(theta) + F.lit(self.y_0)
        return x, y

    def forward_struct(self, lon: Column, lat: Column) -> Column:
        """``struct(x, y)`` of the forward projection, each intermediate evaluated once."""
        n, c, rho0 = self._consts

        def with_sin(s: Column) -> Column:
            rho = F.lit(self.a / n) * F.sqrt(F.lit(c) - F.lit(n) * self._q_col(s))
            theta = F.lit(n) * (F.radians(lon) - F.lit(math.radians(self.lon_0)))
            return F.element_at(
                F.transform(
                    F.array(F.struct(rho.alias("r"), theta.alias("t"))),
                    lambda rt: F.struct(
                        (rt["r"] * F.sin(rt["t"]) + F.lit(self.x_0)).alias("x"),
                        (F.lit(rho0) - rt["r"] * F.cos(rt["t"]) + F.lit(self.y_0)).alias("y"),
                    ),
                ),
                1,
            )

        return F.element_at(F.transform(F.array(F.sin(F.radians(lat))), with_sin), 1)

    def inverse_steps(self, x: Column, y: Column) -> list[tuple[str, Column]]:
        """(x, y) metres -> ordered ``(name, expression)`` steps ending in lon, lat.

        The Newton iteration refers to the previous latitude several times, so
        each step is its own column; Catalyst keeps the chain as separate
        projections instead of inlining it into an exponentially large tree.
        Callers apply the steps with successive ``withColumn`` calls, which
        :func:`with_inverse` does.
        """
        n, c, rho0 = self._consts
        e, e2, a = self.e, self.e2, self.a
        dx = x - F.lit(self.x_0)
        dy = F.lit(rho0) - (y - F.lit(self.y_0))
        steps: list[tuple[str, Column]] = []
        steps.append(("__aea_rho", F.sqrt(dx * dx + dy * dy)))
        steps.append(("__aea_theta", F.atan2(dx, dy)))
        rho = F.col("__aea_rho")
        steps.append(("__aea_q", (F.lit(c) - rho * rho * F.lit(n * n / (a * a))) / F.lit(n)))
        q = F.col("__aea_q")
        steps.append(("__aea_phi0", F.asin(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), q / F.lit(2.0))))))
        prev = "__aea_phi0"
        for i in range(1, self.newton_steps + 1):
            phi = F.col(prev)
            s = F.sin(phi)
            one_m = F.lit(1.0) - F.lit(e2) * s * s
            step = (one_m * one_m) / (F.lit(2.0) * F.cos(phi)) * (
                q / F.lit(1 - e2)
                - s / one_m
                + F.lit(1 / (2 * e)) * F.log((F.lit(1.0) - F.lit(e) * s) / (F.lit(1.0) + F.lit(e) * s))
            )
            name = f"__aea_phi{i}"
            steps.append((name, phi + step))
            prev = name
        steps.append(("__aea_lon", F.degrees(F.col("__aea_theta") / F.lit(n)) + F.lit(self.lon_0)))
        steps.append(("__aea_lat", F.degrees(F.col(prev))))
        return steps


# EPSG:3310, NAD83 / California Albers (GRS80 ellipsoid; NAD83 and WGS84 are
# treated as identical, as in the EPSG null transformation).
CALIFORNIA_ALBERS = AlbersEqualArea(
    code="EPSG:3310",
    lat_0=0.0,
    lon_0=-120.0,
    lat_1=34.0,
    lat_2=40.5,
    x_0=0.0,
    y_0=-4000000.0,
    a=6378137.0,
    inv_f=298.257222101,
)

_KNOWN = {CALIFORNIA_ALBERS.code: CALIFORNIA_ALBERS}


def crs_by_code(code: str) -> AlbersEqualArea:
    """Look up a supported projected CRS by its authority code."""
    try:
        return _KNOWN[code.upper()]
    except KeyError:
        raise ValueError(f"unsupported CRS {code!r}; supported: {sorted(_KNOWN)}") from None


def with_forward(df, lon: str, lat: str, x: str, y: str, crs: AlbersEqualArea = CALIFORNIA_ALBERS):
    """Add projected ``x``/``y`` columns computed from ``lon``/``lat`` degrees."""
    fx, fy = crs.forward(F.col(lon), F.col(lat))
    return df.withColumns({x: fx, y: fy})


def with_inverse(df, x: str, y: str, lon: str, lat: str, crs: AlbersEqualArea = CALIFORNIA_ALBERS):
    """Add ``lon``/``lat`` degree columns computed from projected ``x``/``y``."""
    steps = crs.inverse_steps(F.col(x), F.col(y))
    for name, expr in steps:
        df = df.withColumn(name, expr)
    df = df.withColumn(lon, F.col("__aea_lon")).withColumn(lat, F.col("__aea_lat"))
    return df.drop(*[name for name, _ in steps])


def with_projected(df, x: str, y: str, new_x: str, new_y: str, source: str, target: str):
    """Add coordinates in the system ``target`` for those in ``source``; both are codes such as EPSG:4326."""
    if source.upper() == target.upper():
        return df.withColumns({new_x: F.col(x), new_y: F.col(y)})
    if source.upper() != WGS84:
        df = with_inverse(df, x, y, "__lon", "__lat", crs_by_code(source))
    else:
        df = df.withColumns({"__lon": F.col(x), "__lat": F.col(y)})
    if target.upper() != WGS84:
        df = with_forward(df, "__lon", "__lat", new_x, new_y, crs_by_code(target))
    else:
        df = df.withColumns({new_x: F.col("__lon"), new_y: F.col("__lat")})
    return df.drop("__lon", "__lat")


def forward_point(crs: AlbersEqualArea, lon: float, lat: float) -> tuple[float, float]:
    """Scalar forward projection, for driver-side parameters such as a clip box."""
    n, c, rho0 = crs._consts
    rho = crs.a * math.sqrt(c - n * crs._q(math.radians(lat))) / n
    theta = n * (math.radians(lon) - math.radians(crs.lon_0))
    return rho * math.sin(theta) + crs.x_0, rho0 - rho * math.cos(theta) + crs.y_0
