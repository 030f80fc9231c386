"""California Albers (EPSG:3310) written as plain SQL, for reference queries.

The reference SQL of the jobs states their results independently of the
Spark plans; where a result holds coordinates it needs the projection too.
These fragments compute the same Snyder formulas as
:mod:`timberline.functions.crs` with nothing but SQL arithmetic, so the
reference queries run on any SQL engine with ``sin``, ``ln`` and ``atan2``.

``ALBERS_CONSTANTS_SQL`` is a one-row relation of the projection constants
(``a, e2, e, lon0, fe, fn, n, c, rho0``).  ``albers_forward_sql`` and
``albers_inverse_sql`` return SELECT lists that read columns of a relation
joined with that row.
"""

from __future__ import annotations

# EPSG:3310 parameters: GRS80 ellipsoid, standard parallels 34 and 40.5,
# origin latitude 0, central meridian -120, false northing -4,000,000 m.
ALBERS_CONSTANTS_SQL = """
SELECT a, e2, e, lon0, fe, fn, n, c, a * sqrt(c - n * q0) / n AS rho0
FROM (
  SELECT *, (m1 * m1 - m2 * m2) / (q2 - q1) AS n, m1 * m1 + (m1 * m1 - m2 * m2) / (q2 - q1) * q1 AS c
  FROM (
    SELECT *,
      cos(p1) / sqrt(1 - e2 * sin(p1) * sin(p1)) AS m1,
      cos(p2) / sqrt(1 - e2 * sin(p2) * sin(p2)) AS m2,
      (1 - e2) * (sin(p1) / (1 - e2 * sin(p1) * sin(p1)) - ln((1 - e * sin(p1)) / (1 + e * sin(p1))) / (2 * e)) AS q1,
      (1 - e2) * (sin(p2) / (1 - e2 * sin(p2) * sin(p2)) - ln((1 - e * sin(p2)) / (1 + e * sin(p2))) / (2 * e)) AS q2,
      (1 - e2) * (sin(p0) / (1 - e2 * sin(p0) * sin(p0)) - ln((1 - e * sin(p0)) / (1 + e * sin(p0))) / (2 * e)) AS q0
    FROM (
      SELECT a, e2, sqrt(e2) AS e, p1, p2, p0, lon0, fe, fn
      FROM (
        SELECT 6378137.0 AS a, 2 * (1 / 298.257222101) - (1 / 298.257222101) * (1 / 298.257222101) AS e2,
               radians(34.0) AS p1, radians(40.5) AS p2, radians(0.0) AS p0,
               -120.0 AS lon0, 0.0 AS fe, -4000000.0 AS fn
      )
    )
  )
)
"""


def albers_forward_sql(lon: str, lat: str) -> tuple[str, str]:
    """SQL expressions of projected x and y for degree columns ``lon``, ``lat``."""
    s = f"sin(radians({lat}))"
    q = f"((1 - e2) * ({s} / (1 - e2 * {s} * {s}) - ln((1 - e * {s}) / (1 + e * {s})) / (2 * e)))"
    rho = f"(a * sqrt(c - n * {q}) / n)"
    theta = f"(n * (radians({lon}) - radians(lon0)))"
    return f"(fe + {rho} * sin({theta}))", f"(fn + rho0 - {rho} * cos({theta}))"


def albers_inverse_sql(source: str, x: str, y: str, keep: str) -> str:
    """A query over ``source`` (joined with the constants) adding ``lng, lat``.

    ``keep`` is the comma-separated list of source columns to carry along.
    The latitude comes from five Newton steps on the authalic ``q``.
    """
    step = (
        "{p} + (1 - e2 * sin({p}) * sin({p})) * (1 - e2 * sin({p}) * sin({p})) / (2 * cos({p})) * "
        "(q / (1 - e2) - sin({p}) / (1 - e2 * sin({p}) * sin({p})) "
        "+ ln((1 - e * sin({p})) / (1 + e * sin({p}))) / (2 * e))"
    )
    inner = (
        f"SELECT {keep}, e2, e, n, lon0, theta, q, asin(greatest(-1.0, least(1.0, q / 2))) AS phi0 FROM ("
        f"SELECT {keep}, e2, e, n, lon0, theta, (c - rho * rho * n * n / (a * a)) / n AS q FROM ("
        f"SELECT {keep}, a, e2, e, n, c, lon0, "
        f"sqrt(({x} - fe) * ({x} - fe) + (rho0 - ({y} - fn)) * (rho0 - ({y} - fn))) AS rho, "
        f"atan2({x} - fe, rho0 - ({y} - fn)) AS theta "
        f"FROM ({source}) AS src CROSS JOIN ({ALBERS_CONSTANTS_SQL}) AS k))"
    )
    query = inner
    for i in range(5):
        query = (
            f"SELECT {keep}, e2, e, n, lon0, theta, q, {step.format(p=f'phi{i}')} AS phi{i + 1} FROM ({query})"
        )
    return f"SELECT {keep}, degrees(theta / n) + lon0 AS lng, degrees(phi5) AS lat FROM ({query})"
