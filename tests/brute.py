"""Brute-force geometry in numpy, to check the Spark plans against.

Everything here is the plain definition: project every vertex, then test
every cell centre against every edge of every polygon (even-odd rule).
"""

from __future__ import annotations

import math

import numpy as np

# EPSG:3310: GRS80, standard parallels 34 and 40.5, origin 0 / -120, false northing -4e6
A = 6378137.0
F_INV = 298.257222101
LAT1, LAT2, LAT0, LON0, FE, FN = 34.0, 40.5, 0.0, -120.0, 0.0, -4000000.0


def _e2():
    f = 1 / F_INV
    return 2 * f - f * f


def _q(phi, e2):
    e = math.sqrt(e2)
    s = np.sin(phi)
    return (1 - e2) * (s / (1 - e2 * s * s) - np.log((1 - e * s) / (1 + e * s)) / (2 * e))


def albers_forward(lon, lat):
    e2 = _e2()
    p1, p2, p0 = (math.radians(v) for v in (LAT1, LAT2, LAT0))
    m1 = math.cos(p1) / math.sqrt(1 - e2 * math.sin(p1) ** 2)
    m2 = math.cos(p2) / math.sqrt(1 - e2 * math.sin(p2) ** 2)
    q1, q2, q0 = (float(_q(np.float64(p), e2)) for p in (p1, p2, p0))
    n = (m1 * m1 - m2 * m2) / (q2 - q1)
    c = m1 * m1 + n * q1
    rho0 = A * math.sqrt(c - n * q0) / n
    lon = np.asarray(lon, dtype=float)
    lat = np.asarray(lat, dtype=float)
    rho = A * np.sqrt(c - n * _q(np.radians(lat), e2)) / n
    theta = n * (np.radians(lon) - math.radians(LON0))
    return FE + rho * np.sin(theta), FN + rho0 - rho * np.cos(theta)


def project_geom(geom):
    """WGS84 geometry (parts, rings, vertex dicts) to a list of numpy rings per part."""
    out = []
    for part in geom or []:
        rings = []
        for ring in part or []:
            xs = np.array([v["x"] for v in ring], dtype=float)
            ys = np.array([v["y"] for v in ring], dtype=float)
            px, py = albers_forward(xs, ys)
            rings.append(np.column_stack([px, py]))
        out.append(rings)
    return out


def inside(points: np.ndarray, parts) -> tuple[np.ndarray, np.ndarray]:
    """Even-odd containment of points in a feature, and the distance of each point to the boundary."""
    cross = np.zeros(len(points), dtype=int)
    dist = np.full(len(points), np.inf)
    px, py = points[:, 0], points[:, 1]
    for rings in parts:
        for ring in rings:
            a = ring
            b = np.roll(ring, -1, axis=0)
            for (x1, y1), (x2, y2) in zip(a, b):
                if y1 != y2:
                    spans = (np.minimum(y1, y2) <= py) & (py < np.maximum(y1, y2))
                    xc = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
                    cross += (spans & (xc > px)).astype(int)
                dx, dy = x2 - x1, y2 - y1
                ll = dx * dx + dy * dy
                t = np.clip(((px - x1) * dx + (py - y1) * dy) / ll, 0, 1) if ll > 0 else np.zeros_like(px)
                dist = np.minimum(dist, np.hypot(px - (x1 + t * dx), py - (y1 + t * dy)))
    return cross % 2 == 1, dist


def ring_area_centroid(parts):
    """Area (holes subtracted) and area centroid of a projected feature."""
    area = mx = my = 0.0
    if not parts or not parts[0] or not len(parts[0][0]):
        return 0.0, None
    ox, oy = parts[0][0][0]
    for rings in parts:
        for k, ring in enumerate(rings):
            x, y = ring[:, 0] - ox, ring[:, 1] - oy
            x2, y2 = np.roll(x, -1), np.roll(y, -1)
            cr = x * y2 - x2 * y
            a = cr.sum() / 2
            sign = (1 if k == 0 else -1) * (1 if a >= 0 else -1)
            area += sign * a
            mx += sign * ((x + x2) * cr).sum() / 6
            my += sign * ((y + y2) * cr).sum() / 6
    if area == 0:
        return 0.0, None
    return area, (mx / area + ox, my / area + oy)
