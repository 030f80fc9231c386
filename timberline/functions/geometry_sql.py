"""Polygon geometry written as plain SQL, for the reference queries of the jobs.

The reference SQL states what a job returns without the Spark plan's
shortcuts (cover runs, column blocks, tiles): every vertex is projected,
every ring is an explicit list of edges, and a cell centre lies in a polygon
when an odd number of edges cross the horizontal ray to its right.  The
builders below return SQL text over any relation with an id, a geometry
column ``geom`` (parts, rings, vertices) and, for cells, integer ``col`` and
``row``.
"""

from __future__ import annotations

from timberline.functions.projection_sql import ALBERS_CONSTANTS_SQL, albers_forward_sql

# the cell grid of the raster tables
CELL_GRID_SQL = "SELECT * FROM raster_grids WHERE grid_name = 'fl_ele_30m'"


def vertices_sql(source: str, ids: str) -> str:
    """``ids, pi, ri, vi, nv, x, y``: every vertex projected to EPSG:3310.

    ``pi``, ``ri``, ``vi`` number parts, rings and vertices from 1; ``nv`` is
    the ring's vertex count.
    """
    fx, fy = albers_forward_sql("v.x", "v.y")
    return f"""
    SELECT {ids}, pi, ri, vi, nv, {fx} AS x, {fy} AS y
    FROM (
      SELECT {ids}, pi, ri, unnest(ring) AS v, generate_subscripts(ring, 1) AS vi, len(ring) AS nv
      FROM (
        SELECT {ids}, pi, unnest(part) AS ring, generate_subscripts(part, 1) AS ri
        FROM (SELECT {ids}, unnest(geom) AS part, generate_subscripts(geom, 1) AS pi FROM ({source}) AS s)
      )
    ) CROSS JOIN ({ALBERS_CONSTANTS_SQL}) AS k
    """


def edges_sql(vertices: str, ids: list[str]) -> str:
    """``ids, pi, ri, x1, y1, x2, y2``: each vertex to the next, the last back to the first."""
    on = " AND ".join(f"a.{i} = b.{i}" for i in ids)
    sel = ", ".join(f"a.{i}" for i in ids)
    return f"""
    SELECT {sel}, a.pi, a.ri, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
    FROM ({vertices}) AS a JOIN ({vertices}) AS b
      ON {on} AND a.pi = b.pi AND a.ri = b.ri AND b.vi = a.vi % a.nv + 1
    """


def moments_sql(vertices: str, ids: list[str]) -> str:
    """``ids, area, cx, cy``: planar area (holes subtracted) and area centroid per feature.

    Each ring's shoelace sums are taken relative to the feature's first
    vertex; exteriors add their absolute area, holes subtract theirs.
    """
    sel = ", ".join(ids)
    on = " AND ".join(f"e.{i} = o.{i}" for i in ids)
    edges = edges_sql(vertices, ids)
    return f"""
    WITH o AS (SELECT {sel}, x AS ox, y AS oy FROM ({vertices}) WHERE pi = 1 AND ri = 1 AND vi = 1),
    e AS (
      SELECT e.*, o.ox, o.oy,
        (e.x1 - o.ox) * (e.y2 - o.oy) - (e.x2 - o.ox) * (e.y1 - o.oy) AS cr
      FROM ({edges}) AS e JOIN o ON {on}
    ),
    rings AS (
      SELECT {sel}, pi, ri, SUM(cr) / 2 AS a,
        SUM((x1 - ox + x2 - ox) * cr) / 6 AS mx, SUM((y1 - oy + y2 - oy) * cr) / 6 AS my,
        ANY_VALUE(ox) AS ox, ANY_VALUE(oy) AS oy
      FROM e GROUP BY {sel}, pi, ri
    ),
    signed AS (
      SELECT {sel}, ox, oy, (CASE WHEN ri = 1 THEN 1 ELSE -1 END) * sign(a) AS s, a, mx, my FROM rings
    )
    SELECT {sel}, SUM(s * a) AS area,
      CASE WHEN SUM(s * a) <> 0 THEN SUM(s * mx) / SUM(s * a) + ANY_VALUE(ox) END AS cx,
      CASE WHEN SUM(s * a) <> 0 THEN SUM(s * my) / SUM(s * a) + ANY_VALUE(oy) END AS cy
    FROM signed GROUP BY {sel}
    """


def cells_inside_sql(cells: str, edges: str, ids: list[str]) -> str:
    """``ids, col, row``: cells of ``cells`` whose centre lies inside a feature (even-odd rule)."""
    sel = ", ".join(f"e.{i}" for i in ids)
    return f"""
    SELECT {sel}, c.col, c.row
    FROM (
      SELECT c.col, c.row, g.x0 + (c.col + 0.5) * g.dx AS cx, g.y0 - (c.row + 0.5) * g.dy AS cy
      FROM ({cells}) AS c CROSS JOIN ({CELL_GRID_SQL}) AS g
    ) AS c
    JOIN ({edges}) AS e ON c.cy >= least(e.y1, e.y2) AND c.cy < greatest(e.y1, e.y2)
    WHERE e.x1 + (c.cy - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) > c.cx
    GROUP BY {sel}, c.col, c.row
    HAVING COUNT(*) % 2 = 1
    """


def all_grid_cells_sql() -> str:
    """Every cell of the cell grid."""
    return f"""
    SELECT CAST(c.col AS INTEGER) AS col, CAST(r.row AS INTEGER) AS row
    FROM ({CELL_GRID_SQL}) AS g
    CROSS JOIN LATERAL (SELECT range AS col FROM range(g.ncol)) AS c
    CROSS JOIN LATERAL (SELECT range AS row FROM range(g.nrow)) AS r
    """
