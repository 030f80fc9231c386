"""Spatial joins between polygons, grid cells and points, all as equi-joins.

Point-in-polygon over a grid is a scanline problem: for one grid row, the cell
centres inside a polygon form runs of columns between consecutive crossings of
the polygon boundary with the row's centre line.  :func:`cover_intervals`
turns polygons into such ``(row, col_lo, col_hi)`` runs with one explode and
one window, and :func:`covered_cells` / :func:`attach_cover` join cells to the
runs on ``(row, column block)`` plus a range filter.  No polygon is ever copied
next to every cell, and no step compares all cells with all polygons.

Containment is even-odd over all rings of a feature, so holes are excluded.
A centre lies in a run when ``x_in <= x < x_out``; a centre exactly on an edge
may fall either way, the same way for the grid and for the point test.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timberline.functions.geometry import ring_edges
from timberline.operators.grid import Grid
from timberline.operators.table import BROADCAST_ROW_LIMIT

DEFAULT_BLOCK = 256


def polygon_edges(polys: DataFrame, id_cols: Sequence[str], geom: str = "geom") -> DataFrame:
    """One row per non-horizontal boundary edge: ``id_cols, x1, y1, x2, y2``."""
    e = polys.select(*id_cols, F.explode(ring_edges(F.col(geom))).alias("__e"))
    return e.select(*id_cols, "__e.x1", "__e.y1", "__e.x2", "__e.y2").where(F.col("y1") != F.col("y2"))


def _crossing_x(y: Column) -> Column:
    return F.col("x1") + (y - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))


def cover_intervals(polys: DataFrame, grid: Grid, id_cols: Sequence[str], geom: str = "geom") -> DataFrame:
    """Runs of grid columns whose cell centres lie inside each polygon.

    ``polys`` holds geometries in the grid's CRS.  Returns ``id_cols, row,
    col_lo, col_hi`` with ``0 <= col_lo <= col_hi < ncol``; a polygon covering
    no centre yields no run.
    """
    ids = list(id_cols)
    edges = polygon_edges(polys, ids, geom)
    ylo = F.least("y1", "y2")
    yhi = F.greatest("y1", "y2")
    # candidate rows (one row of slack each side; the exact test follows)
    first = F.greatest(F.lit(0), F.ceil((F.lit(grid.y0) - yhi) / F.lit(grid.dy) - F.lit(0.5)).cast("int") - 1)
    last = F.least(F.lit(grid.nrow - 1), F.floor((F.lit(grid.y0) - ylo) / F.lit(grid.dy) - F.lit(0.5)).cast("int") + 1)
    crossings = (
        edges.where(first <= last)
        .select(*ids, "x1", "y1", "x2", "y2", F.explode(F.sequence(first, last)).alias("row"))
        .withColumn("__yc", grid.centre_y(F.col("row")))
        .where((F.least("y1", "y2") <= F.col("__yc")) & (F.col("__yc") < F.greatest("y1", "y2")))
        .select(*ids, "row", _crossing_x(F.col("__yc")).alias("__xc"))
    )
    w = Window.partitionBy(*ids, "row").orderBy("__xc")
    paired = crossings.withColumn("__pair", F.floor((F.row_number().over(w) - 1) / 2))
    runs = paired.groupBy(*ids, "row", "__pair").agg(F.min("__xc").alias("__xa"), F.max("__xc").alias("__xb"))
    lo = F.ceil((F.col("__xa") - F.lit(grid.x0)) / F.lit(grid.dx) - F.lit(0.5))
    hi = F.ceil((F.col("__xb") - F.lit(grid.x0)) / F.lit(grid.dx) - F.lit(0.5)) - 1
    runs = runs.select(
        *ids,
        "row",
        F.greatest(F.lit(0), F.least(lo, F.lit(grid.ncol))).cast("int").alias("col_lo"),
        F.least(F.lit(grid.ncol - 1), F.greatest(hi, F.lit(-1))).cast("int").alias("col_hi"),
    )
    return runs.where(F.col("col_lo") <= F.col("col_hi"))


def blocked_runs(runs: DataFrame, block: int) -> DataFrame:
    """Split runs into the column blocks they touch, the equi-join key with cells."""
    return runs.withColumn(
        "__blk",
        F.explode(F.sequence(F.floor(F.col("col_lo") / block).cast("int"), F.floor(F.col("col_hi") / block).cast("int"))),
    )


def blocked_cells(cells: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Distinct cells, partitioned once by ``(row, column block)`` for cover joins.

    ``cells`` may repeat a ``(col, row)`` with identical rows.  The rows are
    hash-partitioned on ``(row, __blk)`` and deduplicated inside that
    partitioning, so the deduplication, the join with polygon runs on the
    same key and the per-cell aggregation after it all reuse this one
    shuffle of the (large) cell table.  A key holds at most ``block`` cells.
    """
    b = cells.withColumn("__blk", F.floor(F.col("col") / block).cast("int")).repartition("row", "__blk")
    return b.dropDuplicates(["row", "__blk", "col"])


def _with_block(cells: DataFrame, block: int) -> DataFrame:
    if "__blk" in cells.columns:
        return cells
    return cells.withColumn("__blk", F.floor(F.col("col") / block).cast("int"))


def covered_cells(
    cells: DataFrame, runs: DataFrame, id_cols: Sequence[str], block: int = DEFAULT_BLOCK, how: str = "inner"
) -> DataFrame:
    """Pair each cell with every polygon whose run covers its centre.

    ``cells`` needs integer ``col`` and ``row``; ``runs`` comes from
    :func:`cover_intervals`.  The join is an equi-join on ``(row, block)``
    with a range filter on ``col``; a run spanning many blocks is split, so
    no single key carries a whole polygon.
    """
    c = _with_block(cells, block)
    r = blocked_runs(runs, block).select(
        F.col("row").alias("__rrow"), F.col("__blk").alias("__rblk"), "col_lo", "col_hi", *id_cols
    )
    cond = (c["row"] == r["__rrow"]) & (c["__blk"] == r["__rblk"]) & c["col"].between(r["col_lo"], r["col_hi"])
    return c.join(r, cond, how).drop("__blk", "__rrow", "__rblk", "col_lo", "col_hi")


def rasterize(runs: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Every covered grid cell of each polygon, ``id_cols, col, row``."""
    return runs.select(*id_cols, "row", F.explode(F.sequence("col_lo", "col_hi")).alias("col"))


def highest_runs(runs: DataFrame, top: str, partitions: int = 1, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Runs that no longer overlap: ``row, col_lo, col_hi, top``, with the greatest ``top`` wherever several cover.

    Overlaps are settled inside column blocks, before any cell is listed.  Of
    runs that cover the same part of a block only the greatest is kept, so what
    a block holds is bounded by its width, however many polygons lie there.
    ``partitions`` is the number of tasks that the blocks are spread over.
    """
    place = ["row", "__blk"]
    cut = blocked_runs(runs, block).select(
        *place,
        F.greatest("col_lo", F.col("__blk") * block).alias("__lo"),
        F.least("col_hi", F.col("__blk") * block + (block - 1)).alias("__hi"),
        top,
    )
    parts = cut.repartition(partitions, *place).groupBy(*place, "__lo", "__hi").agg(F.max(top).alias(top))
    blocks = parts.groupBy(*place).agg(F.collect_list(F.struct(top, "__lo", "__hi")).alias("__runs"))
    borders = F.concat(F.transform("__runs", lambda r: r["__lo"]), F.transform("__runs", lambda r: r["__hi"] + 1))
    blocks = blocks.withColumn("__at", F.array_sort(F.array_distinct(borders)))

    def stretch(lo: Column, i: Column) -> Column:
        over = F.filter("__runs", lambda r: (r["__lo"] <= lo) & (lo <= r["__hi"]))
        return F.struct(lo.alias("col_lo"), (F.get("__at", i + 1) - 1).alias("col_hi"), F.array_max(over)[top].alias(top))

    apart = blocks.select("row", F.explode(F.transform("__at", stretch)).alias("__s"))
    return apart.select("row", "__s.*").where(F.col(top).isNotNull())


@dataclass
class CoverLayer:
    """A polygon layer to attach to cells.

    ``runs`` come from :func:`cover_intervals` and must hold ``order`` (the
    overlap priority: the highest value wins) and the ``values`` columns,
    which are attached to the cells under the given output names.
    """

    name: str
    runs: DataFrame
    order: str
    values: dict[str, str] = field(default_factory=dict)


def attach_cover(cells: DataFrame, layers: Sequence[CoverLayer], block: int = DEFAULT_BLOCK) -> DataFrame:
    """Attach, per cell, the values of the highest-priority covering polygon of each layer.

    One join handles all layers: their runs are unioned into a single table and
    the per-layer winner is a ``max_by`` in the aggregation that follows the
    join.  The aggregation groups on the join key plus ``col``, so it reuses the
    join's partitioning instead of shuffling again.  Cells covered by no
    polygon of a layer get nulls for that layer; every input cell is kept.
    ``cells`` must be distinct on ``(col, row)``; cells from
    :func:`blocked_cells` keep their partitioning through the join and the
    aggregation, so the cell table is shuffled once.
    """
    out_fields: list[tuple[str, object]] = []
    for layer in layers:
        for out, src in layer.values.items():
            out_fields.append((out, layer.runs.schema[src].dataType))
    pieces = []
    for layer in layers:
        payload = []
        for out, dtype in out_fields:
            src = layer.values.get(out) if out in layer.values else None
            payload.append((F.col(src) if src else F.lit(None)).cast(dtype).alias(out))
        pieces.append(
            layer.runs.select(
                F.lit(layer.name).alias("__layer"),
                F.col(layer.order).cast("long").alias("__order"),
                "row",
                "col_lo",
                "col_hi",
                F.struct(*payload).alias("__payload"),
            )
        )
    runs = pieces[0]
    for p in pieces[1:]:
        runs = runs.unionByName(p)

    cell_cols = [c for c in cells.columns if c not in ("col", "row", "__blk")]
    c = _with_block(cells, block)
    c = c.select("col", "row", "__blk", F.struct(*cell_cols).alias("__cell") if cell_cols else F.lit(None).alias("__cell"))
    r = blocked_runs(runs, block).select(
        F.col("row").alias("__rrow"), F.col("__blk").alias("__rblk"), "col_lo", "col_hi", "__layer", "__order", "__payload"
    )
    cond = (c["row"] == r["__rrow"]) & (c["__blk"] == r["__rblk"]) & c["col"].between(r["col_lo"], r["col_hi"])
    joined = c.join(r, cond, "left")
    aggs = [F.any_value("__cell").alias("__cell")]
    for layer in layers:
        aggs.append(
            F.max_by("__payload", F.when(F.col("__layer") == layer.name, F.col("__order"))).alias(f"__w_{layer.name}")
        )
    grouped = joined.groupBy("row", "__blk", "col").agg(*aggs)
    sel = [F.col("col"), F.col("row")] + [F.col(f"__cell.{c}").alias(c) for c in cell_cols]
    for layer in layers:
        for out in layer.values:
            sel.append(F.col(f"__w_{layer.name}.{out}").alias(out))
    return grouped.select(*sel)


def points_in_polygons(
    points: DataFrame,
    point_id: Sequence[str],
    x: str,
    y: str,
    polys: DataFrame,
    id_cols: Sequence[str],
    band: float,
    geom: str = "geom",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
    salt: int = 32,
) -> DataFrame:
    """Exact even-odd point-in-polygon test for arbitrary points.

    Edges are split into horizontal bands of height ``band`` and joined to the
    points of the same band; a point is inside a polygon when an odd number of
    that polygon's edges cross the horizontal ray to its right.  Returns one
    row per point and containing polygon: ``point_id, id_cols``.  Points and
    polygons share a CRS.

    The banded edge table of a reference layer is small and fixed, so after a
    row-count check it is broadcast and the points never move.  Above the
    bound, points are spread over ``salt`` sub-keys per band (and the edges
    copied to each), so a band holding many points is not one task.
    """
    ids = list(id_cols)
    pid = list(point_id)
    edges = polygon_edges(polys, ids, geom)
    b_lo = F.floor(F.least("y1", "y2") / F.lit(band)).cast("long")
    b_hi = F.floor(F.greatest("y1", "y2") / F.lit(band)).cast("long")
    e = edges.withColumn("__band", F.explode(F.sequence(b_lo, b_hi)))
    p = points.select(*pid, F.col(x).alias("__px"), F.col(y).alias("__py")).where(
        F.col("__px").isNotNull() & F.col("__py").isNotNull()
    )
    p = p.withColumn("__band", F.floor(F.col("__py") / F.lit(band)).cast("long"))
    n_edges = e.count()
    if n_edges <= max_broadcast_rows:
        j = p.join(F.broadcast(e), "__band")
    else:
        p = p.withColumn("__salt", F.pmod(F.xxhash64(*pid), F.lit(salt)).cast("int"))
        e = e.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
        j = p.join(e, ["__band", "__salt"])
    j = j.where((F.least("y1", "y2") <= F.col("__py")) & (F.col("__py") < F.greatest("y1", "y2")))
    j = j.where(_crossing_x(F.col("__py")) > F.col("__px"))
    counts = j.groupBy(*pid, *ids).count()
    return counts.where(F.col("count") % 2 == 1).select(*pid, *ids)
