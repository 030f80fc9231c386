"""Grid operators on cell tables keyed by ``(col, row)``.

Slopes are computed in tiles that get a copy of the cells around them, so they need one shuffle and no
self-join.  In resampling each source cell lists the target cells that it covers, which needs no shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timberline.functions.crs import AlbersEqualArea, forward_point, with_projected
from timberline.operators.grid import Grid

#: Rows and columns of the tiles in which slopes are computed.
SLOPE_TILE = 256


def _slope_of_tile(grid: Grid, tile: int):
    """Slopes of one tile's own cells, from its cells and those copied from the tiles around it."""

    def slope(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        left, top = (k * tile - 1 for k in key)
        v = np.full((tile + 2, tile + 2), np.nan)
        v[cells["row"] - top, cells["col"] - left] = cells["v"]
        # The window is a b c / d . f / g h i, from the row above, west to east.
        a, b, c = (v[:-2, k : k + tile] for k in range(3))
        d, _, f = (v[1:-1, k : k + tile] for k in range(3))
        g, h, i = (v[2:, k : k + tile] for k in range(3))
        p = ((c + 2 * f + i) - (a + 2 * d + g)) / (8 * grid.dx)
        q = ((g + 2 * h + i) - (a + 2 * b + c)) / (8 * grid.dy)
        row, col = np.nonzero(~np.isnan(v[1:-1, 1:-1]))
        degrees = pd.array(np.degrees(np.arctan(np.sqrt(p * p + q * q)))[row, col], "Float64")
        return pd.DataFrame({"col": col + left + 1, "row": row + top + 1, "slope_deg": degrees})

    return slope


def slope_degrees(cells: DataFrame, value: str, grid: Grid, tile: int = SLOPE_TILE) -> DataFrame:
    """Horn's eight-neighbour slope in degrees for every cell with a value.

    ``cells`` is distinct on ``(col, row)``.  The slope is null when any of
    the eight neighbours is missing or null.  Cells are dealt to square tiles; only those on a tile's border
    are copied, to the tiles that touch them, so little more than one row per cell is shuffled.
    """

    def tiles(c: str) -> Column:
        """The tiles whose cells have a cell of this column or row as themselves or as a neighbour."""
        return F.explode(F.array_distinct(F.array(*[F.floor((F.col(c) + k) / tile).cast("int") for k in (-1, 0, 1)])))

    src = cells.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double"))).select("col", "row", F.col(value).cast("double").alias("v"))
    dealt = src.select("*", tiles("col").alias("__across")).select("*", tiles("row").alias("__down"))
    return dealt.groupBy("__across", "__down").applyInPandas(_slope_of_tile(grid, tile), "col int, row int, slope_deg double")


def warp_nearest(cells: DataFrame, value: str, src: Grid, dst: Grid) -> DataFrame:
    """Nearest-neighbour resample onto another grid in the same CRS, finer or coarser.

    A target cell takes the value of the source cell containing its centre.  Each source cell lists the
    target cells near its own square and keeps those whose centre falls into it, so there is no join.
    """

    def near(low: Column, high: Column) -> Column:
        return F.sequence((F.least(low, high) - 1).cast("long"), (F.greatest(low, high) + 1).cast("long"))

    half_x, half_y = src.dx / 2, src.dy / 2
    x, y = src.centre_x(F.col("col")), src.centre_y(F.col("row"))
    t = cells.select(
        F.col("col").alias("__c"),
        F.col("row").alias("__r"),
        value,
        F.explode(near(dst.col_of(x - half_x), dst.col_of(x + half_x))).alias("col"),
        near(dst.row_of(y - half_y), dst.row_of(y + half_y)).alias("__rows"),
    ).where(src.col_of(dst.centre_x(F.col("col"))) == F.col("__c"))
    t = t.select("__c", "__r", value, "col", F.explode("__rows").alias("row")).where(
        (src.row_of(dst.centre_y(F.col("row"))) == F.col("__r")) & dst.on_grid(F.col("col"), F.col("row"))
    )
    return t.select(F.col("col").cast("int").alias("col"), F.col("row").cast("int").alias("row"), value)


def reproject_nearest(cells: DataFrame, src: Grid, dst: Grid) -> DataFrame:
    """Nearest-neighbour resample onto a grid in any supported coordinate system, finer or coarser.

    A target cell takes all columns of the source cell that contains its centre. Each source cell projects its
    outline and lists the target cells whose centres may lie under it; these are projected back exactly and kept
    if they fall into the source cell. So the work follows the source cells, not the size of the target grid, and
    nothing is joined. ``cells`` is distinct on ``(col, row)``. Source cells may be up to some 10 km wide.
    """
    values = [c for c in cells.columns if c not in ("col", "row")]
    x, y = src.centre_x(F.col("col")), src.centre_y(F.col("row"))
    df = cells.select(F.col("col").alias("__c"), F.col("row").alias("__r"), *values, x.alias("__x0"), y.alias("__y0"))
    df = df.withColumns({"__x1": F.col("__x0") + src.dx / 2, "__y1": F.col("__y0") - src.dy / 2})
    # The middle, the right edge and the lower edge give the cell's outline as a parallelogram.
    for k, (a, b) in enumerate((("__x0", "__y0"), ("__x1", "__y0"), ("__x0", "__y1"))):
        df = with_projected(df, a, b, f"__u{k}", f"__v{k}", src.crs, dst.crs)

    def centres(axis: str, start: float, step: float, count: int) -> Column:
        """Target columns or rows whose centres lie within the outline, with a margin for its curved edges."""
        half = (F.abs(F.col(f"{axis}1") - F.col(f"{axis}0")) + F.abs(F.col(f"{axis}2") - F.col(f"{axis}0"))) * 1.02
        middle = (F.col(f"{axis}0") - start) / step - 0.5
        low = F.greatest(F.ceil(middle - half / abs(step) - 1e-6), F.lit(0)).cast("long")
        high = F.least(F.floor(middle + half / abs(step) + 1e-6), F.lit(count - 1)).cast("long")
        return F.when(low <= high, F.sequence(low, high))

    df = df.select("__c", "__r", *values, centres("__u", dst.x0, dst.dx, dst.ncol).alias("__cols"), centres("__v", dst.y0, -dst.dy, dst.nrow).alias("__rows"))
    # Outer explodes: inner ones add a filter on the sequences, which Spark would push below the projections and
    # so repeat these many times over.
    df = df.select("__c", "__r", *values, "__rows", F.explode_outer("__cols").alias("col"))
    df = df.select("__c", "__r", *values, "col", F.explode_outer("__rows").alias("row")).where("col is not null and row is not null")
    df = df.withColumns({"__u": dst.centre_x(F.col("col")), "__v": dst.centre_y(F.col("row"))})
    df = with_projected(df, "__u", "__v", "__x", "__y", dst.crs, src.crs)
    df = df.where((src.col_of(F.col("__x")) == F.col("__c")) & (src.row_of(F.col("__y")) == F.col("__r")))
    return df.select(F.col("col").cast("int").alias("col"), F.col("row").cast("int").alias("row"), *values)


def projected_box(crs: AlbersEqualArea, lon_min: float, lat_min: float, lon_max: float, lat_max: float, steps: int = 200):
    """The projected rectangle bounding a longitude/latitude box's outline.

    Edges are densified, and the central meridian is added where it crosses
    the box, because parallels project to arcs whose extreme lies there.
    """
    lons = [lon_min + (lon_max - lon_min) * k / steps for k in range(steps + 1)]
    lats = [lat_min + (lat_max - lat_min) * k / steps for k in range(steps + 1)]
    if lon_min < crs.lon_0 < lon_max:
        lons.append(crs.lon_0)
    pts = [forward_point(crs, lo, la) for lo in lons for la in (lat_min, lat_max)]
    pts += [forward_point(crs, lo, la) for la in lats for lo in (lon_min, lon_max)]
    xs = [p[0] for p in pts]
    ys = [p[1] for p in pts]
    return min(xs), min(ys), max(xs), max(ys)


def crop(cells: DataFrame, grid: Grid, xmin: float, ymin: float, xmax: float, ymax: float) -> DataFrame:
    """Keep whole cells whose square intersects the rectangle (borders touching count).

    The rectangle becomes integer column and row bounds, so the filter is
    pushed down to the Parquet scan.
    """
    col_lo = math.ceil((xmin - grid.x0) / grid.dx) - 1
    col_hi = math.floor((xmax - grid.x0) / grid.dx)
    row_lo = math.ceil((grid.y0 - ymax) / grid.dy) - 1
    row_hi = math.floor((grid.y0 - ymin) / grid.dy)
    return cells.where(F.col("col").between(col_lo, col_hi) & F.col("row").between(row_lo, row_hi))


def disaggregate(cells: DataFrame, value: str, factor: int) -> DataFrame:
    """Split each cell into ``factor`` x ``factor`` cells carrying its value."""
    idx = F.sequence(F.lit(0), F.lit(factor - 1))
    return cells.select(
        F.explode(idx).alias("__i"), F.col("col"), F.col("row"), F.col(value)
    ).select(
        (F.col("col") * factor + F.col("__i")).cast("int").alias("col10"),
        F.explode(idx).alias("__j"),
        "row",
        value,
    ).select("col10", (F.col("row") * factor + F.col("__j")).cast("int").alias("row10"), value)


def overwrite_valid(base: DataFrame, valid: str, other: DataFrame, value: str) -> DataFrame:
    """``other.value`` wherever ``base.valid`` is non-null, else null, on base's cells."""
    j = base.select("col", "row", valid).join(other.select("col", "row", value), ["col", "row"], "left")
    return j.select("col", "row", F.when(F.col(valid).isNotNull(), F.col(value)).alias("value"))
