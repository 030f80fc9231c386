"""Raster grid definitions and cell/coordinate arithmetic.

A raster is a DataFrame of cells keyed by integer ``(col, row)``; ``row``
counts down from the top edge.  The grid itself (origin, cell size, extent,
CRS) is a few numbers, so it lives on the driver as a :class:`Grid` and is
turned into literal Column arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timberline.functions.crs import AlbersEqualArea, crs_by_code


@dataclass(frozen=True)
class Grid:
    """A north-up raster grid: top-left corner ``(x0, y0)``, cell size ``(dx, dy)``."""

    name: str
    crs: str
    x0: float
    y0: float
    dx: float
    dy: float
    ncol: int
    nrow: int

    @property
    def projection(self) -> AlbersEqualArea:
        return crs_by_code(self.crs)

    @property
    def cell_area(self) -> float:
        return self.dx * self.dy

    def centre_x(self, col: Column) -> Column:
        return F.lit(self.x0) + (col.cast("double") + F.lit(0.5)) * F.lit(self.dx)

    def centre_y(self, row: Column) -> Column:
        return F.lit(self.y0) - (row.cast("double") + F.lit(0.5)) * F.lit(self.dy)

    def col_of(self, x: Column) -> Column:
        """Column index of the cell containing x (may lie off the grid)."""
        return F.floor((x - F.lit(self.x0)) / F.lit(self.dx)).cast("long")

    def row_of(self, y: Column) -> Column:
        """Row index of the cell containing y (may lie off the grid)."""
        return F.floor((F.lit(self.y0) - y) / F.lit(self.dy)).cast("long")

    def on_grid(self, col: Column, row: Column) -> Column:
        return col.between(0, self.ncol - 1) & row.between(0, self.nrow - 1)


def grids_from_table(raster_grids: DataFrame) -> dict[str, Grid]:
    """Read grid definitions from a ``raster_grids`` table.

    The table holds one row per grid (a handful at most), so it is collected
    to the driver as plan parameters.
    """
    rows = raster_grids.select("grid_name", "crs", "x0", "y0", "dx", "dy", "ncol", "nrow").collect()
    return {
        r["grid_name"]: Grid(
            r["grid_name"], r["crs"], float(r["x0"]), float(r["y0"]), float(r["dx"]), float(r["dy"]),
            int(r["ncol"]), int(r["nrow"]),
        )
        for r in rows
    }


def load_grid(raster_grids: DataFrame, name: str) -> Grid:
    grids = grids_from_table(raster_grids)
    if name not in grids:
        raise KeyError(f"grid {name!r} not in raster_grids (have {sorted(grids)})")
    return grids[name]


def raster_to_points(cells: DataFrame, grid: Grid, x: str = "x", y: str = "y") -> DataFrame:
    """Add the centre of each cell in the grid's CRS."""
    return cells.withColumns({x: grid.centre_x(F.col("col")), y: grid.centre_y(F.col("row"))})


def sample_at_points(points: DataFrame, cells: DataFrame, grid: Grid, x: str = "x", y: str = "y") -> DataFrame:
    """Values of the cell containing each point (floor of the offsets from the origin).

    ``cells`` is keyed by ``(col, row)`` and distinct on it; every point is
    kept, with nulls when it lies off the grid or its cell has no row.  The
    cell table is first cut to the cells that points fall in (a semi join
    whose small side is broadcast when measured small), so a large raster is
    not shuffled whole for a few lookups.
    """
    col = grid.col_of(F.col(x))
    row = grid.row_of(F.col(y))
    ok = grid.on_grid(col, row)
    p = points.withColumns({"__col": F.when(ok, col).cast("int"), "__row": F.when(ok, row).cast("int")})
    keys = p.select(F.col("__col").alias("col"), F.col("__row").alias("row")).where(F.col("col").isNotNull()).distinct()
    hit = cells.join(keys, ["col", "row"], "left_semi")
    values = [c for c in cells.columns if c not in ("col", "row")]
    h = hit.select(F.col("col").alias("__col"), F.col("row").alias("__row"), *values)
    return p.join(h, ["__col", "__row"], "left").drop("__col", "__row")


def mask(cells: DataFrame, by: DataFrame, inverse: bool = False) -> DataFrame:
    """Cells of ``cells`` where ``by`` has a cell (or, with ``inverse``, where it has none)."""
    return cells.join(by.select("col", "row"), ["col", "row"], "left_anti" if inverse else "left_semi")


def crop_cells(cells: DataFrame, col_lo: int, col_hi: int, row_lo: int, row_hi: int) -> DataFrame:
    """Cells inside an inclusive column and row window (pushed down to the scan)."""
    return cells.where(F.col("col").between(col_lo, col_hi) & F.col("row").between(row_lo, row_hi))
