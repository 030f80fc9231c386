"""Connected regions of equal cells on a grid.

The cells are cut into square tiles. One task finds the regions inside each tile; what reaches over a border is
joined by the labels of the two cells that touch there. Only these border labels go through repeated joins,
however far a region winds through the grid.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timberline.operators.components import connected_components
from timberline.session import work_root

TILE = 256
#: (column, row) steps to the touching cells that come before a cell in row order.
BEFORE = ((-1, 0), (-1, -1), (0, -1), (1, -1))
#: A cell's number is row * 2^32 + column + 2^31, so numbers sort by row, then column, for columns below zero too.
ROW, ZERO = 1 << 32, 1 << 31


def joined_nodes(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least node reachable from each of `count` nodes over the links a-b."""
    root = np.arange(count)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_links = low != high
        if not open_links.any():
            return root
        a, b = a[open_links], b[open_links]
        np.minimum.at(root, high[open_links], low[open_links])
        while (root[root] != root).any():
            root = root[root]


def _label_tile(tile: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def label(cells: pd.DataFrame) -> pd.DataFrame:
        """Each region of a tile with its size, and each cell on the tile's border with its region."""
        number = cells["row"].to_numpy(np.int64) * ROW + cells["col"].to_numpy(np.int64) + ZERO
        order = np.argsort(number)
        number, cells = number[order], cells.iloc[order]
        kind = pd.factorize(cells["value"])[0]
        links = []
        for right, down in BEFORE:
            other = np.searchsorted(number, number + right + down * ROW)
            same = (number[other] == number + right + down * ROW) & (kind[other] == kind)
            links.append((np.flatnonzero(same), other[same]))
        root = joined_nodes(len(number), *(np.concatenate(side) for side in zip(*links)))
        heads, sizes = np.unique(root, return_counts=True)
        regions = pd.DataFrame({"node": number[heads], "value": cells["value"].to_numpy()[heads], "cells": sizes})
        edge = (cells[["col", "row"]].to_numpy() % tile % (tile - 1) == 0).any(axis=1)
        border = pd.DataFrame({"node": number[root[edge]], "value": cells["value"][edge], "col": cells["col"][edge], "row": cells["row"][edge]})
        both = pd.concat([regions, border])
        return both.astype({"cells": "Int64", "col": "Int64", "row": "Int64"})

    return label


def _tile_of(c: str | Column, tile: int) -> Column:
    return F.floor((F.col(c) if isinstance(c, str) else c) / tile)


def connected_regions(cells: DataFrame, value: str, tile: int = TILE) -> DataFrame:
    """``col, row, <value>, cells`` for each region: its first cell by row, then column, and its size.

    A region is a largest set of cells with one value that are linked by touching cells, at sides or corners.
    ``cells`` has one row for each ``(col, row)``, with a value that is not null. `tile` is at least 2.
    """
    work_root(cells.sparkSession)
    dealt = cells.select("col", "row", F.col(value).alias("value"))
    dealt = dealt.groupBy(_tile_of("col", tile).alias("tile_col"), _tile_of("row", tile).alias("tile_row"))
    kind = cells.schema[value].dataType.simpleString()
    found = dealt.applyInPandas(_label_tile(tile), f"node long, value {kind}, cells long, col int, row int").checkpoint()
    border = found.filter("cells is null").drop("cells")
    steps = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.lit(r).alias("r")) for c, r in BEFORE]))
    near = border.select("*", steps.alias("step")).select(
        F.col("node").alias("a"), "value", (F.col("col") + F.col("step.c")).alias("near_col"), (F.col("row") + F.col("step.r")).alias("near_row"), "col", "row"
    )
    apart = (_tile_of("col", tile) != _tile_of("near_col", tile)) | (_tile_of("row", tile) != _tile_of("near_row", tile))
    near = near.filter(apart).select("a", "value", F.col("near_col").alias("col"), F.col("near_row").alias("row"))
    roots = connected_components(near.join(border.withColumnRenamed("node", "b"), ["col", "row", "value"]).select("a", "b"))
    whole = found.filter("cells is not null").select("node", "value", "cells").join(roots, "node", "left")
    whole = whole.groupBy(F.coalesce("root", "node").alias("first")).agg(F.min("value").alias(value), F.sum("cells").alias("cells"))
    return whole.select(
        (F.pmod("first", F.lit(ROW)) - ZERO).cast("int").alias("col"), F.shiftright("first", 32).cast("int").alias("row"), value, "cells"
    )
