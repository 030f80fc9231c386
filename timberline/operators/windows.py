"""Sums over square windows around the cells of a raster."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE = 512


def _sums_of_tile(reach: int, tile: int):
    """Windows around one tile's own cells, from its cells and those copied from around it."""

    def window(total: np.ndarray) -> np.ndarray:
        """Sums of all squares of 2 * reach + 1 cells, from the sums above and left of each corner."""
        corner = np.pad(total.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
        side = 2 * reach + 1
        return corner[side:, side:] - corner[:-side, side:] - corner[side:, :-side] + corner[:-side, :-side]

    def sums(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        left, top = (k * tile - reach for k in key)
        at = cells["row"].to_numpy() - top, cells["col"].to_numpy() - left
        held, value = np.zeros((2, tile + 2 * reach, tile + 2 * reach))
        held[at], value[at] = 1, cells["v"]
        row, col = np.nonzero(held[reach : reach + tile, reach : reach + tile])
        return pd.DataFrame(
            {
                "col": col + left + reach,
                "row": row + top + reach,
                "near": np.rint(window(held)[row, col]).astype(np.int64),
                "total": window(value)[row, col],
            }
        )

    return sums


def window_sums(cells: DataFrame, value: str, reach: int, tile: int = TILE) -> DataFrame:
    """``col, row, near, total``: number and sum of the values at most `reach` columns and rows from each cell.

    ``cells`` is distinct on ``(col, row)``, without nulls. Cells are dealt to square tiles; those within reach of
    another tile are copied to it. The work per cell does not depend on the reach.
    """
    tiles = lambda c: F.explode(F.sequence(*[F.floor((F.col(c) + k) / tile).cast("int") for k in (-reach, reach)]))
    dealt = cells.select("col", "row", F.col(value).cast("double").alias("v"), tiles("col").alias("__across"))
    dealt = dealt.select("*", tiles("row").alias("__down"))
    return dealt.groupBy("__across", "__down").applyInPandas(_sums_of_tile(reach, tile), "col int, row int, near long, total double")
