"""Comparing query results: Spark DataFrames against DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "raster_grids",
    "terrain_cells",
    "biomass_bands",
    "regional_forest_cells",
    "forest_code_labels",
    "residue_rates",
    "harvest_clusters",
    "boundary_polygons",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of a dataset folder as a view."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(root: str, sql: str) -> pd.DataFrame:
    return duck(root).execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Equal as multisets of rows, columns by name, floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = sorted((tuple(_norm(v) for v in r) for r in actual.itertuples(index=False)), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert all(_close(x, y, rel, abs_) for x, y in zip(ra, re_)), f"{ra} != {re_}"
