"""Table operators: dimension broadcasts, dense ids, zero filters, bands maps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension table (rows) that is ever shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, bound_by: DataFrame | None = None, extra_rows: int = 0
) -> DataFrame:
    """Mark a dimension table for broadcast only when its row count is within ``max_rows``.

    The count is one small job.  ``bound_by`` is an input table whose row count
    plus ``extra_rows`` bounds ``df``'s (a cleaned copy with a few rows
    added); counting it reads only file metadata.  Above the bound the table
    is returned unmarked and the optimizer plans a shuffle join instead.
    """
    n = (bound_by.count() + extra_rows) if bound_by is not None else df.count()
    return F.broadcast(df) if n <= max_rows else df


def all_zero_or_null(cols: Sequence[str]) -> Column:
    """True when every listed column is 0 or null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c).isNull() | (F.col(c) == 0))
    return cond


def drop_all_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove rows whose listed measures are each 0 or null."""
    return df.where(~all_zero_or_null(cols))


def bands_map(columns: Sequence[str], keys: Sequence[str], fill: float | None = None) -> Column:
    """A ``map<string,double>`` from band columns, keyed by the given names.

    With ``fill``, a null band value becomes ``fill``.
    """
    vals = [F.col(c).cast("double") for c in columns]
    if fill is not None:
        vals = [F.coalesce(v, F.lit(float(fill))) for v in vals]
    return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.array(*vals))


def dense_ids(df: DataFrame, key: str, id_col: str = "id", range_rows: int = 500_000) -> DataFrame:
    """Number the distinct values of ``key`` 1..n in ascending order, without gaps.

    The values are split into ranges of about ``range_rows`` at approximate quantiles; each range is
    numbered by a window on its own partition, and the ranges are offset by the
    running total of the sizes of the ranges before them (a table with one row
    per range).  No step puts all rows in one task.
    """
    d = df.select(key).where(F.col(key).isNotNull()).distinct()
    ranges = -(-d.count() // range_rows)
    shares = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(d.approxQuantile(key, shares, min(0.001, 0.1 / ranges)))) if shares else []
    known = F.array(*[F.lit(b) for b in bounds]).cast("array<double>")
    d = d.withColumn("__bucket", F.size(F.filter(known, lambda b: b < F.col(key))))
    sizes = d.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__bucket",
        (F.sum("__n").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, ["__off"])
    ranked = d.withColumn("__rn", F.row_number().over(Window.partitionBy("__bucket").orderBy(key)))
    return ranked.join(F.broadcast(offsets), "__bucket").select(
        key, (F.col("__off") + F.col("__rn")).cast("long").alias(id_col)
    )


def join_on_rounded_coords(
    left: DataFrame,
    right: DataFrame,
    lon: str = "lng",
    lat: str = "lat",
    lon_digits: int = 4,
    lat_digits: int = 5,
    how: str = "left",
) -> DataFrame:
    """Join two point tables on longitude and latitude rounded half-to-even.

    The keys are the rounded values scaled to integers, so the join is an
    exact equi-join (hash partitioned on both keys) with no floating-point
    comparison.  Points whose rounded keys collide all match each other, so
    the output can have more rows than ``left``; ``right``'s coordinate
    columns are dropped.
    """

    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "__klon": F.bround(F.col(lon) * F.lit(10.0**lon_digits), 0).cast("long"),
                "__klat": F.bround(F.col(lat) * F.lit(10.0**lat_digits), 0).cast("long"),
            }
        )

    r = keyed(right).drop(lon, lat)
    return keyed(left).join(r, ["__klon", "__klat"], how).drop("__klon", "__klat")


def dedupe_first(df: DataFrame, keys: Sequence[str], priority: Column) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``priority`` (ties: any one of them).

    A ``min_by`` aggregation, so each key's rows are reduced map-side before
    the shuffle and no key's rows are ever gathered in one place.
    """
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.min_by(F.struct(*others), priority).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in others])


def rename_drop(df: DataFrame, names: dict[str, str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Rename columns (old -> new) and remove others."""
    out = df.withColumnsRenamed(names or {})
    return out.drop(*drop) if drop else out
