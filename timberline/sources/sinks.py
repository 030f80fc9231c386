"""Writing result tables.

Every writer goes through Spark's commit protocol: a table becomes visible
only when its job commits, so a lost executor or an interrupted run never
leaves a half-written table that a reader would take as complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WRITTEN = {"escape": '"', "nullValue": "\\N"}


def write_table(df: DataFrame, path: str, sort_by: Sequence | None = None, fmt: str = "parquet") -> None:
    """Write (replacing) one table, optionally range-sorted into ordered files."""
    if sort_by:
        df = df.orderBy(*sort_by)
    df.write.mode("overwrite").format(fmt).save(path)


def write_csv(df: DataFrame, path: str, sort_by: Sequence | None = None) -> None:
    """Write a header CSV table that :func:`read_written_csv` gives back unchanged.

    Nulls are written as ``\\N``, and blanks and line breaks inside texts stay.
    """
    if sort_by:
        df = df.orderBy(*sort_by)
    df.write.mode("overwrite").options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, **_WRITTEN).csv(path)


def write_by_region(df: DataFrame, path: str, key: str, sort_by: Sequence | None = None) -> None:
    """One output folder per value of ``key``; rewriting a value replaces only its folder.

    Uses dynamic partition overwrite, so partitions absent from ``df`` stay as
    they are.  Rows are range-partitioned on ``key`` and the sort columns, so
    a region holding a large share of all rows is split over several tasks
    (each writing one sorted file of it) instead of landing in one task.
    """
    spark = df.sparkSession
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode", None)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        order = [F.col(key), *[F.col(c) if isinstance(c, str) else c for c in (sort_by or [])]]
        out = df.repartitionByRange(*order).sortWithinPartitions(*order)
        out.write.mode("overwrite").partitionBy(key).parquet(path)
    finally:
        if prev is None:
            spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
        else:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def read_region(
    spark: SparkSession, path: str, key: str, value: str, columns: Sequence[str], schema=None
) -> DataFrame:
    """Rows of one region from a :func:`write_by_region` table (partition pruning applies).

    With ``schema`` the partition column keeps its declared type instead of
    one inferred from folder names.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path).where(F.col(key) == value)
    return df.select(*columns)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """A header CSV with a fixed schema; ``NA`` is null."""
    return spark.read.schema(schema).option("header", True).option("nullValue", "NA").csv(path)


def read_written_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table written by :func:`write_csv`, with its schema."""
    return spark.read.schema(schema).options(header=True, multiLine=True, **_WRITTEN).csv(path)
