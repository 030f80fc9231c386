"""Reading the input tables of a forest-biomass dataset.

A dataset folder holds one Parquet table per name.  Readers select only the
columns a job needs, so Parquet column pruning and filter push-down apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.functions.forest import MEASURES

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

#: Declared types of tables that arrive as parsed text, whatever their files say.
SCHEMAS = {
    "residue_rates": "row_name string, FCID2018 int, "
    + "".join(f"{m} string, " for m in MEASURES)
    + "treat_name string"
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a dataset folder: ``{root}/{name}.parquet``."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def input_version(spark: SparkSession, root: str) -> str:
    """A short name that changes with the names, sizes or change times of a dataset's files."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    found = files.load(f"{root.rstrip('/')}/{{{','.join(TABLES)}}}.parquet").select("path", "length", "modificationTime")
    count, mixed = found.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{count}-{(mixed or 0) & (1 << 64) - 1:016x}"
