"""The table of biomass layers, built from a folder of layer files."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.functions.names import short_band_name
from timberline.operators.grid import Grid
from timberline.sources.files import matching_files
from timberline.sources.geotiff import BAND_OF_FILE, BLOCK, read_raster_rows, with_band

LAYER_FILES = "Total*.tif"
SITE_CLASS = "Fl_sit"


def layer_names(folder: str, pattern: str = LAYER_FILES) -> list[str]:
    """Names of the layers in a folder, each of which may have many files."""
    return sorted({re.search(BAND_OF_FILE, path)[1] for path, _ in matching_files(f"{folder}/{pattern}")})


def merged(found: Column, layer: str) -> Column:
    """One layer's values in a block of columns; where two files share the block, each fills its own columns."""
    none = F.array_repeat(F.lit(None).cast("double"), BLOCK)
    own = F.filter(found, lambda x: x["band"] == layer)
    return F.reduce(own, none, lambda done, x: F.zip_with(done, x["values"], lambda a, b: F.coalesce(a, b)))


def stacked_layers(spark: SparkSession, folder: str, grid: Grid) -> DataFrame:
    """``col, row, bands, site_class`` for every cell where some layer has data, from GeoTIFF files.

    Layers are the files named ``Total*.tif``, the site class is in ``Fl_sit*.tif``. `bands` has an entry for each
    layer under its short name, null where the layer has no data. The layers meet as blocks of a raster row: a
    shuffled row holds the values of many cells, not one.
    """
    names = layer_names(folder)
    rows = with_band(read_raster_rows(spark, f"{folder}/*.tif", grid)).filter(F.col("band").isin(*names, SITE_CLASS))
    blocks = rows.groupBy("row", "blk").agg(F.collect_list(F.struct("band", "values")).alias("found"))
    every = [merged(F.col("found"), name).alias(f"v{k}") for k, name in enumerate([*names, SITE_CLASS])]
    cells = blocks.select("row", "blk", F.posexplode(F.arrays_zip(*every)).alias("at", "v"))
    values = [F.col("v")[f"v{k}"] for k in range(len(names))]
    site_class = F.col("v")[f"v{len(names)}"]
    return cells.filter(F.coalesce(*values, site_class).isNotNull()).select(
        (F.col("blk") * BLOCK + F.col("at")).alias("col"),
        "row",
        F.map_from_arrays(F.array(*[F.lit(short_band_name(n)) for n in names]), F.array(*values)).alias("bands"),
        site_class.cast("int").alias("site_class"),
    )
