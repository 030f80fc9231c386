"""Forest classes for pixels that the class map leaves out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timberline.operators.closest import closest
from timberline.plans.stages import Inputs, forest_cells
from timberline.plans.units import scaled
from timberline.session import work_root

#: Biomass layers that tell how alike two pixels are.
ALIKE_BY = [f"TotalG7v2_{part}Biomass_NoMGT_2016" for part in ("Stem4to6", "Stem6to9", "Stem9Plus", "Branch", "Foliage")]


def impute_forest_class(inp: Inputs) -> DataFrame:
    """``col, row, donor_col, donor_row, distance, fcid``: the most similar classified pixel for each one without a class.

    Pixels are alike by elevation and biomass, each divided by its standard deviation over all pixels; missing
    biomass counts as 0. Without any classified pixel the donor's columns are null.
    """
    work_root(inp.spark)
    cells = forest_cells(inp.table("terrain_cells")).select("col", "row", "fcid", F.col("elevation_m").cast("double"))
    biomass = inp.table("biomass_bands").select("col", "row", *ALIKE_BY)
    number = lambda c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)).alias(c)
    pixels = cells.join(biomass, ["col", "row"], "left").select("col", "row", "fcid", "elevation_m", *map(number, ALIKE_BY)).checkpoint()
    pixels = pixels.withColumn("position", scaled(pixels, ["elevation_m", *ALIKE_BY]))
    open_ = pixels.filter("fcid is null").select("col", "row", "position")
    donors = pixels.filter("fcid is not null").select("position", F.col("col").alias("donor_col"), F.col("row").alias("donor_row"), "fcid")
    found = closest(open_, donors, ["col", "row"], ["donor_col", "donor_row", "fcid"])
    return open_.join(found, ["col", "row"], "left").select(
        "col", "row", "donor_col", "donor_row", F.sqrt("apart").alias("distance"), "fcid"
    )
