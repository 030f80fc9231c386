"""Joining exported tables that share no key but longitude and latitude."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timberline.operators.table import join_on_rounded_coords, rename_drop

#: Decimals at which coordinates of the same cell agree between exports; cells 30 m apart still differ.
LON_DIGITS, LAT_DIGITS = 4, 5
#: Published names of the forest-type export's columns.
FOREST_TYPE_NAMES = {"xi": "lng", "yi": "lat", "REGIONAL_D": "reg_d"}


def biomass_with_forest_type(biomass: DataFrame, forest_types: DataFrame, year: str = "2016") -> DataFrame:
    """``elevation, county_name, bands, site_class, lng, lat, reg_d, year`` for each pixel of the biomass export.

    ``forest_types`` holds ``xi, yi, REGIONAL_D``. A pixel gets the forest type of the point with its rounded
    coordinates, null if there is none; several such points give several rows. Null measures become 0.
    """
    types = rename_drop(forest_types.select(*FOREST_TYPE_NAMES), FOREST_TYPE_NAMES)
    joined = join_on_rounded_coords(biomass, types, lon_digits=LON_DIGITS, lat_digits=LAT_DIGITS)
    return joined.select(
        "elevation",
        "county_name",
        F.transform_values("bands", lambda _, v: F.coalesce(v, F.lit(0.0))).alias("bands"),
        F.coalesce("site_class", F.lit(0)).alias("site_class"),
        F.bround("lng", LON_DIGITS).alias("lng"),
        F.bround("lat", LAT_DIGITS).alias("lat"),
        "reg_d",
        F.lit(year).alias("year"),
    )
