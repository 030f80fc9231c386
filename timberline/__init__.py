"""Raster and vector analytics for forest-biomass work, as Spark DataFrame plans.

Rasters are DataFrames of cells keyed by ``(col, row)`` on a shared grid,
polygons are nested coordinate arrays, and every operator -- reprojection,
rasterization, spatial joins, zonal statistics, masks, mosaics -- is an
ordinary Spark plan that composes into the jobs in :mod:`timberline.plans`.
"""

__version__ = "0.1.0"
