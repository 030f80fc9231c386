"""Each job with reference SQL returns what its SQL returns, on a clean and on a dirty dataset."""

from __future__ import annotations

import pytest

from frames import assert_same_rows, sql_rows
from timberline import jobs
from timberline.plans import boundaries, clusters, forest_types, hauling, hotspots, pixels, rasters, residue

CASES = {
    "residue_rates_clean": (jobs.residue_rates_clean, residue.RESIDUE_RATES_CLEAN_SQL),
    "residue_rates_validation": (jobs.residue_rates_validation, residue.RESIDUE_RATES_VALIDATION_SQL),
    "unmatched_forest_classes": (jobs.unmatched_forest_classes, residue.UNMATCHED_FOREST_CLASSES_SQL),
    "classify_forest": (jobs.classify_forest, forest_types.CLASSIFY_FOREST_SQL),
    "forest_type_masks": (jobs.forest_type_masks, forest_types.FOREST_TYPE_MASKS_SQL),
    "lookup_regional_labels": (jobs.lookup_regional_labels, forest_types.LOOKUP_REGIONAL_LABELS_SQL),
    "raster_equal_coverage": (jobs.raster_equal_coverage, forest_types.RASTER_EQUAL_COVERAGE_SQL),
    "mosaic_overlap_report": (jobs.mosaic_overlap_report, forest_types.MOSAIC_OVERLAP_REPORT_SQL),
    "forest_type_mosaic": (jobs.forest_type_mosaic, forest_types.FOREST_TYPE_MOSAIC_SQL),
    "raster_to_lonlat_points": (jobs.raster_to_lonlat_points, rasters.RASTER_TO_LONLAT_POINTS_SQL),
    "overwrite_valid": (jobs.overwrite_valid, rasters.OVERWRITE_VALID_SQL),
    "warp_to_coarse_grid": (jobs.warp_to_coarse_grid, rasters.WARP_TO_COARSE_GRID_SQL),
    "slope_degrees": (jobs.slope_degrees, rasters.SLOPE_DEGREES_SQL),
    "disaggregate_cells": (jobs.disaggregate_cells, rasters.DISAGGREGATE_CELLS_SQL),
    "terrain_cells_validation": (jobs.terrain_cells_validation, rasters.TERRAIN_CELLS_VALIDATION_SQL),
    "biomass_band_profile": (jobs.biomass_band_profile, rasters.BIOMASS_BAND_PROFILE_SQL),
    "shorten_layer_names": (jobs.shorten_layer_names, rasters.SHORTEN_LAYER_NAMES_SQL),
    "dense_cluster_ids": (jobs.dense_cluster_ids, clusters.DENSE_CLUSTER_IDS_SQL),
    "cluster_centroids": (jobs.cluster_centroids, clusters.CLUSTER_CENTROIDS_SQL),
    "cluster_area_hectares": (jobs.cluster_area_hectares, clusters.CLUSTER_AREA_HECTARES_SQL),
    "round_coords": (jobs.round_coords, clusters.ROUND_COORDS_SQL),
    "cluster_pixels": (jobs.cluster_pixels, clusters.CLUSTER_PIXELS_SQL),
    "class_coverage_by_cluster": (jobs.class_coverage_by_cluster, clusters.CLASS_COVERAGE_BY_CLUSTER_SQL),
    "cluster_elevation_stats": (jobs.cluster_elevation_stats, clusters.CLUSTER_ELEVATION_STATS_SQL),
    "rasterize_boundaries": (jobs.rasterize_boundaries, boundaries.RASTERIZE_BOUNDARIES_SQL),
    "uncounted_forest_cells": (jobs.uncounted_forest_cells, boundaries.UNCOUNTED_FOREST_CELLS_SQL),
    "hazard_ownership_forest_area": (jobs.hazard_ownership_forest_area, boundaries.HAZARD_OWNERSHIP_FOREST_AREA_SQL),
    "exclude_park_land": (jobs.exclude_park_land, boundaries.EXCLUDE_PARK_LAND_SQL),
    "county_area_check": (jobs.county_area_check, boundaries.COUNTY_AREA_CHECK_SQL),
    "forest_type_area_by_county": (jobs.forest_type_area_by_county, boundaries.FOREST_TYPE_AREA_BY_COUNTY_SQL),
    "residue_by_treatment": (jobs.residue_by_treatment, residue.RESIDUE_BY_TREATMENT_SQL),
    "residue_batches_resumable": (jobs.residue_batches_resumable, residue.RESIDUE_MEANS_SQL),
    "combine_residue_batches": (jobs.combine_residue_batches, residue.COMBINED_RESIDUE_SQL),
    "residue_with_elevation": (jobs.residue_with_elevation, residue.RESIDUE_WITH_ELEVATION_SQL),
    "centroid_attributes": (jobs.centroid_attributes, residue.CENTROID_ATTRIBUTES_SQL),
    "residue_by_county_treatment": (jobs.residue_by_county_treatment, residue.RESIDUE_BY_COUNTY_TREATMENT_SQL),
    "residue_by_forest_type_treatment": (
        jobs.residue_by_forest_type_treatment, residue.RESIDUE_BY_FOREST_TYPE_TREATMENT_SQL
    ),
    "best_treatment_per_cluster": (jobs.best_treatment_per_cluster, residue.BEST_TREATMENT_PER_CLUSTER_SQL),
    "residue_supply_by_hazard": (jobs.residue_supply_by_hazard, residue.RESIDUE_SUPPLY_BY_HAZARD_SQL),
    "county_treatment_totals": (jobs.county_treatment_totals, residue.COUNTY_TREATMENT_TOTALS_SQL),
    "cluster_treatment_supply_curve": (jobs.cluster_treatment_supply_curve, residue.SUPPLY_CURVE_SQL),
    "residue_within_haul_distance": (jobs.residue_within_haul_distance, hauling.SUPPLY_BY_SITE_SQL),
    "profile_stages": (jobs.profile_stages, residue.PROFILE_STAGES_SQL),
    "county_cluster_summary": (jobs.county_cluster_summary, clusters.COUNTY_CLUSTER_SUMMARY_SQL),
    "polygon_forest_types": (jobs.polygon_forest_types, clusters.POLYGON_FOREST_TYPES_SQL),
    "forest_class_share_by_cluster": (jobs.forest_class_share_by_cluster, clusters.FOREST_CLASS_SHARE_BY_CLUSTER_SQL),
    "cluster_ownership_mix": (jobs.cluster_ownership_mix, clusters.CLUSTER_OWNERSHIP_MIX_SQL),
    "cluster_overlap_pairs": (jobs.cluster_overlap_pairs, clusters.CLUSTER_OVERLAP_PAIRS_SQL),
    "border_lookup_disagreements": (jobs.border_lookup_disagreements, clusters.BORDER_LOOKUP_DISAGREEMENTS_SQL),
    "cluster_slope_mean": (jobs.cluster_slope_mean, clusters.CLUSTER_SLOPE_MEAN_SQL),
    "pixel_cluster_attributes": (jobs.pixel_cluster_attributes, pixels.PIXEL_CLUSTER_ATTRIBUTES_SQL),
    "biomass_totals_by_county": (jobs.biomass_totals_by_county, pixels.BIOMASS_TOTALS_BY_COUNTY_SQL),
    "elevation_band_biomass": (jobs.elevation_band_biomass, pixels.ELEVATION_BAND_BIOMASS_SQL),
    "site_class_distribution_by_county": (
        jobs.site_class_distribution_by_county, pixels.SITE_CLASS_DISTRIBUTION_BY_COUNTY_SQL
    ),
    "biomass_hotspots": (jobs.biomass_hotspots, hotspots.BIOMASS_HOTSPOTS_SQL),
    "crop_to_extent": (jobs.crop_to_extent, rasters.CROP_TO_EXTENT_SQL),
    "nearest_cluster": (jobs.nearest_cluster, clusters.NEAREST_CLUSTER_SQL),
}


@pytest.mark.parametrize("dataset", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, dataset, name):
    root = request.getfixturevalue(dataset)
    job, sql = CASES[name]
    actual = job(spark, root).toPandas()
    expected = sql_rows(root, sql)
    assert_same_rows(actual, expected)
