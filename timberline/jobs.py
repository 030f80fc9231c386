"""Runnable jobs: each takes a Spark session and a dataset folder and returns a DataFrame.

Jobs whose purpose is a written table (the residue table, the pixel tables,
the mosaic, quarantines) write it under the session's shared work folder
(``spark.checkpoint.dir``, see :func:`timberline.session.work_root`) and
return the table as read back from the committed output.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.functions import forest
from timberline.functions.geometry import polygon_area
from timberline.functions.names import db_safe_names, short_band_name
from timberline.operators.grid import Grid
from timberline.operators.spatial import CoverLayer, attach_cover
from timberline.plans import batches, boundaries, clusters, forest_types, gaps, harvest, hauling, hotspots, pixels, rasters, residue, revisions, stages, units
from timberline.session import dataset_key, work_root
from timberline.sources import sinks
from timberline.sources.tables import input_version

CELL_ACRES = 900.0 / forest.SQUARE_METRES_PER_ACRE


def _inputs(spark: SparkSession, root: str) -> stages.Inputs:
    return stages.Inputs(spark, root)


def _out(spark: SparkSession, name: str, root: str) -> str:
    """Output folder of a job for one dataset, under the session's shared work folder."""
    return f"{work_root(spark)}/{dataset_key(root)}/{name}"


def _new_out(spark: SparkSession, name: str, root: str) -> str:
    """A folder of its own for each run, so that a table returned earlier stays readable."""
    return f"{_out(spark, name, root)}/{uuid.uuid4().hex}"


def _written(spark: SparkSession, df: DataFrame, name: str, root: str, sort_by=None) -> DataFrame:
    path = _new_out(spark, name, root)
    sinks.write_table(df, path, sort_by)
    return spark.read.schema(df.schema).parquet(path)


# ------------------------------------------------------------------ residue


def residue_rates_clean(spark: SparkSession, root: str) -> DataFrame:
    """Typed residue table with a zero row per treatment for the no-data class."""
    return residue.residue_rates_clean(_inputs(spark, root).table("residue_rates"))


def residue_rates_validation(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of residue CSV rows with reasons, written; the rows passing every check are
    written beside it (``residue_rates_passed``) for the jobs downstream."""
    inp = _inputs(spark, root)
    rates = inp.table("residue_rates")
    quarantine = _written(spark, residue.residue_rates_validation(rates), "residue_rates_quarantine", root)
    passed = rates.join(quarantine.select("row_name"), "row_name", "left_anti")
    sinks.write_table(passed, _out(spark, "residue_rates_passed", root))
    return quarantine


def cluster_pixels(spark: SparkSession, root: str) -> DataFrame:
    """One row per cluster and covered cell with class id and cluster centroid."""
    inp = _inputs(spark, root)
    px = stages.cluster_pixels(inp)
    cents = stages.cluster_centroids(inp).select("cluster_no", "lng", "lat")
    return px.join(cents, "cluster_no").select("cluster_no", "col", "row", "fcid", "lng", "lat")


def cluster_centroids(spark: SparkSession, root: str) -> DataFrame:
    return clusters.centroids_table(_inputs(spark, root))


def residue_by_treatment(spark: SparkSession, root: str) -> DataFrame:
    """Mean residue per cluster and treatment with centroid attributes, written sorted by cluster."""
    inp = _inputs(spark, root)
    df = residue.residue_by_treatment(inp)
    path = _new_out(spark, "residue_by_treatment", root)
    sinks.write_csv(df, path, ["cluster_no", "treatmentid"])
    return sinks.read_written_csv(spark, path, df.schema)


def residue_batches_resumable(spark: SparkSession, root: str, batch_size: int = batches.DEFAULT_BATCH_SIZE, start_batch: int = 0) -> DataFrame:
    """Residue means computed and committed batch by batch; a rerun skips committed batches.

    Changed input files or another batch size start a new set of batches.
    """
    out = f"{_out(spark, 'residue_batches', root)}/{input_version(spark, root)}/{batch_size}"
    return batches.run_batches(_inputs(spark, root), out, batch_size, start_batch)


def combine_residue_batches(spark: SparkSession, root: str) -> DataFrame:
    """All committed batches, all-zero rows dropped, sorted by cluster, written as one table."""
    all_batches = residue_batches_resumable(spark, root)
    order = ["cluster_no", "treat_name"]
    return _written(spark, batches.combine_batches(all_batches), "residue_combined", root, order).orderBy(*order)


def residue_with_elevation(spark: SparkSession, root: str) -> DataFrame:
    """Combined batch means enriched with centroid attributes and elevation, written."""
    inp = _inputs(spark, root)
    combined = combine_residue_batches(spark, root)
    df = residue.residue_with_elevation(inp, combined)
    return _written(spark, df, "residue_with_elevation", root, ["cluster_no", "treatmentid"])


def centroid_attributes(spark: SparkSession, root: str) -> DataFrame:
    return clusters.centroid_lookup(_inputs(spark, root))


def profile_stages(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of each stage of the residue job, computed by Spark as one small union."""
    inp = _inputs(spark, root)
    rates = residue.residue_rates_clean(inp.table("residue_rates"))
    parts = [
        ("clusters", stages.distinct_clusters(inp.table("harvest_clusters"))),
        ("residue", rates),
        ("aggregated", residue.cluster_residue(inp)),
        ("final", residue.residue_by_treatment(inp)),
    ]
    out = None
    for name, df in parts:
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows")
        out = c if out is None else out.unionByName(c)
    counted = stages.class_counts(inp).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"))
    return out.unionByName(counted.select(F.lit("pixels").alias("stage"), "rows"))


def _residue_rows(spark: SparkSession, root: str) -> DataFrame:
    return residue.residue_by_treatment(_inputs(spark, root))


def residue_by_county_treatment(spark: SparkSession, root: str) -> DataFrame:
    r = _residue_rows(spark, root)
    return r.groupBy("County", "treat_name").agg(
        F.count(F.lit(1)).alias("clusters"), *[F.avg(m).alias(m) for m in forest.MEASURES]
    )


def residue_by_forest_type_treatment(spark: SparkSession, root: str) -> DataFrame:
    r = _residue_rows(spark, root)
    return r.groupBy("Forest_type", "treat_name").agg(
        F.count(F.lit(1)).alias("clusters"), *[F.avg(m).alias(m) for m in forest.MEASURES]
    )


def best_treatment_per_cluster(spark: SparkSession, root: str) -> DataFrame:
    """The treatment with the largest total residue per cluster (ties: smallest id)."""
    r = _residue_rows(spark, root)
    total = sum(F.coalesce(F.col(m), F.lit(0.0)) for m in forest.MEASURES)
    r = r.withColumn("total", total)
    best = r.groupBy("cluster_no").agg(
        F.max(F.struct(F.col("total"), (-F.col("treatmentid")).alias("neg_id"), F.col("treat_name"))).alias("b")
    )
    return best.select(
        "cluster_no", "b.treat_name", (-F.col("b.neg_id")).cast("int").alias("treatmentid"), "b.total"
    )


def residue_supply_by_hazard(spark: SparkSession, root: str) -> DataFrame:
    """Residue tons per cluster hazard class and treatment over counted pixels."""
    return residue.supply_by_hazard(_inputs(spark, root))


def county_treatment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Residue tons per county and treatment over the pixels of all clusters."""
    return residue.county_treatment_totals(_inputs(spark, root))


def cluster_treatment_supply_curve(spark: SparkSession, root: str) -> DataFrame:
    """Clusters ranked by residue tons per hectare for each treatment, with running totals."""
    return residue.supply_curve(_inputs(spark, root))


def residue_within_haul_distance(spark: SparkSession, root: str, radius_km: float = hauling.RADIUS_KM) -> DataFrame:
    """Residue that each candidate plant site reaches, by treatment, with the mean haul."""
    return hauling.supply_by_site(_inputs(spark, root), radius_km)


def choose_plant_sites(spark: SparkSession, root: str, radius_km: float = hauling.RADIUS_KM) -> DataFrame:
    """The order in which to build plants, by the residue that no earlier one reaches."""
    return hauling.plants_in_order(_inputs(spark, root), radius_km)


def harvest_plan_without_overlap(spark: SparkSession, root: str) -> DataFrame:
    """The clusters to cut under each treatment so that no cell is cut twice."""
    return harvest.plan_without_overlap(_inputs(spark, root))


def residue_after_map_revision(spark: SparkSession, root: str, revised: DataFrame, name: str) -> DataFrame:
    """The written batch table brought up to date with a revised forest class map.

    ``revised`` has ``col, row, fcid``; ``name`` tells this revision of the map from others.
    """
    table = residue_batches_resumable(spark, root)
    folder = f"{_out(spark, 'residue_revisions', root)}/{input_version(spark, root)}/{name}"
    return revisions.revise(_inputs(spark, root), table, revised, folder)


def unmatched_forest_classes(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root)
    return residue.unmatched_forest_classes(inp.table("terrain_cells"), inp.table("residue_rates"))


# ------------------------------------------------------------------ pixels


def pixel_biomass_table(spark: SparkSession, root: str) -> DataFrame:
    df = pixels.pixel_biomass_table(_inputs(spark, root))
    return _written(spark, df, "pixel_biomass_table", root)


def pixel_cluster_attributes(spark: SparkSession, root: str) -> DataFrame:
    df = pixels.pixel_cluster_attributes(_inputs(spark, root))
    return _written(spark, df, "pixel_cluster_attributes", root)


def regional_pixel_table(spark: SparkSession, root: str) -> DataFrame:
    df = pixels.regional_pixel_table(_inputs(spark, root), [F.col("cluster_no").desc(), "row", "col"])
    return _written(spark, df, "regional_pixel_table", root)


def county_pixel_tables(spark: SparkSession, root: str, counties: Sequence[str] | None = None) -> DataFrame:
    """The regional pixel table written as one output per county; returns the rows written.

    Each run writes a folder of its own and then a list of the counties it holds, so a county's output is
    replaced as a whole, also by none, and the other counties keep theirs.
    """
    inp = _inputs(spark, root)
    df = pixels.select_counties(pixels.regional_pixel_table(inp), counties)
    run = uuid.uuid4().hex
    store = _county_store(spark, root)
    sinks.write_by_region(df, f"{store}/{run}", "county_name", [F.col("cluster_no").desc()])
    names = spark.createDataFrame([(c,) for c in ([None] if counties is None else counties)], "county_name string")
    names.select("county_name", F.lit(run).alias("run"), F.lit(time.time_ns()).alias("at")).write.mode("append").parquet(
        f"{store}/runs"
    )
    return spark.read.schema(df.schema).parquet(f"{store}/{run}").select(*pixels.REGIONAL_COLUMNS)


def _county_store(spark: SparkSession, root: str) -> str:
    return f"{_out(spark, 'county_pixel_tables', root)}/{input_version(spark, root)}"


def _default_county(inp: stages.Inputs) -> str:
    """The county with the largest polygon area, the default for single-county jobs.

    The county layer is a small, fixed table; its areas are computed by Spark
    and only the winning name comes back to the driver.
    """
    b = stages.projected(inp.table("boundary_polygons").where(F.col("layer") == "county"), inp.grid)
    areas = b.select("fid", "name", polygon_area(F.col("geom")).alias("area"))
    best = areas.agg(F.max_by("name", F.struct("area", "fid")).alias("name")).first()
    return best["name"]


def read_county_partition(spark: SparkSession, root: str, county: str | None = None) -> DataFrame:
    """One county's rows from the latest output that holds it (written first when there is none)."""
    inp = _inputs(spark, root)
    store = _county_store(spark, root)
    county = county if county is not None else _default_county(inp)

    def latest() -> str | None:
        if not batches.exists(spark, f"{store}/runs"):
            return None
        runs = spark.read.schema("county_name string, run string, at bigint").parquet(f"{store}/runs")
        held = runs.where(F.col("county_name").isNull() | (F.col("county_name") == county))  # null: all counties
        return held.agg(F.max_by("run", "at")).first()[0]

    if latest() is None:
        county_pixel_tables(spark, root)
    path = f"{store}/{latest()}"
    schema = pixels.regional_pixel_table(inp).select(*pixels.REGIONAL_COLUMNS).schema
    return sinks.read_region(spark, path, "county_name", county, pixels.REGIONAL_COLUMNS, schema)


def delineate_harvest_units(spark: SparkSession, root: str, count: int = units.UNITS) -> DataFrame:
    """Forest pixels grouped into units by place, elevation and large-stem biomass."""
    return units.grouped(units.pixel_features(_inputs(spark, root)), count)


def impute_forest_class(spark: SparkSession, root: str) -> DataFrame:
    """The class of the most similar pixel for each forest pixel without a class."""
    return gaps.impute_forest_class(_inputs(spark, root))


def cluster_boundary_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Hectares that each cluster shares with every county, fire hazard zone and ownership parcel."""
    return clusters.cluster_boundary_overlay(_inputs(spark, root))


def single_county_pixel_table(spark: SparkSession, root: str, county: str | None = None) -> DataFrame:
    """The regional pixel table for one county with null numbers and bands set to 0, written."""
    inp = _inputs(spark, root)
    county = county if county is not None else _default_county(inp)
    df = pixels.select_counties(pixels.regional_pixel_table(inp), [county])
    df = pixels.zero_filled(df, inp.table("biomass_bands")).select(*pixels.REGIONAL_COLUMNS)
    return _written(spark, df, "single_county_pixel_table", root, [F.col("cluster_no").desc(), "row", "col"])


def biomass_hotspots(spark: SparkSession, root: str, reach: int = hotspots.REACH) -> DataFrame:
    """How far the large-stem biomass around each forest pixel exceeds the regional mean."""
    return hotspots.biomass_hotspots(_inputs(spark, root), reach)


def uncounted_forest_cells(spark: SparkSession, root: str) -> DataFrame:
    df = pixels.uncounted_forest_cells(_inputs(spark, root))
    return _written(spark, df, "uncounted_forest_cells", root)


def _county_biomass(spark: SparkSession, root: str) -> tuple[DataFrame, list[str], list[str]]:
    """Forest cells in a county joined to the raw biomass columns."""
    inp = _inputs(spark, root)
    base = pixels.county_forest_cells(inp)
    bio = inp.table("biomass_bands")
    bands = stages.band_columns(bio)
    keys = [short_band_name(b) for b in bands]
    return base.join(bio, ["col", "row"], "left"), bands, keys


def biomass_totals_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Cells with data, mean per acre and county total per county and layer.

    One aggregation per county computes all 60 layers at once; the small
    per-county result is then unpivoted, instead of unpivoting every pixel.
    """
    df, bands, keys = _county_biomass(spark, root)
    aggs = []
    for b, k in zip(bands, keys):
        aggs += [F.count(b).alias(f"c__{k}"), F.avg(b).alias(f"m__{k}"), F.sum(b).alias(f"s__{k}")]
    per = df.groupBy("county_name").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(k).alias("band"),
                F.col(f"c__{k}").alias("cells"),
                F.col(f"m__{k}").alias("mean"),
                (F.col(f"s__{k}") * F.lit(CELL_ACRES)).alias("total"),
            )
            for k in keys
        ]
    )
    return per.select("county_name", F.explode(rows).alias("r")).select("county_name", "r.*")


def elevation_band_biomass(spark: SparkSession, root: str) -> DataFrame:
    df, bands, keys = _county_biomass(spark, root)
    col_of = dict(zip(keys, bands))
    band = (F.floor(F.col("elevation") / 500) * 500).cast("int").alias("band_m")
    return df.groupBy(band).agg(
        F.count(F.lit(1)).alias("cells"),
        F.avg(col_of["stem9plusbiomass"]).alias("stem9plusbiomass"),
        F.avg(col_of["branchbiomass"]).alias("branchbiomass"),
    )


def biomass_quantiles_by_county(spark: SparkSession, root: str) -> DataFrame:
    df, bands, keys = _county_biomass(spark, root)
    v = F.col(dict(zip(keys, bands))["stem9plusbiomass"])
    q = df.groupBy("county_name").agg(F.count(v).alias("n"), F.percentile_approx(v, [0.1, 0.5, 0.9], 10000).alias("q"))
    return q.select(
        "county_name",
        "n",
        F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"),
    )


def site_class_distribution_by_county(spark: SparkSession, root: str) -> DataFrame:
    df, _, _ = _county_biomass(spark, root)
    return df.groupBy("county_name", F.col("Fl_sit").alias("site_class")).agg(F.count(F.lit(1)).alias("cells"))


def approx_distinct_classes_by_county(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root)
    cells = stages.cover_cells(inp.table("terrain_cells"), "fcid", forest_only=True)
    cov = attach_cover(cells, [CoverLayer("county", stages.boundary_runs(inp, "county"), "fid", {"county_name": "name", "__fid": "fid"})])
    cov = cov.where(F.col("__fid").isNotNull())
    return cov.groupBy("county_name").agg(F.approx_count_distinct("fcid", 0.01).alias("classes"))


# ------------------------------------------------------------------ forest types


def classify_forest(spark: SparkSession, root: str) -> DataFrame:
    return forest_types.classify_forest(_inputs(spark, root).table("forest_code_labels"))


def forest_type_masks(spark: SparkSession, root: str) -> DataFrame:
    return forest_types.forest_type_masks(_inputs(spark, root).table("forest_code_labels"))


def lookup_regional_labels(spark: SparkSession, root: str) -> DataFrame:
    return forest_types.lookup_regional_labels(_inputs(spark, root))


def forest_type_mosaic(spark: SparkSession, root: str) -> DataFrame:
    df = forest_types.mosaic_with_coords(_inputs(spark, root))
    return _written(spark, df, "forest_type_mosaic", root)


def raster_equal_coverage(spark: SparkSession, root: str) -> DataFrame:
    return forest_types.coverage_flags(_inputs(spark, root))


def mosaic_overlap_report(spark: SparkSession, root: str) -> DataFrame:
    return forest_types.mosaic_overlap_report(_inputs(spark, root))


def contiguous_forest_stands(spark: SparkSession, root: str) -> DataFrame:
    """Connected stands of one forest class with their first cell and area."""
    return forest_types.forest_stands(_inputs(spark, root))


def forest_type_area_by_county(spark: SparkSession, root: str) -> DataFrame:
    inp = _inputs(spark, root)
    m = stages.forest_type_mosaic(inp)
    cov = attach_cover(m, [CoverLayer("county", stages.boundary_runs(inp, "county"), "fid", {"county_name": "name"})])
    return cov.groupBy("county_name", forest.classify_code(F.col("REGIONAL_D")).alias("forest_class")).agg(
        F.count(F.lit(1)).alias("cells")
    ).withColumn("hectares", F.col("cells") * F.lit(boundaries.CELL_HECTARES))


def polygon_forest_types(spark: SparkSession, root: str) -> DataFrame:
    return clusters.forest_types_at_centroids(_inputs(spark, root))


def forest_class_share_by_cluster(spark: SparkSession, root: str) -> DataFrame:
    return clusters.forest_class_share(_inputs(spark, root))


# ------------------------------------------------------------------ rasters


def raster_to_lonlat_points(spark: SparkSession, root: str) -> DataFrame:
    return rasters.lonlat_points(_inputs(spark, root))


def overwrite_valid(spark: SparkSession, root: str) -> DataFrame:
    return rasters.overwrite_valid_band(_inputs(spark, root))


def warp_to_coarse_grid(spark: SparkSession, root: str) -> DataFrame:
    return rasters.warp_to_coarse_grid(_inputs(spark, root))


def reproject_raster(spark: SparkSession, root: str, target: Grid = rasters.LONLAT_GRID) -> DataFrame:
    """Elevation and forest class on another grid, by default one in longitude and latitude."""
    return rasters.reprojected_terrain(_inputs(spark, root), target)


def crop_to_extent(spark: SparkSession, root: str, box: tuple[float, float, float, float] = rasters.CROP_BOX) -> DataFrame:
    return rasters.crop_to_extent(_inputs(spark, root), box)


def slope_degrees(spark: SparkSession, root: str) -> DataFrame:
    return rasters.terrain_slope(_inputs(spark, root))


def disaggregate_cells(spark: SparkSession, root: str) -> DataFrame:
    return rasters.disaggregate_cells(_inputs(spark, root))


def stack_biomass_layers(spark: SparkSession, root: str) -> DataFrame:
    return rasters.stack_biomass_layers(_inputs(spark, root))


def exclude_park_land(spark: SparkSession, root: str) -> DataFrame:
    return boundaries.exclude_park_land(_inputs(spark, root))


def terrain_cells_validation(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of failing terrain cells (outside, repeated, conflicting), written; one row
    per valid cell (on the grid, its copies identical) is written beside it
    (``terrain_cells_passed``)."""
    inp = _inputs(spark, root)
    quarantine = _written(spark, rasters.terrain_cells_checks(inp), "terrain_cells_quarantine", root)
    bad = quarantine.where(F.col("reason") != "repeated").select("col", "row")
    passed = stages.distinct_cells(inp.table("terrain_cells")).join(bad, ["col", "row"], "left_anti")
    sinks.write_table(passed, _out(spark, "terrain_cells_passed", root))
    return quarantine


def biomass_band_profile(spark: SparkSession, root: str) -> DataFrame:
    return rasters.biomass_band_profile(_inputs(spark, root).table("biomass_bands"))


def shorten_layer_names(spark: SparkSession, root: str) -> DataFrame:
    return rasters.layer_short_names(_inputs(spark, root).table("biomass_bands"))


def db_safe_layer_names(spark: SparkSession, root: str) -> DataFrame:
    return rasters.layer_safe_names(_inputs(spark, root).table("biomass_bands"))


# ------------------------------------------------------------------ clusters


def cluster_area_hectares(spark: SparkSession, root: str) -> DataFrame:
    return clusters.area_hectares(_inputs(spark, root))


def round_coords(spark: SparkSession, root: str) -> DataFrame:
    return clusters.rounded_centroids(_inputs(spark, root))


def dense_cluster_ids(spark: SparkSession, root: str) -> DataFrame:
    return clusters.cluster_ids(_inputs(spark, root))


def nearest_cluster(spark: SparkSession, root: str) -> DataFrame:
    work_root(spark)
    return clusters.nearest_cluster(_inputs(spark, root))


def cluster_geometry_validation(spark: SparkSession, root: str) -> DataFrame:
    q = clusters.geometry_checks(_inputs(spark, root).table("harvest_clusters"))
    return _written(spark, q, "cluster_quarantine", root)


def cluster_overlap_pairs(spark: SparkSession, root: str) -> DataFrame:
    return clusters.overlap_pairs(_inputs(spark, root))


def cluster_elevation_stats(spark: SparkSession, root: str) -> DataFrame:
    return clusters.elevation_stats(_inputs(spark, root))


def cluster_slope_mean(spark: SparkSession, root: str) -> DataFrame:
    return clusters.slope_mean(_inputs(spark, root))


def class_coverage_by_cluster(spark: SparkSession, root: str) -> DataFrame:
    return clusters.class_coverage(_inputs(spark, root))


def cluster_ownership_mix(spark: SparkSession, root: str) -> DataFrame:
    return clusters.ownership_mix(_inputs(spark, root))


def cluster_centroid_biomass(spark: SparkSession, root: str) -> DataFrame:
    return clusters.centroid_biomass(_inputs(spark, root))


def county_cluster_summary(spark: SparkSession, root: str) -> DataFrame:
    return clusters.county_summary(_inputs(spark, root))


def border_lookup_disagreements(spark: SparkSession, root: str) -> DataFrame:
    return clusters.border_disagreements(_inputs(spark, root))


# ------------------------------------------------------------------ boundaries


def rasterize_boundaries(spark: SparkSession, root: str) -> DataFrame:
    return boundaries.rasterize_boundaries(_inputs(spark, root))


def county_area_check(spark: SparkSession, root: str) -> DataFrame:
    return boundaries.county_area_check(_inputs(spark, root))


def hazard_ownership_forest_area(spark: SparkSession, root: str) -> DataFrame:
    return boundaries.hazard_ownership_forest_area(_inputs(spark, root))


def save_projected_polygons(spark: SparkSession, root: str) -> DataFrame:
    """Boundary polygons projected to the grid CRS, written with the CRS in the geometry metadata."""
    inp = _inputs(spark, root)
    df = boundaries.projected_boundaries(inp)
    df = df.withColumn("geom", F.col("geom").alias("geom", metadata={"crs": inp.grid.crs}))
    return _written(spark, df, "projected_boundaries", root)
