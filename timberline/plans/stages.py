"""Shared stages of the forest-biomass jobs.

Each function takes and returns DataFrames; the jobs in the sibling modules
compose them.  Cell tables are deduplicated on ``(col, row)`` once (repeated
raster tile seams deliver identical rows), clusters on ``cluster_no``
(repeated features are identical), and geometry is projected to the grid CRS
before any containment test.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.functions import forest
from timberline.functions.crs import with_inverse
from timberline.functions.geometry import polygon_area, polygon_centroid, project_geometry
from timberline.functions.names import short_band_name
from timberline.operators.grid import Grid, load_grid
from timberline.operators.spatial import CoverLayer, attach_cover, blocked_cells, cover_intervals, covered_cells
from timberline.operators.table import bands_map, bounded_broadcast, dedupe_first
from timberline.session import work_root
from timberline.sources.tables import read_table

CELL_GRID = "fl_ele_30m"
COARSE_GRID = "dem_90m"


@dataclass
class Inputs:
    """The tables of one dataset folder plus its cell grid."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        """One DataFrame per input table and job: the files are listed once, and
        identical scans in different branches are recognised as the same."""
        tables = self.__dict__.setdefault("_tables", {})
        if name not in tables:
            tables[name] = read_table(self.spark, self.root, name)
        return tables[name]

    @property
    def grid(self) -> Grid:
        if not hasattr(self, "_grid"):
            self._grid = load_grid(self.table("raster_grids"), CELL_GRID)
        return self._grid

    def coarse_grid(self) -> Grid:
        return load_grid(self.table("raster_grids"), COARSE_GRID)

    def reused(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """One DataFrame object per derived plan, so identical branches share their exchanges."""
        memo = self.__dict__.setdefault("_reused", {})
        if name not in memo:
            memo[name] = build()
        return memo[name]

    def shared(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A derived table that several branches of one job read, computed once.

        The rows are checkpointed to the session's shared work folder
        (``spark.checkpoint.dir``): later branches read them instead of
        re-running the plan, the lineage is cut, and the rows survive the loss
        of the executors that computed them.  Only small derived tables
        (per cluster) that feed many branches go through here, never cell
        tables; a table used once or twice is cheaper to recompute than to write.
        """
        memo = self.__dict__.setdefault("_shared", {})
        if name not in memo:
            work_root(self.spark)
            memo[name] = build().checkpoint()
        return memo[name]


# ---------------------------------------------------------------- cells


def distinct_cells(terrain: DataFrame) -> DataFrame:
    """One row per ``(col, row)``; repeated tile-seam rows are identical copies."""
    return terrain.select("col", "row", "elevation_m", "fcid").dropDuplicates(["col", "row"])


def forest_cells(terrain: DataFrame) -> DataFrame:
    """Distinct cells with an elevation (the forest mask).

    Repeated rows are identical copies, so filtering first keeps the same cells and moves fewer.
    """
    return distinct_cells(terrain.where(F.col("elevation_m").isNotNull()))


def cover_cells(terrain: DataFrame, *cols: str, forest_only: bool = False) -> DataFrame:
    """Distinct terrain cells ready for cover joins: ``col, row, cols..., __blk``.

    Rows repeated on a cell are identical copies, so filtering to forest cells
    before the deduplication keeps the same cells.  See :func:`blocked_cells`.
    """
    t = terrain
    if forest_only:
        t = t.where(F.col("elevation_m").isNotNull())
    return blocked_cells(t.select("col", "row", *cols))


def with_centre(cells: DataFrame, grid: Grid, x: str = "x", y: str = "y") -> DataFrame:
    return cells.withColumns({x: grid.centre_x(F.col("col")), y: grid.centre_y(F.col("row"))})


def with_centre_lonlat(cells: DataFrame, grid: Grid, lng: str = "lng", lat: str = "lat", keep_xy: bool = False) -> DataFrame:
    """Add the WGS84 longitude/latitude of each cell centre."""
    df = with_centre(cells, grid, "__cx", "__cy")
    df = with_inverse(df, "__cx", "__cy", lng, lat, grid.projection)
    if keep_xy:
        return df.withColumnsRenamed({"__cx": "x", "__cy": "y"})
    return df.drop("__cx", "__cy")


# ---------------------------------------------------------------- polygons


def distinct_clusters(clusters: DataFrame) -> DataFrame:
    """One row per cluster; repeated features are identical copies."""
    return clusters.dropDuplicates(["cluster_no"])


def projected(polys: DataFrame, grid: Grid, geom: str = "geom") -> DataFrame:
    """Replace WGS84 geometry by geometry in the grid's CRS."""
    return polys.withColumn(geom, project_geometry(F.col(geom), grid.projection))


def centroids(polys_proj: DataFrame, grid: Grid, id_cols: list[str]) -> DataFrame:
    """Area centroid per feature: ``id_cols, x, y`` (grid CRS) and ``lng, lat``."""
    c = polys_proj.select(*id_cols, polygon_centroid(F.col("geom")).alias("__c"))
    c = c.select(*id_cols, F.col("__c.x").alias("x"), F.col("__c.y").alias("y"))
    return with_inverse(c, "x", "y", "lng", "lat", grid.projection)


def areas(polys_proj: DataFrame, id_cols: list[str]) -> DataFrame:
    return polys_proj.select(*id_cols, polygon_area(F.col("geom")).alias("area_m2"))


def cluster_table(inp: Inputs) -> DataFrame:
    """Distinct clusters with geometry projected to the grid CRS."""
    return inp.reused("clusters", lambda: projected(distinct_clusters(inp.table("harvest_clusters")), inp.grid))


def cluster_runs(clusters_proj: DataFrame, grid: Grid) -> DataFrame:
    return cover_intervals(clusters_proj, grid, ["cluster_no", "own_group", "haz_code"])


def all_boundary_runs(inp: Inputs) -> DataFrame:
    """Cover runs of every boundary polygon: ``fid, layer, name, code, row, col_lo, col_hi``.

    Every layer is a filter of this one plan, so a job that needs several
    layers shares one exchange of the boundary crossings instead of
    scanning, projecting and pairing them once per layer.
    """

    def build() -> DataFrame:
        b = inp.table("boundary_polygons").select("fid", "layer", "name", "code", "geom")
        return cover_intervals(projected(b, inp.grid), inp.grid, ["fid", "layer", "name", "code"])

    return inp.reused("boundary_runs", build)


def boundary_runs(inp: Inputs, layer: str, where=None) -> DataFrame:
    """Cover runs of one layer of ``boundary_polygons`` (``fid, name, code``)."""
    r = all_boundary_runs(inp).where(F.col("layer") == layer)
    if where is not None:
        r = r.where(where)
    return r.drop("layer")


def county_layer(inp: Inputs) -> CoverLayer:
    return CoverLayer("county", boundary_runs(inp, "county"), "fid", {"county_name": "name", "county_fid": "fid"})


def hazard_layer(inp: Inputs, out: str = "hazard") -> CoverLayer:
    return CoverLayer("fire_hazard", boundary_runs(inp, "fire_hazard"), "fid", {out: "code", f"{out}_fid": "fid"})


def owner_layer(inp: Inputs, out: str = "owner") -> CoverLayer:
    return CoverLayer("ownership", boundary_runs(inp, "ownership"), "fid", {out: "name", f"{out}_fid": "fid"})



# ---------------------------------------------------------------- biomass


def band_columns(biomass: DataFrame) -> list[str]:
    """The layer columns of a biomass stack (all but the cell key and site class)."""
    return [c for c in biomass.columns if c not in ("col", "row", "Fl_sit")]


def biomass_with_map(biomass: DataFrame, fill: float | None = None) -> DataFrame:
    """``col, row, bands, site_class`` with bands keyed by short layer names."""
    return biomass.select("col", "row", bands_of(biomass, fill).alias("bands"), F.col("Fl_sit").alias("site_class"))


def bands_of(biomass: DataFrame, fill: float | None = None):
    """The 60 layer columns of ``biomass`` as one map under short names.

    Evaluate it after joins, on the joined rows: the raw doubles shuffle in a
    third of the bytes of a map that repeats its 60 keys on every row, and
    the map is built on the many post-shuffle partitions.  Missing rows give
    every key a null value (or ``fill``).
    """
    bands = band_columns(biomass)
    return bands_map(bands, [short_band_name(b) for b in bands], fill)


def null_bands_map(biomass: DataFrame, fill: float | None = None):
    """A bands map with every short name mapped to ``fill`` (or null)."""
    bands = band_columns(biomass)
    keys = [short_band_name(b) for b in bands]
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k in keys]), F.array(*[F.lit(fill).cast("double") for _ in keys])
    )


# ---------------------------------------------------------------- forest type


def labels_table(inp: Inputs) -> DataFrame:
    """The small value-to-label table of the regional maps, broadcast when bounded."""
    return inp.reused(
        "labels", lambda: bounded_broadcast(inp.table("forest_code_labels").select("map_name", "value", "regional_d"))
    )


def first_map_labels(inp: Inputs, restrict: DataFrame | None = None) -> DataFrame:
    """``col, row, __label`` for every cell some regional map covers with a non-null code.

    The label is that of the first covering map in north, south,
    north_interior order (null when its code has no label).  With
    ``restrict`` (a DataFrame of ``col, row``), only those cells.
    """
    regional = inp.table("regional_forest_cells").where(F.col("code").isNotNull())
    if restrict is not None:
        regional = regional.join(restrict.select("col", "row").distinct(), ["col", "row"], "left_semi")
    first = dedupe_first(regional.select("col", "row", "map_name", "code"), ["col", "row"], forest.map_priority(F.col("map_name")))
    labels = labels_table(inp)
    return first.join(
        labels,
        (first["map_name"] == labels["map_name"]) & (first["code"] == labels["value"]),
        "left",
    ).select("col", "row", F.col("regional_d").alias("__label"))


def mosaic_label(covered_label: Column) -> Column:
    """The mosaic label of a forest cell from its first-map label row (null when uncovered)."""
    return F.when(F.col("__covered").isNull(), F.lit(forest.OTHER)).otherwise(covered_label)


def forest_type_mosaic(inp: Inputs, restrict: DataFrame | None = None) -> DataFrame:
    """``col, row, REGIONAL_D`` for forest cells, before coordinates are added.

    A covered forest cell takes the label of its first covering map in
    north, south, north_interior order; a null or missing label drops the
    cell; forest cells that no map covers are ``other``.  With ``restrict``
    (a DataFrame of ``col, row``), only those cells are computed.
    """
    cells = forest_cells(inp.table("terrain_cells")).select("col", "row")
    keys = None
    if restrict is not None:
        keys = restrict.select("col", "row").distinct()
        cells = cells.join(keys, ["col", "row"], "left_semi")
    first = first_map_labels(inp, keys).withColumn("__covered", F.lit(True))
    m = cells.join(first, ["col", "row"], "left")
    m = m.where(F.col("__covered").isNull() | F.col("__label").isNotNull())
    return m.select("col", "row", mosaic_label(F.col("__label")).alias("REGIONAL_D"))


# ---------------------------------------------------------------- cluster pixels


def cluster_pixels(
    inp: Inputs, cells: DataFrame | None = None, with_attrs: bool = False, clusters: DataFrame | None = None
) -> DataFrame:
    """One row per cluster and covered terrain cell, plus one no-data row per empty cluster.

    Columns ``cluster_no, col, row, fcid`` (null class as the no-data id) and
    any further columns of ``cells``; with ``with_attrs`` also ``own_group,
    haz_code``.  ``clusters`` (a DataFrame of ``cluster_no``) restricts the
    clusters.  Clusters are small, so the cover join is keyed on row and
    column block; overlapping clusters each get the shared cells.
    """
    ids = ["cluster_no", "own_group", "haz_code"]
    if cells is None:
        cells = cover_cells(inp.table("terrain_cells"), "fcid")
    cl, runs = _chosen_clusters(inp, clusters)
    pairs = covered_cells(cells, runs, ["cluster_no"])
    out = cl.select(*ids).join(pairs, "cluster_no", "left")
    out = out.withColumn("fcid", F.coalesce(F.col("fcid"), F.lit(forest.NODATA_CLASS)))
    return out if with_attrs else out.drop("own_group", "haz_code")


def _chosen_clusters(inp: Inputs, clusters: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The cluster table and its cover runs, for all clusters or those of ``clusters``."""
    cl = cluster_table(inp)
    if clusters is None:
        return cl, all_cluster_runs(inp)
    cl = cl.join(clusters.select("cluster_no"), "cluster_no", "left_semi")
    return cl, cluster_runs(cl, inp.grid)


def class_counts(inp: Inputs) -> DataFrame:
    """``cluster_no, haz_code, fcid, n``: pixels of each class per cluster, as in :func:`cluster_pixels`.

    Pixels are counted before the clusters without any join in, so the terrain table is read once and
    only counts are moved.
    """
    cl, runs = _chosen_clusters(inp, None)
    pairs = covered_cells(cover_cells(inp.table("terrain_cells"), "fcid"), runs, ["cluster_no"])
    counts = pairs.groupBy("cluster_no", "fcid").agg(F.count(F.lit(1)).alias("n"))
    return cl.select("cluster_no", "haz_code").join(counts, "cluster_no", "left").select(
        "cluster_no",
        "haz_code",
        F.coalesce("fcid", F.lit(forest.NODATA_CLASS)).alias("fcid"),
        F.coalesce("n", F.lit(1)).alias("n"),
    )


def cluster_centroids(inp: Inputs) -> DataFrame:
    """``cluster_no, own_group, haz_code, x, y, lng, lat`` per distinct cluster (computed once per job)."""
    return inp.shared(
        "centroids", lambda: centroids(cluster_table(inp), inp.grid, ["cluster_no", "own_group", "haz_code"])
    )


def all_cluster_runs(inp: Inputs) -> DataFrame:
    """Cover runs of every distinct cluster."""
    return inp.reused("cluster_runs", lambda: cluster_runs(cluster_table(inp), inp.grid))


def centroid_cells(cents: DataFrame, grid: Grid) -> DataFrame:
    """Add the grid cell ``col, row`` containing each centroid; null when off the grid."""
    col = grid.col_of(F.col("x"))
    row = grid.row_of(F.col("y"))
    ok = grid.on_grid(col, row)
    return cents.withColumns({"col": F.when(ok, col).cast("int"), "row": F.when(ok, row).cast("int")})


def centroid_attributes(inp: Inputs, points: DataFrame) -> DataFrame:
    """County, hazard, owner, forest type and elevation at the cells of ``points``.

    ``points`` holds ``col, row`` (nullable); the lookups run once per distinct
    cell.  Returns ``col, row, County, Hazard_Class, Land_Ownership,
    Forest_type, Elevation_m``.
    """
    cells = points.select("col", "row").where(F.col("col").isNotNull()).distinct()
    cov = attach_cover(
        cells,
        [
            CoverLayer("county", boundary_runs(inp, "county"), "fid", {"County": "name"}),
            CoverLayer("fire_hazard", boundary_runs(inp, "fire_hazard"), "fid", {"Hazard_Class": "code"}),
            CoverLayer("ownership", boundary_runs(inp, "ownership"), "fid", {"Land_Ownership": "name"}),
        ],
    )
    mosaic = forest_type_mosaic(inp, restrict=cells).withColumnRenamed("REGIONAL_D", "Forest_type")
    elev = (
        distinct_cells(inp.table("terrain_cells"))
        .join(cells, ["col", "row"], "left_semi")
        .select("col", "row", F.col("elevation_m").alias("Elevation_m"))
    )
    return cov.join(mosaic, ["col", "row"], "left").join(elev, ["col", "row"], "left")
