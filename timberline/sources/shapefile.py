"""ESRI shapefile polygons to feature tables.

A layer is a ``.shp`` file of geometries and a ``.dbf`` file of attributes
with the same stem, record by record.  The ``.shp`` side is decoded like the
other binary sources: one task per file walks the record headers and emits
one row per range of records with their bytes; the ranges are repartitioned
and ``mapInArrow`` turns each record into the nested geometry of this
library (parts, rings, vertices).  Attributes come from :func:`read_dbf` and
are joined on ``(stem, record)``.

Rings are grouped into parts by orientation, as the format defines it: a
clockwise ring starts a new part, a counter-clockwise ring is a hole of the
part before it.  Polygon, PolygonZ and PolygonM records are read (x and y
only); null shapes give a null geometry.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.sources.dbf import read_dbf

# records per range handed to one decoding call
RECORDS_PER_RANGE = 20_000

# shape types with polygon content: Polygon, PolygonZ, PolygonM
POLYGON_TYPES = (5, 15, 25)

RANGE_SCHEMA = "path string, first int, data binary"
RANGE_ARROW = pa.schema([("path", pa.string()), ("first", pa.int32()), ("data", pa.binary())])
POINT = pa.struct([pa.field("x", pa.float64()), pa.field("y", pa.float64())])
GEOMETRY = pa.list_(pa.list_(pa.list_(POINT)))


def record_ranges(path: str, buf: bytes, per_range: int = RECORDS_PER_RANGE) -> list[tuple]:
    """Rows of :data:`RANGE_SCHEMA`: runs of whole records (header plus content)."""
    code, length_words = struct.unpack(">i20xi", buf[:28])
    if code != 9994:
        raise ValueError(f"{path}: not a shapefile")
    end = min(len(buf), 2 * length_words)
    out, pos, first, start, k = [], 100, 0, 100, 0
    while pos + 8 <= end:
        _, words = struct.unpack(">ii", buf[pos:pos + 8])
        pos += 8 + 2 * words
        k += 1
        if k - first == per_range:
            out.append((path, first, buf[start:pos]))
            first, start = k, pos
    if pos > start:
        out.append((path, first, buf[start:pos]))
    return out


def _signed_area(ring: list[tuple[float, float]]) -> float:
    return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1])) / 2.0


def polygon_record(content: bytes):
    """Nested geometry of one record's content, or None for a null shape."""
    shape = struct.unpack("<i", content[:4])[0]
    if shape == 0:
        return None
    if shape not in POLYGON_TYPES:
        raise ValueError(f"shape type {shape} is not a polygon")
    nparts, npoints = struct.unpack("<ii", content[36:44])
    starts = list(struct.unpack(f"<{nparts}i", content[44:44 + 4 * nparts]))
    off = 44 + 4 * nparts
    xy = struct.unpack(f"<{2 * npoints}d", content[off:off + 16 * npoints])
    pts = list(zip(xy[0::2], xy[1::2]))
    parts: list[list] = []
    for i, s in enumerate(starts):
        ring = pts[s:(starts[i + 1] if i + 1 < nparts else npoints)]
        verts = [{"x": x, "y": y} for x, y in ring]
        if _signed_area(ring) <= 0 or not parts:
            parts.append([verts])
        else:
            parts[-1].append(verts)
    return parts


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for r in batch.to_pylist():
            data, pos, k = r["data"], 0, r["first"]
            paths, records, geoms = [], [], []
            while pos + 8 <= len(data):
                _, words = struct.unpack(">ii", data[pos:pos + 8])
                geoms.append(polygon_record(data[pos + 8:pos + 8 + 2 * words]))
                paths.append(r["path"])
                records.append(k)
                pos += 8 + 2 * words
                k += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(records, pa.int32()), pa.array(geoms, GEOMETRY)],
                names=["path", "record", "geom"],
            )


def read_shapes(spark: SparkSession, path_glob: str, partitions: int | None = None) -> DataFrame:
    """``path, record, geom`` for every record of the ``.shp`` files matching ``path_glob``."""
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x for r in batch.to_pylist() for x in record_ranges(r["path"], r["content"])]
            if rows:
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(["path", "first", "data"], x)) for x in rows], schema=RANGE_ARROW
                )

    ranges = files.mapInArrow(split, RANGE_SCHEMA)
    n = partitions or max(spark.sparkContext.defaultParallelism, 1)
    schema = "path string, record int, geom array<array<array<struct<x:double,y:double>>>>"
    return ranges.repartition(n, "path", "first").mapInArrow(_decode, schema)


def _stem(path_col: str):
    return F.regexp_replace(F.col(path_col), r"\.[^./]+$", "")


def read_features(spark: SparkSession, folder_glob: str, attributes: str, partitions: int | None = None) -> DataFrame:
    """Features of the shapefiles matching ``folder_glob`` (a glob without extension).

    Returns ``layer`` (the file stem), ``record``, ``geom`` and the DBF fields
    named in ``attributes`` (a DDL schema, e.g. ``"NAME string, CODE int"``).
    """
    shapes = read_shapes(spark, folder_glob + ".shp", partitions).withColumn("layer", _stem("path"))
    attrs = read_dbf(spark, folder_glob + ".dbf", attributes, partitions).withColumn("layer", _stem("path"))
    fields = [c for c in attrs.columns if c not in ("path", "record", "layer")]
    j = shapes.join(attrs.drop("path"), ["layer", "record"], "left")
    return j.select("layer", "record", "geom", *fields)
