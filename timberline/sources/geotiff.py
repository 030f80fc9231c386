"""GeoTIFF rasters to tables of cells or of raster rows.

A raster arrives as one or many GeoTIFF files on one grid. They are read by a Spark data source whose
partitions are byte ranges: a large file is decoded by many tasks, small ones share a task. A task reads a
file's directory of strips or tiles and decodes those that start in its range (uncompressed, Deflate or LZW,
with integer or floating-point differencing).

The source returns parts of raster rows, cut at fixed column blocks of the target :class:`Grid`: the file's
georeference (model tiepoint and pixel scale) places its pixels, and no-data pixels (the GDAL no-data value, or
NaN) are null. Classic TIFF in either byte order, one band per file, unsigned, signed or floating samples.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from timberline.operators.grid import Grid
from timberline.sources.files import byte_ranges, file_system, matching_files

# TIFF tag numbers used here (TIFF 6.0 and the GeoTIFF / GDAL extensions)
TAG_NAMES = {
    256: "width",
    257: "height",
    258: "bits",
    259: "compression",
    273: "strip_offsets",
    277: "samples",
    278: "rows_per_strip",
    279: "strip_counts",
    317: "predictor",
    322: "tile_width",
    323: "tile_length",
    324: "tile_offsets",
    325: "tile_counts",
    339: "sample_format",
    33550: "pixel_scale",
    33922: "tiepoint",
    42113: "nodata",
}

# TIFF field types: struct code and byte size of one value
FIELD_TYPES = {
    1: ("B", 1), 2: ("s", 1), 3: ("H", 2), 4: ("I", 4), 5: ("II", 8), 6: ("b", 1), 7: ("B", 1),
    8: ("h", 2), 9: ("i", 4), 10: ("ii", 8), 11: ("f", 4), 12: ("d", 8), 16: ("Q", 8),
}

# compression codes: none, LZW, Deflate (Adobe), Deflate (old)
NONE, LZW, DEFLATE, DEFLATE_OLD = 1, 5, 8, 32946

#: Columns of a block; blocks start at multiples of it.
BLOCK = 256
#: Most bytes of files that one task reads.
MOST_BYTES = 32 << 20
ROW_SCHEMA = "path string, row int, blk int, values array<double>"


def read_ifd(read: Callable[[int, int], bytes]) -> dict:
    """Tags of the first image file directory of a classic TIFF; `read(start, length)` returns bytes of the file."""
    start = read(0, 8)
    order = start[:2]
    if order not in (b"II", b"MM"):
        raise ValueError("not a TIFF file")
    e = "<" if order == b"II" else ">"
    if struct.unpack(e + "H", start[2:4])[0] != 42:
        raise ValueError("only classic TIFF is supported, not BigTIFF")
    off = struct.unpack(e + "I", start[4:8])[0]
    n = struct.unpack(e + "H", read(off, 2))[0]
    entries = read(off + 2, 12 * n)
    tags: dict = {"little": e == "<"}
    for k in range(n):
        tag, typ, count, value = struct.unpack_from(e + "HHI4s", entries, 12 * k)
        if tag not in TAG_NAMES or typ not in FIELD_TYPES:
            continue
        code, size = FIELD_TYPES[typ]
        nbytes = size * count
        raw = value[:nbytes] if nbytes <= 4 else read(struct.unpack(e + "I", value)[0], nbytes)
        if typ == 2:
            vals = raw.rstrip(b"\0").decode("ascii", "replace")
        else:
            vals = list(struct.unpack(e + code * count, raw))
            if typ in (5, 10):
                vals = [vals[i] / vals[i + 1] for i in range(0, len(vals), 2)]
        tags[TAG_NAMES[tag]] = vals
    return tags


def _one(tags: dict, name: str, default=None):
    v = tags.get(name, default)
    return v[0] if isinstance(v, list) else v


def layout(path: str, t: dict, grid: Grid) -> dict:
    """How a file's pixels are stored, and the grid cell (`dcol`, `drow`) of its first pixel."""
    x0, y0, dx, dy = georeference(t)
    if abs(dx - grid.dx) > 1e-9 * grid.dx or abs(dy - grid.dy) > 1e-9 * grid.dy:
        raise ValueError(f"{path}: pixel size {dx} x {dy} differs from the grid's {grid.dx} x {grid.dy}")
    if _one(t, "samples", 1) != 1:
        raise ValueError(f"{path}: only single-band files are supported")
    compression, predictor = _one(t, "compression", NONE), _one(t, "predictor", 1)
    if compression not in (NONE, LZW, DEFLATE, DEFLATE_OLD):
        raise ValueError(f"{path}: compression {compression} is not supported (none, LZW, Deflate)")
    if predictor not in (1, 2, 3):
        raise ValueError(f"{path}: predictor {predictor} is not supported")
    return {
        "width": _one(t, "width"), "height": _one(t, "height"), "bits": _one(t, "bits", 8),
        "sample_format": _one(t, "sample_format", 1), "compression": compression, "predictor": predictor,
        "little": t["little"], "nodata": float(t["nodata"]) if t.get("nodata") else None,
        "dcol": round((x0 - grid.x0) / grid.dx), "drow": round((grid.y0 - y0) / grid.dy),
    }


def segments(t: dict) -> Iterator[tuple[int, int, int, int, int, int]]:
    """(offset, bytes, first column, first row, width, height) of each strip or tile of a file."""
    width, height = _one(t, "width"), _one(t, "height")
    if "tile_offsets" in t:
        tw, tl = _one(t, "tile_width"), _one(t, "tile_length")
        across = (width + tw - 1) // tw
        for i, (offset, size) in enumerate(zip(t["tile_offsets"], t["tile_counts"])):
            yield offset, size, (i % across) * tw, (i // across) * tl, tw, tl
    else:
        rows = min(_one(t, "rows_per_strip", height), height)
        for i, (offset, size) in enumerate(zip(t["strip_offsets"], t["strip_counts"])):
            yield offset, size, 0, i * rows, width, min(rows, height - i * rows)


def georeference(t: dict) -> tuple[float, float, float, float]:
    """``(x0, y0, dx, dy)`` of a file from its tags: top-left corner and pixel size."""
    sx, sy = t["pixel_scale"][0], t["pixel_scale"][1]
    i, j, _, x, y, _ = t["tiepoint"][:6]
    return x - i * sx, y + j * sy, sx, sy


def lzw_decode(data: bytes) -> bytes:
    """TIFF LZW: codes of 9 to 12 bits, most significant bit first, early change."""
    out = bytearray()
    table = [bytes([i]) for i in range(256)] + [b"", b""]
    bits, pos, nbits = 9, 0, len(data) * 8
    prev = None
    while pos + bits <= nbits:
        byte, shift = divmod(pos, 8)
        chunk = int.from_bytes(data[byte:byte + 3].ljust(3, b"\0"), "big")
        code = (chunk >> (24 - shift - bits)) & ((1 << bits) - 1)
        pos += bits
        if code == 256:
            table = table[:258]
            bits, prev = 9, None
            continue
        if code == 257:
            break
        if prev is None:
            entry = table[code]
        elif code < len(table):
            entry = table[code]
            table.append(prev + entry[:1])
        else:
            entry = prev + prev[:1]
            table.append(entry)
        out += entry
        prev = entry
        if len(table) + 1 >= (1 << bits) and bits < 12:
            bits += 1
    return bytes(out)


def _dtype(bits: int, fmt: int, little: bool) -> np.dtype:
    kind = {1: "u", 2: "i", 3: "f"}[fmt]
    return np.dtype(("<" if little else ">") + kind + str(bits // 8))


def decode_segment(raw: bytes, form: dict, width: int, height: int) -> np.ndarray:
    """The pixels of one strip or tile as a 2-D array."""
    if form["compression"] in (DEFLATE, DEFLATE_OLD):
        raw = zlib.decompress(raw)
    elif form["compression"] == LZW:
        raw = lzw_decode(raw)
    dt = _dtype(form["bits"], form["sample_format"], form["little"])
    if form["predictor"] == 3:
        # Differences of bytes; a row holds first the high bytes of all its numbers, then the next lower ones.
        planes = np.frombuffer(raw, np.uint8, width * height * dt.itemsize).reshape(height, -1)
        planes = np.cumsum(planes, axis=1, dtype=np.uint8).reshape(height, dt.itemsize, width)
        return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(dt.newbyteorder(">"))[:, :, 0]
    block = np.frombuffer(raw, dtype=dt, count=width * height).reshape(height, width)
    return np.cumsum(block, axis=1, dtype=dt) if form["predictor"] == 2 else block


def row_blocks(pixels: np.ndarray, col: int, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rows, blocks, values) of pixels whose first one is at (col, row); blocks without data are left out."""
    before = col % BLOCK
    wide = np.full((len(pixels), -(-(before + pixels.shape[1]) // BLOCK) * BLOCK), np.nan)
    wide[:, before : before + pixels.shape[1]] = pixels
    cut = wide.reshape(len(pixels), -1, BLOCK)
    r, b = np.nonzero(~np.isnan(cut).all(2))
    return r + row, b + col // BLOCK, cut[r, b]


class ByteRanges(InputPartition):
    """What one task reads: (file, start, end)."""

    def __init__(self, ranges: list[tuple[str, int, int]]) -> None:
        self.ranges = ranges


class GeoTiffReader(DataSourceReader):
    def __init__(self, options: dict) -> None:
        self.path, self.tasks = options["path"], int(options.get("tasks", 1))
        self.grid = Grid("", "", *(float(options[k]) for k in ("x0", "y0", "dx", "dy")), 0, 0)

    def partitions(self) -> list[ByteRanges]:
        return [ByteRanges(r) for r in byte_ranges(matching_files(self.path), self.tasks, MOST_BYTES)]

    def read(self, partition: ByteRanges) -> Iterator[pa.RecordBatch]:
        for path, start, end in partition.ranges:
            system, at = file_system(path)
            with system.open_input_file(at) as file:
                tags = read_ifd(lambda offset, size: file.read_at(size, offset))
                form = layout(path, tags, self.grid)
                for offset, size, col, row, width, height in segments(tags):
                    if not start <= offset < end:
                        continue
                    pixels = decode_segment(file.read_at(size, offset), form, width, height)
                    pixels = pixels[: form["height"] - row, : form["width"] - col].astype(float)
                    if form["nodata"] is not None:
                        pixels[pixels == form["nodata"]] = np.nan
                    rows, blocks, values = row_blocks(pixels, col + form["dcol"], row + form["drow"])
                    flat = pa.array(values.ravel(), pa.float64(), from_pandas=True)
                    ends = pa.array(np.arange(len(rows) + 1) * BLOCK, pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([path] * len(rows), pa.string()), pa.array(rows, pa.int32()), pa.array(blocks, pa.int32()),
                            pa.ListArray.from_arrays(ends, flat),
                        ],
                        ["path", "row", "blk", "values"],
                    )


class GeoTiffSource(DataSource):
    """``spark.read.format("geotiff")``: parts of raster rows, from the files whose names match the path's last part."""

    @classmethod
    def name(cls) -> str:
        return "geotiff"

    def schema(self) -> str:
        return ROW_SCHEMA

    def reader(self, schema) -> GeoTiffReader:
        return GeoTiffReader(dict(self.options))


def read_raster_rows(spark: SparkSession, path_glob: str, grid: Grid) -> DataFrame:
    """``path, row, blk, values`` of every GeoTIFF matching ``path_glob``, a pattern for the names in one folder.

    `values` holds the pixels of the columns from ``blk * BLOCK`` on, null where there is no data; a block
    without any data has no row, and one that two files or tiles share has a row for each. The files must have the
    grid's cell size and be aligned to it.
    """
    spark.dataSource.register(GeoTiffSource)
    place = {k: repr(getattr(grid, k)) for k in ("x0", "y0", "dx", "dy")}
    return spark.read.format("geotiff").options(tasks=spark.sparkContext.defaultParallelism, **place).load(path_glob)


def read_raster_tiles(spark: SparkSession, path_glob: str, grid: Grid) -> DataFrame:
    """``path, col, row, value`` for every pixel with data; see :func:`read_raster_rows`."""
    cells = read_raster_rows(spark, path_glob, grid).select("path", "row", "blk", F.posexplode("values").alias("at", "value"))
    return cells.filter("value is not null").select("path", (F.col("blk") * BLOCK + F.col("at")).alias("col"), "row", "value")


#: A file's band: its name without the numbers of a tile and the ending (``elevation_3_0.tif`` -> ``elevation``).
BAND_OF_FILE = r"([^/]+?)(_\d+_\d+)?\.tif+$"


def with_band(cells: DataFrame) -> DataFrame:
    """Add the band name taken from each file name.

    Only the name is matched, from its start. Searching the whole path of every row for the pattern costs more than
    decoding the pixels.
    """
    return cells.withColumn("band", F.regexp_extract(F.substring_index("path", "/", -1), f"^{BAND_OF_FILE}", 1))
