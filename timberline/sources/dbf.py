"""dBASE (DBF) tables to DataFrames: shapefile attributes and raster value-to-label tables.

Records of a DBF file have a fixed width, so a file is cut into record
ranges: one task per file reads the header and emits one row per range with
its bytes, the ranges are repartitioned, and ``mapInArrow`` parses them.
The caller names the fields to read and their Spark types, as with
``spark.read.schema``; field names match case-insensitively, and a field the
file lacks is null.  Deleted records are skipped.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# records per range handed to one decoding call
RECORDS_PER_RANGE = 50_000

RANGE_SCHEMA = "path string, first int, data binary, header binary"
RANGE_ARROW = pa.schema(
    [("path", pa.string()), ("first", pa.int32()), ("data", pa.binary()), ("header", pa.binary())]
)


def read_header(buf: bytes) -> tuple[int, int, int, list[tuple[str, str, int, int]]]:
    """``(records, header_length, record_length, fields)``; a field is ``(name, type, length, decimals)``."""
    n, hlen, rlen = struct.unpack("<IHH", buf[4:12])
    fields = []
    pos = 32
    while pos < hlen - 1 and buf[pos] != 0x0D:
        desc = buf[pos:pos + 32]
        name = desc[:11].split(b"\0", 1)[0].decode("ascii", "replace")
        fields.append((name, chr(desc[11]), desc[16], desc[17]))
        pos += 32
    return n, hlen, rlen, fields


def record_ranges(path: str, buf: bytes, per_range: int = RECORDS_PER_RANGE) -> list[tuple]:
    """Rows of :data:`RANGE_SCHEMA`: consecutive records with the file header."""
    n, hlen, rlen, _ = read_header(buf)
    header = buf[:hlen]
    out = []
    for first in range(0, n, per_range):
        last = min(n, first + per_range)
        out.append((path, first, buf[hlen + first * rlen: hlen + last * rlen], header))
    return out


def _text(raw: bytes) -> str:
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return raw.decode("latin-1")


def _value(raw: bytes, ftype: str, dtype: T.DataType):
    text = _text(raw).strip()
    if ftype == "L":
        return {"T": True, "Y": True, "F": False, "N": False}.get(text.upper()[:1]) if text else None
    if text == "" or set(text) <= {"*", "?"}:
        return None
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return int(text) if text.lstrip("+-").isdigit() else int(Decimal(text))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float(text)
    if isinstance(dtype, T.BooleanType):
        return text.upper()[:1] in ("T", "Y")
    return text


def _parse(batches: Iterator[pa.RecordBatch], schema: T.StructType) -> Iterator[pa.RecordBatch]:
    wanted = [(f.name, f.name.lower(), f.dataType) for f in schema.fields if f.name not in ("path", "record")]
    arrow = pa.schema([pa.field("path", pa.string()), pa.field("record", pa.int32())] + [
        pa.field(name, _arrow_type(dt)) for name, _, dt in wanted
    ])
    for batch in batches:
        for r in batch.to_pylist():
            n, _, rlen, fields = read_header(r["header"])
            layout, pos = {}, 1
            for name, ftype, length, _ in fields:
                layout[name.lower()] = (pos, length, ftype)
                pos += length
            data = r["data"]
            cols: dict[str, list] = {name: [] for name, _, _ in wanted}
            records = []
            for k in range(len(data) // rlen):
                rec = data[k * rlen:(k + 1) * rlen]
                if rec[:1] == b"*":
                    continue
                records.append(r["first"] + k)
                for name, low, dt in wanted:
                    if low in layout:
                        p, ln, ft = layout[low]
                        cols[name].append(_value(rec[p:p + ln], ft, dt))
                    else:
                        cols[name].append(None)
            arrays = [pa.array([r["path"]] * len(records), pa.string()), pa.array(records, pa.int32())]
            arrays += [pa.array(cols[name], _arrow_type(dt)) for name, _, dt in wanted]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.ShortType):
        return pa.int16()
    if isinstance(dt, T.DoubleType):
        return pa.float64()
    if isinstance(dt, T.FloatType):
        return pa.float32()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    return pa.string()


def read_dbf(spark: SparkSession, path_glob: str, schema: str | T.StructType, partitions: int | None = None) -> DataFrame:
    """Records of every DBF file matching ``path_glob``: ``path, record`` (0-based) and the named fields."""
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    out_schema = T.StructType(
        [T.StructField("path", T.StringType()), T.StructField("record", T.IntegerType())] + list(schema.fields)
    )
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["path", "first", "data", "header"]
        for batch in batches:
            rows = [x for r in batch.to_pylist() for x in record_ranges(r["path"], r["content"])]
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in rows], schema=RANGE_ARROW)

    ranges = files.mapInArrow(split, RANGE_SCHEMA)
    n = partitions or max(spark.sparkContext.defaultParallelism, 1)
    return ranges.repartition(n, "path", "first").mapInArrow(lambda it: _parse(it, schema), out_schema)
