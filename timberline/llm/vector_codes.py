"""Compresses vectors to one byte per part, with whole-number codebooks that every run reproduces exactly.

Components become integers, vectors are cut into equal parts, and each part position has a codebook of up to
256 entries, refined by rounds of assignment and averaging. To spare most distance computations, each part
keeps its few closest entries with lower bounds on their distances, in order, and one outer bound on the
distance to all other entries. When entries move, the bounds shrink by how far they moved. A part whose
bounds exclude every rival keeps its entry; one that only its listed entries can win is compared with those;
the rest are compared with the whole codebook. Lists get shorter from round to round if searches end early.
Bounds only ever rule entries out: what they leave open is decided on exact integer distances.

Spark deals the vectors and adds up the codebooks' sums; the driver only holds the codebooks. The state of a
round is kept on the executors' disks until the next one exists. A lost executor's share is computed again
from the input, through the rounds before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm.common import read_table
from timberline.session import work_root

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Components are multiplied by this before they are rounded down.
SCALE = 1024
#: Closest entries listed for each part at first, and at least.
LISTED, LEAST_LISTED = 8, 2
#: Outer bound if the list holds every entry.
NO_OTHER = 1e30
#: Share of the searches inside a list that the next round's list should be long enough for.
COVERED = 0.95
#: Labels with more than this share of the rows are joined by broadcast; fewer than 1 / COMMON labels can have it.
COMMON = 0.001

STATE = "vec_id long, label int, points binary, near binary, bounds binary, depth binary"


def usable(vector) -> F.Column:
    """Whether a vector column is not null and holds only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """All squared distances; exact, as every number involved is whole and below 2^53."""
    return (points**2).sum(1)[:, None] - 2 * (points @ entries.T) + (entries**2).sum(1)


def lowered(bound: np.ndarray) -> np.ndarray:
    """Bounds in single precision, rounded down."""
    return (bound - np.abs(bound) * 2.0**-20).astype(np.float32)


def search_all(points: np.ndarray, entries: np.ndarray, listed: int) -> tuple[np.ndarray, np.ndarray]:
    """The `listed` closest entries of each point, the winner first, and their distances with the outer bound last."""
    far = squared_distances(points, entries)
    rows = np.arange(len(points))[:, None]
    winner = far.argmin(1)[:, None]
    won = far[rows, winner]
    far[rows, winner] = -1  # keeps the lowest of equally near entries in front
    near = np.argpartition(far, min(listed, len(entries) - 1), axis=1)[:, : listed + 1]
    near = np.take_along_axis(near, np.argsort(far[rows, near], axis=1, kind="stable"), axis=1)
    bounds = np.full((len(points), listed + 1), NO_OTHER)
    bounds[:, : near.shape[1]] = np.sqrt(np.maximum(far[rows, near], 0))
    bounds[:, :1] = np.sqrt(won)
    return near[:, :listed].astype(np.uint8), lowered(bounds)


def search_again(
    points: np.ndarray, entries: np.ndarray, moved: np.ndarray, near: np.ndarray, bounds: np.ndarray, listed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lists and bounds after the entries moved by `moved`, and how deep each search went into its list.

    A depth over the length of the old list means that the whole codebook was searched.
    """
    before = near.shape[1]
    bounds = bounds.astype(float)
    bounds[:, :-1] -= moved[near]
    bounds[:, -1] -= moved.max()
    own = np.sqrt(((points - entries[near[:, 0]]) ** 2).sum(1)) * (1 + 2.0**-40)
    depth = 1 + np.where(bounds[:, 1:-1] <= own[:, None], np.arange(1, before), 0).max(1, initial=0)
    depth[own >= bounds[:, -1]] = before + 1
    bounds[:, 0] = own
    some = np.flatnonzero((depth > 1) & (depth <= before))
    if len(some):
        exact = ((points[some, None, :] - entries[near[some]]) ** 2).sum(2)
        order = np.lexsort((near[some], exact), axis=1)
        near, bounds = near.copy(), bounds.copy()
        near[some] = np.take_along_axis(near[some], order, axis=1)
        bounds[some, :-1] = np.sqrt(np.take_along_axis(exact, order, axis=1))
    if listed < before:
        bounds = np.concatenate([bounds[:, :listed], bounds[:, listed:].min(1, keepdims=True)], axis=1)
        near = near[:, :listed]
    near, bounds = near.copy(), lowered(bounds)
    all_of_them = np.flatnonzero(depth > before)
    if len(all_of_them):
        near[all_of_them], bounds[all_of_them] = search_all(points[all_of_them], entries, listed)
    return near, bounds, depth.astype(np.uint8)


def _rows_of(column: pa.Array, kind: str, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), *shape)


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of an array."""
    flat = np.ascontiguousarray(rows).reshape(len(rows), -1)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(flat.shape[1] * flat.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(flat)])


def _first_round(books: np.ndarray, listed: int):
    parts, _, width = books.shape

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float)
            points = np.floor(vectors * SCALE).reshape(-1, parts, width)
            if 4 * np.abs(points).max() ** 2 * width >= 2**53:
                raise ValueError("a component is too large for exact distances")
            found = [search_all(points[:, p], books[p], listed) for p in range(parts)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"), batch.column("label"), _binary(points.astype(np.int32)),
                    _binary(np.stack([near for near, _ in found], 1)), _binary(np.stack([bounds for _, bounds in found], 1)),
                    _binary(np.zeros((len(points), parts), np.uint8)),
                ],
                ["vec_id", "label", "points", "near", "bounds", "depth"],
            )

    return search


def _later_round(books: np.ndarray, moved: np.ndarray, before: int, listed: int):
    parts, _, width = books.shape

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _rows_of(batch.column("points"), "i4", parts, width).astype(float)
            near = _rows_of(batch.column("near"), "u1", parts, before)
            bounds = _rows_of(batch.column("bounds"), "f4", parts, before + 1)
            found = [search_again(points[:, p], books[p], moved[p], near[:, p], bounds[:, p], listed) for p in range(parts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("points")]
                + [_binary(np.stack([f[k] for f in found], 1)) for k in range(3)],
                ["vec_id", "label", "points", "near", "bounds", "depth"],
            )

    return search


def _codes(books: np.ndarray, listed: int):
    parts, _, width = books.shape

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _rows_of(batch.column("points"), "i4", parts, width)
            best = _rows_of(batch.column("near"), "u1", parts, listed)[:, :, 0]
            error = ((points - books[np.arange(parts), best].astype(np.int64)) ** 2).sum((1, 2))
            code = [row.tobytes().hex() for row in best]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(code, pa.string()), pa.array(error, pa.int64())],
                ["vec_id", "label", "code", "error"],
            )

    return write


def _sums(parts: int, entries: int, width: int, listed: int):
    """Per part and entry the number of points and their sum; the slots after the entries count search depths."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = entries + listed + 2
        count, total = np.zeros((parts, slots), np.int64), np.zeros((parts, slots, width), np.int64)
        for batch in batches:
            points = _rows_of(batch.column("points"), "i4", parts, width)
            best = _rows_of(batch.column("near"), "u1", parts, -1)[:, :, 0] if batch.num_rows else np.zeros((0, parts), np.uint8)
            depth = _rows_of(batch.column("depth"), "u1", parts)
            for p in range(parts):
                count[p] += np.bincount(best[:, p], minlength=slots)
                count[p] += np.bincount(np.minimum(depth[:, p], listed + 1).astype(int) + entries, minlength=slots)
                for k in range(width):
                    total[p, :, k] += np.bincount(best[:, p], points[:, p, k], slots).astype(np.int64)
        part, slot = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(slot, pa.int32()), pa.array(count[part, slot])]
            + [pa.array(total[part, slot, k]) for k in range(width)],
            ["part", "slot", "points"] + [f"s{k}" for k in range(width)],
        )

    return add


def averaged(state: DataFrame, books: np.ndarray, listed: int) -> tuple[np.ndarray, int]:
    """The codebooks after averaging the parts of each entry, and the list length that the next round needs."""
    parts, entries, width = books.shape
    schema = "part int, slot int, points long, " + ", ".join(f"s{k} long" for k in range(width))
    sums = state.select("points", "near", "depth").mapInArrow(_sums(parts, entries, width, listed), schema)
    rows = sums.groupBy("part", "slot").agg(*[F.sum(c).alias(c) for c in sums.columns[2:]]).collect()
    books, depths = books.copy(), np.zeros(listed + 2, np.int64)
    for part, slot, count, *total in rows:
        if slot < entries:
            books[part, slot] = [t // count for t in total]
        else:
            depths[slot - entries] += count
    inside = depths[1 : listed + 1].cumsum()
    if not inside[-1]:
        return books, listed
    return books, max(LEAST_LISTED, 1 + int(np.searchsorted(inside, COVERED * inside[-1])))


def compress(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) for every usable vector, and the codebooks as [part, entry, component].

    `vectors` has vec_id, embedding and label; other columns are ignored. The code has two hex digits for each
    part, and error is the squared distance to what the code stands for, both in integer components. The first
    entries are the parts of the vectors with the least ids (of repeated ids, the least vectors); equally near
    entries go to the lower one. Vectors that are null, hold null or non-finite components, or differ in length
    from the first one have no row. A length that is no multiple of `parts`, or components so large that
    distances leave 53 bits, raise an error. Without usable vectors the result is empty.
    """
    work_root(vectors.sparkSession)
    kept = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"), F.col("embedding").alias("vector")
    ).filter(usable(F.col("vector")) & (F.size("vector") > 0))
    first = kept.select("vec_id", "vector").orderBy("vec_id", "vector").limit(1).collect()
    if not first:
        return kept.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    length = len(first[0]["vector"])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    kept = kept.filter(F.size("vector") == length)
    start = np.array([r["vector"] for r in kept.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()], float)
    books = np.floor(start * SCALE).astype(np.int64).reshape(len(start), parts, -1).transpose(1, 0, 2)
    listed = min(LISTED, max(1, len(start) - 1))
    state = kept.mapInArrow(_first_round(books.astype(float), listed), STATE).persist(StorageLevel.DISK_ONLY)
    for _ in range(rounds):
        new, shorter = averaged(state, books, listed)
        shorter = min(shorter, listed)
        moved = np.sqrt(((new - books) ** 2).sum(2)) * (1 + 2.0**-40)
        following = state.mapInArrow(_later_round(new.astype(float), moved, listed, shorter), STATE)
        following = following.persist(StorageLevel.DISK_ONLY)
        following.count()
        state.unpersist()
        state, books, listed = following, new, shorter
    codes = state.mapInArrow(_codes(books, listed), "vec_id long, label int, code string, error long").checkpoint()
    state.unpersist()
    return codes, books


def restore(codes: DataFrame, books: np.ndarray, into: str = "embedding") -> DataFrame:
    """Adds the vector that each code stands for; a null code gives null."""
    entries = [[[(x + 0.5) / SCALE for x in entry] for entry in book] for book in books.tolist()]

    @F.pandas_udf("array<float>")
    def vector(column):
        return column.map(lambda c: c and [x for p, entry in enumerate(bytes.fromhex(c)) for x in entries[p][entry]], na_action="ignore")

    return codes.withColumn(into, vector("code"))


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Adds label_error, the error summed over all rows of the same label; null labels count as one label.

    The sums of the few labels that hold many rows are broadcast, those of all others are joined by shuffle, so
    no task gets all rows of a common label.
    """
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"), F.count("*").alias("n")).checkpoint()
    total = sums.agg(F.sum("n")).first()[0] or 0
    common = F.broadcast(sums.filter(F.col("n") > COMMON * total).drop("n"))
    rare = sums.filter(F.col("n") <= COMMON * total).drop("n")
    same = F.col("label").eqNullSafe(F.col("of"))
    return codes.join(common, same).drop("of").unionByName(codes.join(common, same, "left_anti").join(rare, same).drop("of"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, with the error of its label and a digest of the codebooks."""
    codes, books = compress(read_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel().tolist()).encode()).hexdigest()
    return with_label_errors(codes).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
