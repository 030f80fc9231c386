"""Removal of byte strings that occur more than once in a corpus, by bucket-pointer refinement.

Every string of a given length, 400 bytes by default, that starts anywhere else too is removed, wherever
it stands. Suffixes are told apart as in a suffix array: their first eighth of the length gives the initial
buckets, and a bucket is refined by the bucket identifiers found an eighth, a quarter and half of the length
later, each refinement reusing the last one's identifiers. Positions alone in their bucket leave the search
at once.

To do this in parallel, each window of the length gets a key, the hash of half as many bytes in it, chosen by
its content alone. Equal windows have equal keys, so the runs of windows under one key can be refined in one
task, and keys that occur once drop out before any text is moved. Copies of whole texts are counted
first and take part once. Keys with too many bytes for one task are settled by counting in Spark: equal
runs are repeated as a whole, and the windows of the distinct runs are compared by their digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm.common import free_names, mix, read_table
from timberline.session import work_root

#: Bytes that must repeat, if not given; a multiple of PARTS.
LENGTH = 400
#: Strings of the initial buckets in one of the full length; a power of two.
PARTS = 8
#: Bytes that the runs of one key may have together before they are counted instead of refined in one task.
GROUP_BYTES = 1 << 22
#: Bytes of runs refined together, windows of a long text hashed together, and those of a run.
CHUNK = 1 << 21
PART = 1 << 20
STRETCH = 1 << 14


def _pair(left: np.ndarray, step: int) -> np.ndarray:
    """Identifiers of strings step bytes longer, from the identifiers at each offset and step later."""
    x = left[:-step] * np.uint64(0x9E3779B97F4A7C15) + left[step:] * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the width bytes at each offset, built from those of half the width."""
    if len(data) < width:
        return np.zeros(0, np.uint64)
    out, have = mix(data.astype(np.uint64) + np.uint64(1)), 1
    while have < width:
        step = min(have, width - have)
        out, have = _pair(out, step), have + step
    return out


def window_runs(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows of the length with a common key: key, first window, number of windows and of anchors.

    A window is anchored at its least string of an eighth of the length, a gram. Its key is the hash of the
    four grams from three before the anchor if they lie in the window, else of the four from the anchor, which
    then do. In periodic text many anchors share a key, and their windows make one run, up to a length of STRETCH.
    """
    found, gram = [], length // PARTS
    for start in range(0, len(data) - length + 1, PART):
        grams = gram_hashes(data[start : start + PART + length - 1], gram)
        wide = _pair(_pair(grams, gram), 2 * gram)
        low = np.uint64((1 << 21) - 1)
        least, have, span = grams & ~low | np.arange(len(grams), dtype=np.uint64), 1, length - gram + 1
        while have < span:
            step = min(have, span - have)
            least, have = np.minimum(least[:-step], least[step:]), have + step
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        anchor, end = (least[first] & low).astype(np.int64), np.append(first[1:], len(least))
        turn = np.clip(anchor - 3 * gram + 1, first, end)
        keys = np.column_stack([wide[np.maximum(anchor - 3 * gram, 0)], wide[np.minimum(anchor, len(wide) - 1)]]).ravel()
        firsts, counts = np.column_stack([first, turn]).ravel(), np.column_stack([turn - first, end - turn]).ravel()
        held = counts > 0
        keys, firsts, counts = keys[held], firsts[held], counts[held]
        same = (keys[1:] == keys[:-1]) & (firsts[1:] // STRETCH == firsts[:-1] // STRETCH)
        new = np.flatnonzero(np.concatenate([[True], ~same]))
        found.append((keys[new], firsts[new] + start, np.add.reduceat(counts, new), np.diff(new, append=len(keys))))
    if not found:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    return tuple(np.concatenate(x) for x in zip(*found))


def _buckets(values: np.ndarray, open_: np.ndarray) -> np.ndarray:
    """Numbers from 1 for the values found at several open positions; 0 for all other positions."""
    _, inverse, counts = np.unique(values[open_], return_inverse=True, return_counts=True)
    out = np.zeros(len(values), np.uint64)
    out[open_] = np.where(counts > 1, np.arange(1, len(counts) + 1), 0)[inverse]
    return out


def repeated_windows(pieces: list[bytes], length: int = LENGTH) -> np.ndarray:
    """Offsets, in the pieces joined by one byte, at which a string of the length starts that starts elsewhere too."""
    data = np.frombuffer(b"\0".join(pieces), np.uint8)
    ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
    gram = length // PARTS
    grams = gram_hashes(data, gram)
    open_ = np.ones(len(grams), bool)
    for end in ends:
        open_[max(0, end - gram + 1) : end + 1] = False
    bucket, have = _buckets(grams, np.flatnonzero(open_)), gram
    while have < length:
        here, later = bucket[:-have], bucket[have:]
        bucket = _buckets(here << np.uint64(32) | later, np.flatnonzero((here > 0) & (later > 0)))
        have *= 2
    return np.flatnonzero(bucket)


def _spans(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    cut = np.flatnonzero(np.diff(at) != 1)
    return at[np.concatenate([[0], cut + 1])], at[np.concatenate([cut, [len(at) - 1]])]


def _find_runs(length: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = [window_runs(np.frombuffer(t.encode("utf-8", "replace"), np.uint8), length) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "node": batch["node"],
                    "doc_id": batch["doc_id"],
                    "keys": [r[0].view(np.int64) for r in runs],
                    "starts": [r[1].astype(np.int32) for r in runs],
                    "windows": [r[2].astype(np.int32) for r in runs],
                    "anchors": [r[3].astype(np.int32) for r in runs],
                }
            )

    return find


def _cut_pieces(length: int):
    def cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for node, text, runs in zip(batch["node"], batch["text"], batch["runs"]):
                data = text.encode("utf-8", "replace")
                out += [(r["key"], node, r["start"], data[r["start"] : r["start"] + r["windows"] + length - 1]) for r in runs]
            yield pd.DataFrame(out, columns=["key", "node", "start", "piece"])

    return cut_out


def _refine(length: int):
    """Repeated spans of the pieces, which come sorted by key; a key's pieces are refined together."""

    def refine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def spans(rows: list[tuple]) -> pd.DataFrame:
            at = repeated_windows([piece for *_, piece in rows], length)
            if not len(at):
                return pd.DataFrame({"node": [], "first": [], "end": []})
            first, last = _spans(at)
            ends = np.cumsum([len(r[-1]) + 1 for r in rows])
            row = np.searchsorted(ends, first, "right")
            shift = np.array([r[2] for r in rows])[row] - np.concatenate([[0], ends])[row]
            return pd.DataFrame({"node": [rows[i][1] for i in row], "first": first + shift, "end": last + shift + length})

        rows, size = [], 0
        for batch in batches:
            for row in zip(batch["key"], batch["node"], batch["start"], batch["piece"]):
                if size >= CHUNK and row[0] != rows[-1][0]:
                    yield spans(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[-1])
        if rows:
            yield spans(rows)

    return refine


def _digest_windows(length: int):
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for node, start, piece in zip(batch["node"], batch["start"], batch["piece"]):
                digests = gram_hashes(np.frombuffer(piece, np.uint8), length).view(np.int64)
                yield pd.DataFrame({"digest": digests, "node": node, "first": np.arange(start, start + len(digests))})

    return digest


def _counted_spans(pieces: DataFrame, length: int) -> DataFrame:
    """(node, first, end) of the repeated strings in pieces of very frequent keys.

    A piece that occurs more than once, such as the middle of a common licence, is repeated from end to end and
    gives one row for each place. Only one copy of it and the pieces without a copy are cut into windows.
    """
    pieces = pieces.select("node", "start", "piece", F.unhex(F.md5("piece")).alias("content")).checkpoint()
    distinct = pieces.groupBy("content").agg(F.count("*").alias("places"), F.min(F.struct("node", "start")).alias("at"))
    distinct = distinct.withColumnRenamed("content", "of").checkpoint()
    end = (F.col("start") + F.length("piece")).cast("int").alias("end")
    places = pieces.select("content", "node", F.col("start").alias("first"), end)
    copied = places.join(distinct.filter("places > 1"), F.col("content") == F.col("of")).select("node", "first", "end")
    one_each = pieces.join(distinct.select("at"), F.struct("node", "start") == F.col("at"), "left_semi")
    digests = one_each.select("node", "start", "piece").mapInPandas(_digest_windows(length), "digest long, node binary, first int").checkpoint()
    twice = digests.groupBy("digest").agg(F.count("*").alias("n")).filter("n > 1").select("digest")
    return copied.union(digests.join(twice, "digest").select("node", "first", (F.col("first") + length).cast("int")))


def _by_node(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", text.alias("text")).withColumn("node", F.unhex(F.md5("text")))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(node, spans) for the distinct texts that hold repeated strings; node is the MD5 of the text.

    Spans are (first, end) in bytes and may overlap. A text with copies is one span if it is long enough.
    """
    if length <= 0 or length % PARTS:
        raise ValueError(f"length must be a positive multiple of {PARTS}, not {length}")
    work_root(docs.sparkSession)
    rows = _by_node(docs)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    shape = f"node binary, doc_id {id_type}, keys array<long>, starts array<int>, windows array<int>, anchors array<int>"
    texts = (
        rows.mapInPandas(_find_runs(length), shape)
        .groupBy("node")
        .agg(
            F.min("doc_id").alias("first"),
            F.count("*").alias("copies"),
            *[F.first(c).alias(c) for c in ("keys", "starts", "windows", "anchors")],
        )
        .checkpoint()
    )
    run = F.struct(F.col("r.keys").alias("key"), F.col("r.starts").alias("start"), F.col("r.windows").alias("windows"))
    runs = texts.select("node", "first", F.explode(F.arrays_zip("keys", "starts", "windows", "anchors")).alias("r")).select(
        "node", "first", F.col("r.keys").alias("key"), F.col("r.anchors").alias("anchors"), run.alias("run")
    )
    size = F.sum(F.col("run.windows").cast("long") + length)
    shared = (
        runs.groupBy("key")
        .agg(size.alias("bytes"), F.sum("anchors").alias("anchors"))
        .filter("anchors > 1")
        .select("key", "bytes")
        .checkpoint()
    )

    def pieces(keys: DataFrame) -> DataFrame:
        wanted = runs.join(keys.select("key"), "key").groupBy("node", "first").agg(F.collect_list("run").alias("runs"))
        wanted = wanted.withColumnRenamed("node", "of")
        found = rows.join(wanted, F.col("node") == F.col("of")).filter(F.col("doc_id").eqNullSafe(F.col("first")))
        return found.select("node", "text", "runs").mapInPandas(_cut_pieces(length), "key long, node binary, start int, piece binary")

    spans = (
        pieces(shared.filter(F.col("bytes") <= GROUP_BYTES))
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInPandas(_refine(length), "node binary, first int, end int")
    )
    frequent = shared.filter(F.col("bytes") > GROUP_BYTES)
    if not frequent.isEmpty():
        spans = spans.union(_counted_spans(pieces(frequent), length))
    whole = texts.filter("copies > 1").select("node", F.lit(0).alias("first"), F.lit(2**31 - 1).alias("end"))
    return spans.union(whole).groupBy("node").agg(F.collect_set(F.struct("first", "end")).alias("spans"))


def cut(data: bytes, spans: list | None, length: int = LENGTH) -> tuple[bytes, int, int]:
    """The bytes outside all spans, and the number of bytes and of unbroken runs removed."""
    if spans is None or len(data) < length:
        return data, 0, 0
    kept, at, removed, count = [], 0, 0, 0
    for first, end in sorted((s["first"], min(s["end"], len(data))) for s in spans):
        if first > at or not count:
            kept.append(data[at:first])
            count += 1
            at = first
        removed += max(0, end - at)
        at = max(at, end)
    return b"".join([*kept, data[at:]]), removed, count


def remove_repeats(docs: DataFrame, length: int = LENGTH, as_text: bool = False) -> DataFrame:
    """(doc_id, row, kept, n_bytes, n_removed, n_spans) for every row of docs.

    `row` is the whole input row and `kept` the remaining bytes or, as text, the characters that remain whole. A null text counts as empty; texts under
    the length stay whole; repeated rows are copies, so they lose everything from the length on.
    """
    spans = repeated_spans(docs, length).withColumnRenamed("node", "of")
    rows = docs.select(
        "doc_id",
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    joined = rows.withColumn("node", F.unhex(F.md5("text"))).join(spans, F.col("node") == F.col("of"), "left")

    @F.pandas_udf(f"kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long")
    def without(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans in batches:
            datas = [t.encode("utf-8", "replace") for t in texts]
            cuts = pd.DataFrame([cut(d, s, length) for d, s in zip(datas, spans)], columns=["kept", "n_removed", "n_spans"])
            cuts.insert(1, "n_bytes", [len(d) for d in datas])
            if as_text:
                cuts["kept"] = [k.decode("utf-8", "ignore") for k in cuts["kept"]]
            yield cuts

    return joined.select("doc_id", "row", without("text", "spans").alias("cut")).select("doc_id", "row", "cut.*")


def drop_repeated_text(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents without their repeated strings, in the input's columns; those left empty go.

    A character cut in two by the edge of a repeated string is dropped.
    """
    left = remove_repeats(docs, length, as_text=True).filter((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_bytes")))
    values = {c: F.col("row")[c] for c in docs.columns if c != "text"} | {"text": F.col("kept")}
    if "n_chars" in docs.columns:
        values["n_chars"] = F.length("kept").cast(docs.schema["n_chars"].dataType)
    return left.select(*[values[c].alias(c) for c in docs.columns])


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 400-byte strings leaves of every document, with the remaining text."""
    found = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), kept)
