"""Helpers shared by the text operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but blanks and the control characters tab to carriage return.
BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` of a dataset folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """Column names close to the wanted ones that the DataFrame does not use yet, whatever its case."""
    taken = {c.lower() for c in df.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        names.append(name)
    return names


def held_out(doc_id: str):
    """Whether a document belongs to the third of ids that classifiers never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def words_of(text):
    """The words of a text column, in order."""
    return F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))


def neighbours(items, width: int):
    """For an array column, each element as w0 with the width - 1 elements after it as w1, w2, ...

    Windows that run over the end are left out; an array shorter than the width has one with nulls.
    """
    shifted = [F.slice(items, k + 1, F.greatest(F.size(items), F.lit(1))).alias(f"w{k}") for k in range(width)]
    full = F.greatest(F.size(items) - (width - 1), F.least(F.size(items), F.lit(1)))
    return F.slice(F.arrays_zip(*shifted), 1, full)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTERS = mix(np.arange(1, 257, dtype=np.uint64))


def hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash, the start and the length in bytes of each word of UTF-8 bytes, the same in every process."""
    blank = np.concatenate([[True], (data == 32) | ((data > 8) & (data < 14)), [True]])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    if not len(edges):
        return np.zeros(0, np.uint64), edges, edges
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    ends = np.cumsum(lengths)
    place = np.arange(ends[-1]) - np.repeat(ends - lengths, lengths)
    factor = mix(np.arange(1, lengths.max() + 1, dtype=np.uint64) << np.uint64(9)) | np.uint64(1)
    letters = _LETTERS[data[~blank[1:-1]]] * factor[place]
    return mix(np.add.reduceat(letters, ends - lengths) + lengths.astype(np.uint64)), starts, lengths


def word_hashes(text: str | None) -> np.ndarray:
    """The hashes of a text's words, in order."""
    return hash_words(np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8))[0]
