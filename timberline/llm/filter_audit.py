"""What each document filter removes in every order of filters, and what it removes needlessly.

Whether a document fails a filter doesn't depend on the filters before it. So Spark makes one pass over the
documents and counts, for each part of the corpus, the documents with each combination of failures. These few
counts form a tensor with one axis per filter (pass, fail). Contracting every axis with "pass", "fail" and
"all" answers any question about any order of the filters: what a step removes is "pass" on the axes of the
filters before it, "fail" on its own and "all" on the others.

The filters: A, fewer than 200 words; B, under half of the words distinct; C, over 2 % capital letters A-Z;
D, any of the symbols # $ % & * |; E, a text that a document of lower id has too.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm.common import BLANK_RUN, BLANKS, read_table
from timberline.session import work_root

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 2
SYMBOLS = r"[#$%&*|]"

#: What is counted: all documents, good ones and toxic ones.
COUNTED = ("docs", "good", "toxic")
#: Rows of the matrix that is contracted with each axis (pass, fail).
PASS, FAIL, ALL = 0, 1, 2
SELECT = np.array([[1, 0], [0, 1], [1, 1]])

AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_failures(text) -> F.Column:
    """The failures of filters A to D as bits 16, 8, 4 and 2 of a number."""
    trimmed = F.trim(text, F.lit(BLANKS))
    words = F.split(trimmed, BLANK_RUN)
    n_words = F.when(trimmed == "", 0).otherwise(F.size(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    failed = [
        n_words < LEAST_WORDS,
        100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * n_words,
        100 * capitals > MOST_CAPITALS * F.length(text),
        text.rlike(SYMBOLS),
    ]
    return sum((F.when(f, 16 >> k).otherwise(0) for k, f in enumerate(failed)), F.lit(0))


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, part, failures, good, toxic, digest) for each document, written once; filter E is left open.

    Texts leave the scan as SHA-256 digests only.
    """
    work_root(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        text_failures(text).alias("failures"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
    )
    marked = lambda name: F.max(F.coalesce(F.col(name) == 1, F.lit(False)).cast("int")).alias(name)
    known = labels.withColumnsRenamed({"quality": "good"}).groupBy(F.col("doc_id").alias("of")).agg(marked("good"), marked("toxic"))
    return rows.join(known, F.col("doc_id") == F.col("of"), "left").drop("of").fillna(0, ["good", "toxic"]).checkpoint()


def failure_counts(rows: DataFrame) -> DataFrame:
    """(part, failures, docs, good, toxic): documents of each part by the bits of the filters they fail.

    Of documents with the same text all but the first fail filter E. So all are counted as failing it, and the
    first of each text is moved over. A text that many documents share is reduced before it is shuffled.
    """
    own = ["part", "failures", "good", "toxic"]
    everyone = rows.select("part", (F.col("failures") + 1).alias("failures"), F.lit(1).alias("docs"), "good", "toxic")
    firsts = rows.groupBy("digest").agg(F.min(F.struct("doc_id", *own)).alias("first")).select("first.*")
    moved = firsts.select("*", F.explode(F.array(F.lit(1), F.lit(-1))).alias("docs")).select(
        "part", F.when(F.col("docs") == 1, F.col("failures")).otherwise(F.col("failures") + 1).alias("failures"),
        "docs", (F.col("good") * F.col("docs")).alias("good"), (F.col("toxic") * F.col("docs")).alias("toxic"),
    )
    return everyone.union(moved).groupBy("part", "failures").agg(*[F.sum(c).alias(c) for c in COUNTED])


def contracted(counts: np.ndarray) -> np.ndarray:
    """For counts [part, counted, A, B, C, D, E], the sums for pass, fail or all on each of the five axes."""
    return np.einsum("nmabcde,pa,qb,rc,sd,te->nmpqrst", counts, *[SELECT] * 5, optimize=True)


def _choices(choose) -> tuple[np.ndarray, ...]:
    """For all orders and steps, what `choose(filters before, own filter, filter)` says for each axis."""
    table = [
        [choose(order[:step], order[step], f) for f in FILTERS] for order in ORDERS for step in range(len(FILTERS))
    ]
    return tuple(np.array(table).T)


def _audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    removed_at = _choices(lambda before, own, f: FAIL if f == own else PASS if f in before else ALL)
    kept_at = _choices(lambda before, own, f: PASS if f == own or f in before else ALL)
    failed_at = _choices(lambda before, own, f: FAIL if f == own else ALL)
    only_at = _choices(lambda before, own, f: FAIL if f == own else PASS)
    own = np.array([FILTERS.index(f) for order in ORDERS for f in order])
    for batch in batches:
        for start in range(0, len(batch), 256):
            some = batch.iloc[start : start + 256]
            counts = np.stack([np.stack(some[c]) for c in COUNTED], 1).astype(np.int64).reshape(-1, 3, 2, 2, 2, 2, 2)
            sums = contracted(counts)
            docs, good, toxic = sums[:, 0], sums[:, 1], sums[:, 2]
            at = lambda table, where: table[(slice(None), *where)]
            removed = at(docs, removed_at)
            shapley = np.stack([removed[:, own == f].sum(1) for f in range(len(FILTERS))], 1)[:, own]
            found = {
                "kept": at(docs, kept_at), "removed": removed, "redundant": at(docs, failed_at) - removed,
                "unique_fails": at(docs, only_at), "good_lost": at(good, removed_at),
                "toxic_lost": at(toxic, removed_at), "shapley": shapley,
            }
            yield pd.DataFrame(
                {
                    "part": np.repeat(some["part"].to_numpy(), len(own)),
                    "filter_order": np.tile(np.repeat(ORDERS, len(FILTERS)), len(some)),
                    "step": np.tile(np.arange(len(own), dtype=np.int32) % len(FILTERS) + 1, len(some)),
                }
                | {name: values.ravel() for name, values in found.items()}
            )


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the five filters and step, with what the step keeps, removes and loses.

    `docs` has doc_id, text and source, the part; `labels` has doc_id, quality and toxic. Null texts are empty,
    null sources are the part "", documents without labels are neither good nor toxic. Of repeated ids, a
    document of the same text counts as a copy, and labels count if any row has them. No documents, no rows.
    """
    counts = failure_counts(judged(docs, labels))
    slots = F.sequence(F.lit(0), F.lit(31))
    column = lambda name: F.transform(slots, lambda k: F.coalesce(F.element_at("found", k)[name], F.lit(0)))
    by_part = counts.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("failures", F.struct(*COUNTED)))).alias("found"))
    return by_part.select("part", *[column(c).alias(c) for c in COUNTED]).mapInPandas(_audit, AUDIT)


def audited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents by source."""
    return audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
