"""Naive Bayes support vectors: a linear text classifier over n-gram indicators.

A document is the set of byte n-grams it holds, hashed to a fixed number of buckets, and of the n-grams
of its repetition marks (whether a word equals one of the four before it). Each indicator is
scaled by the log-ratio of its frequency in the two classes, and a linear hinge-loss model is fitted to
the scaled, length-normalised vectors by dual coordinate descent. Margins become probabilities by a
logistic curve fitted on rows kept out of the descent.

The model is fitted on a bounded sample of labelled rows (`max_rows`), so its cost does not grow with
the corpus; scoring is a map over the documents without any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm.common import free_names, held_out, read_table, word_hashes

#: Buckets of the hashed n-grams, as a power of two, and the longest n-gram in bytes.
BUCKET_BITS = 18
LONGEST = 4
#: Repetition marks per n-gram; each of their 2^n patterns has a bucket of its own after the hashed ones.
MARKS = 8
BUCKETS = (1 << BUCKET_BITS) + (1 << MARKS)
#: Labelled rows that a model is fitted on, at most; half of them for each class.
MAX_ROWS = 8_000


def repetition_marks(text: str | None) -> np.ndarray:
    """For each word of a text, whether it equals one of the four words before it."""
    word = word_hashes(text)
    marks = np.zeros(len(word), bool)
    for lag in range(1, 5):
        marks[lag:] |= word[lag:] == word[:-lag]
    return marks


class Indicators:
    """Turns a text into the sorted buckets of its n-grams; keeps one bucket table between texts."""

    def __init__(self) -> None:
        self.seen = np.zeros(BUCKETS, bool)

    def __call__(self, text: str | None) -> np.ndarray:
        data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        for start in range(0, len(data), 1 << 20):  # long texts by parts that overlap by the longest n-gram
            part = data[start : start + (1 << 20) + LONGEST - 1]
            gram = np.zeros(len(part), np.uint32)
            for n in range(1, LONGEST + 1):
                if len(part) < n:
                    break
                gram = (gram[: len(part) - n + 1] << np.uint32(8)) | part[n - 1 :]
                mixed = (gram + np.uint32(n)) * np.uint32(2654435761)
                self.seen[(mixed ^ (mixed >> np.uint32(15))) * np.uint32(2246822519) >> np.uint32(32 - BUCKET_BITS)] = True
        marks = repetition_marks(text)
        if len(marks) >= MARKS:
            patterns = np.lib.stride_tricks.sliding_window_view(marks, MARKS) @ (1 << np.arange(MARKS))
            self.seen[patterns + (1 << BUCKET_BITS)] = True
        found = np.flatnonzero(self.seen)
        self.seen[found] = False
        return found


@dataclass
class LinearModel:
    """Class log-count ratios, the weights on the scaled indicators, and the curve from margin to probability."""

    ratio: np.ndarray
    weight: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, found: np.ndarray) -> float:
        scale = self.ratio[found]
        return float(scale @ self.weight[found]) / max(float(np.sqrt(scale @ scale)), 1e-6) + self.bias

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def log_count_ratio(rows: list[np.ndarray], y: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """log of the smoothed indicator frequencies of class 1 over those of class -1."""
    counts = np.full((2, BUCKETS), smoothing)
    for found, label in zip(rows, y):
        counts[int(label > 0), found] += 1
    share = counts / counts.sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0]).astype(np.float32)


def dual_coordinate_descent(
    rows: list[np.ndarray], ratio: np.ndarray, y: np.ndarray, cost: float = 1.0, passes: int = 30, seed: int = 7
) -> tuple[np.ndarray, float]:
    """Weights and bias of min |w|^2/2 + cost * sum of hinge losses, one dual variable at a time."""
    weight, bias = np.zeros(len(ratio), np.float32), 0.0
    values = [(s := ratio[found]) / max(float(np.sqrt(s @ s)), 1e-6) for found in rows]
    alpha, order = np.zeros(len(rows)), np.random.default_rng(seed)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(rows)):
            found, x = rows[i], values[i]
            gradient = y[i] * (float(x @ weight[found]) + bias) - 1
            new = min(max(alpha[i] - gradient / (float(x @ x) + 1), 0.0), cost)
            if step := new - alpha[i]:
                alpha[i] = new
                weight[found] += np.float32(step * y[i]) * x
                bias += step * y[i]
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weight, bias


def logistic_curve(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through margins, by Newton steps with a small ridge."""
    p = np.array([1.0, 0.0])
    x, target = np.column_stack([margin, np.ones(len(margin))]), (y > 0) * 0.98 + 0.01
    for _ in range(50):
        q = 1 / (1 + np.exp(-np.clip(x @ p, -30, 30)))
        hessian = (x * (q * (1 - q))[:, None]).T @ x + 1e-3 * np.eye(2)
        p = p - np.clip(np.linalg.solve(hessian, x.T @ (q - target) + 1e-3 * p), -2, 2)
    return max(float(p[0]), 1e-3), float(p[1])


def fit(rows: list[np.ndarray], labels: np.ndarray) -> LinearModel:
    """A model of labels 0 and 1. With rows of one class only, every text scores as that class; without any, 0.5."""
    y = np.where(labels > 0, 1.0, -1.0)
    if len(set(y)) < 2:
        zero = np.zeros(BUCKETS, np.float32)
        return LinearModel(zero, zero, 0.0, 1.0, float(np.sign(y.sum())))
    kept = np.arange(len(y)) % 5 > 0 if min((y > 0).sum(), (y < 0).sum()) >= 50 else np.ones(len(y), bool)
    chosen = [r for r, k in zip(rows, kept) if k]
    ratio = log_count_ratio(chosen, y[kept])
    model = LinearModel(ratio, *dual_coordinate_descent(chosen, ratio, y[kept]), 1.0, 0.0)
    test = ~kept if not kept.all() else kept
    model.slope, model.shift = logistic_curve(np.array([model.margin(r) for r, t in zip(rows, test) if t]), y[test])
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(text, label) of at most max_rows labelled documents, half of each class, chosen by a hash of their ids.

    Ids of the held-out third, and null ids or labels, are left out. The chosen labels are few by
    construction, so they are broadcast to the documents and no text is shuffled.
    """
    known = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label"))
    known = known.filter(~held_out("_id") & F.col("_id").isNotNull())
    order = [F.xxhash64("_id"), F.col("_id"), F.col("_label")]
    chosen = [known.filter(F.col("_label") == k).orderBy(*order).limit(max_rows // 2) for k in (0, 1)]
    return docs.select("doc_id", "text").join(
        F.broadcast(chosen[0].union(chosen[1])), F.col("doc_id") == F.col("_id")
    ).select("_id", "text", "_label")


def fit_on_labels(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = MAX_ROWS) -> LinearModel:
    """Fits the classifier on a bounded sample of the labelled documents."""

    def indicators(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find = Indicators()
        for batch in batches:
            found = [find(t).astype(np.uint32).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"id": batch["_id"].astype(str), "found": found, "label": batch["_label"]})

    sample = labelled_sample(docs, labels, label, max_rows)
    rows = sample.mapInPandas(indicators, "id string, found binary, label int").collect()
    rows.sort(key=lambda r: (r["id"], bytes(r["found"])))
    return fit([np.frombuffer(r["found"], np.uint32) for r in rows], np.array([r["label"] for r in rows], float))


def score(docs: DataFrame, model: LinearModel, text: str = "text", into: str = "score") -> DataFrame:
    """Adds the probability of class 1 for every row; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find, fitted = Indicators(), shared.value
        for texts in batches:
            yield pd.Series(fitted.probability(np.array([fitted.margin(find(t)) for t in texts], float)))

    return docs.withColumn(into, probability(F.col(text).cast("string")))


def keep_good_documents(docs: DataFrame, model: LinearModel, threshold: float = 0.5) -> DataFrame:
    """The documents scoring at least the threshold, in the input's columns."""
    (name,) = free_names(docs, "score")
    return score(docs, model, into=name).filter(F.col(name) >= threshold).select(*docs.columns)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from a model that never saw the held-out third of the ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_on_labels(docs, read_table(spark, folder, "labels"))
    return score(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
