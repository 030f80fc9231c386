"""Predicts the language of a text: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and everything but letters becomes a gap. An n-gram is one to three characters within a
word or over one of its edges, and hashes to one of a fixed number of buckets. Spark counts the buckets of
every labelled document, summed per task before the shuffle; the log-probabilities are a small matrix of
buckets by languages that every executor gets. A text's score for a language is then a sum of matrix rows,
computed for many texts at once, with long texts in pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm.common import free_names, read_table

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
SMOOTHING = 0.5
#: What a text without letters gets.
UNDETERMINED = "und"
#: Characters that are turned into n-grams at once.
PIECE = 1 << 18
#: Odd factors that spread the characters of an n-gram, most recent first.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class Ngrams:
    """Turns texts into the buckets of their n-grams."""

    def __init__(self) -> None:
        self.letter = np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)

    def pieces(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(buckets, text numbers) of all n-grams of the texts, for about PIECE characters at a time."""
        parts, owners, size = [], [], 0
        for number, text in enumerate(texts):
            padded = f"  {(text or '').lower()} "
            # A part holds the n-grams that end after its first two characters.
            for start in range(0, len(padded) - 2, PIECE):
                parts.append(padded[start : start + PIECE + 2])
                owners.append(number)
                size += len(parts[-1])
                if size >= PIECE:
                    yield self.buckets(parts, owners)
                    parts, owners, size = [], [], 0
        if parts:
            yield self.buckets(parts, owners)

    def buckets(self, parts: list[str], owners: list[int]) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(self.letter[codes], codes, 0).astype(np.uint64)
        lengths = np.array([len(part) for part in parts])
        inside = np.ones(len(codes), bool)
        starts = np.cumsum(lengths) - lengths
        inside[starts] = inside[starts + 1] = False
        last = np.flatnonzero(inside)
        of = np.repeat(owners, lengths - 2)
        third, second, first = codes[last], codes[last - 1], codes[last - 2]
        two = second * FACTORS[1] + third * FACTORS[0]
        hashes = [third * FACTORS[0] + np.uint64(1), two + np.uint64(2), first * FACTORS[2] + two + np.uint64(3)]
        real = [third > 0, (third > 0) | (second > 0), second > 0]
        mixed = np.concatenate([h[r] for h, r in zip(hashes, real)])
        mixed = (mixed ^ mixed >> np.uint64(32)) * FACTORS[0] >> np.uint64(64 - BUCKET_BITS)
        return mixed.astype(np.int64), np.concatenate([of[r] for r in real])


@dataclass
class LanguageModel:
    """Languages, their log priors, and log-probabilities as [bucket, language]."""

    languages: list[str]
    prior: np.ndarray
    matrix: np.ndarray


def bucket_counts(docs: DataFrame) -> DataFrame:
    """(lang, bucket, n) over all documents with a language and a text; bucket -1 counts the documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ngrams, counts = Ngrams(), {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                own = counts.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                own[-1] += len(texts)
                for buckets, _ in ngrams.pieces(texts.tolist()):
                    own[:-1] += np.bincount(buckets, minlength=BUCKETS)
        for lang, own in counts.items():
            found = np.flatnonzero(own)
            yield pd.DataFrame({"lang": lang, "bucket": np.where(found < BUCKETS, found, -1), "n": own[found]})

    known = docs.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).dropna()
    return known.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def fit(docs: DataFrame) -> LanguageModel:
    """A model of all documents with `text` and `lang`; the driver gets one count per language and bucket."""
    counts = bucket_counts(docs).toPandas()
    languages = sorted(set(counts["lang"]))
    table = np.full((BUCKETS + 1, len(languages)), 0.0)
    table[counts["bucket"], [languages.index(x) for x in counts["lang"]]] = counts["n"]
    smoothed = table[:-1] + SMOOTHING
    return LanguageModel(languages, np.log(table[-1] / max(table[-1].sum(), 1)), np.log(smoothed / smoothed.sum(0)).astype(np.float32))


def predicted(texts: list[str | None], model: LanguageModel, ngrams: Ngrams) -> tuple[np.ndarray, np.ndarray]:
    """The language of each text and its posterior probability; no letters or no languages give `und` and 0."""
    if not model.languages:
        return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
    total, letters = np.tile(model.prior, (len(texts), 1)), np.zeros(len(texts), np.int64)
    for buckets, of in ngrams.pieces(texts):
        letters += np.bincount(of, minlength=len(texts))
        for k in range(len(model.languages)):
            total[:, k] += np.bincount(of, model.matrix[buckets, k], len(texts))
    best = total.argmax(1)
    score = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
    return np.where(letters > 0, np.array(model.languages, object)[best], UNDETERMINED), np.where(letters > 0, score, 0.0)


def predict(docs: DataFrame, model: LanguageModel, lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """Adds the likeliest language of `text` and its probability, 0 to 1; columns of those names are replaced.

    A text that is null or has no letter gets `und` and 0, as does every text if the model knows no language.
    Equally likely languages go to the first by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    (found,) = free_names(docs, "_found")

    @F.pandas_udf("lang string, score double")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ngrams = Ngrams()
        for texts in batches:
            languages, scores = predicted(texts.tolist(), shared.value, ngrams)
            yield pd.DataFrame({"lang": languages, "score": scores})

    return (
        docs.withColumn(found, guess(F.col("text").cast("string")))
        .withColumns({lang: F.col(found)["lang"], score: F.col(found)["score"]})
        .drop(found)
    )


def held_out_quarter(doc_id: str):
    """Whether a document belongs to the quarter of ids that languages are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learnt from three quarters of the ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit(docs.filter(~held_out_quarter("doc_id")))
    return predict(docs.select("doc_id", "text", held_out_quarter("doc_id").alias("held_out")), model).drop("text")
