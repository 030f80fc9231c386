"""From raw documents to packed training sequences, one Parquet table after each stage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from timberline.llm import line_rules, near_duplicates, packing, quality_classifier, repeated_passages
from timberline.llm.common import read_table
from timberline.session import work_root

#: Bytes of a repeated passage: just over 50 words, even if they have only three letters each.
PASSAGE = 200


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the line rules, without their failing lines."""
    return line_rules.keep_clean_documents(docs)


def quality_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the labelled raw documents takes for good ones."""
    model = quality_classifier.fit_on_labels(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return quality_classifier.keep_good_documents(docs, model)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of over 50 words that occur more than once among them."""
    return repeated_passages.drop_repeated_text(docs, PASSAGE)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 2048 ids, as pieces of documents."""
    return packing.pack(docs, packing.tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_model),
    ("near-duplicates", near_copies),
    ("repeated text", repeated_text),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a dataset folder; tables go to a new folder under the checkpoint folder."""
    folder = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
