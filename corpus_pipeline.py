"""From raw documents to packed training sequences, one stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trestle.llm import chunk_dedup, line_quality, mixing, order_minhash, packing
from trestle.llm.queries import tokenizer_file
from trestle.session import run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Failing lines go, and documents that lose too much."""
    return line_quality.keep_good_lines(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return order_minhash.keep_one_of_each(docs)


def shared_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages stay only in the first document that has them."""
    return chunk_dedup.remove_repeats(docs)


def source_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents are repeated or left out until the sources have their weights."""
    return mixing.repeat_to_weights(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document's tokens go in training sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("shared passages", shared_passages),
    ("source weights", source_weights),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the documents in folder. Each stage is written before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        path = f"{kept}/{name.replace(' ', '_')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
