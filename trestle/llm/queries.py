"""Jobs over a folder of tables: each takes a session and the folder and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trestle.llm import chunk_dedup, context_tree, hnsw, line_quality, mixing, order_minhash, packing, vector_links, warc
from trestle.session import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth training on, judged line by line."""
    return line_quality.line_quality(table(spark, folder, "documents")).drop("_row", "cleaned")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How well a byte model trained on most documents predicts each of them."""
    return context_tree.score_texts(table(spark, folder, "documents"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 2048."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file())


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often a training mix with weighted sources takes each document."""
    return mixing.mix_sources(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "repeats")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return order_minhash.near_duplicates(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The passages that documents share with an earlier one."""
    return chunk_dedup.repeated_passages(table(spark, folder, "documents")).drop("text_hash")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return hnsw.nearest_neighbours(table(spark, folder, "embeddings"), lambda i: i % 20 == 0)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many near copies every vector has, and the group that they form."""
    return vector_links.linked_vectors(table(spark, folder, "embeddings"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to WARC archives, equal payloads once, and reads back what they say."""
    path = run_folder(spark, "warc")
    warc.write_archives(warc.page_records(table(spark, folder, "pages")), path)
    return warc.archived_pages(spark, path)
