"""The corpus operators applied to the tables of a corpus folder.

Each report takes (spark, tables_dir) and reads ``<tables_dir>/<table>.parquet``.
Vocabulary files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm import (
    decontamination,
    fingerprints,
    near_duplicates,
    packing,
    pseudonyms,
    quality,
    ranked_search,
    repeated_passages,
    sharding,
    similar_lines,
    tokens,
    toxicity,
    whitening,
)
from sparkmine.sources.tables import read_table


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it exceeds 512 tokens."""
    return tokens.token_counts(read_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), _vocabulary("word_bpe_49k.json"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited form, with their likeness."""
    return fingerprints.fingerprint_report(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is of good quality, and whether it is accepted."""
    return quality.quality_report(*(read_table(spark, tables_dir, t) for t in ("documents", "labels")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is toxic, with its toxic passages."""
    return toxicity.toxicity_report(*(read_table(spark, tables_dir, t) for t in ("documents", "labels")))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of documents that each belongs to when 85 % alike in four-word shingles link."""
    return near_duplicates.near_duplicate_components(read_table(spark, tables_dir, "documents"), shingle=4, percent=85)


def passages_kept_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps when passages of 20 words and more stay only where they first occur."""
    return repeated_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents")).drop("kept_text")


def documents_without_similar_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that resemble an earlier line of the corpus."""
    return similar_lines.remove_similar_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with pseudonyms in place of personal numbers, addresses and dates.

    The key comes from the setting ``sparkmine.pseudonym.key``; without it a fixed key is used,
    which links values but keeps nothing secret.
    """
    key = spark.conf.get("sparkmine.pseudonym.key", "not a secret")
    return pseudonyms.pseudonymise(read_table(spark, tables_dir, "documents"), key).select("doc_id", "text", "n_values")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, also with other numbers or names."""
    return decontamination.contaminated_documents(*(read_table(spark, tables_dir, t) for t in ("documents", "benchmark")))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that each benchmark item resembles most, by the terms they share."""
    return ranked_search.search_documents(*(read_table(spark, tables_dir, t) for t in ("documents", "benchmark")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 32 leading components of the table, each scaled to variance 1."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards, and its shard once a ninth is added.

    The doc_id and the shards alone decide, which is what ``law`` says.
    """
    shards = sharding.balanced_shards(8)
    placed = sharding.place_documents(read_table(spark, tables_dir, "documents"), shards, sharding.with_new_region(shards))
    return placed.withColumn("law", F.lit("key")).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
