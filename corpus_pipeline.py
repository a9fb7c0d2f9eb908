"""Preparation of a corpus for language-model training, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all documents that the one before it
kept. Between stages the documents are written as Parquet and read again, which bounds what a
lost executor costs. All stages but the last return the columns of ``documents``; the last
returns the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.decontamination import contaminated_documents
from sparkmine.llm.near_duplicates import near_duplicate_components
from sparkmine.llm.packing import pack_documents
from sparkmine.llm.quality import fit_quality, score_quality
from sparkmine.llm.similar_lines import remove_similar_lines
from sparkmine.plans.output import write_table
from sparkmine.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).where("predicted = 1").select(docs.columns)


def drop_similar_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep each line only where it or one like it first occurs; drop documents left without text."""
    kept = remove_similar_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None
    return kept.select(*(text_length.alias(c) if c == "n_chars" else F.col(c) for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents keep the one with the smallest doc_id."""
    groups = near_duplicate_components(docs)
    others = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items, re-parameterised ones included."""
    found = contaminated_documents(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_similar_lines),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = write_table(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables_dir)
