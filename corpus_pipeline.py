"""Preparing a text corpus for training: from raw documents to packed windows.

Each stage takes what the one before kept and is stored as Parquet in the
shared checkpoint folder, so a restart of a stage costs no earlier work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.line_dedup import dedup_lines
from ledgerlake.llm.near_duplicates import duplicate_classes
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.quality_rules import apply_rules
from ledgerlake.llm.secret_scan import mask_secrets
from ledgerlake.llm.tables import stage, table


def with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with another text and the length that goes with it."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return apply_rules(docs, table(spark, sf_dir, "labels")).filter("kept").select("row.*")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one holds; those left without text go."""
    rest = dedup_lines(docs).filter("n_dropped = 0 OR trim(row.text) <> ''").select("row.*")
    return with_text(rest, F.col("text"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    copies = duplicate_classes(docs).filter("doc_id <> class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their secrets masked."""
    return with_text(docs, mask_secrets(F.col("text")))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents, with their ids, in windows of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = table(spark, sf_dir, "documents")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir))
    return docs
