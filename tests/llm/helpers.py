"""Small document tables for the corpus operators."""

from __future__ import annotations

import os

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

# Invented texts: NULL, empty, repeated, odd white space, and characters of every width.
ODD_TEXTS = [None, "", " ", "a  b\n\n c \t", "same text, twice", "same text, twice", "Grüße 日本 😀 \x1c\x85", "x" * 50_000, "\r\n|\x00|"]


def documents(spark, texts, **extra):
    """Rows (doc_id, text) and columns whose names clash with those of the operators."""
    rows = [(i, t, "ids", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n long")


def write_table(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
