"""Dropping lines that many documents share, keeping their first occurrence."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import join_counted, stage, table, text_or_empty

SPACES = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """The line without surrounding ASCII white space, A-Z in lower case."""
    trimmed = F.btrim(line, F.lit(SPACES))
    ascii_only = F.octet_length(trimmed) == F.char_length(trimmed)
    return F.when(ascii_only, F.lower(trimmed)).otherwise(F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase))


def dedup_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, in a struct ``row``
    beside ``n_lines`` (before dropping) and ``n_dropped``.

    A line whose key has at least ``min_chars`` code points and occurs in at
    least ``min_docs`` documents stays only in the document with the smallest
    id, there as often as it occurs.  The other lines stay in order.  A NULL or
    empty text is one empty line, and NULL stays NULL.  Rows that repeat an id
    count as one document; rows without an id keep all lines.
    """
    lines = F.split(text_or_empty(text), "\n", -1)
    docs = docs.select(F.struct("*").alias("row"), F.col(key).alias("_id"), F.xxhash64(text).alias("_text"), lines.alias("_lines"))
    exploded = docs.filter("_id IS NOT NULL").select("_id", "_text", F.posexplode("_lines").alias("_at", "_line"))
    keyed = exploded.select("_id", "_text", "_at", line_key(F.col("_line")).alias("_key")).filter(F.char_length("_key") >= min_chars)
    # Two seeds make a 128-bit hash: no chance collisions, even over 10^12 lines.
    keyed = stage(keyed.select("_id", "_text", "_at", F.xxhash64("_key").alias("_h1"), F.xxhash64(F.lit(1), "_key").alias("_h2")))

    count = F.count(F.lit(1)).alias("n")
    if min_docs <= 2:
        shared = keyed.groupBy("_h1", "_h2").agg(count, F.min("_id").alias("_first"), F.max("_id").alias("_last"))
        shared = shared.filter("_first < _last" if min_docs == 2 else "true")
    else:
        shared = keyed.groupBy("_h1", "_h2", "_id").agg(count).groupBy("_h1", "_h2")
        shared = shared.agg(F.sum("n").alias("n"), F.min("_id").alias("_first"), F.count("_id").alias("_docs")).filter(F.col("_docs") >= min_docs)
    shared = stage(shared.select("_h1", "_h2", "n", "_first"))

    dropped = join_counted(keyed, shared, ["_h1", "_h2"]).filter("_id > _first")
    dropped = dropped.groupBy("_id", "_text").agg(F.collect_set("_at").alias("_dropped"))
    positions = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped")
    kept = F.array_join(F.transform(positions, lambda at: F.get("_lines", at)), "\n")
    return docs.join(dropped, ["_id", "_text"], "left").select(
        F.col("row").withField(f"`{text}`", F.when(F.col("_dropped").isNull(), F.col("row")[text]).otherwise(kept)).alias("row"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def line_digests(spark, sf_dir: str) -> DataFrame:
    """Per document: lines, dropped lines, and a digest of the text that stays."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("row.text", F.lit("")), 256).alias("kept_sha256")
    )
