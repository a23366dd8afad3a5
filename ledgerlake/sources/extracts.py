"""Reading the six raw bank extracts.

Extracts are read with an explicit all-string schema: nothing is inferred,
and every value reaches bronze exactly as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schemas import EXTRACT_NAMES, RAW_COLUMNS, raw_schema
from ledgerlake.sources.drop_lines import csv_field, split_csv_line


def read_extract(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """One raw extract stored as Parquet under ``source_dir``."""
    path = f"{source_dir.rstrip('/')}/{EXTRACT_NAMES[entity]}.parquet"
    return spark.read.schema(raw_schema(entity)).parquet(path).select(*RAW_COLUMNS[entity])


def _below_header(lines: DataFrame) -> DataFrame:
    """``file_name`` and ``line`` of every line but the first of each file.

    Spark reads lines in no fixed order.  But lines that repeat the header
    are all alike, so it does not matter which one of them is left out: each
    file keeps one fewer than it has.
    """
    first = lines.filter("_metadata.file_block_start = 0").first()
    lines = lines.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    if first is None:
        return lines
    repeated = lines.filter(F.col("line") == first.value).groupBy("file_name", "line").agg(F.count(F.lit(1)).cast("int").alias("n"))
    again = repeated.filter("n > 1").select("file_name", F.explode(F.array_repeat("line", F.col("n") - 1)).alias("line"))
    return lines.filter(F.col("line") != first.value).unionByName(again)


def csv_ingest(spark: SparkSession, path: str, entity: str) -> tuple[DataFrame, DataFrame]:
    """Rows and rejected lines of a UTF-8 extract with a header line, all fields text.

    Fields bind by position to the declared columns and an empty field is
    NULL.  A line with another number of fields, or with an unclosed quote, is
    rejected with its file, text and reason, so both results together hold
    every line below the header.  Only LF ends a line.
    """
    lines = _below_header(spark.read.text(path, lineSep="\n"))
    fields, well_formed = split_csv_line(F.col("line"))
    columns = RAW_COLUMNS[entity]
    size = F.size("_fields")
    reason = F.when(~F.col("_ok"), "malformed quoting").when(
        size != len(columns), F.concat(F.lit(f"expected {len(columns)} fields, found "), size.cast("string"))
    )
    parsed = lines.withColumns({"_fields": fields, "_ok": well_formed}).withColumn("reason", reason)
    rows = parsed.filter("reason IS NULL").select(*[csv_field("_fields", i).alias(c) for i, c in enumerate(columns)])
    return rows, parsed.filter("reason IS NOT NULL").select("file_name", "line", "reason")
