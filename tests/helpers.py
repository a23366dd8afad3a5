"""Building small warehouses from rows written in a test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from ledgerlake.schemas import raw_schema


def raw_frame(spark: SparkSession, entity: str, rows: list[tuple]) -> DataFrame:
    """A raw extract with the declared all-string schema."""
    return spark.createDataFrame(rows, raw_schema(entity))
