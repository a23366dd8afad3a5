"""Aggregation patterns used by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring more than once, with their row count ``n``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")


def share_of_total(df: DataFrame, count_col: str, share_col: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``count_col / sum(count_col)`` over ``partition_by`` (all rows if empty).

    Run on already aggregated rows only: the window holds one row per group.
    """
    w = Window.partitionBy(*partition_by) if partition_by else Window.partitionBy()
    return df.withColumn(share_col, F.col(count_col).cast("double") / F.sum(count_col).over(w).cast("double"))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as ``TakeOrderedAndProject``."""
    return df.orderBy(*order).limit(k)
