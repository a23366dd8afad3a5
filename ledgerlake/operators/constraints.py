"""Declared-schema and key constraints for stored tables.

Parquet tables carry no primary keys and ignore NOT NULL, so a table is
checked before it replaces a stored one: one aggregate counts NULL keys,
repeated keys, NULL flags and over-long text together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class ConstraintViolation(RuntimeError):
    """A table broke its declared schema, key or width constraints."""


def constraint_violations(
    df: DataFrame, key: str, flags: Sequence[str] = (), widths: Mapping[str, int] | None = None
) -> dict[str, int]:
    """Counts of each violated constraint (zero counts omitted)."""
    checks = [
        F.count_if(F.col(key).isNull()).alias("null_key"),
        (F.count(key) - F.count_distinct(key)).alias("duplicate_key"),
    ]
    checks += [F.count_if(F.col(f).isNull()).alias(f"null_{f}") for f in flags]
    if widths:
        long = [F.coalesce(F.length(F.trim(c)) > w, F.lit(False)) for c, w in widths.items() if c in df.columns]
        if long:
            any_long = long[0]
            for cond in long[1:]:
                any_long = any_long | cond
            checks.append(F.count_if(any_long).alias("too_long"))
    row = df.agg(*checks).first().asDict()
    return {name: count for name, count in row.items() if count}


def enforce_schema(
    df: DataFrame,
    schema: StructType,
    key: str,
    flags: Sequence[str] = (),
    widths: Mapping[str, int] | None = None,
) -> DataFrame:
    """Select ``schema``'s columns with its types, or raise on a violation."""
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    problems = constraint_violations(typed, key, flags, widths)
    if problems:
        raise ConstraintViolation(", ".join(f"{k}={v}" for k, v in problems.items()))
    return typed
