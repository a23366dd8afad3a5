"""Dense surrogate keys 1..N in the order of a unique natural key.

A global ``row_number()`` would pull every row into one task.  Instead the
table is range-partitioned and sorted by the key, each row gets
``monotonically_increasing_id()`` (partition index in the high bits, position
within the partition in the low 33 bits), and that staged copy is written
once so the sampled range bounds cannot change between reads.  A per
partition count, at most one row per partition, gives each partition's
offset; it is broadcast and added to the in-partition position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.sinks import COMPRESSION, materialize

_LOW_BITS = (1 << 33) - 1


def assign_surrogate_keys(df: DataFrame, natural_key: str, name: str, stage_path: str) -> DataFrame:
    """Add ``name`` (bigint, 1..N) in ascending binary order of ``natural_key``.

    ``natural_key`` must be unique and non-NULL.  ``stage_path`` is a fresh
    folder for the sorted copy.  The new column comes first.
    """
    sorted_rows = df.orderBy(F.col(natural_key).asc()).withColumn("_mono", F.monotonically_increasing_id())
    staged = materialize(sorted_rows, stage_path, COMPRESSION)
    part = F.shiftright(F.col("_mono"), 33)
    sizes = staged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    keyed = staged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    surrogate = (F.col("_offset") + F.col("_mono").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("bigint")
    return keyed.select(surrogate.alias(name), *df.columns)
