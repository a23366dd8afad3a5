"""Reading input tables and staging intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.sinks import materialize, scratch_root

# Most keys that are broadcast, as 8-byte hashes; their number is counted first.
MAX_BROADCAST_KEYS = 5_000_000


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame) -> DataFrame:
    """Store ``df`` once in the shared checkpoint folder and read it back.

    Later steps rescan Parquet instead of repeating the work, and a lost
    executor costs a re-read.
    """
    return materialize(df, scratch_root(df.sparkSession))


def split_matching(big: DataFrame, small: DataFrame, keys: list[str], max_broadcast: int = MAX_BROADCAST_KEYS) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ``big`` that may have a match in ``small``, and those that have none.

    Hashes of the keys of ``small``, a stored table, are broadcast, so that wide rows
    without a match need not move.  Over ``max_broadcast`` of them, all rows may match.
    """
    if small.count() > max_broadcast:
        return big, None
    codes = F.broadcast(small.select(F.xxhash64(*keys).alias("_code")))
    coded = big.withColumn("_code", F.xxhash64(*keys))
    return coded.join(codes, "_code", "left_semi").drop("_code"), coded.join(codes, "_code", "left_anti").drop("_code")


def text_or_empty(column: str = "text"):
    """The text column with NULL read as an empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def join_counted(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner", count: str = "n") -> DataFrame:
    """Join ``big`` with one row of ``small`` per key, whatever the skew.

    ``small[count]`` says how many rows of ``big`` hold the key.  Keys with
    more than a thousandth of them, at most a thousand keys, are broadcast, so
    their rows stay where they are; the others are too small to burden a task.
    Without such keys this is a plain join.  Both inputs are read more than
    once: pass stored tables.  ``how`` is ``inner`` or ``left``.
    """
    code = F.xxhash64(*keys)
    hot = [r[0] for r in small.filter(F.col(count) * 1000 > big.count()).select(code).collect()]
    if not hot:
        return big.join(small, keys, how)
    # Keys that share the hash of a frequent one go along with it on both sides.
    frequent = code.isin(hot)
    stay = big.filter(frequent).join(F.broadcast(small.filter(frequent)), keys, how)
    return stay.unionByName(big.filter(~frequent).join(small.filter(~frequent), keys, how))
