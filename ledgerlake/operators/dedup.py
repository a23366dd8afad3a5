"""Keep one row per natural key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.sinks import materialize, scratch_root

# Most repeated keys that are broadcast, as 8-byte hashes; their number is counted first.
MAX_BROADCAST_KEYS = 5_000_000


def survivor_order(columns: Sequence[str]) -> list[Column]:
    """Ascending binary order over ``columns`` with NULLs last."""
    return [F.col(c).asc_nulls_last() for c in columns]


def dedup_by_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the first row in ``order_by`` order.

    Planned as a shuffle on the key with ``WindowGroupLimit`` applied on both
    sides of the exchange, so repeated keys are thinned before they move.
    The ordering must be total over a key's rows for the result to be
    reproducible; callers order by every other column.
    """
    w = Window.partitionBy(key).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def dedup_stored(df: DataFrame, key: str, order_by: Sequence[Column], max_broadcast: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """:func:`dedup_by_key` for a large stored table in which most keys occur once.

    Hashes of the keys are counted first.  Rows whose hash occurs once are kept
    where they are, without a shuffle or sort; only the others are compared.  Keys
    that merely share a hash are compared too, so the result is exact.  With
    more than ``max_broadcast`` repeated hashes all rows are compared.
    """
    hashed = df.withColumn("_hash", F.xxhash64(key))
    counts = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
    repeated = materialize(counts.filter("_n > 1").select("_hash"), scratch_root(df.sparkSession))
    if repeated.count() > max_broadcast:
        return dedup_by_key(df, key, order_by)
    single = hashed.join(F.broadcast(repeated), "_hash", "left_anti").drop("_hash")
    several = hashed.join(F.broadcast(repeated), "_hash", "left_semi").drop("_hash")
    return single.unionByName(dedup_by_key(several, key, order_by))
