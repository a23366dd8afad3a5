"""Keyed joins used by the warehouse, with explicit handling of hot keys.

A single account can carry a tenth of all transactions and one channel a
sixth of them, so a plain shuffle join on such a key sends that share of the
table to one task.  :func:`salted_join` spreads the rows of each hot key over
``SALTS`` buckets and replicates only the matching small-side rows into the
same buckets; cold keys keep bucket 0.  The big side is read once, and the
replicated rows are bounded by ``HOT_KEY_LIMIT * SALTS``.  NULL keys, which
never match but would all hash to one partition, are spread the same way.

The hot keys are found with one partial aggregate and brought to the driver
as a list: it holds at most ``HOT_KEY_LIMIT`` keys by construction, and as a
literal set it tags rows without another join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.sinks import materialize, scratch_root

# A key is hot when it holds more than 1 / HOT_KEY_LIMIT of the rows; there
# can be at most HOT_KEY_LIMIT such keys, which bounds every broadcast below.
HOT_KEY_LIMIT = 1000
# Buckets a hot key's rows are spread over.
SALTS = 32
# Most dangling ids that are broadcast; their number is counted first.
MAX_BROADCAST_IDS = 2_000_000


def hot_keys(df: DataFrame, key: str, limit: int = HOT_KEY_LIMIT) -> DataFrame:
    """Non-NULL keys holding more than ``1/limit`` of ``df``'s rows.

    At most ``limit`` rows by construction.  The count is a partial
    aggregate, so even a key with a third of the rows costs one small
    partial count per input partition.
    """
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return hot_from_counts(counts, key, "_n", df.select(F.count(F.lit(1))).scalar(), limit)


def hot_key_values(hot: DataFrame, key: str, limit: int = HOT_KEY_LIMIT) -> list:
    """The hot keys as a list; more than ``limit`` would break the bound."""
    values = [r[0] for r in hot.select(key).limit(limit + 1).collect()]
    if len(values) > limit:
        raise ValueError(f"more than {limit} hot keys")
    return values


def hot_from_counts(counts: DataFrame, key: str, count_col: str, total, limit: int = HOT_KEY_LIMIT) -> DataFrame:
    """Keys of a per-key count table holding more than ``1/limit`` of ``total``."""
    return counts.filter(F.col(count_col) * F.lit(limit) > total).select(key)


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str, hot, salts: int = SALTS) -> DataFrame:
    """Equi-join on ``key`` with the rows of ``hot`` keys spread over buckets.

    ``small`` must hold at most one row per key; ``hot`` is a bounded key
    list, or a DataFrame of one (see :func:`hot_keys`).  ``how`` is
    ``'left'`` or ``'inner'``.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    values = hot if isinstance(hot, list) else hot_key_values(hot, key)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts)).cast("int")
    is_hot = F.col(key).isin(values) if values else F.lit(False)
    big_salted = big.withColumn("_salt", F.when(is_hot | F.col(key).isNull(), spread).otherwise(F.lit(0)))
    buckets = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    small_salted = small.withColumn("_salt", F.explode(buckets))
    return big_salted.join(small_salted, [key, "_salt"], how).drop("_salt")


def skew_safe_join(big: DataFrame, small: DataFrame, key: str, how: str = "left", limit: int = HOT_KEY_LIMIT) -> DataFrame:
    """:func:`salted_join` with hot keys measured on ``big``."""
    return salted_join(big, small, key, how, hot_keys(big, key, limit))


def lookup_keys(df: DataFrame, dim: DataFrame, natural: str, surrogate: str | list[str]) -> DataFrame:
    """Swap a natural key for surrogate key(s); no match gives NULL, rows kept."""
    cols = [surrogate] if isinstance(surrogate, str) else list(surrogate)
    return skew_safe_join(df, dim.select(natural, *cols), natural, "left")


def flag_exists(
    df: DataFrame,
    parent: DataFrame,
    key: str,
    flag: str,
    parent_key: str | None = None,
    source: DataFrame | None = None,
    max_broadcast: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Add boolean ``flag``: does ``df[key]`` occur in ``parent``? NULL is false.

    With ``source``, a stored table that holds the keys of ``df``, the ids that
    dangle are found first, from the ids alone.  Up to ``max_broadcast`` of them
    are broadcast, so the rows of ``df`` stay where they are.
    """
    if source is not None:
        dangling = materialize(find_orphans(source.select(key).distinct(), parent, key, parent_key), scratch_root(df.sparkSession))
        if dangling.count() <= max_broadcast:
            joined = df.join(F.broadcast(dangling.withColumn("_dangles", F.lit(True))), key, "left")
            return joined.withColumn(flag, F.col(key).isNotNull() & F.col("_dangles").isNull()).drop("_dangles")
    pk = parent_key or key
    ids = parent.select(F.col(pk).alias(key)).filter(F.col(key).isNotNull()).distinct().withColumn("_found", F.lit(True))
    joined = skew_safe_join(df, ids, key, "left")
    return joined.withColumn(flag, F.coalesce(F.col("_found"), F.lit(False))).drop("_found")


def find_orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``key`` matches no parent row (anti join)."""
    pk = parent_key or key
    ids = parent.select(F.col(pk).alias(key)).filter(F.col(key).isNotNull()).distinct()
    return child.filter(F.col(key).isNotNull()).join(ids, key, "left_anti")
