"""Give values that differ only by case one spelling.

Within a column, every value takes the binary-smallest spelling among the
values equal to it ignoring case, so ``'online'`` and ``'Online'`` group
together as ``'Online'``.

Only the non-canonical spellings need rewriting.  Their map comes from two
small aggregates (a hash count of each distinct spelling, then a fold by
case over those spellings).  It is stored, so that its size can be counted
before it is used without building it twice:

* no spelling to change: the column is left as it is, with no join;
* up to ``MAX_BROADCAST_SPELLINGS`` changes: a broadcast hash join, so the
  table is not shuffled at all;
* more: a shuffle join through salted buckets, so that a heavy spelling
  does not land in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.joins import hot_from_counts, salted_join
from ledgerlake.sources.sinks import materialize, scratch_root

# Largest spelling map that is broadcast; checked by counting the map.
MAX_BROADCAST_SPELLINGS = 200_000


def spelling_counts(df: DataFrame, column: str) -> DataFrame:
    """``(column, _n)``: each distinct non-NULL spelling and its row count."""
    return df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))


def spelling_map(df: DataFrame, column: str) -> DataFrame:
    """``(_spelling, _conformed, _n)`` for every distinct spelling of ``column``."""
    fold = Window.partitionBy(F.lower(F.col(column)))
    return spelling_counts(df, column).select(
        F.col(column).alias("_spelling"), F.min(column).over(fold).alias("_conformed"), "_n"
    )


def spelling_changes(df: DataFrame, column: str) -> DataFrame:
    """The spellings that conforming rewrites, with their conformed value."""
    return spelling_map(df, column).filter(F.col("_spelling") != F.col("_conformed"))


def conform_case(
    df: DataFrame,
    columns: Sequence[str],
    source: DataFrame | None = None,
    max_broadcast: int = MAX_BROADCAST_SPELLINGS,
) -> DataFrame:
    """Replace each value of ``columns`` by its conformed spelling.

    The maps come from ``source`` (default ``df``), which must hold the same
    values of ``columns``; pass the stored input of a plan so the maps are
    column-pruned scans rather than re-runs of the plan.  NULL stays NULL;
    the column order is kept.
    """
    order = df.columns
    base = df if source is None else source
    out = df
    for c in columns:
        changes = materialize(spelling_changes(base, c), scratch_root(df.sparkSession))
        size = changes.count()
        if size == 0:
            continue
        keyed = out.withColumn("_spelling", F.col(c))
        if size <= max_broadcast:
            joined = keyed.join(F.broadcast(changes.drop("_n")), "_spelling", "left")
        else:
            total = base.select(F.count(F.lit(1))).scalar()
            hot = hot_from_counts(changes, "_spelling", "_n", total)
            joined = salted_join(keyed, changes.drop("_n"), "_spelling", "left", hot)
        out = joined.withColumn(c, F.coalesce(F.col("_conformed"), F.col(c))).drop("_spelling", "_conformed")
    return out.select(*order)
