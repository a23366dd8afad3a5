"""Keys are dense and results do not depend on input order or partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.operators import assign_surrogate_keys


def test_surrogate_keys_are_dense_and_ordered(spark, scratch):
    df = spark.range(0, 5000, 1, 7).select(F.format_string("K%05d", (F.col("id") * 7919) % 5000).alias("k"))
    keyed = assign_surrogate_keys(df, "k", "key", f"{scratch}/stage")
    rows = keyed.orderBy("key").collect()
    assert [r.key for r in rows] == list(range(1, 5001))
    assert [r.k for r in rows] == sorted(r.k for r in rows)


def _tables(wh):
    wh.build()
    return {name: sorted(map(tuple, df.collect()), key=str) for name, df in wh._tables.items()}
