"""Joins of large stored tables."""

from __future__ import annotations

import pytest

from ledgerlake.llm.tables import join_counted, split_matching


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("frequent", [True, False])
def test_counted_join_equals_a_plain_join(spark, how, frequent):
    # One key may hold half the rows; others have no match or are NULL.
    keys = [1 if frequent and i % 2 else None if i % 50 == 0 else i for i in range(4000)]
    big = spark.createDataFrame(list(zip(keys, range(4000))), "k long, v long")
    small = spark.createDataFrame([(k, keys.count(k)) for k in range(1, 3000)], "k long, n long")
    found = join_counted(big, small, ["k"], how)
    assert sorted(map(str, found.collect())) == sorted(map(str, big.join(small, "k", how).collect()))
    assert "LeftAnti" not in found._jdf.queryExecution().toString()


def test_rows_without_a_match_are_set_apart(spark):
    big = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (1, "a")], "k long, v string")
    small = spark.createDataFrame([(1,), (3,)], "k long")
    matching, rest = split_matching(big, small, ["k"])
    assert [tuple(r) for r in matching.collect()] == [(1, "a")] * 2
    assert {tuple(r) for r in rest.collect()} == {(2, "b"), (None, "c")}
    everything, none = split_matching(big, small, ["k"], max_broadcast=1)
    assert none is None and everything.count() == 4
