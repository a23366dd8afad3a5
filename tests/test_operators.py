"""Table-level operators: cleansing, constraints, skew-safe joins, conforming."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from ledgerlake.operators import conform_case, dedup_by_key, dedup_stored, find_orphans, flag_exists, skew_safe_join, survivor_order
from ledgerlake.operators import cleansing as C
from ledgerlake.operators.constraints import ConstraintViolation, enforce_schema
from ledgerlake.operators.joins import hot_keys


def test_cleansing_chain(spark):
    df = spark.createDataFrame(
        [(" ab1 2cd ", " hOME loan ", "9/3/2011", "1,200", " ", "dbt", "x@y.zz", "150", "2000-02-29")],
        "pc string, name string, d string, n string, cat string, typ string, mail string, rate string, dob string",
    )
    out = (
        df.transform(C.normalize_postcodes, "pc")
        .transform(C.normalize_names, ["name"])
        .transform(C.normalize_dates, ["d", "dob"])
        .transform(C.safe_cast, {"n": "decimal(18,2)", "rate": "decimal(5,2)"})
        .transform(C.fill_blanks, {"cat": "Uncategorized"})
        .transform(C.map_synonyms, "typ", {"DBT": "Debit"})
        .transform(C.flag_emails, "mail", "mail_ok")
        .transform(C.flag_range, "rate", "rate_ok", 0, 100)
        .transform(C.mask_invalid, "rate", "rate_ok")
        .transform(C.derive_age, "dob", "2024-02-28")
        .transform(C.derive_date_key, "d")
        .transform(C.band_values, "age", [25, 35], ["young", "mid", "older"], "band")
        .transform(C.stamp_load_time, "2025-01-01 00:00:00")
        .first()
    )
    assert (out.pc, out.name, out.d, out.n, out.cat, out.typ) == ("AB12CD", "Home loan", dt.date(2011, 3, 9), None, "Uncategorized", "Debit")
    assert (out.mail_ok, out.rate_ok, out.rate, out.age, out.DateKey, out.band) == (True, False, None, 23, 20110309, "young")
    assert out.dwh_create_date == dt.datetime(2025, 1, 1)
    kept = spark.createDataFrame([(True, 1), (False, 2), (True, None)], "f boolean, v int")
    assert C.keep_valid(kept, ["f"], ["v"]).count() == 1


def test_enforce_schema_rejects_bad_keys(spark):
    schema = StructType([StructField("id", StringType()), StructField("ok", BooleanType())])
    good = spark.createDataFrame([("A", True), ("B", False)], "id string, ok boolean")
    assert enforce_schema(good, schema, "id", ["ok"]).count() == 2
    for rows in ([("A", True), ("A", False)], [(None, True)], [("A", None)]):
        with pytest.raises(ConstraintViolation):
            enforce_schema(spark.createDataFrame(rows, "id string, ok boolean"), schema, "id", ["ok"])
    with pytest.raises(ConstraintViolation):
        enforce_schema(spark.createDataFrame([("A" * 21, True)], "id string, ok boolean"), schema, "id", [], {"id": 20})


def test_skew_safe_join_matches_plain_join(spark):
    # One key holds half the rows; NULL keys are frequent too.
    big = spark.range(20000).select(
        F.when(F.col("id") % 2 == 0, F.lit("HOT")).when(F.col("id") % 7 == 1, F.lit(None)).otherwise(F.format_string("K%d", F.col("id") % 500)).alias("k"),
        F.col("id"),
    )
    small = spark.createDataFrame([("HOT", 1)] + [(f"K{i}", i) for i in range(0, 500, 3)], "k string, v int")
    assert "HOT" in {r.k for r in hot_keys(big, "k").collect()}
    for how in ("left", "inner"):
        got = sorted(map(tuple, skew_safe_join(big, small, "k", how).select("id", "k", "v").collect()), key=str)
        want = sorted(map(tuple, big.join(small, "k", how).select("id", "k", "v").collect()), key=str)
        assert got == want


def test_flag_and_orphans(spark):
    child = spark.createDataFrame([("A",), ("B",), (None,), ("A",)], "k string")
    parent = spark.createDataFrame([("A",), ("A",)], "k string")
    flags = sorted(((r.k, r.found) for r in flag_exists(child, parent, "k", "found").collect()), key=str)
    assert flags == sorted([("A", True), ("A", True), ("B", False), (None, False)], key=str)
    assert [r.k for r in find_orphans(child, parent, "k").collect()] == ["B"]


@pytest.mark.parametrize("max_broadcast", [1000, 0])
def test_flag_leaves_rows_in_place(spark, tmp_path, max_broadcast):
    child = [("A", 1), ("B", 2), (None, 3), ("A", 4), ("C", 5)]
    spark.createDataFrame(child, "k string, v int").write.parquet(str(tmp_path / "child"))
    stored = spark.read.parquet(str(tmp_path / "child"))
    parent = spark.createDataFrame([("A",), ("A",), ("C",), (None,)], "k string")
    found = flag_exists(stored, parent, "k", "found", source=stored, max_broadcast=max_broadcast)
    assert sorted((r.v, r.k, r.found) for r in found.collect()) == [(v, k, k in ("A", "C")) for k, v in child]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert ("strategy=broadcast" in plan) == (max_broadcast > 0)


def test_conform_takes_smallest_spelling(spark):
    df = spark.createDataFrame([("online",), ("Online",), ("ONLINE",), (None,), ("Branch",), ("",)], "c string")
    want = sorted(["ONLINE", "ONLINE", "ONLINE", "None", "Branch", ""])
    assert sorted(map(str, (r.c for r in conform_case(df, ["c"]).collect()))) == want
    # Past the broadcast bound the same map is applied through salted buckets.
    assert sorted(map(str, (r.c for r in conform_case(df, ["c"], max_broadcast=0).collect()))) == want
    # The map is read as it was stored for counting, not built again.
    assert "Aggregate" not in conform_case(df, ["c"])._jdf.queryExecution().optimizedPlan().toString()


def test_dedup_survivor_is_smallest_with_nulls_last(spark):
    df = spark.createDataFrame([("K", None, "b"), ("K", "a", None), ("K", "a", "c")], "k string, x string, y string")
    row = dedup_by_key(df, "k", survivor_order(["x", "y"])).first()
    assert (row.x, row.y) == ("a", "c")


@pytest.mark.parametrize("max_broadcast", [1000, 0])
def test_only_repeated_keys_are_compared(spark, max_broadcast):
    rows = [(f"K{i}", str(i), None) for i in range(50)] + [("K1", "0", "b"), ("K1", "0", None), ("K2", None, "a"), ("K2", None, "a")]
    df = spark.createDataFrame(rows, "k string, x string, y string")
    order = survivor_order(["x", "y"])
    found = dedup_stored(df, "k", order, max_broadcast)
    assert sorted(map(str, found.collect())) == sorted(map(str, dedup_by_key(df, "k", order).collect()))
    assert found.count() == 50 and ("K1", "0", "b") in map(tuple, found.collect())
    # Rows whose key occurs once take a path of their own, without a window.
    assert ("LeftAnti" in found._jdf.queryExecution().toString()) == (max_broadcast > 0)
