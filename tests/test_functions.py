"""Hand-computed cases for the column functions, including odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions import (
    age_at,
    date_from_key,
    date_key,
    date_shape,
    email_is_valid,
    normalize_key,
    parse_date,
    parse_decimal,
    parse_int,
    proper_case,
)
from ledgerlake.plans.gold import dim_date
from ledgerlake.plans.silver import standard_transaction_type


def _values(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_date_accepted_shapes(spark):
    accepted = ["2011-03-09", "9/3/2011", "09.03.2011", "09-03-2011", "09-MAR-2011", "9 march 2011", " 9 Mar 2011 "]
    assert _values(spark, accepted, parse_date) == [dt.date(2011, 3, 9)] * len(accepted)


def test_parse_date_rejects_other_text(spark):
    rejected = ["03-29-2011", "31/02/2011", "9/3/11", "", None, "unknown", "N/A", "2022-07-31 17:59:00", "12345-01-01", "\t2011-03-09"]
    assert _values(spark, rejected, parse_date) == [None] * len(rejected)


def test_date_shape_names_first_matching_pattern(spark):
    got = _values(spark, ["2011-03-09", "9 May 2011", "9 march 2011", "30/02/2021", "  ", None], date_shape)
    assert got == ["yyyy-M-d", "d MMM yyyy", "d MMMM yyyy", "unparsed", "missing", "missing"]


def test_proper_case(spark):
    assert _values(spark, ["  hOME loan ", "", None, "é"], proper_case) == ["Home loan", None, None, "É"]


def test_parse_decimal_rates_and_junk(spark):
    rate = _values(spark, ["100.004", "-3", "999.995", "1,234.50", "£12.00", "1e2", "", None, " 7.5 "], lambda c: parse_decimal(c, 5, 2))
    assert rate == [Decimal("100.00"), Decimal("-3.00"), None, None, None, None, None, None, Decimal("7.50")]
    assert _values(spark, ["-0.005", "0.125"], parse_decimal) == [Decimal("-0.01"), Decimal("0.13")]


def test_parse_int_days(spark):
    assert _values(spark, ["0", "-3", "12.0", "", "n/a", " 12 ", "99999999999"], parse_int) == [0, -3, None, None, None, 12, None]


def test_transaction_type_synonyms(spark):
    got = _values(spark, ["wdrl", "Dbt", "FEE", " credit ", "direct DEBIT", None], standard_transaction_type)
    assert got == ["Withdrawal", "Debit", "Fee", "Credit", "Direct debit", None]


def test_email_validity_on_raw_value(spark):
    # Made-up addresses for the test.
    values = ["a@b.c", "a@@b.c", "a@b", "@b.c", " a@b.c", "a b@c.d", None]
    assert _values(spark, values, email_is_valid) == [True, True, False, False, False, False, False]


def test_normalize_key(spark):
    assert _values(spark, [" acc12 ", "ACC12", "", "  ", None], normalize_key) == ["ACC12", "ACC12", None, None, None]


def test_age_on_leap_day_and_future(spark):
    df = spark.createDataFrame(
        [(dt.date(2000, 2, 29), dt.date(2023, 2, 28)), (dt.date(2000, 2, 29), dt.date(2024, 2, 28)),
         (dt.date(2030, 6, 1), dt.date(2025, 1, 1)), (None, dt.date(2025, 1, 1))],
        "dob date, as_of date",
    )
    assert [r[0] for r in df.select(age_at("dob", "as_of")).collect()] == [23, 23, -6, None]


def test_date_key_round_trip(spark):
    df = spark.createDataFrame([(dt.date(1999, 12, 31),), (dt.date(2036, 1, 1),)], "d date")
    rows = df.select(date_key("d").alias("k")).select("k", date_from_key("k").alias("back")).collect()
    assert [(r.k, r.back) for r in rows] == [(19991231, dt.date(1999, 12, 31)), (20360101, dt.date(2036, 1, 1))]


def test_calendar_defaults(spark):
    cal = dim_date(spark)
    row = cal.agg(F.count("*").alias("n"), F.min("FullDate").alias("lo"), F.max("FullDate").alias("hi")).first()
    assert (row.n, row.lo, row.hi) == (13150, dt.date(2000, 1, 1), dt.date(2036, 1, 1))
    first = cal.orderBy("DateKey").first()
    assert (first.MonthName, first.WeekdayName, first.Quarter) == ("January", "Saturday", 1)
