"""Dated deliveries, with small made-up ones whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlake import jobs
from ledgerlake.plans import deliveries, delivery_sql
from ledgerlake.schemas import RAW_COLUMNS
from tests.compare import diff, duckdb_rows

D1, D2, D3 = dt.date(2024, 6, 30), dt.date(2024, 9, 30), dt.date(2024, 12, 31)


def customer(day, key, **values):
    row = dict.fromkeys(RAW_COLUMNS["customers"]) | {"customer_id": key, "first_name": "Ann", "employment_status": "Employed", "city": "Leeds"} | values
    return (day, *row.values())


def account(day, key, branch, balance, status="Active"):
    return (day, key, "C1", "Savings", branch, "2020-01-01", status, balance)


def frame(spark, entity, rows):
    return spark.createDataFrame(rows, "delivered_on date, " + ", ".join(f"{c} string" for c in RAW_COLUMNS[entity]))


@pytest.fixture()
def customers(spark):
    return frame(spark, "customers", [
        customer(D1, "c1"), customer(D1, "c2", annual_income="10"), customer(D1, "c3"), customer(D1, " "), customer(D1, None),
        # c1 is only written differently; c2 earns more; c3 is gone and c4 is new.
        customer(D2, " C1 ", employment_status="EMPLOYED", city=" leeds"), customer(D2, "c2", annual_income="12.50"), customer(D2, "c4"),
        customer(D3, "c1", phone_number="1"), customer(D3, "c2", annual_income="10.00"), customer(D3, "c2", annual_income="10.00"),
        customer(D3, "c3", city=""), customer(D3, "c4"),
    ])


def test_deliveries_are_applied_as_changes(spark, customers, scratch):
    counts = lambda df: sorted(tuple(r)[1:] for r in df.collect())
    first = deliveries.apply_extract_deliveries({"customers": customers.filter("delivered_on < '2024-12-31'")}, scratch)
    assert counts(first) == [(D1, 3, 0, 0, 0, 2), (D2, 1, 1, 1, 1, 0)]
    stored = lambda: sorted((r.customer_id, r.annual_income, r.dwh_create_date.date()) for r in deliveries.current_rows(spark, scratch, "customers").collect())
    assert stored() == [("C1", None, D1), ("C2", Decimal("12.50"), D2), ("C4", None, D2)]
    expected = [(D1, 3, 0, 0, 0, 2), (D2, 1, 1, 1, 1, 0), (D3, 1, 2, 1, 0, 0)]
    for _ in range(2):
        assert counts(deliveries.apply_extract_deliveries({"customers": customers}, scratch)) == expected
        assert stored() == [("C1", None, D3), ("C2", Decimal("10.00"), D3), ("C3", None, D3), ("C4", None, D2)]
    # Unchanged rows are not written again.
    assert spark.read.parquet(f"{scratch}/changes/customers").groupBy("delivered_on").count().orderBy("delivered_on").collect()[1]["count"] == 3
    with pytest.raises(ValueError, match="older than the last applied"):
        deliveries.apply_extract_deliveries({"customers": frame(spark, "customers", [customer(dt.date(2024, 7, 1), "c1")])}, scratch)


def test_a_stopped_delivery_is_repeated(spark, customers, scratch, monkeypatch):
    apply = deliveries.apply_delivery

    def stopped(new, entity, day, *rest):
        if day == D2:
            # The changes are half written and the delivery does not count yet.
            new.limit(1).selectExpr("*", "timestamp_ntz'2000-01-01' AS dwh_create_date", "false AS is_removed").write.parquet(f"{scratch}/changes/customers/delivered_on={day}")
            raise KeyboardInterrupt
        apply(new, entity, day, *rest)

    monkeypatch.setattr(deliveries, "apply_delivery", stopped)
    with pytest.raises(KeyboardInterrupt):
        deliveries.apply_extract_deliveries({"customers": customers}, scratch)
    assert deliveries.current_rows(spark, scratch, "customers").count() == 3
    monkeypatch.setattr(deliveries, "apply_delivery", apply)
    assert deliveries.apply_extract_deliveries({"customers": customers}, scratch).count() == 3
    rows = deliveries.current_rows(spark, scratch, "customers")
    assert rows.count() == 4 and rows.filter("dwh_create_date < '2001-01-01'").isEmpty()


def test_a_delivery_without_usable_rows(spark, scratch):
    raw = frame(spark, "customers", [customer(D1, None)])
    assert [tuple(r)[2:] for r in deliveries.apply_extract_deliveries({"customers": raw}, scratch).collect()] == [(0, 0, 0, 0, 1)]


def test_attribute_history_only_grows(spark, customers, scratch):
    early = deliveries.record_attribute_history(customers.filter("delivered_on < '2024-12-31'"), scratch)
    rows = {("C2", "annual_income", D2, D1, "10.00", "12.50")}
    assert {tuple(r) for r in early.collect()} == rows
    rows |= {("C2", "annual_income", D3, D2, "12.50", "10.00"), ("C1", "phone_number", D3, D2, None, "1"), ("C3", "city", D3, D1, "LEEDS", "")}
    for _ in range(2):
        found = deliveries.record_attribute_history(customers, scratch).collect()
        assert {tuple(r) for r in found} == rows and len(found) == len(rows)


def test_customer_versions(spark, customers):
    found = deliveries.customer_versions(deliveries.clean_deliveries(customers, "customers"), [D1, D2, D3])
    assert sorted((r.customer_id, r.version, r.employment_status, r.valid_from, r.valid_to, r.is_current) for r in found.collect()) == [
        ("C1", 1, "Employed", D1, None, True),
        ("C2", 1, "Employed", D1, D2, False), ("C2", 2, "Employed", D2, D3, False), ("C2", 3, "Employed", D3, None, True),
        ("C3", 1, "Employed", D1, D2, False), ("C3", 2, "Employed", D3, None, True),
        ("C4", 1, "Employed", D2, None, True),
    ]


def test_balance_movement(spark):
    raw = frame(spark, "accounts", [
        account(D1, "a1", "b1", "10"), account(D1, "a2", "b1", "5"), account(D1, "a3", "b2", "n/a"), account(D1, "a4", "b2", "7"),
        # a1 moves and grows, a2 closes, a3 gets a balance, a4 loses its branch, a5 opens.
        account(D2, "a1", "b2", "12"), account(D2, "a3", "b2", "1"), account(D2, "a4", None, "7"), account(D2, "a5", "b1", "3"),
    ])
    found = deliveries.balance_movement(deliveries.clean_deliveries(raw, "accounts"), [D1, D2])
    assert {r.branch_id: tuple(map(int, r[2:])) for r in found.collect()} == {
        "B1": (15, 3, 5, 0, 10, 0, 3), "B2": (7, 0, 0, 10, 7, 3, 13), None: (0, 0, 0, 7, 0, 0, 7),
    }


@pytest.mark.parametrize("name", ["apply_extract_deliveries", "customer_attribute_history", "dim_customer_history", "branch_balance_movement"])
def test_matches_reference(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert diff(df.columns, df.collect(), *duckdb_rows(getattr(delivery_sql, f"{name.upper()}_SQL"), sf001)) == []
