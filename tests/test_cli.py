"""The command line runs a report and a refresh against the test extracts."""

from __future__ import annotations

from ledgerlake.__main__ import main, report_names


def test_list_and_report(spark, sf001, scratch):
    names = report_names()
    assert "monthly_transaction_trend" in names and "refresh_warehouse" in names
    assert main(["report", "channel_usage", sf001, f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0


def test_refresh_command(spark, sf001, scratch):
    assert main(["refresh", sf001, f"{scratch}/wh"]) == 0
    assert spark.read.parquet(f"{scratch}/wh/gold/FactTransactions").count() > 0
