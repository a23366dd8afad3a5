"""Layer refresh jobs: reruns give equal tables; a failed check overwrites nothing."""

from __future__ import annotations

import pytest

from ledgerlake.plans import refresh


def _snapshot(spark, root, layer, names):
    return {n: sorted(map(tuple, spark.read.parquet(f"{root}/{layer}/{n}").collect()), key=str) for n in names}


def test_rerun_gives_equal_tables(spark, sf001, scratch):
    root = f"{scratch}/wh"
    first = refresh.refresh_warehouse(spark, sf001, root)
    silver = _snapshot(spark, root, "silver", refresh.LOAD_ORDER)
    gold = _snapshot(spark, root, "gold", ["DimCustomer", "FactTransactions", "FactComplaints"])
    second = refresh.refresh_warehouse(spark, sf001, root)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    assert _snapshot(spark, root, "silver", refresh.LOAD_ORDER) == silver
    assert _snapshot(spark, root, "gold", ["DimCustomer", "FactTransactions", "FactComplaints"]) == gold
    assert spark.read.parquet(f"{root}/reports/assertions").filter("passed").count() == 10
    assert spark.table("customer_summary").count() > 0
    # Every layer is written in the compact codec.
    for table in ("bronze/transactions", "silver/transactions", "gold/FactTransactions"):
        files = spark.read.parquet(f"{root}/{table}").inputFiles()
        assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_failed_validation_leaves_previous_tables(spark, sf001, scratch, monkeypatch):
    root = f"{scratch}/wh"
    refresh.load_bronze(spark, sf001, root)
    refresh.load_silver(spark, root)
    before = _snapshot(spark, root, "silver", refresh.LOAD_ORDER)

    def reject_transactions(df, key, flags):
        return ["duplicate_key=1"] if key == "transaction_id" else []

    monkeypatch.setattr(refresh, "validate_table", reject_transactions)
    with pytest.raises(refresh.ValidationError):
        refresh.load_silver(spark, root, loaded_at="2030-01-01 00:00:00")
    assert _snapshot(spark, root, "silver", refresh.LOAD_ORDER) == before


def test_a_stop_while_publishing_loses_nothing(spark, scratch, monkeypatch):
    root, names = f"{scratch}/wh", ["silver/a", "silver/b"]

    def staged(run, value):
        for name in names:
            spark.range(value, value + 1).write.parquet(f"{root}/_staging/{run}/{name}")
        return f"{root}/_staging/{run}"

    def stored():
        return [spark.read.parquet(f"{root}/{name}").first().id for name in names]

    refresh._publish(spark, root, staged("first", 1), names)
    assert stored() == [1, 1]
    move = refresh._move
    for stop_at in ("_replaced", f"{root}/silver/b"):

        def stopped(spark, source, target, stop_at=stop_at):
            if target.startswith(stop_at) or f"/{stop_at}/" in target:
                raise KeyboardInterrupt
            move(spark, source, target)

        value = stored()[0] + 1
        stage = staged(f"run{value}", value)
        monkeypatch.setattr(refresh, "_move", stopped)
        with pytest.raises(KeyboardInterrupt):
            refresh._publish(spark, root, stage, names)
        monkeypatch.setattr(refresh, "_move", move)
        refresh.finish_publishing(spark, root)
        assert stored() == [value, value]


def test_tables_with_text_over_its_width_are_refused(spark, scratch):
    from ledgerlake.schemas import ENTITIES
    from tests.helpers import raw_frame

    def load(region, **options):
        rows = {"branches": [("B1", "  " + "n" * 100 + "  ", "Leeds", region, None)], "accounts": [("A1", None, None, "B1", None, "é" * 20, region[:2])]}
        return refresh.load_silver(spark, scratch, bronze={e: raw_frame(spark, e, rows.get(e, [])) for e in ENTITIES}, **options)

    stored = lambda entity, column: spark.read.parquet(f"{scratch}/silver/{entity}").first()[column]
    load("10", strict_widths=True)
    assert spark.read.parquet(f"{scratch}/reports/text_widths").isEmpty()
    with pytest.raises(refresh.TextWidthError, match="in branches"):
        load("20" + "é" * 49, strict_widths=True)
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/reports/text_widths").collect()] == [("branches", "B1", "region", 50, 51)]
    assert stored("branches", "region") == "10" and int(stored("accounts", "current_balance")) == 20
