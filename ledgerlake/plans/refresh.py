"""Layer refresh jobs: land bronze, rebuild silver and gold, run the checks.

Layout under ``root``: ``bronze/<entity>``, ``silver/<entity>``,
``gold/<Table>`` and ``reports/assertions``.  Every table is replaced
whole, so rerunning a job on the same input leaves equal tables.

Silver and gold tables are first written to a staging folder created by the
run and validated there (key never NULL, no key twice, flags never NULL).
Only when every table of the layer passes are the stored tables replaced; a
failed validation raises and leaves the previous tables untouched, and no
later layer runs.

Replacing moves folders and copies nothing.  The new tables of a run first
move to ``_ready`` together; a job that finds tables there, left by one that
was stopped, puts them in place before it starts.  Replaced tables stay under
``_replaced/<run>`` for going back, until someone removes them.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.constraints import constraint_violations
from ledgerlake.plans import marts, profiling, quality
from ledgerlake.plans.warehouse import DEFAULT_AS_OF, DEFAULT_LOADED_AT, GOLD_TABLES, Warehouse
from ledgerlake.schemas import ENTITIES, KEYS
from ledgerlake.sources.extracts import csv_ingest, read_extract
from ledgerlake.sources.sinks import COMPRESSION, fs_path, publish_views, remove_own_folder, write_if_empty

LOAD_ORDER = ("branches", "customers", "accounts", "transactions", "loans", "complaints")
GOLD_KEYS = {
    "DimCustomer": "customer_id", "DimBranch": "branch_id", "DimAccount": "account_id",
    "DimLoan": "loan_id", "FactTransactions": "transaction_id", "FactLoans": "loan_id",
    "FactComplaints": "complaint_id",
}


class ValidationError(RuntimeError):
    """A staged table broke its key or flag constraints."""


class TextWidthError(ValidationError):
    """Clean tables hold text over its declared width and were not replaced."""


_REPORT = "layer string, table_name string, row_count bigint, quarantined_rows bigint"


def _report(spark: SparkSession, rows: list[tuple], with_quarantine: bool = False) -> DataFrame:
    report = spark.createDataFrame(rows, _REPORT)
    return report if with_quarantine else report.drop("quarantined_rows")


def load_bronze(spark: SparkSession, source_dir: str, root: str, source_format: str = "parquet") -> DataFrame:
    """Land the six raw extracts unchanged as all-string bronze tables.

    ``source_format`` is ``'parquet'`` (``bank_<entity>.parquet``) or
    ``'csv'`` (``<entity>.csv`` with a header row), whose rejected lines are
    stored under ``bronze_quarantine``.  Returns the load report.
    """
    return _report(spark, _land_bronze(spark, source_dir, root, source_format))


def _land_bronze(spark: SparkSession, source_dir: str, root: str, source_format: str) -> list[tuple]:
    """Land the extracts; per table its rows, and the CSV lines held back."""
    rows = []
    for entity in ENTITIES:
        held_back = 0
        if source_format == "csv":
            raw, rejected = csv_ingest(spark, f"{source_dir.rstrip('/')}/{entity}.csv", entity)
            rejected.write.mode("overwrite").parquet(f"{root}/bronze_quarantine/{entity}")
            held_back = spark.read.parquet(f"{root}/bronze_quarantine/{entity}").count()
        else:
            raw = read_extract(spark, source_dir, entity)
        target = f"{root}/bronze/{entity}"
        raw.write.mode("overwrite").parquet(target, compression=COMPRESSION)
        rows.append(("bronze", entity, spark.read.parquet(target).count(), held_back))
    return rows


def _stored_bronze(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {e: spark.read.parquet(f"{root}/bronze/{e}") for e in ENTITIES}


def _stored(spark: SparkSession, root: str, layer: str, names) -> dict[str, DataFrame]:
    return {f"{layer}/{n}": spark.read.parquet(f"{root}/{layer}/{n}") for n in names}


def validate_table(df: DataFrame, key: str, flags: list[str]) -> list[str]:
    """Constraint violations of a staged table (empty when valid)."""
    return [f"{name}={value}" for name, value in constraint_violations(df, key, flags).items()]


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, to = fs_path(spark, target)
    fs.mkdirs(to.getParent())
    if not fs.rename(fs_path(spark, source)[1], to):
        raise OSError(f"cannot move {source} to {target}")


def _folders(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = fs_path(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(hpath)) if fs.exists(hpath) else []


def finish_publishing(spark: SparkSession, root: str) -> None:
    """Put every table under ``_ready`` in place; also completes what a stopped job began.

    A table leaves ``_ready`` by the move that puts it in place, so each step
    can be repeated.
    """
    for run in _folders(spark, f"{root}/_ready"):
        for layer in _folders(spark, f"{root}/_ready/{run}"):
            for name in _folders(spark, f"{root}/_ready/{run}/{layer}"):
                target = f"{root}/{layer}/{name}"
                fs, hpath = fs_path(spark, target)
                if fs.exists(hpath):
                    _move(spark, target, f"{root}/_replaced/{run}/{layer}/{name}")
                _move(spark, f"{root}/_ready/{run}/{layer}/{name}", target)


def _publish(spark: SparkSession, root: str, stage: str, tables: list[str]) -> None:
    """Replace ``tables`` (``<layer>/<name>``) under ``root`` by those in ``stage``, all or none."""
    for table in tables:
        _move(spark, f"{stage}/{table}", f"{stage}/ready/{table}")
    _move(spark, f"{stage}/ready", f"{root}/_ready/{time.time_ns()}-{stage.rsplit('/', 1)[-1]}")
    finish_publishing(spark, root)


def load_silver(
    spark: SparkSession,
    root: str,
    loaded_at: str = DEFAULT_LOADED_AT,
    bronze: dict[str, DataFrame] | None = None,
    strict_widths: bool = False,
) -> DataFrame:
    """Rebuild the six clean tables; accounts before transactions.

    Reads the stored bronze tables under ``root`` unless ``bronze`` gives
    the raw extracts directly.  With ``strict_widths`` a table that holds text
    over its declared width is refused: every such value is listed in
    ``reports/text_widths``, the other tables are replaced, and then the load
    fails with :class:`TextWidthError`.
    """
    finish_publishing(spark, root)
    stage = f"{root}/_staging/{uuid.uuid4().hex}"
    raw = bronze if bronze is not None else _stored_bronze(spark, root)
    wh = Warehouse(spark, source_dir=root, root=stage, loaded_at=loaded_at, bronze=raw)
    rows = []
    for entity in LOAD_ORDER:
        table = wh.silver(entity)
        flags = [c for c in table.columns if c.startswith("is_")]
        problems = validate_table(table, KEYS[entity], flags)
        if problems:
            raise ValidationError(f"silver {entity}: {', '.join(problems)}")
        quarantine = wh.quarantine(entity)
        quarantine.write.mode("overwrite").parquet(f"{stage}/quarantine/{entity}")
        rows.append(("silver", entity, table.count(), spark.read.parquet(f"{stage}/quarantine/{entity}").count()))
    refused = set()
    if strict_widths:
        profiling.too_long_values({e: wh.silver(e) for e in LOAD_ORDER}).write.mode("overwrite").parquet(f"{root}/reports/text_widths")
        refused = {r[0] for r in spark.read.parquet(f"{root}/reports/text_widths").select("table_name").distinct().collect()}
    accepted = [e for e in LOAD_ORDER if e not in refused]
    if accepted:
        _publish(spark, root, stage, [f"{layer}/{e}" for layer in ("silver", "quarantine") for e in accepted])
    remove_own_folder(spark, stage)
    if refused:
        raise TextWidthError(f"text over its declared width in {', '.join(sorted(refused))}")
    return _report(spark, rows, with_quarantine=True)


def load_gold(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, silver: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Rebuild the star schema from the clean tables; dimensions before facts.

    Reads the stored silver tables under ``root`` unless ``silver`` gives
    them by entity.  The calendar is written only when it is missing, empty
    or incomplete.
    """
    finish_publishing(spark, root)
    stage = f"{root}/_staging/{uuid.uuid4().hex}"
    clean = {f"silver/{e}": df for e, df in silver.items()} if silver is not None else _stored(spark, root, "silver", ENTITIES)
    wh = Warehouse(spark, source_dir=root, root=stage, as_of=as_of, stored=clean)
    days = wh.gold_plan("DimDate")
    calendar = write_if_empty(days, f"{root}/gold/DimDate", days.count())
    rows = [("gold", "DimDate", calendar.count(), 0)]
    for name in GOLD_TABLES[1:]:
        table = wh.gold(name)
        problems = validate_table(table, GOLD_KEYS[name], [])
        if problems:
            raise ValidationError(f"gold {name}: {', '.join(problems)}")
        rows.append(("gold", name, table.count(), 0))
    _publish(spark, root, stage, [f"gold/{name}" for name in GOLD_TABLES[1:]])
    remove_own_folder(spark, stage)
    return _report(spark, rows)


def merge_drops(spark: SparkSession, root: str, lines: DataFrame, loaded_at: str = DEFAULT_LOADED_AT) -> DataFrame:
    """Upsert drop-file lines into the stored clean transactions under ``root``.

    The merged table is staged and validated, then replaces
    ``silver/transactions``; bad lines and records without an id go to
    ``quarantine/drop_lines`` and ``quarantine/drop_null_keys``.  Merging the
    same drops again leaves the table unchanged.
    """
    from ledgerlake.plans.drops import merge_transaction_drops

    finish_publishing(spark, root)
    stage = f"{root}/_staging/{uuid.uuid4().hex}"
    base = spark.read.parquet(f"{root}/silver/transactions")
    accounts = spark.read.parquet(f"{root}/silver/accounts")
    result = merge_transaction_drops(base, lines, accounts, loaded_at, stage_path=f"{stage}/merge")
    result.table.write.parquet(f"{stage}/silver/transactions")
    problems = validate_table(spark.read.parquet(f"{stage}/silver/transactions"), "transaction_id", ["is_valid_account"])
    if problems:
        raise ValidationError(f"merged transactions: {', '.join(problems)}")
    result.bad_lines.write.parquet(f"{stage}/quarantine/drop_lines")
    result.null_keys.write.parquet(f"{stage}/quarantine/drop_null_keys")
    _publish(spark, root, stage, ["silver/transactions", "quarantine/drop_lines", "quarantine/drop_null_keys"])
    remove_own_folder(spark, stage)
    return spark.read.parquet(f"{root}/silver/transactions")


def stored_warehouse(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, loaded_at: str = DEFAULT_LOADED_AT) -> Warehouse:
    """A read-only warehouse over the tables stored under ``root``."""
    stored = _stored(spark, root, "silver", ENTITIES)
    stored.update(_stored(spark, root, "gold", GOLD_TABLES))
    return Warehouse(
        spark, source_dir=root, root=f"{root}/_scratch/{uuid.uuid4().hex}", as_of=as_of, loaded_at=loaded_at,
        bronze=_stored_bronze(spark, root), stored=stored,
    )


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    root: str,
    as_of: str = DEFAULT_AS_OF,
    loaded_at: str = DEFAULT_LOADED_AT,
    strict: bool = True,
    source_format: str = "parquet",
    with_quarantine: bool = False,
) -> DataFrame:
    """Full refresh: bronze, silver, gold, then the assertion suite.

    Each layer starts only when the one before succeeded.  The assertion
    report is written to ``reports/assertions``, the marts are published as
    temporary views, and a failing check raises only after all ten ran.
    Returns the union of the three load reports, with ``quarantined_rows`` (CSV
    lines or rows without a key that were held back) on request.
    """
    bronze = _report(spark, _land_bronze(spark, source_dir, root, source_format), with_quarantine=True)
    silver = load_silver(spark, root, loaded_at)
    gold = load_gold(spark, root, as_of).withColumn("quarantined_rows", F.lit(0).cast("bigint"))
    wh = stored_warehouse(spark, root, as_of, loaded_at)
    publish_views(
        {
            "customer_summary": marts.customer_summary(wh),
            "branch_performance": marts.branch_performance(wh),
            "loan_performance": marts.loan_performance(wh),
            "complaint_analysis": marts.complaint_analysis(wh),
        }
    )
    quality.run_assertion_suite(wh, f"{root}/reports/assertions", strict=strict)
    report = reduce(DataFrame.unionByName, [bronze, silver, gold])
    return report if with_quarantine else report.drop("quarantined_rows")
