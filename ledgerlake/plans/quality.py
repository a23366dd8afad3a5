"""Data-quality reports and the post-load assertion suite.

Every report is a lazy one-row (or few-row) aggregate; counts are scalar
subqueries side by side, so a report is one Spark job and only its handful
of result rows reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans import marts
from ledgerlake.plans.warehouse import Warehouse


def _count(df: DataFrame) -> Column:
    return df.select(F.count(F.lit(1))).scalar()


def _one_row(wh: Warehouse, *cols: Column) -> DataFrame:
    return wh.spark.range(1).select(*cols)


# -- data-quality reports ------------------------------------------------------
def dq_duplicate_customers(wh: Warehouse) -> DataFrame:
    """Raw customer rows beyond the distinct raw ids (exact text)."""
    raw = wh.bronze("customers")
    return raw.agg((F.count(F.lit(1)) - F.count_distinct("customer_id")).alias("duplicate_customer_rows"))


def dq_email_quality(wh: Warehouse) -> DataFrame:
    """Clean customers, missing emails and invalid emails."""
    return wh.silver("customers").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("email").isNull()).alias("missing_email_count"),
        F.count_if(~F.col("is_email_valid")).alias("invalid_email_count"),
    )


def dq_transaction_quality(wh: Warehouse) -> DataFrame:
    """Clean transactions with unknown accounts, missing dates or amounts."""
    return wh.silver("transactions").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(~F.col("is_valid_account")).alias("invalid_account_ref_count"),
        F.count_if(F.col("transaction_date").isNull()).alias("unparseable_date_count"),
        F.count_if(F.col("amount").isNull()).alias("non_numeric_amount_count"),
    )


def dq_account_reconciliation(wh: Warehouse) -> DataFrame:
    """Raw against clean account rows."""
    bronze, silver = _count(wh.bronze("accounts")), _count(wh.silver("accounts"))
    return _one_row(
        wh,
        bronze.alias("bronze_account_rows"),
        silver.alias("silver_account_rows"),
        (bronze - silver).alias("rows_removed_as_duplicates"),
    )


def dq_orphan_accounts(wh: Warehouse) -> DataFrame:
    """Clean accounts whose customer is NULL or unknown."""
    ids = wh.silver("customers").select("customer_id")
    holders = wh.silver("accounts").groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    orphans = holders.join(ids, "customer_id", "left_anti")
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_account_count"))


def dq_invalid_interest_rates(wh: Warehouse) -> DataFrame:
    """Loans whose rate is missing, non-numeric or outside 0..100."""
    return wh.silver("loans").agg(F.count_if(~F.col("is_interest_rate_valid")).alias("invalid_interest_rate_count"))


def dq_invalid_resolution_days(wh: Warehouse) -> DataFrame:
    """Complaints with negative, missing or unparseable resolution days."""
    return wh.silver("complaints").agg(
        F.count_if(~F.col("is_resolution_days_valid")).alias("negative_resolution_days_count")
    )


# Gold table counted for each entity in the layer report.
LAYER_GOLD = {
    "customers": "DimCustomer",
    "accounts": "DimAccount",
    "transactions": "FactTransactions",
    "loans": "FactLoans",
    "complaints": "FactComplaints",
    "branches": "DimBranch",
}


def dq_layer_row_counts(wh: Warehouse) -> DataFrame:
    """Rows per entity in the raw, clean and star-schema layers."""
    rows = [
        _one_row(
            wh,
            F.lit(entity).alias("entity"),
            _count(wh.bronze(entity)).alias("bronze_rows"),
            _count(wh.silver(entity)).alias("silver_rows"),
            _count(wh.gold(table)).alias("gold_rows"),
        )
        for entity, table in LAYER_GOLD.items()
    ]
    return reduce(DataFrame.unionByName, rows)


# -- assertions ---------------------------------------------------------------
def _check(wh: Warehouse, check_id: str, name: str, violations: Column) -> DataFrame:
    v = F.coalesce(violations, F.lit(0)).cast("bigint")
    return _one_row(wh, F.lit(check_id).alias("check_id"), F.lit(name).alias("check_name"), v.alias("violations"), (v == 0).alias("passed"))


def _repeated_ids(df: DataFrame, key: str) -> Column:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(F.count(F.lit(1))).scalar()


def _dangling(child: DataFrame, parent: DataFrame, key: str, rows: Column | None = None) -> Column:
    """Child rows whose key has no parent; counted per key first, so a hot key is one row.

    ``rows`` is the number of rows that each row of ``child`` stands for.
    """
    counts = child.filter(F.col(key).isNotNull()).groupBy(key).agg(F.sum(F.lit(1) if rows is None else rows).alias("n"))
    return counts.join(parent.select(key), key, "left_anti").select(F.sum("n")).scalar()


def assertion_checks(wh: Warehouse) -> list[DataFrame]:
    """The ten post-load checks, each a one-row DataFrame."""
    customers_growth = _count(wh.silver("customers")) - _count(wh.bronze("customers"))
    mart_list = [
        marts.customer_summary(wh),
        marts.branch_performance(wh),
        marts.loan_performance(wh),
        marts.complaint_analysis(wh),
    ]
    empty_marts = reduce(lambda a, b: a + b, [(_count(m.limit(1)) == 0).cast("int") for m in mart_list])
    rate = F.col("interest_rate")
    return [
        _check(wh, "T1", "unique_customers", _repeated_ids(wh.silver("customers"), "customer_id")),
        _check(wh, "T2", "unique_accounts", _repeated_ids(wh.silver("accounts"), "account_id")),
        _check(wh, "T3", "unique_transactions", _repeated_ids(wh.silver("transactions"), "transaction_id")),
        _check(wh, "T4", "no_row_growth", F.greatest(customers_growth, F.lit(0))),
        _check(wh, "T5", "transaction_customers_exist", _dangling(wh.account_totals, wh.dim_customer, "CustomerKey", F.col("n"))),
        _check(wh, "T6", "transaction_accounts_exist", _dangling(wh.account_totals, wh.dim_account, "AccountKey", F.col("n"))),
        _check(wh, "T7", "complaint_branches_exist", _dangling(wh.fact_complaints, wh.dim_branch, "BranchKey")),
        _check(wh, "T8", "interest_rate_bounds", _count(wh.dim_loan.filter(rate.isNotNull() & ~rate.between(0, 100)))),
        _check(wh, "T9", "resolution_days_non_negative", _count(wh.fact_complaints.filter(F.col("ResolutionDays") < 0))),
        _check(wh, "T10", "marts_not_empty", empty_marts),
    ]


def assertion_suite(wh: Warehouse) -> DataFrame:
    """All ten checks as one report of ``check_id, check_name, violations, passed``."""
    return reduce(DataFrame.unionByName, assertion_checks(wh))


class AssertionFailure(RuntimeError):
    """Raised after the whole suite ran when any check failed."""


def run_assertion_suite(wh: Warehouse, report_path: str | None = None, strict: bool = True) -> list:
    """Run every check, optionally write the report, then raise on failure.

    All ten checks run (as one job) before any failure is raised, so the
    report always lists every violation.
    """
    report = assertion_suite(wh)
    if report_path is not None:
        report.write.mode("overwrite").parquet(report_path)
        report = wh.spark.read.parquet(report_path)
    rows = report.collect()
    failed = [r.check_id for r in rows if not r.passed]
    if strict and failed:
        raise AssertionFailure(f"{len(rows) - len(failed)}/{len(rows)} checks passed; failed: {', '.join(failed)}")
    return rows
