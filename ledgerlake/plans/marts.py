"""Reporting marts, one per business area.

Every fact is aggregated to the grain of the mart *before* it is joined, so
each join is one row per key on both sides.  This removes the fan-out that
joining accounts and three facts on the customer would cause, and it means a
hot customer or account only ever costs a partial aggregate.

The ``as_reported`` variants reproduce the original report's inflated
figures arithmetically from the same per-key rollups, without materialising
the row explosion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.plans.warehouse import Warehouse

_MONEY = "decimal(28,2)"
_MONEY_WIDE = "decimal(38,2)"


def _at_least_one(c: str) -> Column:
    return F.greatest(F.col(c), F.lit(1)).cast("decimal(20,0)")


def _zero(c: str, dtype: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast(dtype)).cast(dtype).alias(c)


def customer_rollups(wh: Warehouse) -> DataFrame:
    """Per ``CustomerKey``: accounts, balance, transactions, loans, complaints."""
    balances = wh.silver("accounts").select("account_id", "current_balance")
    accounts = (
        wh.dim_account.filter(F.col("CustomerKey").isNotNull())
        .select("account_id", "CustomerKey")
        .join(balances, "account_id", "left")
        .groupBy("CustomerKey")
        .agg(F.count(F.lit(1)).alias("total_accounts"), F.sum("current_balance").alias("total_balance"))
    )
    txns = (
        wh.account_totals.filter(F.col("CustomerKey").isNotNull())
        .groupBy("CustomerKey")
        .agg(F.sum("n").alias("total_transactions"), F.sum("amount").alias("total_transaction_amount"))
    )
    loans = (
        wh.fact_loans.filter(F.col("CustomerKey").isNotNull())
        .groupBy("CustomerKey")
        .agg(F.count(F.lit(1)).alias("total_loans"), F.sum("LoanAmount").alias("total_loan_amount"))
    )
    complaints = (
        wh.fact_complaints.filter(F.col("CustomerKey").isNotNull())
        .groupBy("CustomerKey")
        .agg(F.count(F.lit(1)).alias("total_complaints"))
    )
    profile = wh.dim_customer.select(
        "CustomerKey", "customer_id", "first_name", "last_name", "age",
        "employment_status", "annual_income", "city", "customer_since",
    )
    out = profile
    for part in (accounts, txns, loans, complaints):
        out = out.join(part, "CustomerKey", "left")
    return out.select(
        "CustomerKey", "customer_id", "first_name", "last_name", "age",
        "employment_status", "annual_income", "city", "customer_since",
        _zero("total_accounts", "bigint"),
        _zero("total_balance", _MONEY),
        _zero("total_transactions", "bigint"),
        _zero("total_transaction_amount", _MONEY),
        _zero("total_loans", "bigint"),
        _zero("total_loan_amount", _MONEY),
        _zero("total_complaints", "bigint"),
    )


def customer_summary(wh: Warehouse, as_reported: bool = False) -> DataFrame:
    """One row per customer with true totals (or the report's inflated ones).

    The original report joined accounts, transactions, loans and complaints
    on the customer before summing, multiplying the transaction amount by
    accounts x loans x complaints and the loan amount by accounts x
    transactions x complaints (each taken as at least one).
    """
    out = customer_rollups(wh)
    if not as_reported:
        return out
    txn_factor = _at_least_one("total_accounts") * _at_least_one("total_loans") * _at_least_one("total_complaints")
    loan_factor = _at_least_one("total_accounts") * _at_least_one("total_transactions") * _at_least_one("total_complaints")
    return out.withColumns(
        {
            "total_transaction_amount": (F.col("total_transaction_amount") * txn_factor.cast("decimal(20,0)")).cast(_MONEY_WIDE),
            "total_loan_amount": (F.col("total_loan_amount") * loan_factor.cast("decimal(20,0)")).cast(_MONEY_WIDE),
        }
    )


def branch_rollups(wh: Warehouse) -> DataFrame:
    """Per branch: accounts, transactions on its accounts, complaints."""
    accounts = wh.dim_account.select("AccountKey", "BranchKey")
    txns = (
        wh.account_totals.select("AccountKey", "n", "amount")
        .join(accounts, "AccountKey", "inner")
        .filter(F.col("BranchKey").isNotNull())
        .groupBy("BranchKey")
        .agg(F.sum("n").alias("total_transactions"), F.sum("amount").cast(_MONEY).alias("total_transaction_amount"))
    )
    account_counts = (
        accounts.filter(F.col("BranchKey").isNotNull()).groupBy("BranchKey").agg(F.count(F.lit(1)).alias("total_accounts"))
    )
    complaints = (
        wh.fact_complaints.filter(F.col("BranchKey").isNotNull())
        .groupBy("BranchKey")
        .agg(F.count(F.lit(1)).alias("total_complaints"), F.avg("ResolutionDays").alias("avg_resolution_days"))
    )
    out = wh.dim_branch.select("BranchKey", "branch_id", "branch_name", "city", "region")
    for part in (account_counts, txns, complaints):
        out = out.join(part, "BranchKey", "left")
    return out.select(
        "BranchKey", "branch_id", "branch_name", "city", "region",
        _zero("total_accounts", "bigint"),
        _zero("total_transactions", "bigint"),
        _zero("total_transaction_amount", _MONEY),
        _zero("total_complaints", "bigint"),
        F.col("avg_resolution_days").cast("double").alias("avg_resolution_days"),
    )


def branch_performance(wh: Warehouse, as_reported: bool = False) -> DataFrame:
    """One row per branch; ``as_reported`` multiplies the amount by complaints."""
    out = branch_rollups(wh)
    if not as_reported:
        return out
    return out.withColumn(
        "total_transaction_amount",
        (F.col("total_transaction_amount") * _at_least_one("total_complaints").cast("decimal(20,0)")).cast(_MONEY_WIDE),
    )


def _status_count(col: str, value: str, alias: str) -> Column:
    return F.count_if(F.lower(F.col(col)) == value.lower()).alias(alias)


def loan_performance(wh: Warehouse) -> DataFrame:
    """Per loan type over loans in the loan fact: averages and status mix."""
    loans = wh.dim_loan.select("LoanKey", "loan_type", "loan_status", "interest_rate").join(
        wh.fact_loans.select("LoanKey", "LoanAmount"), "LoanKey", "inner"
    )
    agg = loans.groupBy("loan_type").agg(
        F.count(F.lit(1)).alias("total_loans"),
        F.avg("LoanAmount").alias("avg_loan_amount"),
        F.avg("interest_rate").alias("avg_interest_rate"),
        _status_count("loan_status", "Active", "active_count"),
        _status_count("loan_status", "Paid Off", "paid_off_count"),
        _status_count("loan_status", "Defaulted", "defaulted_count"),
    )
    return agg.withColumn("default_rate", F.col("defaulted_count").cast("double") / F.col("total_loans").cast("double"))


def complaint_analysis(wh: Warehouse) -> DataFrame:
    """Complaints by region, branch name and category.

    Complaints are first rolled up per branch key and category, so the join
    to the branch dimension sees one row per (branch, category).
    """
    per_branch = wh.fact_complaints.groupBy("BranchKey", "ComplaintCategory").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("ResolutionDays").alias("days_sum"),
        F.count("ResolutionDays").alias("days_n"),
        _status_count("ComplaintStatus", "Open", "open_n"),
        _status_count("ComplaintStatus", "Escalated", "escalated_n"),
        _status_count("ComplaintStatus", "Resolved", "resolved_n"),
    )
    joined = per_branch.join(wh.dim_branch.select("BranchKey", "region", "branch_name"), "BranchKey", "left")
    return joined.groupBy("region", "branch_name", "ComplaintCategory").agg(
        F.sum("n").alias("total_complaints"),
        F.try_divide(F.sum("days_sum").cast("double"), F.sum("days_n").cast("double")).alias("avg_resolution_days"),
        F.sum("open_n").alias("open_count"),
        F.sum("escalated_n").alias("escalated_count"),
        F.sum("resolved_n").alias("resolved_count"),
    )
