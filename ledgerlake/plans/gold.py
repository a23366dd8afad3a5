"""Gold jobs: the star schema of five dimensions and three facts.

Surrogate keys are dense (1..N) in ascending binary order of the natural key,
so a rerun on the same input reproduces every key.  Dimension lookups go
through :func:`ledgerlake.operators.lookup_keys`, which keeps unmatched rows
with a NULL key and isolates hot keys (the busiest account) from the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import age_at, date_key
from ledgerlake.operators import assign_surrogate_keys, lookup_keys, skew_safe_join

# Calendar span: 13,150 days from 2000-01-01, ending on 2036-01-01.
CALENDAR_START = "2000-01-01"
CALENDAR_DAYS = 13150


def calendar_end(start: str = CALENDAR_START, days: int = CALENDAR_DAYS) -> str:
    """Last calendar day as ``yyyy-MM-dd``."""
    return (_dt.date.fromisoformat(start) + _dt.timedelta(days=days - 1)).isoformat()


def dim_date(spark: SparkSession, start: str = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per day with key ``yyyyMMdd`` and full English names."""
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("FullDate")).select(
        date_key("FullDate").alias("DateKey"),
        "FullDate",
        F.dayofmonth("FullDate").alias("Day"),
        F.month("FullDate").alias("Month"),
        F.date_format("FullDate", "MMMM").alias("MonthName"),
        F.quarter("FullDate").alias("Quarter"),
        F.year("FullDate").alias("Year"),
        F.date_format("FullDate", "EEEE").alias("WeekdayName"),
    )


def dim_customer(customers: DataFrame, as_of: str, stage_path: str) -> DataFrame:
    """Customers with ``CustomerKey`` and ``age`` in completed years at ``as_of``."""
    rows = customers.select(
        "customer_id", "first_name", "last_name", "gender", "date_of_birth",
        age_at("date_of_birth", F.lit(as_of).cast("date")).alias("age"),
        "email", "employment_status", "annual_income", "city", "postcode", "customer_since",
    )
    return assign_surrogate_keys(rows, "customer_id", "CustomerKey", stage_path)


def dim_branch(branches: DataFrame, stage_path: str) -> DataFrame:
    """Branches with ``BranchKey``; same-named branches keep separate keys."""
    rows = branches.select("branch_id", "branch_name", "city", "region", "opening_date")
    return assign_surrogate_keys(rows, "branch_id", "BranchKey", stage_path)


def dim_account(accounts: DataFrame, dim_cust: DataFrame, dim_br: DataFrame, stage_path: str) -> DataFrame:
    """Accounts with customer and branch keys; unknown references stay NULL."""
    rows = accounts.select("account_id", "customer_id", "account_type", "branch_id", "account_status", "open_date")
    rows = lookup_keys(rows, dim_cust, "customer_id", "CustomerKey")
    rows = lookup_keys(rows, dim_br, "branch_id", "BranchKey")
    rows = rows.select("account_id", "CustomerKey", "account_type", "BranchKey", "account_status", "open_date")
    return assign_surrogate_keys(rows, "account_id", "AccountKey", stage_path)


def dim_loan(loans: DataFrame, stage_path: str) -> DataFrame:
    """Every clean loan; an invalid interest rate becomes NULL."""
    rows = loans.select(
        "loan_id", "loan_type", "loan_status",
        F.when(F.col("is_interest_rate_valid"), F.col("interest_rate")).alias("interest_rate"),
        "loan_start_date", "loan_end_date",
    )
    return assign_surrogate_keys(rows, "loan_id", "LoanKey", stage_path)


def transaction_facts(transactions: DataFrame, dim_acct: DataFrame) -> DataFrame:
    """Dated transactions on known accounts with their account, customer and day keys.

    The account lookup is an inner join on ``account_id``, with the rows of
    the busiest accounts spread over several tasks.
    """
    kept = transactions.filter(F.col("is_valid_account") & F.col("transaction_date").isNotNull()).select(
        "transaction_id", "account_id", "transaction_date", "amount",
        "transaction_type", "merchant_name", "transaction_channel",
    )
    accounts = dim_acct.select("account_id", "AccountKey", "CustomerKey")
    return skew_safe_join(kept, accounts, "account_id", "inner").select(
        "transaction_id", "CustomerKey", "AccountKey",
        date_key("transaction_date").alias("DateKey"),
        F.col("amount").alias("Amount"),
        F.col("transaction_type").alias("TransactionType"),
        F.col("merchant_name").alias("MerchantName"),
        F.col("transaction_channel").alias("TransactionChannel"),
    )


def account_totals(transactions: DataFrame, dim_acct: DataFrame) -> DataFrame:
    """Number and amount of the :func:`transaction_facts` of each account.

    Transactions are added up per account before the keys are looked up, so
    only one row per account is joined.
    """
    totals = (
        transactions.filter(F.col("is_valid_account") & F.col("transaction_date").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    )
    return totals.join(dim_acct.select("account_id", "AccountKey", "CustomerKey"), "account_id").drop("account_id")


def fact_transactions(facts: DataFrame, stage_path: str) -> DataFrame:
    """:func:`transaction_facts` with a ``TransactionKey`` of their own."""
    return assign_surrogate_keys(facts, "transaction_id", "TransactionKey", stage_path)


def fact_loans(loans: DataFrame, dim_ln: DataFrame, dim_cust: DataFrame, stage_path: str) -> DataFrame:
    """Loans with a start date, keyed by loan, customer and start day."""
    kept = loans.filter(F.col("loan_start_date").isNotNull()).select(
        "loan_id", "customer_id", "loan_start_date", "loan_amount"
    )
    rows = kept.join(dim_ln.select("loan_id", "LoanKey"), "loan_id", "inner")
    rows = lookup_keys(rows, dim_cust, "customer_id", "CustomerKey").select(
        "loan_id", "LoanKey", "CustomerKey",
        date_key("loan_start_date").alias("DateKey"),
        F.col("loan_amount").alias("LoanAmount"),
    )
    return assign_surrogate_keys(rows, "loan_id", "FactLoanKey", stage_path)


def fact_complaints(complaints: DataFrame, dim_cust: DataFrame, dim_br: DataFrame, stage_path: str) -> DataFrame:
    """Dated complaints; invalid resolution days become NULL."""
    kept = complaints.filter(F.col("complaint_date").isNotNull())
    rows = lookup_keys(kept, dim_cust, "customer_id", "CustomerKey")
    rows = lookup_keys(rows, dim_br, "branch_id", "BranchKey").select(
        "complaint_id", "CustomerKey", "BranchKey",
        date_key("complaint_date").alias("DateKey"),
        F.col("complaint_category").alias("ComplaintCategory"),
        F.col("complaint_status").alias("ComplaintStatus"),
        F.when(F.col("is_resolution_days_valid"), F.col("resolution_days")).alias("ResolutionDays"),
    )
    return assign_surrogate_keys(rows, "complaint_id", "ComplaintKey", stage_path)
