"""The business questions, as lazy DataFrames over the warehouse.

Facts are pre-aggregated on the join key before any dimension join, so a
customer or account that carries a large share of the transactions is
reduced to one row by a partial aggregate before it is shuffled.  The
calendar (fixed at 13,150 days) is the only table broadcast by hint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import date_from_key
from ledgerlake.operators import share_of_total, top_k
from ledgerlake.plans import marts
from ledgerlake.plans.warehouse import Warehouse

_MONEY = "decimal(28,2)"


def _active(col: str = "account_status") -> Column:
    return F.lower(F.col(col)) == "active"


def _money_sum(c: str, alias: str) -> Column:
    return F.sum(c).cast(_MONEY).alias(alias)


def _decimal_avg(sum_col: str, n_col: str) -> Column:
    """Mean from pre-aggregated decimal sums and counts, typed like ``avg``."""
    return F.try_divide(F.sum(sum_col).cast("decimal(28,2)"), F.sum(n_col).cast("decimal(20,0)")).cast("decimal(22,6)")


def in_calendar(wh: Warehouse, facts: DataFrame) -> DataFrame:
    """Fact rows whose ``DateKey`` is a calendar day (broadcast semi join)."""
    return facts.join(F.broadcast(wh.dim_date.select("DateKey")), "DateKey", "left_semi")


def active_customers(wh: Warehouse) -> DataFrame:
    """Distinct known customers holding at least one Active account."""
    return (
        wh.dim_account.filter(_active() & F.col("CustomerKey").isNotNull())
        .agg(F.count_distinct("CustomerKey").alias("active_customers"))
    )


AGE_BANDS = ((25, "Under 25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64"))


def age_group(age: Column) -> Column:
    """Band ages; NULL is ``Unknown`` and 65 or more is ``65+``."""
    expr = F.when(age.isNull(), F.lit("Unknown"))
    for upper, label in AGE_BANDS:
        expr = expr.when(age < upper, F.lit(label))
    return expr.otherwise(F.lit("65+"))


def volume_by_age_group(wh: Warehouse) -> DataFrame:
    """Transaction count and amount by customer age band."""
    per_customer = (
        wh.fact_transactions.filter(F.col("CustomerKey").isNotNull())
        .groupBy("CustomerKey")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("Amount").alias("amount"))
    )
    joined = per_customer.join(wh.dim_customer.select("CustomerKey", "age"), "CustomerKey", "inner")
    return (
        joined.groupBy(age_group(F.col("age")).alias("age_group"))
        .agg(F.sum("n").alias("transaction_count"), _money_sum("amount", "total_transaction_amount"))
        .orderBy(F.desc("transaction_count"), "age_group")
    )


def balance_by_segment(wh: Warehouse) -> DataFrame:
    """Accounts and balance by the holder's employment status."""
    balances = wh.silver("accounts").select("account_id", "current_balance")
    per_customer = (
        wh.dim_account.filter(F.col("CustomerKey").isNotNull())
        .select("account_id", "CustomerKey")
        .join(balances, "account_id", "inner")
        .groupBy("CustomerKey")
        .agg(F.count_distinct("account_id").alias("n"), F.sum("current_balance").alias("balance"))
    )
    joined = per_customer.join(wh.dim_customer.select("CustomerKey", "employment_status"), "CustomerKey", "inner")
    return (
        joined.groupBy("employment_status")
        .agg(F.sum("n").alias("total_accounts"), _money_sum("balance", "total_balance"))
        .orderBy(F.desc_nulls_last("total_balance"), "employment_status")
    )


def retention_rate(wh: Warehouse, as_reported: bool = False) -> DataFrame:
    """Share of customers who joined a year before ``as_of`` and hold an Active account.

    ``as_reported`` divides qualifying *accounts* by customers, as the
    original report did, so a customer with two such accounts counts twice.
    """
    cutoff = F.add_months(F.lit(wh.as_of).cast("date"), -12)
    customers = wh.dim_customer.select("CustomerKey", "customer_since")
    tenured = customers.filter(F.col("customer_since") <= cutoff)
    active_accounts = wh.dim_account.filter(_active() & F.col("CustomerKey").isNotNull())
    if as_reported:
        per_customer = active_accounts.groupBy("CustomerKey").agg(F.count(F.lit(1)).alias("n"))
        numerator = tenured.join(per_customer, "CustomerKey", "inner").select(F.sum("n")).scalar()
    else:
        holders = active_accounts.select("CustomerKey")
        numerator = tenured.join(holders, "CustomerKey", "left_semi").select(F.count(F.lit(1))).scalar()
    denominator = customers.select(F.count(F.lit(1))).scalar()
    rate = F.try_divide(F.coalesce(numerator, F.lit(0)).cast("double"), denominator.cast("double"))
    return wh.spark.range(1).select(rate.alias("retention_rate"))


def last_activity(wh: Warehouse) -> DataFrame:
    """Per ``CustomerKey`` (NULL included): latest in-calendar ``DateKey``."""
    return in_calendar(wh, wh.fact_transactions).groupBy("CustomerKey").agg(F.max("DateKey").alias("last_key"))


def _churn_cutoff(activity: DataFrame, months: int) -> Column:
    reference = date_from_key(activity.select(F.max("last_key")).scalar())
    return F.add_months(reference, -months)


def churn_risk_customers(wh: Warehouse, months: int = 6) -> DataFrame:
    """Customers whose last transaction is over ``months`` before the data's latest date."""
    activity = last_activity(wh)
    cutoff = _churn_cutoff(activity, months)
    known = activity.filter(F.col("CustomerKey").isNotNull()).withColumn(
        "last_transaction_date", date_from_key("last_key")
    )
    at_risk = known.filter(F.col("last_transaction_date") < cutoff)
    return (
        at_risk.join(wh.dim_customer.select("CustomerKey", "customer_id", "first_name", "last_name"), "CustomerKey", "inner")
        .select("CustomerKey", "customer_id", "first_name", "last_name", "last_transaction_date")
        .orderBy("last_transaction_date", "customer_id")
    )


def branch_volume(wh: Warehouse) -> DataFrame:
    """Branches ranked by transactions on their accounts (true amounts)."""
    return (
        marts.branch_performance(wh)
        .select("branch_id", "branch_name", "region", "total_transactions", "total_transaction_amount")
        .orderBy(F.desc("total_transactions"), "branch_id")
    )


def monthly_transaction_trend(wh: Warehouse) -> DataFrame:
    """Transaction count and amount per calendar month with any activity."""
    per_day = wh.fact_transactions.groupBy("DateKey").agg(F.count(F.lit(1)).alias("n"), F.sum("Amount").alias("amount"))
    calendar = wh.dim_date.select("DateKey", "Year", "Month", "MonthName")
    return (
        per_day.join(F.broadcast(calendar), "DateKey", "inner")
        .groupBy("Year", "Month", "MonthName")
        .agg(F.sum("n").alias("transaction_count"), _money_sum("amount", "total_amount"))
        .orderBy("Year", "Month")
    )


def channel_usage(wh: Warehouse) -> DataFrame:
    """Transaction count and amount per channel."""
    return (
        wh.fact_transactions.groupBy("TransactionChannel")
        .agg(F.count(F.lit(1)).alias("transaction_count"), _money_sum("Amount", "total_amount"))
        .orderBy(F.desc("transaction_count"), "TransactionChannel")
    )


def avg_transaction_by_region(wh: Warehouse) -> DataFrame:
    """Average transaction value and count per region of the account's branch."""
    per_account = wh.fact_transactions.groupBy("AccountKey").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Amount").alias("amount"), F.count("Amount").alias("amount_n")
    )
    joined = per_account.join(wh.dim_account.select("AccountKey", "BranchKey"), "AccountKey", "inner").join(
        wh.dim_branch.select("BranchKey", "region"), "BranchKey", "inner"
    )
    return (
        joined.groupBy("region")
        .agg(_decimal_avg("amount", "amount_n").alias("avg_transaction_value"), F.sum("n").alias("transaction_count"))
        .orderBy(F.desc_nulls_last("avg_transaction_value"), "region")
    )


def top_merchants(wh: Warehouse, k: int = 20) -> DataFrame:
    """The ``k`` merchants with the largest total amount (name breaks ties)."""
    named = wh.fact_transactions.filter(F.col("MerchantName").isNotNull() & (F.col("MerchantName") != ""))
    totals = named.groupBy("MerchantName").agg(
        F.count(F.lit(1)).alias("transaction_count"), _money_sum("Amount", "total_amount")
    )
    return top_k(totals, k, [F.desc_nulls_last("total_amount"), F.asc("MerchantName")])


def _loans_in_fact(wh: Warehouse) -> DataFrame:
    return wh.dim_loan.select("LoanKey", "loan_type", "loan_status", "interest_rate").join(
        wh.fact_loans.select("LoanKey", "CustomerKey", "LoanAmount"), "LoanKey", "inner"
    )


def loan_revenue_by_type(wh: Warehouse) -> DataFrame:
    """Exact sum of amount x valid rate / 100 per loan type."""
    revenue = F.col("LoanAmount") * F.col("interest_rate") * F.lit("0.01").cast("decimal(3,2)")
    return (
        _loans_in_fact(wh)
        .filter(F.col("interest_rate").isNotNull())
        .groupBy("loan_type")
        .agg(F.sum(revenue).cast("decimal(38,6)").alias("estimated_annual_interest_revenue"), F.count(F.lit(1)).alias("loan_count"))
        .orderBy(F.desc_nulls_last("estimated_annual_interest_revenue"), "loan_type")
    )


def avg_loan_size(wh: Warehouse) -> DataFrame:
    """Mean loan amount over the loan fact."""
    return wh.fact_loans.agg(F.avg("LoanAmount").alias("overall_avg_loan_size"))


def avg_loan_size_by_type(wh: Warehouse) -> DataFrame:
    """Mean loan amount per loan type over the loan fact."""
    return (
        _loans_in_fact(wh)
        .groupBy("loan_type")
        .agg(F.avg("LoanAmount").alias("avg_loan_amount"))
        .orderBy(F.desc_nulls_last("avg_loan_amount"), "loan_type")
    )


def customer_regions(wh: Warehouse) -> DataFrame:
    """Per customer, the smallest region (ignoring case) of their accounts' branches."""
    linked = (
        wh.dim_account.filter(F.col("CustomerKey").isNotNull() & F.col("BranchKey").isNotNull())
        .select("CustomerKey", "BranchKey")
        .join(wh.dim_branch.select("BranchKey", "region"), "BranchKey", "inner")
        .select("CustomerKey", "region")
        .distinct()
    )
    # Distinct pairs first (a hash aggregate), so the ordered pick per
    # customer only sees each region once.
    return linked.groupBy("CustomerKey").agg(
        F.min_by("region", F.when(F.col("region").isNotNull(), F.struct(F.lower("region"), F.col("region")))).alias("region")
    )


def loan_uptake_by_region(wh: Warehouse) -> DataFrame:
    """Loans per region, each customer in the first region of their accounts."""
    per_customer = (
        wh.fact_loans.filter(F.col("CustomerKey").isNotNull())
        .groupBy("CustomerKey")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("LoanAmount").alias("amount"))
    )
    return (
        per_customer.join(customer_regions(wh), "CustomerKey", "inner")
        .groupBy("region")
        .agg(F.sum("n").alias("loan_count"), _money_sum("amount", "total_loan_amount"))
        .orderBy(F.desc("loan_count"), "region")
    )


def loan_statuses(wh: Warehouse) -> DataFrame:
    """Distinct loan statuses in the clean loans."""
    return wh.silver("loans").select("loan_status").distinct()


def loan_status_mix(wh: Warehouse) -> DataFrame:
    """Loan count and fraction of all clean loans per status."""
    counts = wh.silver("loans").groupBy("loan_status").agg(F.count(F.lit(1)).alias("loan_count"))
    return share_of_total(counts, "loan_count", "pct_of_total").orderBy(F.desc("loan_count"), "loan_status")


def default_rate_by_type(wh: Warehouse) -> DataFrame:
    """Default rate per loan type from the loan performance mart."""
    return (
        marts.loan_performance(wh)
        .select("loan_type", "total_loans", "defaulted_count", "default_rate")
        .orderBy(F.desc("default_rate"), "loan_type")
    )


def _complaints_per_branch(wh: Warehouse) -> DataFrame:
    return (
        wh.fact_complaints.filter(F.col("BranchKey").isNotNull())
        .groupBy("BranchKey")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(wh.dim_branch.select("BranchKey", "branch_name", "region"), "BranchKey", "inner")
    )


def complaints_by_branch(wh: Warehouse) -> DataFrame:
    """Complaint counts per branch name and region; same names merge."""
    return (
        _complaints_per_branch(wh)
        .groupBy("branch_name", "region")
        .agg(F.sum("n").alias("complaint_count"))
        .orderBy(F.desc("complaint_count"), "branch_name", "region")
    )


def complaint_categories(wh: Warehouse) -> DataFrame:
    """Complaint counts per category."""
    return (
        wh.fact_complaints.groupBy("ComplaintCategory")
        .agg(F.count(F.lit(1)).alias("complaint_count"))
        .orderBy(F.desc("complaint_count"), "ComplaintCategory")
    )


def avg_resolution_time(wh: Warehouse) -> DataFrame:
    """Mean valid resolution days, whatever the status."""
    return wh.fact_complaints.agg(F.avg("ResolutionDays").cast("double").alias("avg_resolution_days"))


def resolution_time_by_category(wh: Warehouse) -> DataFrame:
    """Mean valid resolution days per category with any valid value."""
    return (
        wh.fact_complaints.filter(F.col("ResolutionDays").isNotNull())
        .groupBy("ComplaintCategory")
        .agg(F.avg("ResolutionDays").cast("double").alias("avg_resolution_days"))
        .orderBy(F.desc("avg_resolution_days"), "ComplaintCategory")
    )


def complaint_rate_by_region(wh: Warehouse) -> DataFrame:
    """Complaints at a region's branches per distinct account holder there."""
    complaints = (
        _complaints_per_branch(wh)
        .filter(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.sum("n").alias("complaint_count"))
    )
    holders = (
        wh.dim_account.filter(F.col("CustomerKey").isNotNull() & F.col("BranchKey").isNotNull())
        .select("BranchKey", "CustomerKey")
        .join(wh.dim_branch.select("BranchKey", "region"), "BranchKey", "inner")
        .filter(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.count_distinct("CustomerKey").alias("customer_count"))
    )
    return (
        complaints.join(holders, "region", "inner")
        .withColumn(
            "complaints_per_customer",
            F.try_divide(F.col("complaint_count").cast("double"), F.col("customer_count").cast("double")),
        )
        .orderBy(F.desc_nulls_last("complaints_per_customer"), "region")
    )


def complaints_vs_churn(wh: Warehouse, months: int = 6) -> DataFrame:
    """Churn rate of customers who complained against those who never did.

    Customers with no in-calendar transaction count as churned.
    """
    activity = last_activity(wh)
    cutoff = _churn_cutoff(activity, months)
    complainants = (
        wh.fact_complaints.filter(F.col("CustomerKey").isNotNull())
        .select("CustomerKey")
        .distinct()
        .withColumn("complained", F.lit(True))
    )
    customers = (
        wh.dim_customer.select("CustomerKey")
        .join(activity.filter(F.col("CustomerKey").isNotNull()), "CustomerKey", "left")
        .join(complainants, "CustomerKey", "left")
    )
    last = date_from_key("last_key")
    churned = F.col("last_key").isNull() | F.coalesce(last < cutoff, F.lit(False))
    group = F.when(F.col("complained").isNotNull(), F.lit("Has complained")).otherwise(F.lit("Never complained"))
    return (
        customers.groupBy(group.alias("complaint_group"))
        .agg(F.count(F.lit(1)).alias("customer_count"), F.count_if(churned).alias("churned_count"))
        .withColumn("churn_rate", F.col("churned_count").cast("double") / F.col("customer_count").cast("double"))
        .orderBy("complaint_group")
    )


def transaction_type_mix(wh: Warehouse) -> DataFrame:
    """Per calendar month and standardised type: count, amount and share of the month.

    Shows how the synonym groups (Withdrawal, Deposit, Debit, Credit,
    Transfer) and the other types move over time.  Facts are rolled up per
    day and type before the broadcast calendar join.
    """
    per_day = wh.fact_transactions.groupBy("DateKey", "TransactionType").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Amount").alias("amount")
    )
    calendar = wh.dim_date.select("DateKey", "Year", "Month")
    monthly = (
        per_day.join(F.broadcast(calendar), "DateKey", "inner")
        .groupBy("Year", "Month", "TransactionType")
        .agg(F.sum("n").alias("transaction_count"), _money_sum("amount", "total_amount"))
    )
    return share_of_total(monthly, "transaction_count", "share_of_month", ("Year", "Month"))


def dormant_accounts(wh: Warehouse, months: int = 6) -> DataFrame:
    """Active accounts with no in-calendar transaction in the last ``months``.

    The reference date is the latest in-calendar transaction date; an
    Active account whose last transaction is before that date minus
    ``months`` months, or that never transacted, is dormant.
    ``last_transaction_date`` is NULL for accounts that never transacted.
    """
    per_account = in_calendar(wh, wh.fact_transactions).groupBy("AccountKey").agg(F.max("DateKey").alias("last_key"))
    reference = date_from_key(per_account.select(F.max("last_key")).scalar())
    cutoff = F.add_months(reference, -months)
    active = wh.dim_account.filter(_active()).select("AccountKey", "account_id", "CustomerKey", "BranchKey")
    joined = active.join(per_account, "AccountKey", "left").withColumn("last_transaction_date", date_from_key("last_key"))
    dormant = F.col("last_key").isNull() | F.coalesce(F.col("last_transaction_date") < cutoff, F.lit(False))
    return joined.filter(dormant).select("AccountKey", "account_id", "CustomerKey", "BranchKey", "last_transaction_date")


def loan_maturity_profile(wh: Warehouse) -> DataFrame:
    """Active loans by year of maturity and loan type: count and amount.

    Reads the clean loans, so loans without a start date count; loans
    without a parsed end date have no maturity year and are left out.
    """
    loans = wh.silver("loans").filter(_active("loan_status") & F.col("loan_end_date").isNotNull())
    return (
        loans.groupBy(F.year("loan_end_date").alias("maturity_year"), "loan_type")
        .agg(F.count(F.lit(1)).alias("loan_count"), _money_sum("loan_amount", "total_loan_amount"))
        .orderBy("maturity_year", "loan_type")
    )
