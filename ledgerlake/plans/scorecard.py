"""Reports that bring several reports together: regional figures, real persons, restated months."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import date_key
from ledgerlake.plans import marts, profiling
from ledgerlake.plans.drops import flagged_records
from ledgerlake.plans.questions import customer_regions
from ledgerlake.plans.warehouse import Warehouse

_MONEY = "decimal(28,2)"


def regional_kpi_scorecard(wh: Warehouse) -> DataFrame:
    """Key figures per region, and for the whole bank in the row with ``is_total``.

    Accounts, their transactions and complaints fall under their branch's
    region, loans under their customer's; what has no region falls under NULL.
    Facts are summed per key before they meet a dimension.  One rollup then
    gives regions and total, so a customer who is active in two regions counts
    once in the total.  Without any account, loan or complaint there are no rows.
    """
    count = F.count(F.lit(1))
    regions = wh.dim_branch.select("BranchKey", "region")
    by_region = lambda df: df.join(regions, "BranchKey", "left").drop("BranchKey")
    accounts = wh.dim_account.select("AccountKey", "BranchKey", "CustomerKey", "account_status")
    active = accounts.filter((F.lower("account_status") == "active") & F.col("CustomerKey").isNotNull())
    balances = wh.silver("accounts").groupBy("branch_id").agg(F.sum("current_balance").alias("balance"))
    per_account = wh.fact_transactions.groupBy("AccountKey").agg(count.alias("transactions"), F.sum("Amount").alias("transaction_amount"))
    loans = wh.fact_loans.join(wh.dim_loan.select("LoanKey", (F.lower("loan_status") == "defaulted").alias("defaulted")), "LoanKey", "left")
    per_customer = loans.groupBy("CustomerKey").agg(count.alias("loans"), F.count_if("defaulted").alias("defaults"), F.sum("LoanAmount").alias("loan_amount"))
    parts = [
        by_region(active.select("BranchKey", F.col("CustomerKey").alias("customer")).distinct()).distinct(),
        balances.join(wh.dim_branch.select("branch_id", "region"), "branch_id", "left").drop("branch_id"),
        by_region(
            per_account.join(accounts.select("AccountKey", "BranchKey"), "AccountKey", "left").groupBy("BranchKey")
            .agg(F.sum("transactions").alias("transactions"), F.sum("transaction_amount").alias("transaction_amount"))
        ),
        per_customer.join(customer_regions(wh), "CustomerKey", "left").drop("CustomerKey"),
        by_region(wh.fact_complaints.groupBy("BranchKey").agg(
            count.alias("complaints"), F.sum("ResolutionDays").alias("days"), F.count("ResolutionDays").alias("resolved")
        )),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    number = lambda c, name: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name)
    money = lambda c, name: F.coalesce(F.sum(c), F.lit(0)).cast(_MONEY).alias(name)
    ratio = lambda a, b: F.try_divide(F.sum(a).cast("double"), F.sum(b))
    return rows.rollup("region").agg(
        (F.grouping("region") == 1).alias("is_total"),
        F.count_distinct("customer").alias("active_customers"),
        money("balance", "total_balance"),
        number("transactions", "total_transactions"), money("transaction_amount", "total_transaction_amount"),
        number("loans", "total_loans"), money("loan_amount", "total_loan_amount"), ratio("defaults", "loans").alias("default_rate"),
        number("complaints", "total_complaints"), ratio("days", "resolved").alias("avg_resolution_days"),
    )


def single_customer_view(wh: Warehouse) -> DataFrame:
    """One row per real person: ids registered with one email address, and what they hold together.

    A person is named by their smallest id and described by that customer's row.
    """
    totals = {
        "total_accounts": "bigint", "total_balance": _MONEY, "total_transactions": "bigint", "total_transaction_amount": _MONEY,
        "total_loans": "bigint", "total_loan_amount": _MONEY, "total_complaints": "bigint",
    }
    described = ("first_name", "last_name", "date_of_birth")
    births = wh.dim_customer.select("CustomerKey", "date_of_birth")
    persons = profiling.customer_identity_clusters(wh).select("customer_id", "cluster_id")
    members = marts.customer_summary(wh).join(births, "CustomerKey").join(persons, "customer_id", "left")
    return members.groupBy(F.coalesce("cluster_id", "customer_id").alias("person_id")).agg(
        F.sort_array(F.collect_list("customer_id")).alias("customer_ids"), F.count(F.lit(1)).alias("customer_count"),
        *[F.min_by(c, "customer_id").alias(c) for c in described],
        *[F.sum(c).cast(kind).alias(c) for c, kind in totals.items()],
    )


def _month(counted: Column, amount: Column, **flags: Column) -> Column:
    """What a transaction adds to the month of ``counted``, its date."""
    return F.when(counted.isNotNull(), F.struct(
        F.year(counted).alias("Year"), F.month(counted).alias("Month"), amount.alias("amount"), *[flag.alias(name) for name, flag in flags.items()]
    ))


def monthly_restatement(wh: Warehouse, lines: DataFrame, stage_path: str | None = None) -> DataFrame:
    """How drop-file records restate each month's transaction count and amount.

    Only transactions with a drop record can differ.  So the months before are
    summed from the stored table as it is, and the differences, which stem from
    those records alone, are added to them.
    """
    first, last = wh.dim_date.agg(F.min("DateKey"), F.max("DateKey")).first()
    counts = lambda date, valid: F.when(valid & date_key(date).between(first, last), F.col(date))
    base = wh.silver("transactions").select("transaction_id", "amount", counts("transaction_date", F.col("is_valid_account")).alias("date"))
    drops = flagged_records(lines, wh.silver("accounts"), stage_path).select(
        "transaction_id", F.col("amount").alias("new_amount"), counts("transaction_date", F.col("is_valid_account")).alias("new_date")
    )
    pairs = drops.join(base, "transaction_id", "left")
    same_month = F.coalesce(F.trunc("date", "month") == F.trunc("new_date", "month"), F.lit(False))
    changed = same_month & ~F.col("amount").eqNullSafe(F.col("new_amount"))
    sides = F.array_compact(F.array(
        _month(F.col("date"), -F.col("amount"), removed=~same_month, added=F.lit(False), changed=F.lit(False)),
        _month(F.col("new_date"), F.col("new_amount"), removed=F.lit(False), added=~same_month, changed=changed),
    ))
    moved = pairs.select(F.explode(sides).alias("s")).groupBy("s.Year", "s.Month").agg(
        F.sum("s.amount").alias("moved_amount"), *[F.count_if(f"s.{c}").alias(f"{c}_transactions") for c in ("added", "removed", "changed")]
    )
    before = base.filter("date IS NOT NULL").groupBy(F.year("date").alias("Year"), F.month("date").alias("Month")).agg(
        F.count(F.lit(1)).alias("transactions_before"), F.sum("amount").alias("amount_before")
    )
    number = lambda c: F.coalesce(c, F.lit(0))
    return before.join(moved, ["Year", "Month"], "full").select(
        "Year", "Month", number("transactions_before").alias("transactions_before"), number("amount_before").cast(_MONEY).alias("amount_before"),
        *[number(f"{c}_transactions").alias(f"{c}_transactions") for c in ("added", "removed", "changed")],
        (number("transactions_before") + number("added_transactions") - number("removed_transactions")).alias("transactions_after"),
        (number("amount_before") + number("moved_amount")).cast(_MONEY).alias("amount_after"),
    )
