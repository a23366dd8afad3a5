"""Risk scores learned from the warehouse with Spark ML.

Features are built with joins and pre-aggregated rollups over the star
schema; training and scoring run as distributed Spark ML stages (logistic
regression fitted by L-BFGS over ``treeAggregate``), so nothing is pulled to
the driver except the fitted coefficients.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import date_from_key
from ledgerlake.plans.questions import in_calendar
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.sources.sinks import materialize, scratch_root


class ScoredModel(NamedTuple):
    """A fitted pipeline, its training rows and the scored rows."""

    model: PipelineModel
    training: DataFrame
    scored: DataFrame


def _pipeline(numeric: list[str], categorical: list[str]) -> Pipeline:
    stages = []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep"))
        encoded.append(f"{c}_vec")
    stages.append(VectorAssembler(inputCols=numeric, outputCol="numeric_raw"))
    stages.append(StandardScaler(inputCol="numeric_raw", outputCol="numeric_scaled", withMean=True, withStd=True))
    stages.append(VectorAssembler(inputCols=["numeric_scaled", *encoded], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01))
    return Pipeline(stages=stages)


def _with_missing_flags(df: DataFrame, cols: list[str]) -> tuple[DataFrame, list[str]]:
    """Fill NULL numeric features with 0 and add a 0/1 missing flag for each."""
    out, names = df, []
    for c in cols:
        out = out.withColumn(f"{c}_missing", F.col(c).isNull().cast("double")).withColumn(
            c, F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        )
        names += [c, f"{c}_missing"]
    return out, names


def _category(c: str) -> Column:
    """Lower-cased category with blank and NULL as ``unknown``."""
    return F.coalesce(F.nullif(F.lower(F.trim(c)), F.lit("")), F.lit("unknown"))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written once: fitting reads its rows several times."""
    return materialize(df, scratch_root(df.sparkSession))


def _probability(df: DataFrame) -> DataFrame:
    return df.withColumn("_p", vector_to_array("probability")[1])


# -- loan default -------------------------------------------------------------
def loan_features(wh: Warehouse) -> DataFrame:
    """One row per clean loan with borrower and account features."""
    loans = wh.silver("loans").select(
        "loan_id", "customer_id", "loan_type", "loan_amount", "loan_status",
        F.when(F.col("is_interest_rate_valid"), F.col("interest_rate")).alias("interest_rate"),
        F.months_between("loan_end_date", "loan_start_date").alias("term_months"),
    )
    customers = wh.dim_customer.select("CustomerKey", "customer_id", "age", "annual_income", "employment_status")
    balances = wh.silver("accounts").select("account_id", "current_balance")
    holdings = (
        wh.dim_account.filter(F.col("CustomerKey").isNotNull())
        .select("CustomerKey", "account_id")
        .join(balances, "account_id", "left")
        .groupBy("CustomerKey")
        .agg(F.count(F.lit(1)).alias("accounts"), F.sum("current_balance").alias("balance"))
    )
    activity = (
        wh.fact_transactions.filter(F.col("CustomerKey").isNotNull())
        .groupBy("CustomerKey")
        .agg(F.count(F.lit(1)).alias("transactions"), F.avg("Amount").alias("avg_amount"))
    )
    profile = customers.join(holdings, "CustomerKey", "left").join(activity, "CustomerKey", "left")
    return loans.join(profile, "customer_id", "left").withColumn("log_amount", F.log1p(F.greatest(F.col("loan_amount"), F.lit(0))))


LOAN_NUMERIC = ["log_amount", "interest_rate", "term_months", "age", "annual_income", "accounts", "balance", "transactions", "avg_amount"]


def loan_default_scoring(wh: Warehouse) -> ScoredModel:
    """Fit default on closed loans (Paid Off or Defaulted); score Active loans."""
    features, numeric = _with_missing_flags(loan_features(wh), LOAN_NUMERIC)
    status = F.lower(F.col("loan_status"))
    features = _stored(features.withColumns({f"{c}_cat": _category(c) for c in ("loan_type", "employment_status")}))
    closed = features.filter(status.isin("defaulted", "paid off")).withColumn("label", (status == "defaulted").cast("double"))
    model = _pipeline(numeric, ["loan_type_cat", "employment_status_cat"]).fit(closed)
    active = features.filter(status == "active")
    scored = _probability(model.transform(active)).select(
        "loan_id", "customer_id", "loan_type", "loan_amount", "interest_rate", F.col("_p").alias("default_probability")
    )
    return ScoredModel(model, closed, scored)


# -- customer churn -----------------------------------------------------------
def customer_snapshot(wh: Warehouse, facts: DataFrame, as_of, window_months: int) -> DataFrame:
    """Behaviour of every customer up to ``as_of`` (a date Column)."""
    dated = facts.filter(F.col("CustomerKey").isNotNull()).withColumn("_d", date_from_key("DateKey")).filter(F.col("_d") <= as_of)
    recent_from = F.add_months(as_of, -window_months)
    behaviour = dated.groupBy("CustomerKey").agg(
        F.max("_d").alias("last_date"),
        F.count(F.lit(1)).alias("lifetime_transactions"),
        F.count_if(F.col("_d") > recent_from).alias("recent_transactions"),
        F.sum(F.when(F.col("_d") > recent_from, F.col("Amount"))).alias("recent_amount"),
    )
    complaints = (
        wh.fact_complaints.filter(F.col("CustomerKey").isNotNull())
        .withColumn("_d", date_from_key("DateKey"))
        .filter(F.col("_d") <= as_of)
        .groupBy("CustomerKey")
        .agg(F.count(F.lit(1)).alias("complaints"))
    )
    accounts = wh.dim_account.filter(F.col("CustomerKey").isNotNull()).groupBy("CustomerKey").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(F.lower("account_status") == "active").alias("active_accounts")
    )
    customers = wh.dim_customer.select("CustomerKey", "customer_id", "age", "annual_income", "customer_since")
    return (
        customers.join(behaviour, "CustomerKey", "left")
        .join(complaints, "CustomerKey", "left")
        .join(accounts, "CustomerKey", "left")
        .withColumn("recency_days", F.datediff(as_of, F.col("last_date")))
        .withColumn("tenure_days", F.datediff(as_of, F.col("customer_since")))
    )


CHURN_NUMERIC = [
    "recency_days", "lifetime_transactions", "recent_transactions", "recent_amount",
    "complaints", "accounts", "active_accounts", "age", "annual_income", "tenure_days",
]


def customer_churn_propensity(wh: Warehouse, months: int = 6) -> ScoredModel:
    """Learn six-month inactivity from history; score customers as of the latest date.

    Training rows are customers active before ``reference - months``;
    their label is whether they made no in-calendar transaction in the
    following ``months``.  Current customers are then scored with the same
    features computed at the reference date.
    """
    facts = in_calendar(wh, wh.fact_transactions)
    reference = date_from_key(facts.select(F.max("DateKey")).scalar())
    cutoff = F.add_months(reference, -months)
    past = customer_snapshot(wh, facts, cutoff, months).filter(F.col("last_date").isNotNull())
    later = (
        facts.filter(F.col("CustomerKey").isNotNull())
        .withColumn("_d", date_from_key("DateKey"))
        .filter((F.col("_d") > cutoff) & (F.col("_d") <= reference))
        .select("CustomerKey")
        .distinct()
        .withColumn("_active_after", F.lit(True))
    )
    training = past.join(later, "CustomerKey", "left").withColumn("label", F.col("_active_after").isNull().cast("double"))
    training, numeric = _with_missing_flags(training, CHURN_NUMERIC)
    training = _stored(training)
    model = _pipeline(numeric, []).fit(training)
    current, _ = _with_missing_flags(customer_snapshot(wh, facts, reference, months), CHURN_NUMERIC)
    scored = _probability(model.transform(current)).select(
        "CustomerKey", "customer_id", "recency_days", "recent_transactions", F.col("_p").alias("churn_probability")
    )
    return ScoredModel(model, training, scored)
