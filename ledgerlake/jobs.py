"""Runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder holding the raw extracts as Parquet files named
``bank_<entity>.parquet`` (and ``extract_lines.parquet`` for drop files).
Reports share one stored warehouse per session and source folder, built on
first use under ``spark.checkpoint.dir``; see
:func:`ledgerlake.plans.warehouse.session_warehouse`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans import deliveries, drops, marts, models, profiling, quality, questions, refresh, scorecard
from ledgerlake.plans.warehouse import session_warehouse
from ledgerlake.schemas import ENTITIES
from ledgerlake.sources import drop_lines
from ledgerlake.sources.extracts import read_extract
from ledgerlake.sources.sinks import materialize, scratch_root
from ledgerlake.streaming import drops as stream_drops


def _wh(spark: SparkSession, source_dir: str):
    return session_warehouse(spark, source_dir)


# -- silver and gold tables ------------------------------------------------
def _clean(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """The clean table; rows without a key are stored under ``quarantine`` beside it."""
    wh = _wh(spark, source_dir)
    wh.quarantine(entity).write.mode("overwrite").parquet(f"{wh.root}/quarantine/{entity}")
    return wh.silver(entity)


def silver_branches(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean(spark, source_dir, "branches")


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean(spark, source_dir, "customers")


def silver_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean(spark, source_dir, "accounts")


def silver_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean(spark, source_dir, "transactions")


def silver_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean(spark, source_dir, "loans")


def silver_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean(spark, source_dir, "complaints")


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_customer


def dim_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_branch


def dim_account(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_account


def dim_loan(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_loan


def fact_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).gold("FactTransactions")


def fact_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).fact_loans


def fact_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).fact_complaints


# -- marts ------------------------------------------------------------------
def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.customer_summary(_wh(spark, source_dir))


def customer_summary_as_reported(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.customer_summary(_wh(spark, source_dir), as_reported=True)


def branch_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.branch_performance(_wh(spark, source_dir))


def branch_performance_as_reported(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.branch_performance(_wh(spark, source_dir), as_reported=True)


def loan_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.loan_performance(_wh(spark, source_dir))


def complaint_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.complaint_analysis(_wh(spark, source_dir))


# -- business questions -----------------------------------------------------
def active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.active_customers(_wh(spark, source_dir))


def volume_by_age_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.volume_by_age_group(_wh(spark, source_dir))


def balance_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.balance_by_segment(_wh(spark, source_dir))


def retention_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.retention_rate(_wh(spark, source_dir))


def retention_rate_as_reported(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.retention_rate(_wh(spark, source_dir), as_reported=True)


def churn_risk_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.churn_risk_customers(_wh(spark, source_dir))


def branch_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.branch_volume(_wh(spark, source_dir))


def monthly_transaction_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.monthly_transaction_trend(_wh(spark, source_dir))


def channel_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.channel_usage(_wh(spark, source_dir))


def avg_transaction_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.avg_transaction_by_region(_wh(spark, source_dir))


def top_merchants(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.top_merchants(_wh(spark, source_dir))


def loan_revenue_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.loan_revenue_by_type(_wh(spark, source_dir))


def avg_loan_size(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.avg_loan_size(_wh(spark, source_dir))


def avg_loan_size_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.avg_loan_size_by_type(_wh(spark, source_dir))


def loan_uptake_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.loan_uptake_by_region(_wh(spark, source_dir))


def loan_statuses(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.loan_statuses(_wh(spark, source_dir))


def loan_status_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.loan_status_mix(_wh(spark, source_dir))


def default_rate_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.default_rate_by_type(_wh(spark, source_dir))


def complaints_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.complaints_by_branch(_wh(spark, source_dir))


def complaint_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.complaint_categories(_wh(spark, source_dir))


def avg_resolution_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.avg_resolution_time(_wh(spark, source_dir))


def resolution_time_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.resolution_time_by_category(_wh(spark, source_dir))


def complaint_rate_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.complaint_rate_by_region(_wh(spark, source_dir))


def complaints_vs_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.complaints_vs_churn(_wh(spark, source_dir))


# -- data quality and assertions ---------------------------------------------
def dq_duplicate_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_duplicate_customers(_wh(spark, source_dir))


def dq_email_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_email_quality(_wh(spark, source_dir))


def dq_transaction_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_transaction_quality(_wh(spark, source_dir))


def dq_account_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_account_reconciliation(_wh(spark, source_dir))


def dq_orphan_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_orphan_accounts(_wh(spark, source_dir))


def dq_invalid_interest_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_invalid_interest_rates(_wh(spark, source_dir))


def dq_invalid_resolution_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_invalid_resolution_days(_wh(spark, source_dir))


def dq_layer_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dq_layer_row_counts(_wh(spark, source_dir))


def assertion_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the report of all ten checks and return it; raises after storing it when a check failed."""
    report = f"{scratch_root(spark)}/reports/assertions"
    quality.run_assertion_suite(_wh(spark, source_dir), report)
    return spark.read.parquet(report)


# -- profiling and statistics ------------------------------------------------
def duplicate_key_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.duplicate_key_listing(_wh(spark, source_dir))


def conflicting_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.conflicting_duplicates(_wh(spark, source_dir))


def date_shape_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.date_shape_profile(_wh(spark, source_dir))


def unparsed_value_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.unparsed_value_report(_wh(spark, source_dir))


def category_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.category_spelling_variants(_wh(spark, source_dir))


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.referential_integrity_report(_wh(spark, source_dir))


def transactions_outside_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.transactions_outside_calendar(_wh(spark, source_dir))


def branch_alias_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.branch_alias_groups(_wh(spark, source_dir))


def customer_monthly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.customer_monthly_activity(_wh(spark, source_dir))


def channel_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.channel_share_by_month(_wh(spark, source_dir))


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.approx_distinct_customers_by_month(_wh(spark, source_dir))


def transaction_amount_quantiles_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.transaction_amount_quantiles_by_channel(_wh(spark, source_dir))


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.customer_identity_clusters(_wh(spark, source_dir))


def validate_clean_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.validate_clean_tables(_wh(spark, source_dir))


# -- drop files ---------------------------------------------------------------
def parse_drop_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed records; lines that are none are stored under ``quarantine/drop_lines``."""
    root = scratch_root(spark)
    parsed = drop_lines.parse_drop_lines(drop_lines.read_lines(spark, source_dir), f"{root}/parsed")
    parsed.quarantine.write.parquet(f"{root}/quarantine/drop_lines")
    return parsed.records


def drop_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return drops.drop_file_audit(drop_lines.read_lines(spark, source_dir), f"{scratch_root(spark)}/parsed")


def merge_transaction_drops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the drops into the clean transactions and store the result."""
    wh = _wh(spark, source_dir)
    root = scratch_root(spark)
    result = drops.merge_transaction_drops(
        wh.silver("transactions"), drop_lines.read_lines(spark, source_dir), wh.silver("accounts"), wh.loaded_at,
        stage_path=f"{root}/stage",
    )
    result.bad_lines.write.parquet(f"{root}/quarantine/drop_lines")
    result.null_keys.write.parquet(f"{root}/quarantine/drop_null_keys")
    return materialize(result.table, f"{root}/silver/transactions")


# -- layer refresh ------------------------------------------------------------
def load_bronze_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.load_bronze(spark, source_dir, scratch_root(spark))


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the clean tables from the raw extracts into a fresh folder."""
    bronze = {e: read_extract(spark, source_dir, e) for e in ENTITIES}
    return refresh.load_silver(spark, scratch_root(spark), bronze=bronze)


def load_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the star schema from the session's clean tables into a fresh folder."""
    wh = _wh(spark, source_dir)
    return refresh.load_gold(spark, scratch_root(spark), silver={e: wh.silver(e) for e in ENTITIES})


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.refresh_warehouse(spark, source_dir, scratch_root(spark))


# -- streaming ----------------------------------------------------------------
def streaming_drop_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the drop lines not read before in this session, then read the current versions."""
    sink = stream_drops.run_drop_ingest(spark, source_dir, f"{_wh(spark, source_dir).root}/drop_stream")
    return stream_drops.current_transactions(spark, sink)


def streaming_daily_channel_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the drop lines not read before in this session, then total what arrived on time."""
    sink = stream_drops.run_drop_ingest(spark, source_dir, f"{_wh(spark, source_dir).root}/drop_stream")
    return stream_drops.daily_channel_totals(spark, sink)


# -- models -------------------------------------------------------------------
def loan_default_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.loan_default_scoring(_wh(spark, source_dir)).scored


def customer_churn_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.customer_churn_propensity(_wh(spark, source_dir)).scored


# -- further reports ----------------------------------------------------------
def transaction_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.transaction_type_mix(_wh(spark, source_dir))


def dormant_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.dormant_accounts(_wh(spark, source_dir))


def loan_maturity_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return questions.loan_maturity_profile(_wh(spark, source_dir))


# -- dated deliveries ---------------------------------------------------------
def apply_extract_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all deliveries to the session's stored tables; those applied before are skipped."""
    raw = {entity: deliveries.read_deliveries(spark, source_dir, entity) for entity in deliveries.SOURCES}
    return deliveries.apply_extract_deliveries(raw, f"{_wh(spark, source_dir).root}/deliveries")


def customer_attribute_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record what changed in deliveries not seen before, then read the whole history."""
    raw = deliveries.read_deliveries(spark, source_dir, "customers")
    return deliveries.record_attribute_history(raw, f"{_wh(spark, source_dir).root}/deliveries")


def dim_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = deliveries.read_deliveries(spark, source_dir, "customers")
    return deliveries.customer_versions(deliveries.clean_deliveries(raw, "customers"), deliveries.delivery_days(raw))


def branch_balance_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = deliveries.read_deliveries(spark, source_dir, "accounts")
    return deliveries.balance_movement(deliveries.clean_deliveries(raw, "accounts"), deliveries.delivery_days(raw))


# -- reports over several reports ---------------------------------------------
def regional_kpi_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return scorecard.regional_kpi_scorecard(_wh(spark, source_dir))


def single_customer_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return scorecard.single_customer_view(_wh(spark, source_dir))


def monthly_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = drop_lines.read_lines(spark, source_dir)
    return scorecard.monthly_restatement(_wh(spark, source_dir), lines, f"{scratch_root(spark)}/latest")


def enforce_text_widths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the clean tables strictly into a fresh folder and return the list of values that are too long."""
    root = scratch_root(spark)
    try:
        refresh.load_silver(spark, root, bronze={e: read_extract(spark, source_dir, e) for e in ENTITIES}, strict_widths=True)
    except refresh.TextWidthError:
        pass  # The list says which tables were refused and why.
    return spark.read.parquet(f"{root}/reports/text_widths")
