"""Silver jobs: raw text extracts to typed, deduplicated clean tables.

Shared rules for every entity:

* KEY: ids become ``upper(trim(id))``; a NULL or blank key is not loaded but
  returned as a quarantine of raw rows.
* DEDUP: one row per key; the survivor is the smallest row when the other
  raw columns are compared in column order as binary text, NULLs last, so
  the result does not depend on input order or partitioning.
* DATE, NUMBER, PROPER: see :mod:`ledgerlake.functions`.
* CONFORM: case variants of grouped text take one spelling
  (:func:`ledgerlake.operators.conform_case`).

Each ``clean_*`` function maps raw columns to clean columns row by row and is
shared by the silver jobs, the drop-file merge and the schema validation.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import (
    blank_to_null,
    compact_postcode,
    email_is_valid,
    normalize_key,
    parse_date,
    parse_decimal,
    parse_int,
    proper_case,
    trim_spaces,
    upper_trim,
)
from ledgerlake.operators import conform_case, dedup_stored, flag_exists, survivor_order
from ledgerlake.schemas import CONFORMED_COLUMNS, KEYS, RAW_COLUMNS
from ledgerlake.sources.sinks import materialize


class CleanResult(NamedTuple):
    """A clean table and the raw rows quarantined for a NULL or blank key."""

    table: DataFrame
    quarantine: DataFrame


# Spellings of the five standard transaction types, by upper-cased text.
TRANSACTION_TYPE_SYNONYMS = {
    "WDRL": "Withdrawal",
    "WITHDRAWAL": "Withdrawal",
    "DEP": "Deposit",
    "DEPOSIT": "Deposit",
    "DBT": "Debit",
    "DEBIT": "Debit",
    "CR": "Credit",
    "CREDIT": "Credit",
    "TRF": "Transfer",
    "TRANSFER": "Transfer",
}


def standard_transaction_type(c: str | Column) -> Column:
    """Map abbreviations and full names to one spelling; others PROPER."""
    col = F.col(c) if isinstance(c, str) else c
    u = F.upper(F.trim(col))
    expr = None
    for raw, std in TRANSACTION_TYPE_SYNONYMS.items():
        expr = F.when(u == raw, F.lit(std)) if expr is None else expr.when(u == raw, F.lit(std))
    return expr.otherwise(proper_case(col))


def _extra(raw: DataFrame, entity: str) -> list[str]:
    """Columns beside those of the extract, which cleaning passes on."""
    return [c for c in raw.columns if c not in RAW_COLUMNS[entity]]


def _loaded(loaded_at: str | None) -> Column:
    return F.lit(loaded_at).cast("timestamp_ntz").alias("dwh_create_date")


def clean_branches(raw: DataFrame, loaded_at: str) -> DataFrame:
    return raw.select(
        normalize_key("branch_id").alias("branch_id"),
        trim_spaces("branch_name").alias("branch_name"),
        upper_trim("city").alias("city"),
        trim_spaces("region").alias("region"),
        parse_date("opening_date").alias("opening_date"),
        _loaded(loaded_at),
    )


def clean_customers(raw: DataFrame, loaded_at: str) -> DataFrame:
    return raw.select(
        normalize_key("customer_id").alias("customer_id"),
        proper_case("first_name").alias("first_name"),
        proper_case("last_name").alias("last_name"),
        trim_spaces("gender").alias("gender"),
        parse_date("date_of_birth").alias("date_of_birth"),
        blank_to_null("email").alias("email"),
        email_is_valid("email").alias("is_email_valid"),
        trim_spaces("phone_number").alias("phone_number"),
        trim_spaces("address").alias("address"),
        upper_trim("city").alias("city"),
        compact_postcode("postcode").alias("postcode"),
        parse_date("customer_since").alias("customer_since"),
        trim_spaces("employment_status").alias("employment_status"),
        parse_decimal("annual_income").alias("annual_income"),
        _loaded(loaded_at),
        *_extra(raw, "customers"),
    )


def clean_accounts(raw: DataFrame, loaded_at: str) -> DataFrame:
    return raw.select(
        normalize_key("account_id").alias("account_id"),
        normalize_key("customer_id").alias("customer_id"),
        trim_spaces("account_type").alias("account_type"),
        normalize_key("branch_id").alias("branch_id"),
        parse_date("open_date").alias("open_date"),
        trim_spaces("account_status").alias("account_status"),
        parse_decimal("current_balance").alias("current_balance"),
        _loaded(loaded_at),
        *_extra(raw, "accounts"),
    )


def clean_transactions(raw: DataFrame, loaded_at: str | None) -> DataFrame:
    """Transaction columns without the account flag (added against accounts)."""
    cols = [
        normalize_key("transaction_id").alias("transaction_id"),
        normalize_key("account_id").alias("account_id"),
        parse_date("transaction_date").alias("transaction_date"),
        standard_transaction_type("transaction_type").alias("transaction_type"),
        parse_decimal("amount").alias("amount"),
        trim_spaces("merchant_name").alias("merchant_name"),
        trim_spaces("transaction_channel").alias("transaction_channel"),
    ]
    if loaded_at is not None:
        cols.append(_loaded(loaded_at))
    return raw.select(*cols, *_extra(raw, "transactions"))


def clean_loans(raw: DataFrame, loaded_at: str) -> DataFrame:
    rate = parse_decimal("interest_rate", 5, 2)
    return raw.select(
        normalize_key("loan_id").alias("loan_id"),
        normalize_key("customer_id").alias("customer_id"),
        proper_case("loan_type").alias("loan_type"),
        parse_decimal("loan_amount").alias("loan_amount"),
        rate.alias("interest_rate"),
        F.coalesce(rate.between(0, 100), F.lit(False)).alias("is_interest_rate_valid"),
        parse_date("loan_start_date").alias("loan_start_date"),
        parse_date("loan_end_date").alias("loan_end_date"),
        trim_spaces("loan_status").alias("loan_status"),
        _loaded(loaded_at),
    )


def clean_complaints(raw: DataFrame, loaded_at: str) -> DataFrame:
    days = parse_int("resolution_days")
    return raw.select(
        normalize_key("complaint_id").alias("complaint_id"),
        normalize_key("customer_id").alias("customer_id"),
        parse_date("complaint_date").alias("complaint_date"),
        F.coalesce(blank_to_null("complaint_category"), F.lit("Uncategorized")).alias("complaint_category"),
        trim_spaces("complaint_status").alias("complaint_status"),
        days.alias("resolution_days"),
        F.coalesce(days >= 0, F.lit(False)).alias("is_resolution_days_valid"),
        normalize_key("branch_id").alias("branch_id"),
        _loaded(loaded_at),
    )


CLEANERS = {
    "branches": clean_branches,
    "customers": clean_customers,
    "accounts": clean_accounts,
    "transactions": clean_transactions,
    "loans": clean_loans,
    "complaints": clean_complaints,
}


def quarantine_rows(raw: DataFrame, entity: str) -> DataFrame:
    """Raw rows whose key is NULL or blank after trimming."""
    return raw.filter(normalize_key(KEYS[entity]).isNull())


def dedup_raw(raw: DataFrame, entity: str) -> DataFrame:
    """Raw survivors, one per normalised key, NULL and blank keys removed."""
    key = KEYS[entity]
    others = [c for c in RAW_COLUMNS[entity] if c != key]
    keyed = raw.withColumn("_key", normalize_key(key)).filter(F.col("_key").isNotNull())
    return dedup_stored(keyed, "_key", survivor_order(others)).drop("_key")


def prepare(raw: DataFrame, entity: str, loaded_at: str) -> DataFrame:
    """Deduplicated, cleaned rows of ``entity`` before flags and CONFORM."""
    return CLEANERS[entity](dedup_raw(raw, entity), loaded_at)


def finish(prepared: DataFrame, entity: str, accounts: DataFrame | None = None) -> DataFrame:
    """Add the account flag (transactions) and conform grouped text columns.

    ``prepared`` should be stored: the flag and each spelling map read it
    again, and a stored copy turns those reads into column-pruned scans.
    """
    clean = prepared
    if entity == "transactions":
        if accounts is None:
            raise ValueError("silver transactions need the clean accounts")
        order = clean.columns
        clean = flag_exists(clean, accounts, "account_id", "is_valid_account", source=prepared)
        clean = clean.select(*order[:-1], "is_valid_account", "dwh_create_date")
    return conform_case(clean, CONFORMED_COLUMNS[entity], source=prepared)


def silver_table(
    raw: DataFrame,
    entity: str,
    loaded_at: str,
    accounts: DataFrame | None = None,
    stage_path: str | None = None,
) -> CleanResult:
    """Clean one entity: dedup, clean columns, flags, conform.

    With ``stage_path`` the deduplicated rows are written there once before
    the flag and CONFORM joins read them.
    """
    prepared = prepare(raw, entity, loaded_at)
    if stage_path is not None:
        prepared = materialize(prepared, stage_path)
    return CleanResult(finish(prepared, entity, accounts), quarantine_rows(raw, entity))


def silver_branches(raw: DataFrame, loaded_at: str) -> CleanResult:
    return silver_table(raw, "branches", loaded_at)


def silver_customers(raw: DataFrame, loaded_at: str) -> CleanResult:
    return silver_table(raw, "customers", loaded_at)


def silver_accounts(raw: DataFrame, loaded_at: str) -> CleanResult:
    return silver_table(raw, "accounts", loaded_at)


def silver_transactions(raw: DataFrame, accounts: DataFrame, loaded_at: str) -> CleanResult:
    return silver_table(raw, "transactions", loaded_at, accounts)


def silver_loans(raw: DataFrame, loaded_at: str) -> CleanResult:
    return silver_table(raw, "loans", loaded_at)


def silver_complaints(raw: DataFrame, loaded_at: str) -> CleanResult:
    return silver_table(raw, "complaints", loaded_at)
