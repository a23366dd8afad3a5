"""Declared schemas of the raw extracts and text width limits."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

# Raw extract columns in file order; the natural key comes first.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "branches": ("branch_id", "branch_name", "city", "region", "opening_date"),
    "customers": (
        "customer_id", "first_name", "last_name", "gender", "date_of_birth", "email",
        "phone_number", "address", "city", "postcode", "customer_since",
        "employment_status", "annual_income",
    ),
    "accounts": ("account_id", "customer_id", "account_type", "branch_id", "open_date", "account_status", "current_balance"),
    "transactions": (
        "transaction_id", "account_id", "transaction_date", "transaction_type", "amount",
        "merchant_name", "transaction_channel",
    ),
    "loans": (
        "loan_id", "customer_id", "loan_type", "loan_amount", "interest_rate",
        "loan_start_date", "loan_end_date", "loan_status",
    ),
    "complaints": (
        "complaint_id", "customer_id", "complaint_date", "complaint_category",
        "complaint_status", "resolution_days", "branch_id",
    ),
}

# Entities in the order reports list them.
ENTITIES = ("customers", "accounts", "transactions", "loans", "complaints", "branches")

# File name stem of each raw extract.
EXTRACT_NAMES = {e: f"bank_{e}" for e in ENTITIES}

# Natural key of each entity.
KEYS = {e: cols[0] for e, cols in RAW_COLUMNS.items()}

# Raw date columns per entity.
DATE_COLUMNS = {
    "customers": ("date_of_birth", "customer_since"),
    "accounts": ("open_date",),
    "transactions": ("transaction_date",),
    "loans": ("loan_start_date", "loan_end_date"),
    "complaints": ("complaint_date",),
    "branches": ("opening_date",),
}

# Raw numeric columns per entity with their target type.
NUMERIC_COLUMNS = {
    "customers": (("annual_income", "decimal(18,2)"),),
    "accounts": (("current_balance", "decimal(18,2)"),),
    "transactions": (("amount", "decimal(18,2)"),),
    "loans": (("loan_amount", "decimal(18,2)"), ("interest_rate", "decimal(5,2)")),
    "complaints": (("resolution_days", "int"),),
    "branches": (),
}

# Columns whose case variants are merged into one spelling in silver.
CONFORMED_COLUMNS = {
    "branches": ("branch_name", "region"),
    "customers": ("employment_status",),
    "accounts": ("account_status",),
    "transactions": ("merchant_name", "transaction_channel"),
    "loans": ("loan_status",),
    "complaints": ("complaint_category", "complaint_status"),
}

# Declared text widths (characters of the trimmed value) of the clean tables.
ID_WIDTH = 20
STATUS_WIDTH = 20
TEXT_WIDTHS = {
    "first_name": 50, "last_name": 50, "gender": 20, "email": 100, "phone_number": 20,
    "address": 200, "city": 50, "postcode": 20, "employment_status": 50,
    "account_type": 50, "transaction_type": 20, "merchant_name": 100,
    "transaction_channel": 30, "loan_type": 50, "loan_status": 20,
    "complaint_category": 50, "complaint_status": 20, "branch_name": 100, "region": 50,
}
ID_COLUMNS = ("customer_id", "account_id", "transaction_id", "loan_id", "complaint_id", "branch_id")


def raw_schema(entity: str) -> StructType:
    """All-string schema of a raw extract, in file order."""
    return StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS[entity]])
