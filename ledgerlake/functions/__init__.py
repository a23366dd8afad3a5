"""Column expressions shared by the cleansing and modelling jobs.

Each helper returns a :class:`pyspark.sql.Column` built from Spark built-ins,
so it runs inside whole-stage code generation and never leaves the JVM.
"""

from ledgerlake.functions.dates import (
    DATE_PATTERNS,
    age_at,
    date_from_key,
    date_key,
    date_shape,
    parse_date,
)
from ledgerlake.functions.numbers import parse_decimal, parse_int
from ledgerlake.functions.text import (
    blank_to_null,
    compact_postcode,
    email_is_valid,
    normalize_key,
    proper_case,
    trim_spaces,
    upper_trim,
)

__all__ = [
    "DATE_PATTERNS",
    "age_at",
    "blank_to_null",
    "compact_postcode",
    "date_from_key",
    "date_key",
    "date_shape",
    "email_is_valid",
    "normalize_key",
    "parse_date",
    "parse_decimal",
    "parse_int",
    "proper_case",
    "trim_spaces",
    "upper_trim",
]
