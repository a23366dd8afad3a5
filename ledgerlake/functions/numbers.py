"""Numeric parsing of text columns.

Only plain decimal text is accepted: an optional sign, digits, and an
optional point followed by digits.  Thousands separators, currency signs,
exponents, percent signs and blanks give NULL, as does a value too large for
the target type.  Rounding to the target scale is half away from zero, which
is what Spark's string-to-decimal cast does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted as numbers (after trimming spaces).
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Text to ``decimal(precision, scale)``; anything else is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(f"decimal({precision},{scale})"))


def parse_int(c: str | Column) -> Column:
    """Text of an optional sign and digits to ``int``; ``'12.0'`` is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))
