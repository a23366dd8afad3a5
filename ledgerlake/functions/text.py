"""Text cleansing expressions.

``trim`` in Spark strips U+0020 only, which is the rule the warehouse uses:
tabs, carriage returns and non-breaking spaces are data and are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing spaces; a blank value stays blank."""
    return F.trim(_col(c))


def blank_to_null(c: str | Column) -> Column:
    """Trim, then turn an empty string into NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def upper_trim(c: str | Column) -> Column:
    """Trim and upper-case (used for cities)."""
    return F.upper(F.trim(_col(c)))


def normalize_key(c: str | Column) -> Column:
    """Identifier normal form: upper-cased, trimmed, blank as NULL.

    Raw ids arrive padded or lower-cased (`` acc12``); both spellings must
    name the same entity, so every key and foreign key goes through this.
    """
    return F.nullif(F.upper(F.trim(_col(c))), F.lit(""))


def proper_case(c: str | Column) -> Column:
    """Upper-case the first character only and lower-case the rest.

    ``'hOME loan '`` gives ``'Home loan'``; blank gives NULL.  Unlike
    ``initcap`` this does not capitalise every word.
    """
    t = blank_to_null(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def compact_postcode(c: str | Column) -> Column:
    """Upper-case a postcode and remove every space."""
    return F.upper(F.translate(_col(c), " ", ""))


def email_is_valid(raw: str | Column) -> Column:
    """True when the untrimmed value looks like ``x@y.z`` and holds no space.

    The test deliberately runs on the raw value, so a padded but otherwise
    good address is invalid; NULL is invalid.
    """
    c = _col(raw)
    return F.coalesce(c.like("_%@_%._%") & ~c.contains(" "), F.lit(False))
