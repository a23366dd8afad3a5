"""Date parsing and date-derived expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date shapes, tried in this order; the first that yields a real date
# wins.  Month names are English and may be in any case.
DATE_PATTERNS = (
    "yyyy-M-d",
    "d/M/yyyy",
    "d.M.yyyy",
    "d-M-yyyy",
    "d-MMM-yyyy",
    "d MMM yyyy",
    "d MMMM yyyy",
)

# Text shape each pattern can parse.  A pattern is only tried on text of its
# shape: a failed parse costs an exception inside the JVM, which dominates
# the cost of cleaning a column of mixed shapes.
PATTERN_SHAPES = {
    "yyyy-M-d": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$",
    "d/M/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
    "d.M.yyyy": r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$",
    "d-M-yyyy": r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$",
    "d-MMM-yyyy": r"^[0-9]{1,2}-[A-Za-z]{3,4}-[0-9]{4}$",
    "d MMM yyyy": r"^[0-9]{1,2} [A-Za-z]{3,4} [0-9]{4}$",
    "d MMMM yyyy": r"^[0-9]{1,2} [A-Za-z]+ [0-9]{4}$",
}


def _try_pattern(t: Column, pattern: str) -> Column:
    shape = PATTERN_SHAPES.get(pattern)
    parsed = F.try_to_date(t, pattern)
    return parsed if shape is None else F.when(t.rlike(shape), parsed)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, patterns: tuple[str, ...] = DATE_PATTERNS) -> Column:
    """Trimmed text to a date by the first matching pattern, else NULL.

    Times of day, two-digit years, impossible days and words give NULL;
    ``try_to_date`` keeps ANSI mode from raising on them.
    """
    t = F.trim(_col(c))
    return F.coalesce(*[_try_pattern(t, p) for p in patterns])


def date_shape(c: str | Column, patterns: tuple[str, ...] = DATE_PATTERNS) -> Column:
    """Name of the first pattern that parses the value.

    ``'missing'`` for NULL or blank, ``'unparsed'`` when no pattern applies.
    """
    t = F.trim(_col(c))
    expr = F.when(t.isNull() | (t == ""), F.lit("missing"))
    for p in patterns:
        expr = expr.when(_try_pattern(t, p).isNotNull(), F.lit(p))
    return expr.otherwise(F.lit("unparsed"))


def date_key(c: str | Column) -> Column:
    """Integer ``yyyyMMdd`` of a date, computed without a calendar lookup."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(c: str | Column) -> Column:
    """The date an integer ``yyyyMMdd`` key encodes."""
    k = _col(c)
    return F.make_date(
        (k / 10000).cast("int"),
        ((k / 100).cast("int") % 100).cast("int"),
        (k % 100).cast("int"),
    )


def age_at(dob: str | Column, as_of: str | Column) -> Column:
    """Completed years between a birth date and ``as_of``.

    The year difference, less one when this year's birthday is still ahead;
    ``add_months`` maps 29 February to 28 February in common years.  A future
    birth date gives a negative age and NULL gives NULL.
    """
    b, a = _col(dob), _col(as_of)
    years = F.year(a) - F.year(b)
    return (years - (F.add_months(b, years * 12) > a).cast("int")).cast("int")
