"""Table-level cleansing operators.

Each takes a DataFrame and column names and returns a DataFrame with those
columns rewritten in one projection, so they compose with
``DataFrame.transform`` and stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import (
    DATE_PATTERNS,
    age_at,
    blank_to_null,
    compact_postcode,
    date_key,
    email_is_valid,
    parse_date,
    parse_decimal,
    parse_int,
    proper_case,
    trim_spaces,
    upper_trim,
)


def trim_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip leading and trailing spaces; blank stays blank."""
    return df.withColumns({c: trim_spaces(c) for c in cols})


def upper_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Trim and upper-case."""
    return df.withColumns({c: upper_trim(c) for c in cols})


def normalize_postcodes(df: DataFrame, col: str) -> DataFrame:
    """Upper-case and remove every space."""
    return df.withColumn(col, compact_postcode(col))


def normalize_names(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """First character upper-case, the rest lower-case; blank becomes NULL."""
    return df.withColumns({c: proper_case(c) for c in cols})


def normalize_dates(df: DataFrame, cols: Sequence[str], formats: Sequence[str] = DATE_PATTERNS) -> DataFrame:
    """Mixed-shape date text to dates; the first matching format wins."""
    return df.withColumns({c: parse_date(c, tuple(formats)) for c in cols})


def safe_cast(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Text to ``decimal(p,s)`` or ``int``; junk and overflow become NULL."""
    out = {}
    for c, t in types.items():
        if t == "int":
            out[c] = parse_int(c)
        else:
            p, s = t[len("decimal(") : -1].split(",")
            out[c] = parse_decimal(c, int(p), int(s))
    return df.withColumns(out)


def fill_blanks(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Trim; blank or NULL becomes the default (which may be NULL)."""
    return df.withColumns({c: F.coalesce(blank_to_null(c), F.lit(v)) for c, v in defaults.items()})


def map_synonyms(df: DataFrame, col: str, mapping: Mapping[str, str], otherwise: Column | None = None) -> DataFrame:
    """Replace values by upper-trimmed lookup; unmatched values take ``otherwise``.

    ``otherwise`` defaults to proper-casing.  For a large mapping, join a
    mapping table instead.
    """
    key = F.upper(F.trim(F.col(col)))
    expr = None
    for raw, std in mapping.items():
        expr = F.when(key == raw.upper(), F.lit(std)) if expr is None else expr.when(key == raw.upper(), F.lit(std))
    fallback = proper_case(col) if otherwise is None else otherwise
    return df.withColumn(col, fallback if expr is None else expr.otherwise(fallback))


def flag_emails(df: DataFrame, col: str, flag: str) -> DataFrame:
    """Add ``flag``: the untrimmed value looks like an address and has no space."""
    return df.withColumn(flag, email_is_valid(col))


def flag_range(df: DataFrame, col: str, flag: str, lo=None, hi=None) -> DataFrame:
    """Add ``flag``: ``lo <= col <= hi`` (either bound optional); NULL is false."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= lo)
    if hi is not None:
        cond = cond & (F.col(col) <= hi)
    return df.withColumn(flag, F.coalesce(F.col(col).isNotNull() & cond, F.lit(False)))


def mask_invalid(df: DataFrame, col: str, flag: str) -> DataFrame:
    """NULL the value where ``flag`` is false; keep the row."""
    return df.withColumn(col, F.when(F.col(flag), F.col(col)))


def keep_valid(df: DataFrame, flags: Sequence[str] = (), required: Sequence[str] = ()) -> DataFrame:
    """Keep rows whose flags are true and whose required columns are present."""
    cond = F.lit(True)
    for f in flags:
        cond = cond & F.col(f)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def stamp_load_time(df: DataFrame, loaded_at: str, col: str = "dwh_create_date") -> DataFrame:
    """Add the load timestamp, one literal for the whole run."""
    return df.withColumn(col, F.lit(loaded_at).cast("timestamp_ntz"))


def derive_age(df: DataFrame, dob: str, as_of: str, col: str = "age") -> DataFrame:
    """Completed years at ``as_of``; NULL in, NULL out; future births negative."""
    return df.withColumn(col, age_at(dob, F.lit(as_of).cast("date")))


def derive_date_key(df: DataFrame, col: str, key: str = "DateKey") -> DataFrame:
    """Integer ``yyyyMMdd`` of a date column."""
    return df.withColumn(key, date_key(col))


def band_values(df: DataFrame, col: str, edges: Sequence[float], labels: Sequence[str], band: str, unknown: str = "Unknown") -> DataFrame:
    """Label ``col`` by bands: ``labels[i]`` below ``edges[i]``, the last label above all edges."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    c = F.col(col)
    expr = F.when(c.isNull(), F.lit(unknown))
    for edge, label in zip(edges, labels):
        expr = expr.when(c < edge, F.lit(label))
    return df.withColumn(band, expr.otherwise(F.lit(labels[-1])))
