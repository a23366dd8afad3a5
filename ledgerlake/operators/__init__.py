"""Table-level operators: each takes DataFrames and returns a DataFrame."""

from ledgerlake.operators.conform import conform_case, spelling_changes, spelling_map
from ledgerlake.operators.dedup import dedup_by_key, dedup_stored, survivor_order
from ledgerlake.operators.joins import find_orphans, flag_exists, lookup_keys, skew_safe_join
from ledgerlake.operators.keys import assign_surrogate_keys
from ledgerlake.operators.aggregates import duplicate_keys, share_of_total, top_k

__all__ = [
    "assign_surrogate_keys",
    "conform_case",
    "dedup_by_key",
    "dedup_stored",
    "duplicate_keys",
    "find_orphans",
    "flag_exists",
    "lookup_keys",
    "share_of_total",
    "skew_safe_join",
    "spelling_changes",
    "spelling_map",
    "survivor_order",
    "top_k",
]
