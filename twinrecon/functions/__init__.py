"""Scalar column functions: day cutting, date parsing, prefixes, verdicts, differences."""

from .expressions import (
    MATCHED,
    NOT_MATCHED,
    day_difference,
    match_verdict,
    matched_label,
    matched_label_col,
    mismatched_label,
    mismatched_label_col,
    normalize_prefix,
    parse_day,
    percent_difference,
    to_number,
    truncate_to_day,
)

__all__ = [
    "MATCHED",
    "NOT_MATCHED",
    "day_difference",
    "match_verdict",
    "matched_label",
    "matched_label_col",
    "mismatched_label",
    "mismatched_label_col",
    "normalize_prefix",
    "parse_day",
    "percent_difference",
    "to_number",
    "truncate_to_day",
]
