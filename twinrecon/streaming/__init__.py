"""Structured Streaming jobs for right-side extracts that keep arriving."""

from .washes import (
    daily_counts,
    read_landing,
    read_near_matches,
    read_presence_counts,
    right_only_rows,
    start_daily_counts,
    start_near_matches,
    start_presence_counts,
    start_right_only,
)

__all__ = [
    "daily_counts",
    "read_landing",
    "read_near_matches",
    "read_presence_counts",
    "right_only_rows",
    "start_daily_counts",
    "start_near_matches",
    "start_presence_counts",
    "start_right_only",
]
