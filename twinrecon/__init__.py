"""Reconcile two extracts that should hold the same events, on Spark.

Two jobs are provided.  The *presence* job finds events one side lacks, sets
aside those explained by a few days of date drift and charges the remaining
mismatches to columns.  The *value* job aligns events both sides hold and
compares chosen measures, with verdicts and percentage differences.  Every
result is a lazy DataFrame; only the writers trigger Spark jobs.
"""

__all__ = [
]
