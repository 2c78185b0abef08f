"""Shared fragments of the SQL statements the reports are tested against.

The SQL is written for DuckDB over views named like the tables.  It states
what each report returns in the plainest way (correlated ``NOT EXISTS``,
``DISTINCT``, cartesian filters), independent of how the Spark job computes it.
"""

from __future__ import annotations


def sql_day(x: str) -> str:
    """SQL for the day of a date text: first ten characters as a valid yyyy-MM-dd date."""
    head = f"substr({x}, 1, 10)"
    return f"(CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({head} AS DATE) END)"


def sql_number(x: str) -> str:
    """SQL for a text read as a plain decimal number, else NULL."""
    pattern = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
    return f"(CASE WHEN regexp_full_match({x}, '{pattern}') THEN TRY_CAST(trim({x}) AS DOUBLE) END)"


def sql_percent_difference(lv: str, rv: str) -> str:
    """SQL for the percentage difference of two texts against the right one."""
    ln, rn = sql_number(lv), sql_number(rv)
    return (
        f"(CASE WHEN {lv} IS NULL AND {rv} IS NULL THEN NULL "
        f"WHEN {lv} IS NULL THEN {rn} WHEN {rv} IS NULL THEN {ln} "
        f"ELSE abs({ln} - {rn}) / NULLIF({rn}, 0) * 100 END)"
    )


def sql_days_between(a: str, b: str) -> str:
    """SQL for the signed whole days ``a - b`` between two dates."""
    return f"CAST(datediff('day', {b}, {a}) AS INTEGER)"


# One-sided wash rows and their near-match pairs (7 days), as CTEs.
WASH_ONE_SIDED = """
lo AS (SELECT * FROM washes_left l WHERE NOT EXISTS (
         SELECT 1 FROM washes_right r WHERE r.esn = l.esn AND r.wash_date = l.wash_date)),
ro AS (SELECT * FROM washes_right r WHERE NOT EXISTS (
         SELECT 1 FROM washes_left l WHERE l.esn = r.esn AND l.wash_date = r.wash_date))
"""


def wash_pairs(days: int = 7, name: str = "pairs") -> str:
    """CTE of distinct near-match pairs under ``days`` apart (needs ``lo`` and ``ro``)."""
    dl, dr = sql_day("lo.wash_date"), sql_day("ro.wash_date")
    return f"""
{name} AS (SELECT DISTINCT lo.esn, lo.wash_type,
         lo.wash_date AS wash_date_left, lo.source_type AS source_type_left, lo.engine_family AS engine_family_left,
         ro.wash_date AS wash_date_right, ro.source_type AS source_type_right, ro.engine_family AS engine_family_right,
         abs({sql_days_between(dl, dr)}) AS date_diff,
         {dr} AS right_day
       FROM lo JOIN ro ON lo.esn = ro.esn AND lo.wash_type = ro.wash_type
       WHERE abs({sql_days_between(dl, dr)}) < {days})
"""


# The value job's prepared sides: shared columns, dates cut to the day.
STATS_SIDES = """
l AS (SELECT * EXCLUDE (_c0, quality_check_all) REPLACE (substr(event_date, 1, 10) AS event_date, substr(flight_dttm, 1, 10) AS flight_dttm)
      FROM engine_stats_left),
r AS (SELECT * EXCLUDE (ecne) REPLACE (substr(event_date, 1, 10) AS event_date, substr(flight_dttm, 1, 10) AS flight_dttm)
      FROM engine_stats_right)
"""
