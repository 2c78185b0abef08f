"""The merged history against a plain greedy pairing of all candidates."""

from __future__ import annotations

import os

import pytest

from twinrecon.reports import washes

from .helpers import canon, spark_rows


def plain_history(left, right):
    """Sets of ``(esn, wash_type, wash_date, day)`` events merged by trying every pair, closest first."""
    left_keys, right_keys = ({(e, d) for e, _, d, _ in side if e is not None and d is not None} for side in (left, right))
    rows = [(e, t, d, d, "exact", None if day is None else 0) for e, t, d, day in left if (e, d) in right_keys]
    lo = {x for x in left if (x[0], x[2]) not in right_keys}
    ro = {x for x in right if (x[0], x[2]) not in left_keys}
    by_group = {}
    for x in ro:
        if None not in (x[0], x[1], x[3]):
            by_group.setdefault(x[:2], []).append(x)
    near = [(abs((a[3] - b[3]).days), a[2], b[2], a, b) for a in lo if a[3] is not None for b in by_group.get(a[:2], [])]
    for diff, _, _, a, b in sorted(p for p in near if p[0] < 7):
        if a in lo and b in ro:
            lo.remove(a)
            ro.remove(b)
            rows.append((a[0], a[1], a[2], b[2], "drifted", diff))
    return rows + [(e, t, d, None, "left_only", None) for e, t, d, _ in lo] + [(e, t, None, d, "right_only", None) for e, t, d, _ in ro]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_plain_pairing(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    day = "CASE WHEN substr(wash_date, 1, 10) RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' THEN try_to_date(substr(wash_date, 1, 10), 'yyyy-MM-dd') END"
    left, right = (
        {tuple(r) for r in spark.read.parquet(os.path.join(data_dir, f"{t}.parquet")).selectExpr("esn", "wash_type", "wash_date", day).collect()}
        for t in ("washes_left", "washes_right")
    )
    got = spark_rows(washes.merged_wash_history(spark, data_dir))
    assert got == canon(plain_history(left, right))
    assert {r[4] for r in got} == {"exact", "drifted", "left_only", "right_only"}
