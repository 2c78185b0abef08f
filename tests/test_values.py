"""Value job on small hand-made extracts."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest

from twinrecon.operators import values
from twinrecon.operators.values import align, measure_reports, prepare_sides, verdict_counts

LEFT_SCHEMA = "_c0 bigint, esn string, event_date string, flight_dttm string, m1 string, kind string, left_extra string"
RIGHT_SCHEMA = "esn string, event_date string, kind string, m1 string, flight_dttm string, right_extra string"


def sides(spark, lrows, rrows):
    return spark.createDataFrame(lrows, LEFT_SCHEMA), spark.createDataFrame(rrows, RIGHT_SCHEMA)


def summary_counts(result):
    return [r["count"] for r in result.summary.orderBy("position").collect()]


def test_shared_columns_keys_first_then_left_order(spark):
    left, right = sides(spark, [], [])
    lp, rp = prepare_sides(left, right, ["esn", "event_date"], ["event_date", "flight_dttm"])
    assert lp.columns == ["esn", "event_date", "flight_dttm", "m1", "kind"]
    assert rp.columns == lp.columns


def test_measure_without_difference_gets_null(spark):
    left, right = sides(spark, [(0, "A", "2020-01-01", None, "12", "WW", None)],
                        [("A", "2020-01-01", "ww", "8", None, None)])
    lp, rp = prepare_sides(left, right, ["esn", "event_date"])
    rows = {r.measure: r for r in measure_reports(align(lp, rp, ["esn", "event_date"]), ["esn", "event_date"], ["m1", "kind"], ["m1"]).collect()}
    assert rows["m1"].difference == pytest.approx(50.0)
    assert rows["kind"].difference is None and rows["kind"].verdict == "Not Matched"


def test_verdict_counts_sum_to_aligned_rows(spark):
    rows_l = [(i, "A", f"2020-01-{i + 1:02d}", None, v, k, None) for i, (v, k) in enumerate([("1", "WW"), (None, None), ("2", "FW"), ("3.0", "ww")])]
    rows_r = [("A", f"2020-01-{i + 1:02d}", k, v, None, None) for i, (v, k) in enumerate([("1", "WW"), (None, None), ("2", "WW"), ("3", "WW")])]
    left, right = sides(spark, rows_l, rows_r)
    lp, rp = prepare_sides(left, right, ["esn", "event_date"])
    aligned = align(lp, rp, ["esn", "event_date"])
    got = {r.measure: (r.not_matched, r.matched) for r in verdict_counts(aligned, ["m1", "kind"]).collect()}
    assert got == {"m1": (2, 2), "kind": (3, 1)}


@pytest.mark.parametrize("pairs", [0, 3, 100])
def test_counts_from_sides_equal_aligned_rows_however_keys_are_joined(spark, monkeypatch, pairs):
    monkeypatch.setattr(values, "PAIRS_PER_KEY", pairs)
    rows = [(k, v, v if i % 2 else None, k[:1]) for k, n in (("a", 1), ("b", 2), ("c", 5)) for i, v in enumerate("xyxzz"[:n])] + [(None, "x", "x", None)]
    left = spark.createDataFrame(rows, "k string, m string, n string, g string")
    right = spark.createDataFrame([*rows[1:], ("a", "x", None, "q"), ("d", "x", "x", "d")], left.schema)
    aligned = values.align(left, right, ["k"])
    expected = {tuple(r) for r in values.verdict_counts(aligned, ["m", "n"]).collect()}
    found = values.verdict_counts_from_sides(left, right, ["k"], ["m", "n"])
    assert {(r.measure, r.not_matched, r.matched) for r in found.collect()} == expected
    split = values.verdict_counts_from_sides(left, right, ["k"], ["m", "n"], "g").groupBy("measure").sum("matched").collect()
    assert {tuple(r) for r in split} == {(m, n) for m, _, n in expected}
