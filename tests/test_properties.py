"""Invariants that hold on any pair of extracts."""

from __future__ import annotations

import os
from hypothesis import strategies as st

from twinrecon.operators.presence import one_sided_counts
from twinrecon.reports import stats, washes
from twinrecon.sources.tables import read_table

SCHEMA = "esn string, wash_date string, wash_type string, source_type string, engine_family string"


def test_swapping_sides_swaps_one_sided_counts(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    left, right = read_table(spark, data_dir, "washes_left"), read_table(spark, data_dir, "washes_right")
    a = one_sided_counts(left, right, ["esn", "wash_date"]).first()
    b = one_sided_counts(right, left, ["esn", "wash_date"]).first()
    assert (a.left_rows, a.right_rows, a.left_only, a.right_only) == (b.right_rows, b.left_rows, b.right_only, b.left_only)


def test_matching_plus_left_only_is_all_left_rows(spark, data_root):
    for name in ("sf0.001", "odd"):
        counts = {r.position: r["count"] for r in stats.value_summary(spark, os.path.join(data_root, name)).collect()}
        assert counts[3] + counts[4] == counts[1]
        assert counts[6] + counts[7] == counts[8] + counts[9]


def test_residuals_never_grow_with_tolerance(spark, data_root):
    sweep = washes.tolerance_sweep(spark, os.path.join(data_root, "odd")).orderBy("days").collect()
    for a, b in zip(sweep, sweep[1:]):
        assert b.near_match_pairs >= a.near_match_pairs
        assert b.left_residual <= a.left_residual
        assert b.right_residual <= a.right_residual


def test_transitive_residual_within_two_round_residual(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    transitive = washes.transitive_residuals(spark, data_dir).count()
    two_round = washes.residual_records(spark, data_dir).where("side = 'right'").count()
    assert transitive <= two_round


day = st.integers(min_value=1, max_value=30).map(lambda d: f"2020-01-{d:02d}")
wash_row = st.tuples(
    st.sampled_from(["1", "2", None]),
    st.one_of(day, st.just("N/A"), st.none()),
    st.sampled_from(["WW", "FW", None]),
    st.sampled_from(["FDM", "RDO", None]),
    st.sampled_from(["TX40", "TX40-7B", None]),
)
