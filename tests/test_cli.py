"""The command line runs a job end to end and writes its reports."""

from __future__ import annotations

import os

from twinrecon.__main__ import main


def test_values_from_the_command_line(spark, small_dir, scratch):
    out = os.path.join(scratch, "values")
    left = os.path.join(small_dir, "engine_stats_left.parquet")
    right = os.path.join(small_dir, "engine_stats_right.parquet")
    assert main(["values", left, right, out, "--measures", "tk_egthdm_bfr,event_type", "--diff", "tk_egthdm_bfr"]) == 0
    folders = sorted(d for d in os.listdir(os.path.join(out, "measure_reports")) if d.startswith("measure="))
    assert folders == ["measure=event_type", "measure=tk_egthdm_bfr"]
