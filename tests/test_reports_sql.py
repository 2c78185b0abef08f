"""Every report with a SQL statement of its result returns the same rows as DuckDB does.

Runs on the smallest tables and on the small copy with NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from twinrecon.reports import stats, streams, washes

from .helpers import assert_same_rows

CASES = {
    "row_counts": (washes.row_counts, washes.ROW_COUNTS_SQL),
    "distinct_pairs": (washes.distinct_pairs, washes.DISTINCT_PAIRS_SQL),
    "mismatch_count": (washes.mismatch_count_report, washes.MISMATCH_COUNT_SQL),
    "column_attribution": (washes.column_attribution_report, washes.COLUMN_ATTRIBUTION_SQL),
    "column_attribution_raw": (washes.column_attribution_raw, washes.COLUMN_ATTRIBUTION_RAW_SQL),
    "normalize_prefix": (washes.normalize_prefix_report, washes.NORMALIZE_PREFIX_SQL),
    "parse_date": (washes.parse_date_report, washes.PARSE_DATE_SQL),
    "derive_columns": (washes.derive_columns_report, washes.DERIVE_COLUMNS_SQL),
    "missing_records": (washes.missing_records, washes.MISSING_RECORDS_SQL),
    "candidate_pairs": (washes.candidate_pairs_report, washes.CANDIDATE_PAIRS_SQL),
    "near_matches": (washes.near_matches_report, washes.NEAR_MATCHES_SQL),
    "tolerance_filter": (washes.tolerance_filter_report, washes.TOLERANCE_FILTER_SQL),
    "second_round_matches": (washes.second_round_matches_report, washes.SECOND_ROUND_MATCHES_SQL),
    "residual_records": (washes.residual_records, washes.RESIDUAL_RECORDS_SQL),
    "approx_distinct_missing_engines": (washes.approx_distinct_missing_engines, washes.APPROX_DISTINCT_MISSING_ENGINES_SQL),
    "tolerance_sweep": (washes.tolerance_sweep, washes.TOLERANCE_SWEEP_SQL),
    "engine_presence_breakdown": (washes.engine_presence_breakdown, washes.ENGINE_PRESENCE_BREAKDOWN_SQL),
    "daily_presence_counts": (washes.daily_presence_counts, washes.DAILY_PRESENCE_COUNTS_SQL),
    "duplicate_keys": (washes.duplicate_keys, washes.DUPLICATE_KEYS_SQL),
    "unparseable_dates": (washes.unparseable_dates, washes.UNPARSEABLE_DATES_SQL),
    "csv_sink": (washes.csv_sink, washes.CSV_SINK_SQL),
    "attribution_by_engine": (washes.attribution_by_engine, washes.ATTRIBUTION_BY_ENGINE_SQL),
    "residual_age": (washes.residual_age, washes.RESIDUAL_AGE_SQL),
    "skew_profile": (washes.skew_profile, washes.SKEW_PROFILE_SQL),
    "drift_direction": (washes.drift_direction, washes.DRIFT_DIRECTION_SQL),
    "source_type_confusion": (washes.source_type_confusion, washes.SOURCE_TYPE_CONFUSION_SQL),
    "family_confusion": (washes.family_confusion, washes.FAMILY_CONFUSION_SQL),
    "late_delivery_matches": (washes.late_delivery_matches, washes.LATE_DELIVERY_MATCHES_SQL),
    "explain_one_sided": (washes.explain_one_sided_report, washes.EXPLAIN_ONE_SIDED_SQL),
    "renamed_columns": (stats.renamed_columns, stats.RENAMED_COLUMNS_SQL),
    "verdict_counts": (stats.verdict_counts_report, stats.VERDICT_COUNTS_SQL),
    "truncate_to_day": (stats.truncate_to_day_report, stats.TRUNCATE_TO_DAY_SQL),
    "day_difference": (stats.day_difference_report, stats.DAY_DIFFERENCE_SQL),
    "match_verdict": (stats.match_verdict_report, stats.MATCH_VERDICT_SQL),
    "percent_difference": (stats.percent_difference_report, stats.PERCENT_DIFFERENCE_SQL),
    "missing_date_gaps": (stats.missing_date_gaps_report, stats.MISSING_DATE_GAPS_SQL),
    "compare_columns": (stats.compare_columns_report, stats.COMPARE_COLUMNS_SQL),
    "align_records": (stats.align_records, stats.ALIGN_RECORDS_SQL),
    "consolidated_comparison": (stats.consolidated_comparison, stats.CONSOLIDATED_COMPARISON_SQL),
    "measure_reports": (stats.measure_reports_report, stats.MEASURE_REPORTS_SQL),
    "mismatch_reports": (stats.mismatch_reports, stats.MISMATCH_REPORTS_SQL),
    "verdict_filter": (stats.verdict_filter_report, stats.VERDICT_FILTER_SQL),
    "shared_date_filter": (stats.shared_date_filter_report, stats.SHARED_DATE_FILTER_SQL),
    "missing_events": (stats.missing_events, stats.MISSING_EVENTS_SQL),
    "drop_index_column": (stats.drop_index_column_report, stats.DROP_INDEX_COLUMN_SQL),
    "select_columns": (stats.select_columns_report, stats.SELECT_COLUMNS_SQL),
    "summary_labels": (stats.summary_labels, stats.SUMMARY_LABELS_SQL),
    "common_columns": (stats.common_columns_report, stats.COMMON_COLUMNS_SQL),
    "suffix_columns": (stats.suffix_columns_report, stats.SUFFIX_COLUMNS_SQL),
    "nearest_missing_gap": (stats.nearest_missing_gap_report, stats.NEAREST_MISSING_GAP_SQL),
    "mismatch_kinds": (stats.mismatch_kinds, stats.MISMATCH_KINDS_SQL),
    "column_mismatch_counts": (stats.column_mismatch_counts, stats.COLUMN_MISMATCH_COUNTS_SQL),
    "operator_value_breakdown": (stats.operator_value_breakdown, stats.OPERATOR_VALUE_BREAKDOWN_SQL),
    "engine_value_breakdown": (stats.engine_value_breakdown, stats.ENGINE_VALUE_BREAKDOWN_SQL),
    "top_measure_differences": (stats.top_measure_differences, stats.TOP_MEASURE_DIFFERENCES_SQL),
    "measure_report_sink": (stats.measure_report_sink, stats.MEASURE_REPORT_SINK_SQL),
    "streaming_right_only": (streams.streaming_right_only, washes.STREAMING_RIGHT_ONLY_SQL),
    "streaming_daily_counts": (streams.streaming_daily_counts, washes.STREAMING_DAILY_COUNTS_SQL),
    "lost_events": (stats.lost_events_report, stats.LOST_EVENTS_SQL),
    "phantom_events": (stats.phantom_events, stats.PHANTOM_EVENTS_SQL),
    "adjudicate_disputes": (stats.adjudicate_disputes, stats.ADJUDICATE_DISPUTES_SQL),
    "streaming_presence_counts": (streams.streaming_presence_counts, washes.STREAMING_PRESENCE_COUNTS_SQL),
    "streaming_near_matches": (streams.streaming_near_matches, washes.NEAR_MATCHES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_equals_sql(spark, data_root, folder, name):
    fn, sql = CASES[name]
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(fn(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("by_date", [False, True])
def test_value_summary_counts(spark, data_root, by_date):
    data_dir = os.path.join(data_root, "odd")
    from .helpers import duckdb_rows

    _, expected = duckdb_rows(stats.VALUE_SUMMARY_BY_DATE_SQL if by_date else stats.VALUE_SUMMARY_SQL, data_dir)
    job = stats.reconcile_values_by_date if by_date else stats.value_summary
    got = [(float(r.position), float(r["count"])) for r in job(spark, data_dir).orderBy("position").collect()]
    assert got == expected


def test_presence_summary_agrees_with_parts(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    summary = [r["count"] for r in washes.presence_summary(spark, data_dir).orderBy("position").collect()]
    counts = washes.row_counts(spark, data_dir).first()
    attribution = washes.column_attribution_report(spark, data_dir).orderBy("position").collect()
    sweep = {r.days: r for r in washes.tolerance_sweep(spark, data_dir).collect()}[7]
    charged = [r.net for r in attribution if r.net > 0]
    expected = [counts.left_rows, counts.right_rows, counts.left_only, counts.right_only, sum(r.net for r in attribution)]
    expected += charged + [sweep.near_match_pairs, sweep.left_residual, sweep.right_residual]
    assert summary == expected
    written = [r["count"] for r in washes.reconcile_presence_job(spark, data_dir).orderBy("position").collect()]
    assert written == summary


def test_value_drift_by_month_counts_and_quantiles(spark, data_root):
    import duckdb

    data_dir = os.path.join(data_root, "odd")
    got = {(r.month, r.measure): r for r in stats.value_drift_by_month(spark, data_dir).collect()}
    long = stats.measure_reports_report(spark, data_dir).where("measure != 'event_type'").toPandas()
    con = duckdb.connect()
    con.register("m", long)
    exact = con.execute(
        "SELECT CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(event_date AS DATE) IS NOT NULL "
        "THEN substr(event_date, 1, 7) END AS month, measure, count(*) AS n, count(*) FILTER (WHERE verdict = 'Not Matched') AS nm, "
        "list(abs(difference) ORDER BY abs(difference)) FILTER (WHERE difference IS NOT NULL) AS vals FROM m GROUP BY 1, 2"
    ).fetchall()
    assert len(exact) == len(got)
    for month, measure, n, nm, vals in exact:
        row = got[(month, measure)]
        assert (row.aligned_rows, row.not_matched) == (n, nm)
        if not vals:
            assert row.median_abs_difference is None
            continue
        for p, v in ((0.5, row.median_abs_difference), (0.9, row.p90_abs_difference)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - p * len(vals)) for r in ranks) <= max(1.0, 0.01 * len(vals))


def test_sort_by_key_orders_rows_as_text_with_nulls_first(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = washes.sort_by_key_report(spark, data_dir).collect()

    def key(r):
        return ((r.esn is not None, r.esn or ""), (r.wash_date is not None, r.wash_date or ""))

    keys = [key(r) for r in got]
    assert keys == sorted(keys)
    from .helpers import spark_rows
    from twinrecon.sources.tables import read_table

    assert spark_rows(washes.sort_by_key_report(spark, data_dir)) == spark_rows(read_table(spark, data_dir, "washes_right"))


def test_approx_difference_quantiles_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = {r.measure: r for r in stats.approx_difference_quantiles(spark, data_dir).collect()}
    long = stats.measure_reports_report(spark, data_dir).where("difference IS NOT NULL AND measure != 'event_type'").collect()
    for measure in ("tk_egthdm_bfr", "tk_egthdm_aft"):
        vals = sorted(abs(r.difference) for r in long if r.measure == measure)
        row = got[measure]
        for p, v in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - p * len(vals)) for r in ranks) <= max(1.0, 0.01 * len(vals))
