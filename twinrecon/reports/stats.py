"""Reports over the engine statistics extracts (the value job and its building blocks).

Every function takes a session and the folder holding the tables, reads
``engine_stats_left`` and ``engine_stats_right`` and returns a lazy
DataFrame.  Unless a report says otherwise both sides are prepared the same
way: the export index ``_c0`` dropped, only shared columns kept, and
``event_date`` and ``flight_dttm`` cut to their first ten characters.  Rows
align on ``(esn, event_date)`` compared as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import match_verdict, matched_label_col, mismatched_label_col, parse_day, percent_difference, truncate_to_day
from ..operators.columns import (
    common_columns,
    cut_to_day,
    drop_index_column,
    select_columns,
    shared_column_names,
    suffix_columns,
)
from ..operators.drift import nearest_missing_gap
from ..operators.keys import find_keys
from ..operators.neighbours import adjudicate, lost_events, repeated_events
from ..operators.presence import flag_one_sided, one_sided
from ..operators.renaming import counterpart_columns
from ..operators.values import (
    MISMATCH_KINDS,
    align,
    compare_columns,
    measure_reports,
    mismatch_kind,
    prepare_sides,
    shared_date_filter,
    verdict_counts_from_sides,
)
from ..plans.merging import run_merge
from ..plans.values import ValueSpec, missing_date_gaps, reconcile_values, run_values
from ..sources.csv import read_measure_reports, write_measure_reports
from ..sources.storage import fresh_dir
from ..sources.tables import STATS_LEFT, STATS_RIGHT, read_table
from ._sql import STATS_SIDES, sql_day, sql_days_between, sql_number, sql_percent_difference

KEYS = ["esn", "event_date"]
CUT = ["event_date", "flight_dttm"]
BFR, AFT = "tk_egthdm_bfr", "tk_egthdm_aft"


def _raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, STATS_LEFT), read_table(spark, data_dir, STATS_RIGHT)


def _prepared(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    left, right = _raw(spark, data_dir)
    return prepare_sides(left, right, KEYS, CUT)


def _aligned(spark: SparkSession, data_dir: str, measures=None) -> DataFrame:
    lp, rp = _prepared(spark, data_dir)
    return align(lp, rp, KEYS, columns=measures)


def _verdict_sql(m: str) -> str:
    return f"CASE WHEN l.{m} = r.{m} THEN 'Matched' ELSE 'Not Matched' END"


_JOINED = f"WITH {STATS_SIDES} "
_LR = "FROM l JOIN r ON l.esn = r.esn AND l.event_date = r.event_date"


# ---------------------------------------------------------------- columns

def drop_index_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The left stats extract without its export row-number column."""
    left, _ = _raw(spark, data_dir)
    return drop_index_column(left)


DROP_INDEX_COLUMN_SQL = "SELECT * EXCLUDE (_c0) FROM engine_stats_left"


def common_columns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both stats extracts projected to their shared columns, tagged with their side."""
    left, right = _raw(spark, data_dir)
    lc, rc = common_columns(drop_index_column(left), drop_index_column(right), KEYS)
    return lc.select(F.lit("left").alias("side"), "*").unionByName(rc.select(F.lit("right").alias("side"), "*"))


def suffix_columns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The right stats extract with every non-key column tagged ``_right``."""
    _, right = _raw(spark, data_dir)
    return suffix_columns(right, "_right", KEYS)


def select_columns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The left stats extract narrowed to the key and one measure."""
    left, _ = _raw(spark, data_dir)
    return select_columns(left, [*KEYS, BFR])


SELECT_COLUMNS_SQL = f"SELECT esn, event_date, {BFR} FROM engine_stats_left"


def truncate_to_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event and flight date texts of the right extract, with their first ten characters."""
    _, right = _raw(spark, data_dir)
    return right.select(
        "esn",
        "event_date",
        truncate_to_day("event_date").alias("event_day"),
        "flight_dttm",
        truncate_to_day("flight_dttm").alias("flight_day"),
    )


TRUNCATE_TO_DAY_SQL = """
SELECT esn, event_date, substr(event_date, 1, 10) AS event_day, flight_dttm, substr(flight_dttm, 1, 10) AS flight_day
FROM engine_stats_right
"""


def day_difference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed days between each left event and the engine's previous event, from their texts."""
    left, _ = _raw(spark, data_dir)
    return left.select(
        "_c0",
        "esn",
        "event_date",
        "event_date_prev",
        F.datediff(parse_day("event_date"), parse_day("event_date_prev")).cast("int").alias("days_since_prev"),
    )


DAY_DIFFERENCE_SQL = f"""
SELECT _c0, esn, event_date, event_date_prev,
       {sql_days_between(sql_day('event_date'), sql_day('event_date_prev'))} AS days_since_prev
FROM engine_stats_left
"""


def summary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value summary's two labels for every shared column name."""
    left, right = _raw(spark, data_dir)
    names = shared_column_names(drop_index_column(left), drop_index_column(right))
    cols = spark.createDataFrame([(n,) for n in names], "column_name string")
    return cols.select(
        "column_name",
        mismatched_label_col("column_name").alias("mismatched_label"),
        matched_label_col("column_name").alias("matched_label"),
    )


# ---------------------------------------------------------------- one-sided events

def missing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stats events present on one side only, in shared columns, tagged with their side."""
    lp, rp = _prepared(spark, data_dir)
    lo, ro = one_sided(lp, rp, KEYS)
    return lo.select(F.lit("left").alias("side"), "*").unionByName(ro.select(F.lit("right").alias("side"), "*"))


MISSING_EVENTS_SQL = f"""
WITH {STATS_SIDES},
lo AS (SELECT * FROM l WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.esn = l.esn AND r.event_date = l.event_date)),
ro AS (SELECT * FROM r WHERE NOT EXISTS (SELECT 1 FROM l WHERE r.esn = l.esn AND r.event_date = l.event_date))
SELECT 'left' AS side, * FROM lo UNION ALL BY NAME SELECT 'right' AS side, * FROM ro
"""


def missing_date_gaps_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each engine's left-only dates paired with its right-only dates, with the signed gap."""
    lp, rp = _prepared(spark, data_dir)
    lo, ro = one_sided(lp, rp, KEYS)
    return missing_date_gaps(lo, ro, "esn", "event_date")


MISSING_DATE_GAPS_SQL = f"""
WITH {STATS_SIDES},
lo AS (SELECT * FROM l WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.esn = l.esn AND r.event_date = l.event_date)),
ro AS (SELECT * FROM r WHERE NOT EXISTS (SELECT 1 FROM l WHERE r.esn = l.esn AND r.event_date = l.event_date))
SELECT coalesce(lo.esn, ro.esn) AS esn, lo.event_date AS event_date_left, ro.event_date AS event_date_right,
       {sql_days_between(sql_day('lo.event_date'), sql_day('ro.event_date'))} AS date_diff
FROM lo FULL OUTER JOIN ro ON lo.esn = ro.esn
"""


def nearest_missing_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each left-only event, the nearest right-only date of the same engine and the gap."""
    lp, rp = _prepared(spark, data_dir)
    lo, ro = one_sided(lp, rp, KEYS)
    return nearest_missing_gap(lo, ro, "esn", "event_date")


NEAREST_MISSING_GAP_SQL = f"""
WITH {STATS_SIDES},
lo AS (SELECT * FROM l WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.esn = l.esn AND r.event_date = l.event_date)),
ro AS (SELECT * FROM r WHERE NOT EXISTS (SELECT 1 FROM l WHERE r.esn = l.esn AND r.event_date = l.event_date)),
rd AS (SELECT esn, {sql_day('event_date')} AS d, min(event_date) AS event_date FROM ro
       WHERE esn IS NOT NULL AND {sql_day('event_date')} IS NOT NULL GROUP BY 1, 2),
lx AS (SELECT row_number() OVER () AS rid, esn, event_date, {sql_day('event_date')} AS d FROM lo),
best AS (SELECT rid, rd.event_date AS event_date_right, {sql_days_between('lx.d', 'rd.d')} AS date_diff,
                row_number() OVER (PARTITION BY rid ORDER BY abs(datediff('day', rd.d, lx.d)), rd.d) AS k
         FROM lx JOIN rd ON lx.esn = rd.esn AND lx.d IS NOT NULL)
SELECT lx.esn, lx.event_date AS event_date_left, best.event_date_right, best.date_diff
FROM lx LEFT JOIN best ON best.rid = lx.rid AND best.k = 1
"""


def shared_date_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left stats rows whose cut event date occurs anywhere on the right, any engine."""
    left, right = _raw(spark, data_dir)
    lcut = left.select("_c0", "esn", truncate_to_day("event_date").alias("event_date"))
    rcut = right.select(truncate_to_day("event_date").alias("event_date"))
    return shared_date_filter(lcut, rcut, "event_date").select("_c0", "esn", "event_date")


SHARED_DATE_FILTER_SQL = """
SELECT _c0, esn, substr(event_date, 1, 10) AS event_date FROM engine_stats_left l
WHERE substr(event_date, 1, 10) IN (SELECT substr(event_date, 1, 10) FROM engine_stats_right WHERE event_date IS NOT NULL)
"""


# ---------------------------------------------------------------- verdicts and differences

def match_verdict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aligned pair of event types with its exact-equality verdict."""
    aligned = _aligned(spark, data_dir, ["event_type"])
    return aligned.select(
        *KEYS, "event_type_left", "event_type_right",
        match_verdict("event_type_left", "event_type_right").alias("event_type_comparison"),
    )


MATCH_VERDICT_SQL = f"""
{_JOINED}
SELECT l.esn, l.event_date, l.event_type AS event_type_left, r.event_type AS event_type_right,
       {_verdict_sql('event_type')} AS event_type_comparison {_LR}
"""


def percent_difference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aligned pair of margins before the wash with its percentage difference."""
    aligned = _aligned(spark, data_dir, [BFR])
    return aligned.select(
        *KEYS, f"{BFR}_left", f"{BFR}_right",
        percent_difference(f"{BFR}_left", f"{BFR}_right").alias(f"{BFR}_difference"),
    )


PERCENT_DIFFERENCE_SQL = f"""
{_JOINED}
SELECT l.esn, l.event_date, l.{BFR} AS {BFR}_left, r.{BFR} AS {BFR}_right,
       {sql_percent_difference(f'l.{BFR}', f'r.{BFR}')} AS {BFR}_difference {_LR}
"""

COMPARED_MEASURES = [BFR, AFT, "event_type"]
DIFF_MEASURES = [BFR, AFT]


def compare_columns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned rows with a verdict per measure and a difference for the two margins."""
    aligned = _aligned(spark, data_dir, COMPARED_MEASURES)
    return compare_columns(aligned, COMPARED_MEASURES, DIFF_MEASURES, KEYS, keep_all=False)


def _compare_select() -> str:
    parts = []
    for m in COMPARED_MEASURES:
        parts += [f"l.{m} AS {m}_left", f"r.{m} AS {m}_right", f"{_verdict_sql(m)} AS {m}_comparison"]
        if m in DIFF_MEASURES:
            parts.append(f"{sql_percent_difference(f'l.{m}', f'r.{m}')} AS {m}_difference")
    return ", ".join(parts)


COMPARE_COLUMNS_SQL = f"{_JOINED} SELECT l.esn, l.event_date, {_compare_select()} {_LR}"


def _long_sql(measures, diff, where: str = "") -> str:
    parts = []
    for m in measures:
        d = sql_percent_difference(f"l.{m}", f"r.{m}") if m in diff else "CAST(NULL AS DOUBLE)"
        parts.append(
            f"SELECT '{m}' AS measure, l.esn, l.event_date, l.{m} AS value_left, r.{m} AS value_right, "
            f"{_verdict_sql(m)} AS verdict, {d} AS difference {_LR}"
        )
    body = " UNION ALL ".join(parts)
    return f"{_JOINED} SELECT * FROM ({body}) {where}"


def measure_reports_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long report: every aligned row once per measure, with values, verdict and difference."""
    aligned = _aligned(spark, data_dir, COMPARED_MEASURES)
    return measure_reports(aligned, KEYS, COMPARED_MEASURES, DIFF_MEASURES)


MEASURE_REPORTS_SQL = _long_sql(COMPARED_MEASURES, DIFF_MEASURES)


def mismatch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-measure reports restricted to Not Matched rows."""
    aligned = _aligned(spark, data_dir, COMPARED_MEASURES)
    return measure_reports(aligned, KEYS, COMPARED_MEASURES, DIFF_MEASURES, only_mismatches=True)


MISMATCH_REPORTS_SQL = _long_sql(COMPARED_MEASURES, DIFF_MEASURES, "WHERE verdict = 'Not Matched'")


def verdict_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned rows whose margin-after-wash texts are both present and equal."""
    aligned = _aligned(spark, data_dir, [AFT])
    compared = compare_columns(aligned, [AFT], [], KEYS, keep_all=False)
    return compared.where(F.col(f"{AFT}_comparison") == "Matched")


VERDICT_FILTER_SQL = f"""
{_JOINED} SELECT l.esn, l.event_date, l.{AFT} AS {AFT}_left, r.{AFT} AS {AFT}_right, 'Matched' AS {AFT}_comparison
{_LR} WHERE l.{AFT} = r.{AFT}
"""


def verdict_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched and Not Matched aligned rows per measure, counted from per-key counts of both sides."""
    lp, rp = _prepared(spark, data_dir)
    return verdict_counts_from_sides(lp, rp, KEYS, COMPARED_MEASURES).select("measure", "not_matched", "matched")


VERDICT_COUNTS_SQL = f"{_JOINED}" + " UNION ALL ".join(
    f"SELECT '{m}' AS measure, count(*) FILTER (WHERE NOT coalesce(l.{m} = r.{m}, false)) AS not_matched, "
    f"count(*) FILTER (WHERE l.{m} = r.{m}) AS matched {_LR}"
    for m in COMPARED_MEASURES
)


def column_mismatch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched and Not Matched aligned rows for every shared non-key column, from per-key counts of both sides."""
    lp, rp = _prepared(spark, data_dir)
    cols = [c for c in lp.columns if c not in KEYS]
    counted = verdict_counts_from_sides(lp, rp, KEYS, cols)
    return counted.select(F.col("measure").alias("column_name"), "not_matched", "matched")


def _column_mismatch_sql() -> str:
    names = [
        "event_type", "current_shop_visit_count", "shop_visit", "org_key_column", "engine_family", "source_type",
        "event_date_prev", "event_date_next", "tk_egthdm_bfr", "tk_egthdm_aft", "tk_egthdm_det_rate_prev",
        "tk_egthdm_det_rate_next", "tk_egthdm_prev", "tk_egthdm_next", "tk_egthdm_rec", "tk_egthdm_delta_prev",
        "flight_dttm", "rdf_sedi_ecsn", "rdf_sedi_ecsv", "engine_type", "aircraft_id", "engine_position", "fleet",
        "flight_dttm_next", "ecsw", "esn_run_no", "customer", "operator_name", "engine_model", "zone", "region",
        "country", "tk_egthdm_init", "tk_egthdm_delta_init", "tk_egthdm_ret", "category_count", "shift_cause_flag",
        "shift_cause", "install_date",
    ]
    return f"{_JOINED}" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE NOT coalesce(l.{c} = r.{c}, false)) AS not_matched, "
        f"count(*) FILTER (WHERE l.{c} = r.{c}) AS matched {_LR}"
        for c in names
    )


# The shared non-key columns of the two statistics extracts, in left order.
COLUMN_MISMATCH_COUNTS_SQL = _column_mismatch_sql()


def mismatch_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each margin's Not Matched rows broken down by why they differ; all six kinds always listed."""
    measures = [BFR, AFT]
    aligned = _aligned(spark, data_dir, measures)
    aggs = []
    for i, m in enumerate(measures):
        kind = mismatch_kind(f"{m}_left", f"{m}_right")
        for j, k in enumerate(MISMATCH_KINDS):
            aggs.append(F.count_if(kind == k).alias(f"__{i}_{j}"))
    one = aligned.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(m).alias("measure"), F.lit(k).alias("kind"), F.col(f"__{i}_{j}").cast("bigint").alias("rows"))
            for i, m in enumerate(measures)
            for j, k in enumerate(MISMATCH_KINDS)
        ]
    )
    return one.select(F.inline(rows))


def _kind_sql(m: str) -> str:
    ln, rn = sql_number(f"l.{m}"), sql_number(f"r.{m}")
    return (
        f"CASE WHEN l.{m} = r.{m} THEN NULL WHEN l.{m} IS NULL AND r.{m} IS NULL THEN 'both_null' "
        f"WHEN l.{m} IS NULL THEN 'left_null' WHEN r.{m} IS NULL THEN 'right_null' "
        f"WHEN {ln} IS NULL OR {rn} IS NULL THEN 'not_numeric' WHEN {ln} = {rn} THEN 'same_number' "
        f"ELSE 'different_number' END"
    )


MISMATCH_KINDS_SQL = (
    f"{_JOINED}, kinds AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{k}')" for k in MISMATCH_KINDS)
    + ") t(kind)), measures AS (SELECT * FROM (VALUES ('tk_egthdm_bfr'), ('tk_egthdm_aft')) t(measure)), "
    + "k AS ("
    + " UNION ALL ".join(f"SELECT '{m}' AS measure, {_kind_sql(m)} AS kind {_LR}" for m in [BFR, AFT])
    + ") SELECT measures.measure, kinds.kind, (SELECT count(*) FROM k WHERE k.measure = measures.measure AND k.kind = kinds.kind) AS rows "
    + "FROM measures, kinds"
)


def approx_difference_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of absolute percentage differences per margin.

    ``percentile_approx`` with accuracy 10,000 keeps the rank error under
    0.01% of the rows; it merges partial sketches, so no group is gathered.
    """
    measures = [BFR, AFT]
    aligned = _aligned(spark, data_dir, measures)
    long = measure_reports(aligned, KEYS, measures, measures)
    q = F.percentile_approx(F.abs("difference"), [0.5, 0.9, 0.99], 10000)
    names = spark.createDataFrame([(m,) for m in measures], "measure string")
    per = long.where(F.col("difference").isNotNull()).groupBy("measure").agg(q.alias("q"))
    return names.join(per, "measure", "left").select(
        "measure", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99")
    )


def top_measure_differences(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """For each margin, the ``k`` aligned rows with the largest absolute percentage difference.

    The filter on ``row_number`` lets Spark keep only the top ``k`` per
    measure inside each task before the shuffle (a window group limit), so
    no measure's rows are gathered in one place.
    """
    measures = [BFR, AFT]
    aligned = _aligned(spark, data_dir, measures)
    long = measure_reports(aligned, KEYS, measures, measures).where(F.col("difference").isNotNull())
    w = Window.partitionBy("measure").orderBy(
        F.abs("difference").desc(),
        F.col("esn").asc_nulls_first(),
        F.col("event_date").asc_nulls_first(),
        F.col("value_left").asc_nulls_first(),
        F.col("value_right").asc_nulls_first(),
    )
    ranked = long.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("measure", "rank", *KEYS, "value_left", "value_right", "difference")


TOP_MEASURE_DIFFERENCES_SQL = f"""
WITH d AS ({_long_sql([BFR, AFT], [BFR, AFT], 'WHERE difference IS NOT NULL')}),
rk AS (SELECT *, row_number() OVER (PARTITION BY measure ORDER BY abs(difference) DESC, esn ASC NULLS FIRST,
         event_date ASC NULLS FIRST, value_left ASC NULLS FIRST, value_right ASC NULLS FIRST) AS rank FROM d)
SELECT measure, CAST(rank AS INTEGER) AS rank, esn, event_date, value_left, value_right, difference FROM rk WHERE rank <= 100
"""


# ---------------------------------------------------------------- breakdowns

def operator_value_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per left operator code: rows, one-sided rows, aligned rows and margin mismatches.

    Aligned and mismatch counts come from per-key counts of both sides, so a
    key repeated on many rows is never expanded into its pairs.
    """
    lp, rp = _prepared(spark, data_dir)
    lflag = flag_one_sided(lp.select(*KEYS, "customer"), rp, KEYS)
    per_left = lflag.groupBy("customer").agg(
        F.count(F.lit(1)).cast("bigint").alias("left_rows"),
        F.count_if(F.col("one_sided")).cast("bigint").alias("left_only"),
    )
    counted = verdict_counts_from_sides(lp, rp, KEYS, [BFR, AFT], by="customer")
    per_aligned = counted.groupBy(F.col("customer").alias("__customer")).agg(
        F.max("aligned_rows").alias("aligned_rows"),
        F.sum(F.when(F.col("measure") == BFR, F.col("not_matched"))).alias("bfr_not_matched"),
        F.sum(F.when(F.col("measure") == AFT, F.col("not_matched"))).alias("aft_not_matched"),
    )
    joined = per_left.join(per_aligned, per_left["customer"].eqNullSafe(per_aligned["__customer"]), "left").select(
        "customer", "left_rows", "left_only", "aligned_rows", "bfr_not_matched", "aft_not_matched"
    )
    return joined.fillna(0, ["aligned_rows", "bfr_not_matched", "aft_not_matched"]).select(
        "customer",
        "left_rows",
        "left_only",
        *[F.col(c).cast("bigint").alias(c) for c in ("aligned_rows", "bfr_not_matched", "aft_not_matched")],
    )


def engine_value_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per engine serial: rows per side, one-sided rows, aligned rows and margin-before mismatches."""
    lp, rp = _prepared(spark, data_dir)
    lflag = flag_one_sided(lp.select(*KEYS), rp, KEYS).select("esn", F.lit(0).alias("__side"), "one_sided")
    rflag = flag_one_sided(rp.select(*KEYS), lp, KEYS).select("esn", F.lit(1).alias("__side"), "one_sided")
    per_rows = lflag.unionByName(rflag).where(F.col("esn").isNotNull()).groupBy("esn").agg(
        F.count_if(F.col("__side") == 0).cast("bigint").alias("left_rows"),
        F.count_if(F.col("__side") == 1).cast("bigint").alias("right_rows"),
        F.count_if((F.col("__side") == 0) & F.col("one_sided")).cast("bigint").alias("left_only"),
        F.count_if((F.col("__side") == 1) & F.col("one_sided")).cast("bigint").alias("right_only"),
    )
    counted = verdict_counts_from_sides(lp, rp, KEYS, [BFR], by="esn")
    per_aligned = counted.select("esn", "aligned_rows", F.col("not_matched").alias("bfr_not_matched"))
    return per_rows.join(per_aligned, "esn", "left").fillna(0, ["aligned_rows", "bfr_not_matched"])


ENGINE_VALUE_BREAKDOWN_SQL = f"""
WITH {STATS_SIDES},
lo AS (SELECT * FROM l WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.esn = l.esn AND r.event_date = l.event_date)),
ro AS (SELECT * FROM r WHERE NOT EXISTS (SELECT 1 FROM l WHERE r.esn = l.esn AND r.event_date = l.event_date)),
a AS (SELECT l.esn, l.{BFR} AS bl, r.{BFR} AS br {_LR}),
e AS (SELECT esn FROM l WHERE esn IS NOT NULL UNION SELECT esn FROM r WHERE esn IS NOT NULL)
SELECT e.esn,
  (SELECT count(*) FROM l WHERE l.esn = e.esn) AS left_rows,
  (SELECT count(*) FROM r WHERE r.esn = e.esn) AS right_rows,
  (SELECT count(*) FROM lo WHERE lo.esn = e.esn) AS left_only,
  (SELECT count(*) FROM ro WHERE ro.esn = e.esn) AS right_only,
  (SELECT count(*) FROM a WHERE a.esn = e.esn) AS aligned_rows,
  (SELECT count(*) FROM a WHERE a.esn = e.esn AND NOT coalesce(a.bl = a.br, false)) AS bfr_not_matched
FROM e
"""

OPERATOR_VALUE_BREAKDOWN_SQL = f"""
WITH {STATS_SIDES},
lf AS (SELECT l.customer, NOT EXISTS (SELECT 1 FROM r WHERE r.esn = l.esn AND r.event_date = l.event_date) AS one_sided FROM l),
a AS (SELECT l.customer, l.{BFR} = r.{BFR} AS bm, l.{AFT} = r.{AFT} AS am {_LR}),
pl AS (SELECT customer, count(*) AS left_rows, count(*) FILTER (WHERE one_sided) AS left_only FROM lf GROUP BY customer),
pa AS (SELECT customer, count(*) AS aligned_rows, count(*) FILTER (WHERE NOT coalesce(bm, false)) AS bfr_not_matched,
              count(*) FILTER (WHERE NOT coalesce(am, false)) AS aft_not_matched FROM a GROUP BY customer)
SELECT pl.customer, pl.left_rows, pl.left_only, coalesce(pa.aligned_rows, 0) AS aligned_rows,
       coalesce(pa.bfr_not_matched, 0) AS bfr_not_matched, coalesce(pa.aft_not_matched, 0) AS aft_not_matched
FROM pl LEFT JOIN pa ON pl.customer IS NOT DISTINCT FROM pa.customer
"""


# ---------------------------------------------------------------- the whole job

VALUE_SPEC = ValueSpec(measures=(BFR, AFT), diff_measures=(BFR, AFT))


def value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered value counts, computed without writing anything."""
    left, right = _raw(spark, data_dir)
    return reconcile_values(left, right, VALUE_SPEC).summary


def _value_summary_sql(by_date: bool) -> str:
    if by_date:
        aligned = """
lk AS (SELECT * FROM l WHERE event_date IN (SELECT event_date FROM r)),
rk AS (SELECT * FROM r WHERE event_date IN (SELECT event_date FROM l)),
a AS (SELECT lk.tk_egthdm_bfr AS lb, rk.tk_egthdm_bfr AS rb, lk.tk_egthdm_aft AS la, rk.tk_egthdm_aft AS ra
      FROM lk LEFT JOIN rk ON lk.esn = rk.esn AND lk.event_date = rk.event_date),
m AS (SELECT count(*) AS n FROM lk)"""
    else:
        aligned = """
a AS (SELECT l.tk_egthdm_bfr AS lb, r.tk_egthdm_bfr AS rb, l.tk_egthdm_aft AS la, r.tk_egthdm_aft AS ra
      FROM l JOIN r ON l.esn = r.esn AND l.event_date = r.event_date),
m AS (SELECT count(*) AS n FROM l WHERE EXISTS (SELECT 1 FROM r WHERE r.esn = l.esn AND r.event_date = l.event_date))"""
    return f"""
WITH {STATS_SIDES}, {aligned},
s AS (
  SELECT 1 AS position, (SELECT count(*) FROM engine_stats_left) AS count
  UNION ALL SELECT 2, (SELECT count(*) FROM engine_stats_right)
  UNION ALL SELECT 3, (SELECT n FROM m)
  UNION ALL SELECT 4, (SELECT count(*) FROM l WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.esn = l.esn AND r.event_date = l.event_date))
  UNION ALL SELECT 5, (SELECT count(*) FROM r WHERE NOT EXISTS (SELECT 1 FROM l WHERE r.esn = l.esn AND r.event_date = l.event_date))
  UNION ALL SELECT 6, (SELECT count(*) FROM a WHERE NOT coalesce(lb = rb, false))
  UNION ALL SELECT 7, (SELECT count(*) FROM a WHERE lb = rb)
  UNION ALL SELECT 8, (SELECT count(*) FROM a WHERE NOT coalesce(la = ra, false))
  UNION ALL SELECT 9, (SELECT count(*) FROM a WHERE la = ra))
SELECT CAST(position AS INTEGER) AS position, CAST(count AS BIGINT) AS count FROM s
"""


VALUE_SUMMARY_SQL = _value_summary_sql(False)
VALUE_SUMMARY_BY_DATE_SQL = _value_summary_sql(True)


def reconcile_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole value job: writes every report to a fresh shared folder, returns the summary."""
    left, right = _raw(spark, data_dir)
    return run_values(left, right, fresh_dir(spark, "values"), VALUE_SPEC)


def reconcile_values_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value job with its original date-based alignment; writes every report."""
    left, right = _raw(spark, data_dir)
    spec = ValueSpec(measures=(BFR, AFT), diff_measures=(BFR, AFT), align="date")
    return run_values(left, right, fresh_dir(spark, "values"), spec)


def measure_report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV folder per margin measure and read all of them back as one table."""
    measures = [BFR, AFT]
    aligned = _aligned(spark, data_dir, measures)
    path = fresh_dir(spark, "measure_reports")
    write_measure_reports(measure_reports(aligned, KEYS, measures, measures), path)
    back = read_measure_reports(spark, path)
    return back.select(
        "measure", *KEYS, "value_left", "value_right", "verdict", F.col("difference").cast("double").alias("difference")
    )


MEASURE_REPORT_SINK_SQL = _long_sql([BFR, AFT], [BFR, AFT])


def value_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of event and margin measure: aligned rows, Not Matched rows and approximate difference quantiles.

    ``month`` is the first seven characters of the cut event date (NULL when
    the date has no day).  ``median_abs_difference`` and ``p90_abs_difference``
    come from ``percentile_approx`` over the absolute non-NULL differences;
    it merges per-task sketches, so no month is gathered in one place.
    """
    measures = [BFR, AFT]
    aligned = _aligned(spark, data_dir, measures)
    long = measure_reports(aligned, KEYS, measures, measures).withColumn(
        "month", F.when(parse_day("event_date").isNotNull(), F.substring("event_date", 1, 7))
    )
    q = F.percentile_approx(F.when(F.col("difference").isNotNull(), F.abs("difference")), [0.5, 0.9], 10000)
    return long.groupBy("month", "measure").agg(
        F.count(F.lit(1)).cast("bigint").alias("aligned_rows"),
        F.count_if(F.col("verdict") == "Not Matched").cast("bigint").alias("not_matched"),
        q.alias("__q"),
    ).select(
        "month",
        "measure",
        "aligned_rows",
        "not_matched",
        F.col("__q")[0].alias("median_abs_difference"),
        F.col("__q")[1].alias("p90_abs_difference"),
    )


def align_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sides' values on one row per key match: key, every shared column with ``_left``, then with ``_right``."""
    lp, rp = _prepared(spark, data_dir)
    return align(lp, rp, KEYS)


def consolidated_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide report: aligned rows with verdicts and differences for both margin measures appended."""
    lp, rp = _prepared(spark, data_dir)
    return compare_columns(align(lp, rp, KEYS), [BFR, AFT], [BFR, AFT], KEYS)


def _wide_select() -> str:
    names = [
        "event_type", "current_shop_visit_count", "shop_visit", "org_key_column", "engine_family", "source_type",
        "event_date_prev", "event_date_next", "tk_egthdm_bfr", "tk_egthdm_aft", "tk_egthdm_det_rate_prev",
        "tk_egthdm_det_rate_next", "tk_egthdm_prev", "tk_egthdm_next", "tk_egthdm_rec", "tk_egthdm_delta_prev",
        "flight_dttm", "rdf_sedi_ecsn", "rdf_sedi_ecsv", "engine_type", "aircraft_id", "engine_position", "fleet",
        "flight_dttm_next", "ecsw", "esn_run_no", "customer", "operator_name", "engine_model", "zone", "region",
        "country", "tk_egthdm_init", "tk_egthdm_delta_init", "tk_egthdm_ret", "category_count", "shift_cause_flag",
        "shift_cause", "install_date",
    ]
    return ", ".join([f"l.{c} AS {c}_left" for c in names] + [f"r.{c} AS {c}_right" for c in names])


ALIGN_RECORDS_SQL = f"{_JOINED} SELECT l.esn, l.event_date, {_wide_select()} {_LR}"

CONSOLIDATED_COMPARISON_SQL = (
    f"{_JOINED} SELECT l.esn, l.event_date, {_wide_select()}, "
    + ", ".join(
        f"{_verdict_sql(m)} AS {m}_comparison, {sql_percent_difference(f'l.{m}', f'r.{m}')} AS {m}_difference" for m in [BFR, AFT]
    )
    + f" {_LR}"
)


SUMMARY_LABELS_SQL = """
SELECT l.column_name,
       'Number of mismatched events in column (' || upper(l.column_name) || '):' AS mismatched_label,
       'Number of matched events in column (' || upper(l.column_name) || '):' AS matched_label
FROM (DESCRIBE engine_stats_left) l JOIN (DESCRIBE engine_stats_right) r ON l.column_name = r.column_name
WHERE l.column_name <> '_c0'
"""

COMMON_COLUMNS_SQL = f"""
SELECT 'left' AS side, esn, event_date, {", ".join(n for n in [
    "event_type", "current_shop_visit_count", "shop_visit", "org_key_column", "engine_family", "source_type",
    "event_date_prev", "event_date_next", "tk_egthdm_bfr", "tk_egthdm_aft", "tk_egthdm_det_rate_prev",
    "tk_egthdm_det_rate_next", "tk_egthdm_prev", "tk_egthdm_next", "tk_egthdm_rec", "tk_egthdm_delta_prev",
    "flight_dttm", "rdf_sedi_ecsn", "rdf_sedi_ecsv", "engine_type", "aircraft_id", "engine_position", "fleet",
    "flight_dttm_next", "ecsw", "esn_run_no", "customer", "operator_name", "engine_model", "zone", "region",
    "country", "tk_egthdm_init", "tk_egthdm_delta_init", "tk_egthdm_ret", "category_count", "shift_cause_flag",
    "shift_cause", "install_date"])}
FROM engine_stats_left
UNION ALL BY NAME
SELECT 'right' AS side, * EXCLUDE (ecne) FROM engine_stats_right
"""

# The right statistics table's non-key columns, in its own order.
_RIGHT_OTHER_COLUMNS = [
    "tk_egthdm_init", "shop_visit", "flight_dttm_next", "aircraft_id", "engine_position", "tk_egthdm_ret", "country",
    "rdf_sedi_ecsn", "tk_egthdm_delta_init", "shift_cause", "esn_run_no", "tk_egthdm_rec", "tk_egthdm_aft",
    "org_key_column", "current_shop_visit_count", "operator_name", "event_date_next", "tk_egthdm_prev", "tk_egthdm_bfr",
    "tk_egthdm_det_rate_prev", "ecne", "install_date", "zone", "shift_cause_flag", "flight_dttm", "ecsw",
    "event_date_prev", "tk_egthdm_delta_prev", "category_count", "engine_family", "engine_model", "engine_type",
    "tk_egthdm_next", "fleet", "customer", "region", "rdf_sedi_ecsv", "event_type", "tk_egthdm_det_rate_next",
    "source_type",
]

SUFFIX_COLUMNS_SQL = (
    "SELECT esn, event_date, " + ", ".join(f"{c} AS {c}_right" for c in _RIGHT_OTHER_COLUMNS) + " FROM engine_stats_right"
)


# ---------------------------------------------------------------- neighbouring events

NEIGHBOUR_DAYS = ["event_date_prev", "event_date_next"]
# Per measure, where the events next to it repeat its value, and the day they say it is from.
WITNESSES = {AFT: ("tk_egthdm_prev", "event_date_prev"), BFR: ("tk_egthdm_next", "event_date_next")}


def _by_day(spark: SparkSession, data_dir: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The chosen columns of both extracts, with event days cut from their texts."""
    left, right = (df.select(*columns) for df in _raw(spark, data_dir))
    return cut_to_day(left, ["event_date", *NEIGHBOUR_DAYS]), cut_to_day(right, ["event_date", *NEIGHBOUR_DAYS])


def lost_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that an engine's events name as their neighbour, though neither extract holds that event."""
    left, right = _by_day(spark, data_dir, [*KEYS, *NEIGHBOUR_DAYS])
    return lost_events(left, right, "esn", "event_date", NEIGHBOUR_DAYS)


_ALL_EVENTS = "events AS (" + " UNION ALL ".join(
    f"SELECT '{side}' AS side, esn, substr(event_date, 1, 10) AS day, substr(event_date_prev, 1, 10) AS prev_day, "
    f"substr(event_date_next, 1, 10) AS next_day, tk_egthdm_prev, tk_egthdm_next FROM engine_stats_{side}"
    for side in ("left", "right")
) + ")"

LOST_EVENTS_SQL = f"""
WITH {_ALL_EVENTS},
named AS (SELECT side, esn, prev_day AS day FROM events
          UNION ALL SELECT side, esn, next_day FROM events WHERE next_day IS DISTINCT FROM prev_day)
SELECT esn, day AS event_date, count(*) FILTER (WHERE side = 'left') AS left_mentions, count(*) FILTER (WHERE side = 'right') AS right_mentions
FROM named n
WHERE esn IS NOT NULL AND day IS NOT NULL AND NOT EXISTS (SELECT 1 FROM events e WHERE e.esn = n.esn AND e.day = n.day)
GROUP BY 1, 2
"""


def phantom_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-sided events that only repeat a confirmed event's values under another engine or date, per side."""
    left, right = (cut_to_day(df, ["event_date"]) for df in _raw(spark, data_dir))
    found = [
        repeated_events(own, other, KEYS, ["_c0"]).select(F.lit(side).alias("side"), "*")
        for side, own, other in (("left", left, right), ("right", right, left))
    ]
    return found[0].unionByName(found[1])


def _phantoms_sql(side: str, other: str) -> str:
    return f"""
SELECT DISTINCT '{side}' AS side, p.esn, p.day AS event_date, o.esn AS original_esn, o.day AS original_event_date
FROM {side}_rows p JOIN {side}_rows o ON p.v = o.v
WHERE NOT EXISTS (SELECT 1 FROM {other}_rows x WHERE x.esn = p.esn AND x.day = p.day)
  AND EXISTS (SELECT 1 FROM {other}_rows x WHERE x.esn = o.esn AND x.day = o.day)"""


def _rows_sql(side: str, columns: list[str]) -> str:
    """An extract's rows with all values that are not part of the key as one list."""
    return f"{side}_rows AS (SELECT esn, substr(event_date, 1, 10) AS day, [{', '.join(columns)}] AS v FROM engine_stats_{side})"


_LEFT_OTHER_COLUMNS = [c for c in _RIGHT_OTHER_COLUMNS if c != "ecne"] + ["quality_check_all"]

PHANTOM_EVENTS_SQL = f"""
WITH {_rows_sql("left", _LEFT_OTHER_COLUMNS)}, {_rows_sql("right", _RIGHT_OTHER_COLUMNS)}
{_phantoms_sql("left", "right")} UNION ALL {_phantoms_sql("right", "left")}
"""


def adjudicate_disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every margin value the two systems disagree on, the side that the engine's neighbouring events back."""
    left, right = _by_day(spark, data_dir, [*KEYS, *NEIGHBOUR_DAYS, *WITNESSES, *[value for value, _ in WITNESSES.values()]])
    return adjudicate(left, right, KEYS, WITNESSES)


def _disputes_sql(measure: str) -> str:
    value, day = WITNESSES[measure][0], WITNESSES[measure][1].replace("event_date_", "") + "_day"

    def backed(x: str) -> str:
        return (
            f"EXISTS (SELECT 1 FROM events e WHERE e.esn = l.esn AND e.{day} = l.day "
            f"AND abs({sql_number('e.' + value)} - {sql_number(x)}) < 0.0001)"
        )

    return f"""
SELECT '{measure}' AS measure, l.esn, l.day AS event_date, l.v AS value_left, r.v AS value_right, {backed('l.v')} AS a, {backed('r.v')} AS b
FROM (SELECT esn, substr(event_date, 1, 10) AS day, {measure} AS v FROM engine_stats_left) l
JOIN (SELECT esn, substr(event_date, 1, 10) AS day, {measure} AS v FROM engine_stats_right) r ON l.esn = r.esn AND l.day = r.day
WHERE l.v = r.v IS NOT TRUE"""


ADJUDICATE_DISPUTES_SQL = f"""
WITH {_ALL_EVENTS}
SELECT measure, esn, event_date, value_left, value_right,
       CASE WHEN a AND b THEN 'both' WHEN a THEN 'left' WHEN b THEN 'right' ELSE 'neither' END AS backed
FROM ({_disputes_sql(AFT)} UNION ALL {_disputes_sql(BFR)})
"""


def find_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest sets of shared columns that identify an event in both extracts."""
    return find_keys(*_raw(spark, data_dir))


def renamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each column of either extract, the other's column that holds the same values for the same events."""
    left, right = (cut_to_day(df, ["event_date"]) for df in _raw(spark, data_dir))
    return counterpart_columns(left, right, KEYS)


RENAMED_COLUMNS_SQL = """
WITH l AS (SELECT row_number() OVER () AS i, * REPLACE (substr(event_date, 1, 10) AS event_date, CAST(_c0 AS VARCHAR) AS _c0) FROM engine_stats_left),
r AS (SELECT row_number() OVER () AS j, * REPLACE (substr(event_date, 1, 10) AS event_date) FROM engine_stats_right),
a AS (SELECT i, j FROM l JOIN r USING (esn, event_date)),
lv AS (FROM (SELECT * EXCLUDE (esn, event_date) FROM l) UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (i))))),
rv AS (FROM (SELECT * EXCLUDE (esn, event_date) FROM r) UNPIVOT INCLUDE NULLS (w FOR d IN (COLUMNS(* EXCLUDE (j))))),
p AS (SELECT c, d, coalesce(count(*) FILTER (v = w) / nullif(count(*) FILTER (v IS NOT NULL OR w IS NOT NULL), 0), 0) AS agreement
      FROM a JOIN lv USING (i) JOIN rv USING (j) GROUP BY c, d),
lc AS (SELECT column_name, column_index FROM duckdb_columns() WHERE table_name = 'engine_stats_left'),
rc AS (SELECT column_name, column_index FROM duckdb_columns() WHERE table_name = 'engine_stats_right'),
b AS (SELECT 'left' AS side, c AS column_name, d AS other, agreement, rc.column_index AS place FROM p JOIN rc ON rc.column_name = d
      UNION ALL SELECT 'right', d, c, agreement, lc.column_index FROM p JOIN lc ON lc.column_name = c)
SELECT side, column_name, CASE WHEN agreement > 0 THEN other END AS counterpart, agreement
FROM b QUALIFY row_number() OVER (PARTITION BY side, column_name ORDER BY agreement DESC, other = column_name DESC, place) = 1
"""


def merged_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both extracts merged into one table of events, which is written next to the rows that name no event."""
    left, right = (cut_to_day(df, ["event_date"]) for df in _raw(spark, data_dir))
    return run_merge(left, right, KEYS, fresh_dir(spark, "merged_stats"))
