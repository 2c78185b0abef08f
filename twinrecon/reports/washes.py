"""Reports over the wash extracts (the presence job and its building blocks).

Every function takes a session and the folder holding the tables, reads
``washes_left`` and ``washes_right`` and returns a lazy DataFrame.  Key
``(esn, wash_date)`` and group ``(esn, wash_type)`` compare as raw text.
Each ``*_SQL`` constant states the same result in DuckDB SQL over views
named like the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import normalize_prefix, parse_day
from ..operators.attribution import attribution_by_first_column, column_attribution, mismatch_count
from ..operators.columns import derive_columns, sort_by_key
from ..operators.drift import drift_clusters, transitive_right_residual
from ..operators.history import merge_histories
from ..operators.pairing import repeat_by
from ..operators.presence import (
    DAY,
    LEFT_COUNT,
    RIGHT_COUNT,
    candidate_pairs,
    flag_one_sided,
    left_residual,
    near_pairs_with_counts,
    one_sided,
    one_sided_counts,
    pairs_in_range,
    right_residual,
    second_round_matches,
    tolerance_filter,
)
from ..operators.reasons import explain_one_sided
from ..plans.presence import PresenceSpec, reconcile_presence, run_presence
from ..sources.csv import read_extract, write_extract
from ..sources.storage import fresh_dir
from ..sources.tables import WASHES_LEFT, WASHES_RIGHT, read_table
from ._sql import WASH_ONE_SIDED, sql_day, sql_days_between, wash_pairs

KEYS = ["esn", "wash_date"]
GROUP = ["esn", "wash_type"]
DATE = "wash_date"
ATTRS = ["wash_date", "source_type", "engine_family"]
ATTRIBUTION_COLUMNS = ["esn", "wash_date", "wash_type", "source_type", "engine_family"]
ROW_COLUMNS = ["esn", "wash_date", "wash_type", "source_type", "engine_family"]


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, WASHES_LEFT), read_table(spark, data_dir, WASHES_RIGHT)


def _one_sided(spark, data_dir):
    left, right = _sides(spark, data_dir)
    lo, ro = one_sided(left, right, KEYS)
    return left, right, lo, ro


def _pairs(lo, ro, days=7):
    return near_pairs_with_counts(lo, ro, GROUP, DATE, days, ATTRS)


# ---------------------------------------------------------------- counts

def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input and one-sided row counts of the wash extracts, in one row and one shuffle."""
    left, right = _sides(spark, data_dir)
    return one_sided_counts(left, right, KEYS)


ROW_COUNTS_SQL = f"""
WITH {WASH_ONE_SIDED}
SELECT (SELECT count(*) FROM washes_left) AS left_rows, (SELECT count(*) FROM washes_right) AS right_rows,
       (SELECT count(*) FROM lo) AS left_only, (SELECT count(*) FROM ro) AS right_only
"""


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-range candidate pairs (repeats multiplying) against distinct near-match pairs."""
    _, _, lo, ro = _one_sided(spark, data_dir)
    pairs = _pairs(lo, ro)
    return pairs.agg(
        pairs_in_range(pairs).alias("pairs_in_range"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_pairs"),
    )


DISTINCT_PAIRS_SQL = f"""
WITH {WASH_ONE_SIDED},
inrange AS (SELECT lo.esn, lo.wash_type, lo.wash_date AS a, lo.source_type AS b, lo.engine_family AS c,
                   ro.wash_date AS d, ro.source_type AS e, ro.engine_family AS f
            FROM lo JOIN ro ON lo.esn = ro.esn AND lo.wash_type = ro.wash_type
            WHERE abs({sql_days_between(sql_day('lo.wash_date'), sql_day('ro.wash_date'))}) < 7)
SELECT (SELECT count(*) FROM inrange) AS pairs_in_range,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM inrange)) AS distinct_pairs
"""


def mismatch_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows on either side with no partner equal on all five columns (left family cut to its prefix)."""
    left, right = _sides(spark, data_dir)
    return mismatch_count(left, right, ATTRIBUTION_COLUMNS, {"engine_family": normalize_prefix})


_NORM_LEFT = "(SELECT esn, wash_date, wash_type, source_type, trim(split_part(engine_family, '-', 1)) AS engine_family FROM washes_left)"

MISMATCH_COUNT_SQL = f"""
WITH nl AS {_NORM_LEFT},
a AS (SELECT count(*) AS n FROM nl l WHERE NOT EXISTS (SELECT 1 FROM washes_right r WHERE r.esn = l.esn AND r.wash_date = l.wash_date
        AND r.wash_type = l.wash_type AND r.source_type = l.source_type AND r.engine_family = l.engine_family)),
b AS (SELECT count(*) AS n FROM washes_right r WHERE NOT EXISTS (SELECT 1 FROM nl l WHERE r.esn = l.esn AND r.wash_date = l.wash_date
        AND r.wash_type = l.wash_type AND r.source_type = l.source_type AND r.engine_family = l.engine_family))
SELECT a.n AS left_unmatched, b.n AS right_unmatched, a.n + b.n AS mismatching FROM a, b
"""


def column_attribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatching rows charged to the first column, in left order, where they lose their partner."""
    left, right = _sides(spark, data_dir)
    return column_attribution(left, right, ATTRIBUTION_COLUMNS, {"engine_family": normalize_prefix}).drop(
        "left_unmatched", "right_unmatched"
    )


def column_attribution_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column attribution with no value rewritten on either side."""
    left, right = _sides(spark, data_dir)
    return column_attribution(left, right, ATTRIBUTION_COLUMNS).drop("left_unmatched", "right_unmatched")


def _attribution_sql(left_source: str) -> str:
    cols = ATTRIBUTION_COLUMNS
    parts = []
    for k in range(1, len(cols) + 1):
        cond = " AND ".join(f"r.{c} = l.{c}" for c in cols[:k])
        parts.append(
            f"SELECT {k} AS position, '{cols[k-1]}' AS \"column\", "
            f"(SELECT count(*) FROM {left_source} l WHERE NOT EXISTS (SELECT 1 FROM washes_right r WHERE {cond})) + "
            f"(SELECT count(*) FROM washes_right r WHERE NOT EXISTS (SELECT 1 FROM {left_source} l WHERE {cond})) AS cumulative"
        )
    union = "\nUNION ALL\n".join(parts)
    return f"""
WITH m AS ({union})
SELECT CAST(position AS INTEGER) AS position, "column", CAST(cumulative AS BIGINT) AS cumulative,
       CAST(cumulative - coalesce(lag(cumulative) OVER (ORDER BY position), 0) AS BIGINT) AS net
FROM m
"""


COLUMN_ATTRIBUTION_SQL = _attribution_sql(_NORM_LEFT)
COLUMN_ATTRIBUTION_RAW_SQL = _attribution_sql("washes_left")


# ---------------------------------------------------------------- rows and columns

def sort_by_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The right wash extract ordered by esn, then wash_date, as text with NULL first."""
    _, right = _sides(spark, data_dir)
    return sort_by_key(right, KEYS)


def normalize_prefix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct left engine family with its trimmed prefix before the first hyphen."""
    left, _ = _sides(spark, data_dir)
    return left.select("engine_family").distinct().withColumn("family_prefix", normalize_prefix("engine_family"))


NORMALIZE_PREFIX_SQL = """
SELECT engine_family, trim(split_part(engine_family, '-', 1)) AS family_prefix
FROM (SELECT DISTINCT engine_family FROM washes_left)
"""


def parse_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct wash date text of either extract with its day, NULL where none."""
    left, right = _sides(spark, data_dir)
    texts = left.select(DATE).unionByName(right.select(DATE)).where(F.col(DATE).isNotNull()).distinct()
    return texts.withColumn("wash_day", parse_day(DATE))


PARSE_DATE_SQL = f"""
SELECT wash_date, {sql_day('wash_date')} AS wash_day
FROM (SELECT wash_date FROM washes_left UNION SELECT wash_date FROM washes_right) WHERE wash_date IS NOT NULL
"""


def derive_columns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The left extract with its wash day and engine family prefix added."""
    left, _ = _sides(spark, data_dir)
    return derive_columns(left, {"wash_day": parse_day(DATE), "family_prefix": normalize_prefix("engine_family")})


DERIVE_COLUMNS_SQL = f"""
SELECT *, {sql_day('wash_date')} AS wash_day, trim(split_part(engine_family, '-', 1)) AS family_prefix FROM washes_left
"""


# ---------------------------------------------------------------- one-sided rows and pairs

def missing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole rows whose key has no partner on the other side, tagged with their side."""
    _, right, lo, ro = _one_sided(spark, data_dir)
    lo = lo.select(F.lit("left").alias("side"), *ROW_COLUMNS, F.lit(None).cast(right.schema["loaded_at"].dataType).alias("loaded_at"))
    ro = ro.select(F.lit("right").alias("side"), *ROW_COLUMNS, "loaded_at")
    return lo.unionByName(ro)


MISSING_RECORDS_SQL = f"""
WITH {WASH_ONE_SIDED}
SELECT 'left' AS side, esn, wash_date, wash_type, source_type, engine_family, CAST(NULL AS TIMESTAMP) AS loaded_at FROM lo
UNION ALL
SELECT 'right', esn, wash_date, wash_type, source_type, engine_family, loaded_at FROM ro
"""


def candidate_pairs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer pairing of one-sided rows in the same engine and wash type, with day distance."""
    _, _, lo, ro = _one_sided(spark, data_dir)
    return candidate_pairs(lo, ro, GROUP, DATE, ATTRS)


CANDIDATE_PAIRS_SQL = f"""
WITH {WASH_ONE_SIDED}
SELECT coalesce(a.esn, b.esn) AS esn, coalesce(a.wash_type, b.wash_type) AS wash_type,
       a.wash_date AS wash_date_left, a.source_type AS source_type_left, a.engine_family AS engine_family_left,
       b.wash_date AS wash_date_right, b.source_type AS source_type_right, b.engine_family AS engine_family_right,
       abs({sql_days_between(sql_day('a.wash_date'), sql_day('b.wash_date'))}) AS date_diff
FROM lo a FULL OUTER JOIN ro b ON a.esn = b.esn AND a.wash_type = b.wash_type
"""


def near_matches_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct one-sided pairs in the same group strictly under 7 days apart."""
    _, _, lo, ro = _one_sided(spark, data_dir)
    return _pairs(lo, ro).drop(LEFT_COUNT, RIGHT_COUNT, DAY + "_left", DAY + "_right")


NEAR_MATCHES_SQL = f"""
WITH {WASH_ONE_SIDED}, {wash_pairs()}
SELECT * EXCLUDE (right_day) FROM pairs
"""


def tolerance_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate pairs strictly under 7 days apart, repeats kept.

    Same rows as filtering :func:`candidate_pairs_report`, produced from the
    distinct pairs with their multiplicities so the band never needs the
    full group pairing.
    """
    _, _, lo, ro = _one_sided(spark, data_dir)
    pairs = repeat_by(_pairs(lo, ro), F.col(LEFT_COUNT) * F.col(RIGHT_COUNT))
    return tolerance_filter(pairs, 7).drop(LEFT_COUNT, RIGHT_COUNT, DAY + "_left", DAY + "_right")


TOLERANCE_FILTER_SQL = f"""
WITH {WASH_ONE_SIDED}
SELECT a.esn, a.wash_type, a.wash_date AS wash_date_left, a.source_type AS source_type_left, a.engine_family AS engine_family_left,
       b.wash_date AS wash_date_right, b.source_type AS source_type_right, b.engine_family AS engine_family_right,
       abs({sql_days_between(sql_day('a.wash_date'), sql_day('b.wash_date'))}) AS date_diff
FROM lo a JOIN ro b ON a.esn = b.esn AND a.wash_type = b.wash_type
WHERE abs({sql_days_between(sql_day('a.wash_date'), sql_day('b.wash_date'))}) < 7
"""


def second_round_matches_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right one-sided rows under 7 days from a right date paired in round one, same group."""
    _, _, lo, ro = _one_sided(spark, data_dir)
    return second_round_matches(ro, _pairs(lo, ro), GROUP, DATE, 7)


SECOND_ROUND_MATCHES_SQL = f"""
WITH {WASH_ONE_SIDED}, {wash_pairs()},
pd AS (SELECT DISTINCT esn, wash_type, wash_date_right AS paired_date, right_day FROM pairs)
SELECT DISTINCT ro.esn, ro.wash_type, ro.wash_date, pd.paired_date,
       abs({sql_days_between(sql_day('ro.wash_date'), 'pd.right_day')}) AS date_diff
FROM ro JOIN pd ON ro.esn = pd.esn AND ro.wash_type = pd.wash_type
WHERE abs({sql_days_between(sql_day('ro.wash_date'), 'pd.right_day')}) < 7
"""


def residual_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-sided rows not explained by date drift, both sides, tagged with their side."""
    _, _, lo, ro = _one_sided(spark, data_dir)
    pairs = _pairs(lo, ro)
    lres = left_residual(lo, pairs, GROUP, DATE)
    rres = right_residual(ro, pairs, GROUP, DATE, 7, 2)
    return lres.select(F.lit("left").alias("side"), *ROW_COLUMNS).unionByName(
        rres.select(F.lit("right").alias("side"), *ROW_COLUMNS)
    )


def _residual_ctes(days: int = 7) -> str:
    return f"""
{WASH_ONE_SIDED}, {wash_pairs(days)},
lres AS (SELECT * FROM lo WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.esn = lo.esn AND p.wash_type = lo.wash_type
           AND p.wash_date_left = lo.wash_date)),
rres AS (SELECT * FROM ro WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.esn = ro.esn AND p.wash_type = ro.wash_type
           AND abs({sql_days_between(sql_day('ro.wash_date'), 'p.right_day')}) < {days}))
"""


RESIDUAL_RECORDS_SQL = f"""
WITH {_residual_ctes()}
SELECT 'left' AS side, esn, wash_date, wash_type, source_type, engine_family FROM lres
UNION ALL
SELECT 'right', esn, wash_date, wash_type, source_type, engine_family FROM rres
"""


def transitive_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right residuals when the drift hop from paired right days repeats until nothing changes."""
    _, _, lo, ro = _one_sided(spark, data_dir)
    return transitive_right_residual(ro, _pairs(lo, ro), GROUP, DATE, 7)


def drift_clusters_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of one-sided days linked across sides by drift under 7 days."""
    _, _, lo, ro = _one_sided(spark, data_dir)
    return drift_clusters(lo, ro, GROUP, DATE, 7)


def approx_distinct_missing_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct engines with one-sided rows, per side (HyperLogLog++, 1% error)."""
    _, _, lo, ro = _one_sided(spark, data_dir)

    def est(df, side):
        return df.agg(F.approx_count_distinct("esn", 0.01).cast("double").alias("engines")).select(
            F.lit(side).alias("side"), "engines"
        )

    return est(lo, "left").unionByName(est(ro, "right"))


APPROX_DISTINCT_MISSING_ENGINES_SQL = f"""
WITH {WASH_ONE_SIDED}
SELECT 'left' AS side, CAST(count(DISTINCT esn) AS DOUBLE) AS engines FROM lo
UNION ALL SELECT 'right', CAST(count(DISTINCT esn) AS DOUBLE) FROM ro
"""


# ---------------------------------------------------------------- the whole job

def presence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered presence counts, computed without writing anything."""
    left, right = _sides(spark, data_dir)
    return reconcile_presence(left, right, PresenceSpec(columns=ATTRIBUTION_COLUMNS)).summary


def reconcile_presence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole presence job: writes its reports to a fresh shared folder, returns the summary."""
    left, right = _sides(spark, data_dir)
    return run_presence(left, right, fresh_dir(spark, "presence"), PresenceSpec(columns=ATTRIBUTION_COLUMNS))


def reconcile_presence_one_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """The presence job with the right-side second round off."""
    left, right = _sides(spark, data_dir)
    return run_presence(left, right, fresh_dir(spark, "presence"), PresenceSpec(columns=ATTRIBUTION_COLUMNS, rounds=1))


def tolerance_sweep(spark: SparkSession, data_dir: str, max_days: int = 14) -> DataFrame:
    """Near-match pairs and residuals for every tolerance from 1 to ``max_days`` days, in one pass.

    Pairs are found once at the widest tolerance.  Each distinct pair knows
    its distance; each left one-sided row the smallest distance of its pairs;
    each right one-sided row the smallest tolerance at which a paired right
    day covers it (``max(pair distance, distance to that day)``).  A row
    counts as a residual at every tolerance not above that number.
    """
    _, _, lo, ro = _one_sided(spark, data_dir)
    pairs = _pairs(lo, ro, max_days)
    left_need = pairs.groupBy(*GROUP, F.col("wash_date_left").alias(DATE)).agg(F.min("date_diff").alias("need"))
    lneed = lo.join(left_need, [*GROUP, DATE], "left").select("need")
    span = max_days - 1
    paired_days = pairs.groupBy(*GROUP, F.col(DAY + "_right").alias("__p")).agg(F.min("date_diff").alias("__pmin"))
    cover = (
        paired_days.select(*GROUP, "__p", "__pmin", F.explode(F.sequence(F.date_sub("__p", span), F.date_add("__p", span))).alias(DAY))
        .groupBy(*GROUP, DAY)
        .agg(F.min(F.greatest(F.col("__pmin"), F.abs(F.datediff(F.col(DAY), F.col("__p"))))).alias("need"))
    )
    rneed = ro.withColumn(DAY, parse_day(DATE)).join(cover, [*GROUP, DAY], "left").select("need")

    def per_days(needs: DataFrame, kind: str, counts_as_residual: bool) -> DataFrame:
        grouped = needs.groupBy("need").agg(F.count(F.lit(1)).alias("n"))
        t = F.explode(F.sequence(F.lit(1), F.lit(max_days))).alias("days")
        hit = (F.col("need").isNull() | (F.col("need") >= F.col("days"))) if counts_as_residual else (F.col("need") < F.col("days"))
        return (
            grouped.select("need", "n", t)
            .groupBy("days")
            .agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("v"))
            .withColumn("kind", F.lit(kind))
        )

    parts = (
        per_days(pairs.select(F.col("date_diff").alias("need")), "near_match_pairs", False)
        .unionByName(per_days(lneed, "left_residual", True))
        .unionByName(per_days(rneed, "right_residual", True))
    )
    axis = spark.range(1, max_days + 1).select(F.col("id").cast("int").alias("days"))
    wide = parts.groupBy("days").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("v"))).alias(k) for k in ("near_match_pairs", "left_residual", "right_residual")]
    )
    return (
        axis.join(wide, "days", "left")
        .select(
            F.col("days").cast("int").alias("days"),
            *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in ("near_match_pairs", "left_residual", "right_residual")],
        )
    )


def _sweep_sql(max_days: int = 14) -> str:
    rows = []
    for t in range(1, max_days + 1):
        rows.append(
            f"""SELECT {t} AS days,
  (SELECT count(*) FROM pairs WHERE date_diff < {t}) AS near_match_pairs,
  (SELECT count(*) FROM lo WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.date_diff < {t} AND p.esn = lo.esn
      AND p.wash_type = lo.wash_type AND p.wash_date_left = lo.wash_date)) AS left_residual,
  (SELECT count(*) FROM ro WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.date_diff < {t} AND p.esn = ro.esn
      AND p.wash_type = ro.wash_type AND abs({sql_days_between(sql_day('ro.wash_date'), 'p.right_day')}) < {t})) AS right_residual"""
        )
    body = "\nUNION ALL\n".join(rows)
    return f"""
WITH {WASH_ONE_SIDED}, {wash_pairs(max_days)}
SELECT CAST(days AS INTEGER) AS days, CAST(near_match_pairs AS BIGINT) AS near_match_pairs,
       CAST(left_residual AS BIGINT) AS left_residual, CAST(right_residual AS BIGINT) AS right_residual
FROM ({body})
"""


TOLERANCE_SWEEP_SQL = _sweep_sql()


# ---------------------------------------------------------------- breakdowns and checks

def engine_presence_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per engine serial: rows per side, one-sided rows and residuals after drift matching."""
    left, right, lo, ro = _one_sided(spark, data_dir)
    pairs = _pairs(lo, ro)
    lres = left_residual(lo, pairs, GROUP, DATE)
    rres = right_residual(ro, pairs, GROUP, DATE, 7, 2)
    kinds = ["left_rows", "right_rows", "left_only", "right_only", "left_residual", "right_residual"]
    frames = [left, right, lo, ro, lres, rres]
    tagged = None
    for k, df in zip(kinds, frames):
        part = df.select("esn", F.lit(k).alias("__kind")).where(F.col("esn").isNotNull())
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy("esn").agg(*[F.count_if(F.col("__kind") == k).cast("bigint").alias(k) for k in kinds])


ENGINE_PRESENCE_BREAKDOWN_SQL = f"""
WITH {_residual_ctes()},
t AS (SELECT esn, 'left_rows' AS k FROM washes_left UNION ALL SELECT esn, 'right_rows' FROM washes_right
      UNION ALL SELECT esn, 'left_only' FROM lo UNION ALL SELECT esn, 'right_only' FROM ro
      UNION ALL SELECT esn, 'left_residual' FROM lres UNION ALL SELECT esn, 'right_residual' FROM rres)
SELECT esn, count(*) FILTER (WHERE k = 'left_rows') AS left_rows, count(*) FILTER (WHERE k = 'right_rows') AS right_rows,
       count(*) FILTER (WHERE k = 'left_only') AS left_only, count(*) FILTER (WHERE k = 'right_only') AS right_only,
       count(*) FILTER (WHERE k = 'left_residual') AS left_residual, count(*) FILTER (WHERE k = 'right_residual') AS right_residual
FROM t WHERE esn IS NOT NULL GROUP BY esn
"""


def daily_presence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wash day: rows on each side and one-sided rows; rows without a day form one NULL group."""
    left, right = _sides(spark, data_dir)
    lf = flag_one_sided(left.select(*KEYS), right, KEYS)
    rf = flag_one_sided(right.select(*KEYS), left, KEYS)
    tagged = lf.select(F.lit(0).alias("__side"), "wash_date", "one_sided").unionByName(
        rf.select(F.lit(1).alias("__side"), "wash_date", "one_sided")
    )
    return (
        tagged.withColumn("wash_day", parse_day(DATE))
        .groupBy("wash_day")
        .agg(
            F.count_if(F.col("__side") == 0).cast("bigint").alias("left_rows"),
            F.count_if(F.col("__side") == 1).cast("bigint").alias("right_rows"),
            F.count_if((F.col("__side") == 0) & F.col("one_sided")).cast("bigint").alias("left_only"),
            F.count_if((F.col("__side") == 1) & F.col("one_sided")).cast("bigint").alias("right_only"),
        )
    )


DAILY_PRESENCE_COUNTS_SQL = f"""
WITH {WASH_ONE_SIDED},
t AS (SELECT wash_date, 'left_rows' AS k FROM washes_left UNION ALL SELECT wash_date, 'right_rows' FROM washes_right
      UNION ALL SELECT wash_date, 'left_only' FROM lo UNION ALL SELECT wash_date, 'right_only' FROM ro)
SELECT {sql_day('wash_date')} AS wash_day,
       count(*) FILTER (WHERE k = 'left_rows') AS left_rows, count(*) FILTER (WHERE k = 'right_rows') AS right_rows,
       count(*) FILTER (WHERE k = 'left_only') AS left_only, count(*) FILTER (WHERE k = 'right_only') AS right_only
FROM t GROUP BY 1
"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wash keys occurring more than once on a side, with their row and distinct-row counts."""
    left, right = _sides(spark, data_dir)

    def dups(df: DataFrame, side: str) -> DataFrame:
        full = df.where(F.col("esn").isNotNull() & F.col("wash_date").isNotNull()).groupBy(*df.columns).agg(
            F.count(F.lit(1)).alias("__n")
        )
        return (
            full.groupBy(*KEYS)
            .agg(F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(side).alias("side"), *KEYS, "rows", "distinct_rows")
        )

    return dups(left, "left").unionByName(dups(right, "right"))


DUPLICATE_KEYS_SQL = """
SELECT 'left' AS side, esn, wash_date, sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT esn, wash_date, wash_type, source_type, engine_family, count(*) AS n FROM washes_left
      WHERE esn IS NOT NULL AND wash_date IS NOT NULL GROUP BY ALL) GROUP BY esn, wash_date HAVING sum(n) > 1
UNION ALL
SELECT 'right', esn, wash_date, sum(n), count(*)
FROM (SELECT esn, wash_date, wash_type, engine_family, source_type, loaded_at, count(*) AS n FROM washes_right
      WHERE esn IS NOT NULL AND wash_date IS NOT NULL GROUP BY ALL) GROUP BY esn, wash_date HAVING sum(n) > 1
"""


def unparseable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wash date texts without a day, per side, with how many rows carry each."""
    left, right = _sides(spark, data_dir)
    tagged = left.select(F.lit("left").alias("side"), DATE).unionByName(right.select(F.lit("right").alias("side"), DATE))
    return (
        tagged.where(F.col(DATE).isNotNull() & parse_day(DATE).isNull())
        .groupBy("side", DATE)
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


UNPARSEABLE_DATES_SQL = f"""
SELECT side, wash_date, count(*) AS rows FROM (
  SELECT 'left' AS side, wash_date FROM washes_left UNION ALL SELECT 'right', wash_date FROM washes_right)
WHERE wash_date IS NOT NULL AND {sql_day('wash_date')} IS NULL GROUP BY side, wash_date
"""


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the left extract as a CSV folder (twice, the second replacing the first) and read it back."""
    left, _ = _sides(spark, data_dir)
    path = fresh_dir(spark, "csv_sink")
    write_extract(left, path)
    write_extract(left, path)
    return read_extract(spark, path, multiline=True)


CSV_SINK_SQL = "SELECT * FROM washes_left"


# The streaming reports end with the same rows as these batch statements.
STREAMING_RIGHT_ONLY_SQL = f"""
WITH {WASH_ONE_SIDED}
SELECT * FROM ro
"""

STREAMING_DAILY_COUNTS_SQL = f"""
SELECT {sql_day('wash_date')} AS wash_day, count(*) AS rows, max(loaded_at) AS last_loaded_at
FROM washes_right GROUP BY 1
"""


# ---------------------------------------------------------------- further reports

def attribution_by_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column attribution within each engine serial: which column makes that engine's rows lose their partner.

    Rows with a NULL serial are left out; summing an engine's nets gives its
    mismatching rows.  The left family is cut to its prefix, as in the job.
    """
    left, right = _sides(spark, data_dir)
    return attribution_by_first_column(left, right, ATTRIBUTION_COLUMNS, {"engine_family": normalize_prefix})


def _attribution_by_engine_sql() -> str:
    cols = ATTRIBUTION_COLUMNS
    parts = []
    for k in range(1, len(cols) + 1):
        cond = " AND ".join(f"r.{c} = l.{c}" for c in cols[:k])
        parts.append(
            f"SELECT esn, {k} AS position, '{cols[k-1]}' AS \"column\", sum(n) AS cumulative FROM ("
            f"SELECT l.esn, count(*) AS n FROM nl l WHERE l.esn IS NOT NULL AND NOT EXISTS (SELECT 1 FROM washes_right r WHERE {cond}) GROUP BY 1 "
            f"UNION ALL SELECT r.esn, count(*) FROM washes_right r WHERE r.esn IS NOT NULL AND NOT EXISTS (SELECT 1 FROM nl l WHERE {cond}) GROUP BY 1"
            f") GROUP BY esn"
        )
    union = "\nUNION ALL\n".join(parts)
    return f"""
WITH nl AS {_NORM_LEFT},
e AS (SELECT esn FROM washes_left WHERE esn IS NOT NULL UNION SELECT esn FROM washes_right WHERE esn IS NOT NULL),
p AS (SELECT * FROM (VALUES {", ".join(f"({i + 1}, '{c}')" for i, c in enumerate(cols))}) t(position, "column")),
m AS ({union}),
full_m AS (SELECT e.esn, p.position, p."column", coalesce(m.cumulative, 0) AS cumulative
           FROM e CROSS JOIN p LEFT JOIN m ON m.esn = e.esn AND m.position = p.position)
SELECT esn, CAST(position AS INTEGER) AS position, "column", CAST(cumulative AS BIGINT) AS cumulative,
       CAST(cumulative - coalesce(lag(cumulative) OVER (PARTITION BY esn ORDER BY position), 0) AS BIGINT) AS net
FROM full_m
"""


ATTRIBUTION_BY_ENGINE_SQL = _attribution_by_engine_sql()

# Load-delay classes of right rows, by whole days from the wash day to the load time.
DELAY_CLASSES = [("same day", 0, 0), ("1-3 days", 1, 3), ("4-19 days", 4, 19), ("20-99 days", 20, 99), ("100+ days", 100, None)]


def residual_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right rows, one-sided rows and residuals by how long after the wash they were loaded.

    Separates late deliveries (large delays) from events the left system
    never had.  ``delay_class`` is one of the fixed classes, ``no day`` for
    rows whose date has no day, or ``loaded before wash`` for a negative delay.
    """
    _, right, lo, ro = _one_sided(spark, data_dir)
    pairs = _pairs(lo, ro)
    rres = right_residual(ro, pairs, GROUP, DATE, 7, 2)
    delay = F.datediff(F.to_date("loaded_at"), parse_day(DATE))
    label = F.when(delay.isNull(), "no day").when(delay < 0, "loaded before wash")
    for name, lo_d, hi_d in DELAY_CLASSES:
        cond = delay >= lo_d if hi_d is None else delay.between(lo_d, hi_d)
        label = label.when(cond, name)
    kinds = [("right_rows", right), ("right_only", ro), ("right_residual", rres)]
    tagged = None
    for k, df in kinds:
        part = df.select(label.alias("delay_class"), F.lit(k).alias("__kind"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy("delay_class").agg(*[F.count_if(F.col("__kind") == k).cast("bigint").alias(k) for k, _ in kinds])


def _delay_sql(x: str) -> str:
    d = f"datediff('day', {sql_day(x + '.wash_date')}, CAST({x}.loaded_at AS DATE))"
    cases = " ".join(
        f"WHEN {d} BETWEEN {lo} AND {hi} THEN '{name}'" if hi is not None else f"WHEN {d} >= {lo} THEN '{name}'"
        for name, lo, hi in DELAY_CLASSES
    )
    return f"(CASE WHEN {d} IS NULL THEN 'no day' WHEN {d} < 0 THEN 'loaded before wash' {cases} END)"


RESIDUAL_AGE_SQL = f"""
WITH {_residual_ctes()},
t AS (SELECT {_delay_sql('w')} AS delay_class, 'right_rows' AS k FROM washes_right w
      UNION ALL SELECT {_delay_sql('ro')}, 'right_only' FROM ro
      UNION ALL SELECT {_delay_sql('rres')}, 'right_residual' FROM rres)
SELECT delay_class, count(*) FILTER (WHERE k = 'right_rows') AS right_rows,
       count(*) FILTER (WHERE k = 'right_only') AS right_only, count(*) FILTER (WHERE k = 'right_residual') AS right_residual
FROM t GROUP BY delay_class
"""


def skew_profile(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Per side, the ``top`` engine serials holding the most rows, with their share of the side.

    A pooled placeholder serial shows up first; its share tells how much one
    key can weigh on a join or a window.  Ties rank by serial; NULL serials
    count as one serial.
    """
    left, right = _sides(spark, data_dir)
    tagged = left.select(F.lit("left").alias("side"), "esn").unionByName(right.select(F.lit("right").alias("side"), "esn"))
    per = tagged.groupBy("side", "esn").agg(F.count(F.lit(1)).alias("rows"))
    # One row per side: a bounded table to attach each side's total to its top list.
    totals = tagged.groupBy("side").agg(F.count(F.lit(1)).alias("__total"))
    w = Window.partitionBy("side").orderBy(F.col("rows").desc(), F.col("esn").asc_nulls_first())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "side").select(
        "side", "rank", "esn", F.col("rows").cast("bigint").alias("rows"), (F.col("rows") / F.col("__total")).alias("share")
    )


SKEW_PROFILE_SQL = """
WITH s AS (
  SELECT 'left' AS side, esn, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM washes_left GROUP BY esn
  UNION ALL
  SELECT 'right', esn, count(*), count(*) / sum(count(*)) OVER () FROM washes_right GROUP BY esn),
r AS (SELECT *, row_number() OVER (PARTITION BY side ORDER BY rows DESC, esn ASC NULLS FIRST) AS rank FROM s)
SELECT side, CAST(rank AS INTEGER) AS rank, esn, CAST(rows AS BIGINT) AS rows, share FROM r WHERE rank <= 20
"""


def drift_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per engine and wash type, how the right date sits against the left one among near matches.

    ``right_later`` and ``right_earlier`` count distinct near-match pairs whose
    right day is after or before the left day (``same_day`` when equal);
    ``mean_shift_days`` is the mean of right day minus left day.  A group
    whose pairs all lean one way points at a systematic clock or time-zone
    shift rather than random drift.
    """
    _, _, lo, ro = _one_sided(spark, data_dir)
    pairs = _pairs(lo, ro)
    shift = F.datediff(F.col(DAY + "_right"), F.col(DAY + "_left"))
    return pairs.groupBy(*GROUP).agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        F.count_if(shift > 0).cast("bigint").alias("right_later"),
        F.count_if(shift < 0).cast("bigint").alias("right_earlier"),
        F.count_if(shift == 0).cast("bigint").alias("same_day"),
        F.avg(shift).alias("mean_shift_days"),
    )


DRIFT_DIRECTION_SQL = f"""
WITH {WASH_ONE_SIDED}, {wash_pairs()},
s AS (SELECT esn, wash_type, {sql_days_between('right_day', sql_day('wash_date_left'))} AS shift FROM pairs)
SELECT esn, wash_type, count(*) AS pairs, count(*) FILTER (WHERE shift > 0) AS right_later,
       count(*) FILTER (WHERE shift < 0) AS right_earlier, count(*) FILTER (WHERE shift = 0) AS same_day,
       avg(shift) AS mean_shift_days
FROM s GROUP BY esn, wash_type
"""


def source_type_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """For rows equal on key and wash type, how often each left source label meets each right one.

    Counts row pairs (repeats multiply) per ``(left_source_type,
    right_source_type)``; off-diagonal cells show which labels one system
    rewrites.  Each side is first counted per key, type and label, so
    repeated rows never multiply inside the join.
    """
    left, right = _sides(spark, data_dir)
    on = [*KEYS, "wash_type"]

    def counted(df: DataFrame, label: str, n: str) -> DataFrame:
        return df.groupBy(*on, F.col("source_type").alias(label)).agg(F.count(F.lit(1)).alias(n))

    joined = counted(left, "left_source_type", "__nl").join(counted(right, "right_source_type", "__nr"), on, "inner")
    return joined.groupBy("left_source_type", "right_source_type").agg(
        F.sum(F.col("__nl") * F.col("__nr")).cast("bigint").alias("pairs")
    )


SOURCE_TYPE_CONFUSION_SQL = """
SELECT l.source_type AS left_source_type, r.source_type AS right_source_type, count(*) AS pairs
FROM washes_left l JOIN washes_right r ON l.esn = r.esn AND l.wash_date = r.wash_date AND l.wash_type = r.wash_type
GROUP BY 1, 2
"""


def family_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """For rows equal on key and wash type: how often each left family prefix meets each right family text.

    The attribution cuts the left family to its prefix before comparing;
    this table shows whether that is enough (``TX40`` against ``TX40`` on the
    diagonal) or whether the right side writes families differently (case,
    spaces).  Row pairs count with repeats; each side is counted per key,
    type and family before the join.
    """
    left, right = _sides(spark, data_dir)
    on = [*KEYS, "wash_type"]
    lc = left.groupBy(*on, normalize_prefix("engine_family").alias("left_family_prefix")).agg(F.count(F.lit(1)).alias("__nl"))
    rc = right.groupBy(*on, F.col("engine_family").alias("right_family")).agg(F.count(F.lit(1)).alias("__nr"))
    return lc.join(rc, on, "inner").groupBy("left_family_prefix", "right_family").agg(
        F.sum(F.col("__nl") * F.col("__nr")).cast("bigint").alias("pairs")
    )


FAMILY_CONFUSION_SQL = """
SELECT trim(split_part(l.engine_family, '-', 1)) AS left_family_prefix, r.engine_family AS right_family, count(*) AS pairs
FROM washes_left l JOIN washes_right r ON l.esn = r.esn AND l.wash_date = r.wash_date AND l.wash_type = r.wash_type
GROUP BY 1, 2
"""

LATE_DAYS = 20


def late_delivery_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right rows loaded 20 or more days after their wash day, per load month, and how many still match the left.

    ``late_rows`` are right rows with a day loaded at least 20 days after it;
    ``matched`` those whose key a left row has; ``one_sided`` the rest.  A
    late row that matches shows a delivery delay, not a missing event.
    """
    left, right = _sides(spark, data_dir)
    flagged = flag_one_sided(right.select(*KEYS, "loaded_at"), left, KEYS)
    late = flagged.where(F.datediff(F.to_date("loaded_at"), parse_day(DATE)) >= LATE_DAYS)
    return late.groupBy(F.date_format("loaded_at", "yyyy-MM").alias("load_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("late_rows"),
        F.count_if(~F.col("one_sided")).cast("bigint").alias("matched"),
        F.count_if(F.col("one_sided")).cast("bigint").alias("one_sided"),
    )


LATE_DELIVERY_MATCHES_SQL = f"""
WITH f AS (SELECT r.loaded_at, NOT EXISTS (SELECT 1 FROM washes_left l WHERE l.esn = r.esn AND l.wash_date = r.wash_date) AS one_sided
           FROM washes_right r
           WHERE datediff('day', {sql_day('r.wash_date')}, CAST(r.loaded_at AS DATE)) >= {LATE_DAYS})
SELECT strftime(loaded_at, '%Y-%m') AS load_month, count(*) AS late_rows,
       count(*) FILTER (WHERE NOT one_sided) AS matched, count(*) FILTER (WHERE one_sided) AS one_sided
FROM f GROUP BY 1
"""


def merged_wash_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both wash extracts as one history, each wash once: exact, linked across a date drift, or known to one side."""
    left, right = _sides(spark, data_dir)
    return merge_histories(left, right, KEYS, GROUP, DATE)


STREAMING_PRESENCE_COUNTS_SQL = f"SELECT wash_day, left_only, right_only FROM ({DAILY_PRESENCE_COUNTS_SQL})"


def explain_one_sided_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every one-sided wash row with the reason why the other extract has no such row."""
    left, right = (df.select(*ROW_COLUMNS) for df in _sides(spark, data_dir))
    return explain_one_sided(left, right, KEYS, GROUP, DATE)


def _explained_sql(side: str, rows: str, residual: str, other: str) -> str:
    day = sql_day("x.wash_date")
    return f"""SELECT '{side}' AS side, {", ".join(ROW_COLUMNS)}, CASE
    WHEN esn IS NULL OR wash_date IS NULL THEN 'incomplete'
    WHEN {day} IS NULL THEN 'unreadable'
    WHEN EXISTS (SELECT 1 FROM {other} o WHERE o.esn = x.esn AND {sql_day("o.wash_date")} = {day}) THEN 'same_day'
    WHEN NOT EXISTS (SELECT 1 FROM {residual} o WHERE o.esn = x.esn AND o.wash_date = x.wash_date
                     AND o.wash_type IS NOT DISTINCT FROM x.wash_type) THEN 'drifted'
    WHEN NOT EXISTS (SELECT 1 FROM {other} o WHERE o.esn = x.esn) THEN 'unknown_engine' ELSE 'missing' END AS reason FROM {rows} x"""


EXPLAIN_ONE_SIDED_SQL = f"""
WITH {_residual_ctes()}
{_explained_sql("left", "lo", "lres", "washes_right")}
UNION ALL
{_explained_sql("right", "ro", "rres", "washes_left")}
"""
