"""Command line: run a reconciliation job and write its reports.

    python -m twinrecon presence LEFT RIGHT OUT [--days 7] [--rounds 1|2]
    python -m twinrecon values LEFT RIGHT OUT --measures a,b [--diff a] [--align key|date]
    python -m twinrecon specs SPECS TABLES_DIR OUT

Inputs are Parquet unless ``--csv`` is given (header CSV, every column text).
For ``specs``, SPECS is a Parquet table of job specs and TABLES_DIR holds the
extract tables the specs name as ``<name>.parquet``.  The summary is printed.
The session comes from ``SparkSession.builder``, so master, memory and other
settings come from ``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from .plans import PresenceSpec, ValueSpec, run_presence, run_specs, run_values
from .sources import EXTRACT_TABLES, read_extract, read_tables


def _read(spark: SparkSession, path: str, csv: bool) -> DataFrame:
    return read_extract(spark, path) if csv else spark.read.parquet(path)


def _names(text: str | None) -> tuple[str, ...]:
    return tuple(n.strip() for n in (text or "").split(",") if n.strip())


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="twinrecon", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="job", required=True)
    pres = sub.add_parser("presence", help="one-sided events, date drift and column attribution")
    pres.add_argument("left")
    pres.add_argument("right")
    pres.add_argument("out")
    pres.add_argument("--days", type=int, default=7)
    pres.add_argument("--rounds", type=int, default=2, choices=(1, 2))
    pres.add_argument("--csv", action="store_true")
    pres.add_argument("--sorted", action="store_true", help="write row reports ordered by key")
    val = sub.add_parser("values", help="verdicts and percentage differences of chosen measures")
    val.add_argument("left")
    val.add_argument("right")
    val.add_argument("out")
    val.add_argument("--measures", required=True)
    val.add_argument("--diff", default="")
    val.add_argument("--align", default="key", choices=("key", "date"))
    val.add_argument("--csv", action="store_true")
    val.add_argument("--sorted", action="store_true", help="write row reports ordered by key")
    spc = sub.add_parser("specs", help="validate and run every job spec of a specs table")
    spc.add_argument("specs")
    spc.add_argument("tables")
    spc.add_argument("out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"twinrecon-{args.job}").getOrCreate()
    if args.job == "presence":
        summary = run_presence(
            _read(spark, args.left, args.csv), _read(spark, args.right, args.csv), args.out,
            PresenceSpec(days=args.days, rounds=args.rounds, sort_reports=args.sorted),
        )
    elif args.job == "values":
        measures = _names(args.measures)
        spec = ValueSpec(
            measures=measures,
            diff_measures=tuple(m for m in _names(args.diff) if m in measures),
            align=args.align,
            sort_reports=args.sorted,
        )
        summary = run_values(_read(spark, args.left, args.csv), _read(spark, args.right, args.csv), args.out, spec)
    else:
        summary = run_specs(spark.read.parquet(args.specs), read_tables(spark, args.tables, EXTRACT_TABLES), args.out)
    summary.show(200, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
