"""Streaming jobs: files arriving in a landing folder, a stop, and a restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from twinrecon.operators.presence import near_matches, one_sided
from twinrecon.reports import streams

from .helpers import spark_rows
from twinrecon.streaming.washes import materialize_once
from twinrecon.streaming import (
    read_landing,
    read_near_matches,
    read_presence_counts,
    start_daily_counts,
    start_near_matches,
    start_presence_counts,
    start_right_only,
)

SCHEMA = "esn string, wash_type string, wash_date string, engine_family string, source_type string, loaded_at timestamp"
LEFT_SCHEMA = "esn string, wash_date string, wash_type string, source_type string, engine_family string"


def ts(n):
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=n)


FIRST = [
    ("1", "WW", "2020-01-01", "TX40", "FDM", ts(1)),
    ("1", "WW", "2020-01-09", "TX40", "FDM", ts(9)),
    ("2", "FW", "2020-01-03", "TX40", "RDO", ts(3)),
    ("2", "FW", "2020-01-03", "TX40", "RDO", ts(3)),
]
SECOND = [
    ("1", "WW", "2020-01-04", "TX40", "FDM", ts(300)),
    (None, "WW", "2020-01-05", "TX40", "FDM", ts(301)),
    ("3", "WW", "N/A", "TX40", "FDM", ts(302)),
    ("3", "WW", "2020-01-20", "TX40", "FDM", ts(303)),
]
LEFT = [
    ("1", "2020-01-01", "WW", "FDM", "TX40"),
    ("1", "2020-01-06", "WW", "FDM", "TX40"),
    ("2", "2020-01-05", "FW", "RDO", "TX40"),
    ("3", "2020-01-18", "WW", "FDM", "TX40"),
    ("3", "2020-01-20", "WW", "FDM", "TX40-7B"),
]


def land(spark, folder, rows, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_right_only_restart_neither_loses_nor_repeats(spark, scratch):
    landing, out, cp = (os.path.join(scratch, n) for n in ("landing", "out", "cp"))
    left = spark.createDataFrame(LEFT, LEFT_SCHEMA)
    schema = spark.createDataFrame([], SCHEMA).schema
    land(spark, landing, FIRST, "part1")
    start_right_only(read_landing(spark, landing + "/*", schema), left, out, cp).awaitTermination()
    first = spark.read.parquet(out).count()
    # Run again with nothing new: no output may repeat.
    start_right_only(read_landing(spark, landing + "/*", schema), left, out, cp).awaitTermination()
    assert spark.read.parquet(out).count() == first
    land(spark, landing, SECOND, "part2")
    start_right_only(read_landing(spark, landing + "/*", schema), left, out, cp).awaitTermination()
    everything = spark.createDataFrame(FIRST + SECOND, SCHEMA)
    _, expected = one_sided(left, everything, ["esn", "wash_date"])
    assert spark_rows(spark.read.parquet(out)) == spark_rows(expected)


def test_daily_counts_keep_late_rows_and_restart(spark, scratch):
    landing, out, cp = (os.path.join(scratch, n) for n in ("landing", "out", "cp"))
    schema = spark.createDataFrame([], SCHEMA).schema
    land(spark, landing, FIRST, "part1")
    start_daily_counts(read_landing(spark, landing + "/*", schema), out, cp).awaitTermination()
    land(spark, landing, SECOND, "part2")
    start_daily_counts(read_landing(spark, landing + "/*", schema), out, cp).awaitTermination()
    start_daily_counts(read_landing(spark, landing + "/*", schema), out, cp).awaitTermination()
    got = {r.wash_day: (r.rows, r.last_loaded_at) for r in spark.read.parquet(out).collect()}
    assert got[dt.date(2020, 1, 3)] == (2, ts(3))
    assert got[dt.date(2020, 1, 4)] == (1, ts(300))
    assert got[None] == (1, ts(302))
    assert sum(v[0] for v in got.values()) == len(FIRST) + len(SECOND)


def test_streamed_near_matches_equal_batch(spark, scratch):
    landing, out, cp = (os.path.join(scratch, n) for n in ("landing", "out", "cp"))
    left = spark.createDataFrame(LEFT, LEFT_SCHEMA)
    schema = spark.createDataFrame([], SCHEMA).schema
    land(spark, landing, FIRST, "part1")
    land(spark, landing, SECOND, "part2")
    start_near_matches(read_landing(spark, landing + "/*", schema), left, out, cp).awaitTermination()
    everything = spark.createDataFrame(FIRST + SECOND, SCHEMA)
    lo, ro = one_sided(left, everything, ["esn", "wash_date"])
    expected = near_matches(lo, ro, ["esn", "wash_type"], "wash_date")
    got = read_near_matches(spark, out)
    assert spark_rows(got) == spark_rows(expected)
    assert got.count() > 0


def test_presence_counts_follow_arrivals_and_restart(spark, scratch):
    landing, out, cp = (os.path.join(scratch, n) for n in ("landing", "out", "cp"))
    left = spark.createDataFrame(LEFT + LEFT[:1], LEFT_SCHEMA)
    schema = spark.createDataFrame([], SCHEMA).schema

    def counts():
        start_presence_counts(read_landing(spark, landing + "/*", schema), left, out, cp).awaitTermination()
        return {r.wash_day and r.wash_day.day: (r.left_only, r.right_only) for r in read_presence_counts(spark, out).collect()}

    land(spark, landing, FIRST, "part1")
    first = {1: (0, 0), 3: (0, 2), 5: (1, 0), 6: (1, 0), 9: (0, 1), 18: (1, 0), 20: (1, 0)}
    assert counts() == first
    assert counts() == first
    # A key that arrives again must not be taken off a second time.
    land(spark, landing, SECOND + FIRST[:1], "part2")
    assert counts() == first | {4: (0, 1), 5: (1, 1), 20: (0, 0), None: (0, 1)}


def test_incomplete_copy_is_written_again(spark, scratch):
    path = os.path.join(scratch, "copy")
    assert materialize_once(spark.range(5), path).count() == 5
    assert materialize_once(spark.range(9), path).count() == 5
    os.remove(os.path.join(path, "_SUCCESS"))
    assert materialize_once(spark.range(9), path).count() == 9


@pytest.mark.parametrize("report", ["streaming_near_matches", "streaming_presence_counts", "streaming_daily_counts", "streaming_right_only"])
def test_small_files_share_a_batch(spark, scratch, monkeypatch, report):
    spark.createDataFrame(LEFT, LEFT_SCHEMA).write.parquet(os.path.join(scratch, "washes_left.parquet"))
    spark.createDataFrame(FIRST + SECOND, SCHEMA).repartition(4).write.parquet(os.path.join(scratch, "washes_right.parquet"))
    monkeypatch.setattr(streams, "fresh_dir", lambda spark, name: os.path.join(scratch, "work"))
    assert getattr(streams, report)(spark, scratch).count() > 0
    commits = os.listdir(os.path.join(scratch, "work", "checkpoint", "commits"))
    assert [c for c in commits if c.isdigit()] == ["0"]
