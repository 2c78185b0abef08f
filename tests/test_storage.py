"""Jobs that store tables in a session that nobody has configured."""

from __future__ import annotations

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

JOB = """
from pyspark.sql import SparkSession
from twinrecon import PresenceSpec, run_presence
from twinrecon.sources import fresh_dir

spark = SparkSession.builder.getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
rows = spark.createDataFrame([("e1", "2024-01-01", "WW")], "esn string, wash_date string, wash_type string")
spec = PresenceSpec(left_normalizers={})
print("positions", run_presence(rows, rows, fresh_dir(spark, "first"), spec).count())
assert fresh_dir(spark, "second").rsplit("/", 1)[0] == fresh_dir(spark, "third").rsplit("/", 1)[0]
"""


def test_job_runs_in_a_plain_session(scratch):
    env = {k: v for k, v in os.environ.items() if not k.startswith(("SPARK_", "PYSPARK_"))}
    env |= {"SPARK_CONF_DIR": scratch, "PYTHONPATH": ROOT, "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell"}
    done = subprocess.run([sys.executable, "-c", JOB], env=env, cwd=scratch, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]
    assert "positions 8" in done.stdout
