"""Where jobs put the folders they write.

Reports and lineage-cutting tables go to the shared folder the cluster names
in ``spark.checkpoint.dir``, so every executor can read them and they outlive
the loss of any one machine.  When the setting is absent on a local master
(a laptop or a test) a private temporary folder becomes the session's
checkpoint folder; on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder, set up once when the cluster names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="twinrecon-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run's outputs, under the shared folder."""
    return os.path.join(shared_root(spark), "twinrecon", f"{name}-{uuid.uuid4().hex[:12]}")
