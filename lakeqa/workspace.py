"""Where jobs keep their tables and checkpoints when the caller names no path.

The shared folder comes from the session's ``spark.checkpoint.dir`` (or the
checkpoint directory set on its context), so that on a cluster every executor writes
to storage all of them can reach. Only a local session with no such setting falls back
to a fresh temporary folder, which is then also set as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="lakeqa-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root (not created yet)."""
    return f"{shared_root(spark)}/lakeqa/{name}-{uuid.uuid4().hex[:12]}"
