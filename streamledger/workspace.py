"""Where jobs keep checkpoints, state and output they create themselves.

On a cluster the shared checkpoint folder is named by ``spark.checkpoint.dir``.
Jobs read it from the session and create one fresh sub-folder per run, so two
runs never share or overwrite each other's files.  Only in a local
session without the setting is a private folder created and registered; on a cluster
other machines could not read it, so there a missing setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints, setting a private one if unset."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.split("[")[0] == "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="streamledger-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder name under the work root for one run of ``job``."""
    return f"{work_root(spark)}/streamledger/{job}/{uuid.uuid4().hex}"
