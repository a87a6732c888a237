"""Session-level settings shared by the jobs."""

from __future__ import annotations

import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession

# Name of the Spark setting that points at shared storage for checkpoints.
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_work_root(spark: SparkSession) -> str:
    """Folder on shared storage where jobs may keep intermediate and state tables.

    The cluster names it in ``spark.checkpoint.dir`` (or through
    ``SparkContext.setCheckpointDir``).  Without either, the session's warehouse
    folder is used; on a cluster that is an error if it is a local path.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if not spark.sparkContext.master.startswith("local") and urlparse(root).scheme in ("", "file"):
            raise ValueError(f"{root} is local to one machine; set {CHECKPOINT_DIR_KEY} to a folder on shared storage")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: reuse the configured folder, set one only if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = shared_work_root(spark)
    spark.sparkContext.setCheckpointDir(f"{root}/reelstate-checkpoints")
    return spark.sparkContext.getCheckpointDir()


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, never shared with an earlier run."""
    return f"{shared_work_root(spark)}/reelstate/{name}-{uuid.uuid4().hex[:12]}"
