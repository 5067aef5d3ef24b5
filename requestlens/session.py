"""Where jobs keep the tables they write.

Outputs and lineage cuts live under the shared folder the cluster names in
``spark.checkpoint.dir``. The folder is read from the session; a local
session without one gets a fresh private folder, a cluster session without
one is refused, since a machine-local folder would be lost with its executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's outputs and checkpoints."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="requestlens-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder; returns the folder."""
    return shared_root(spark)


def output_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the shared folder; ``fresh`` appends a unique leaf."""
    leaf = list(parts) + ([uuid.uuid4().hex] if fresh else [])
    return "/".join([shared_root(spark), "requestlens", *leaf])
