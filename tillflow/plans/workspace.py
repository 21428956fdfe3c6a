"""Where jobs keep intermediate tables: the cluster's shared checkpoint folder.

The folder comes from the session (``spark.checkpoint.dir`` or the
SparkContext's checkpoint directory).  Only a local-mode session without one
gets a fresh private folder, since there every task sees the same disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="tillflow-checkpoint-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tillflow/{purpose}-{uuid.uuid4().hex[:12]}"
