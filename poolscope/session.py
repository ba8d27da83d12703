"""Session settings the library reads: where to checkpoint and where to write scratch output."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables.

    Taken from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder).  Only a local-mode session without one gets a fresh
    folder of its own; on a cluster the setting must name shared storage."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (for example on HDFS "
                               "or object storage) before running this job")
        found = tempfile.mkdtemp(prefix="poolscope-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run's output, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/poolscope/{name}-{uuid.uuid4().hex[:12]}"
