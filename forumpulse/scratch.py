"""Shared scratch storage for checkpoints, stream state and written tables.

Everything goes under the folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach. Only when that setting is absent and Spark runs in local
mode does this module make a private folder, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="forumpulse-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared checkpoint folder for ``name``."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/forumpulse/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """A plain file-system path for a ``file:`` URI (other schemes are returned as given)."""
    return path[len("file:") :] if path.startswith("file:") else path


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
