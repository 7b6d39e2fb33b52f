"""Session helpers: the shared work folder used to cut lineage and store parts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    if value:
        return value
    for getter in (lambda: spark.conf.get("spark.checkpoint.dir"),
                   lambda: spark.sparkContext.getConf().get("spark.checkpoint.dir")):
        try:
            value = getter()
        except Exception:
            value = None
        if value:
            return value
    return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage.  Only a local session
    without the setting gets a fresh folder of its own.
    """
    root = _configured_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
