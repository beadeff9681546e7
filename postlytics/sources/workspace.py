"""Where jobs keep their own files: sinks, checkpoints, staged rewrites.

Everything goes below the shared folder the cluster names in ``spark.checkpoint.dir``,
so that any executor can read it and a lost executor costs nothing. Each run takes a
fresh sub-folder; nothing here deletes files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir`` or ``setCheckpointDir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get()).rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job ``name`` below the shared folder."""
    return f"{shared_dir(spark)}/postlytics/{name}-{uuid.uuid4().hex[:12]}"
