"""Where jobs keep their outputs and intermediate tables.

Jobs that write (reports, stores, streaming checkpoints) default to a fresh
folder under the session's `spark.checkpoint.dir`: on a cluster that setting
names shared storage every executor can reach.  Nothing here falls back to a
machine-local folder; a session without the setting is an error.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage the executors can reach")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job `name` under the checkpoint folder."""
    stamp = time.strftime("%Y%m%d-%H%M%S")
    return f"{work_root(spark)}/logsieve/{name}/{stamp}-{uuid.uuid4().hex[:10]}"


def join(base: str, *parts: str) -> str:
    """Join path parts with '/', keeping URI schemes intact."""
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])
