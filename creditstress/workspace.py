"""Shared folders a job writes to.

Lineage is cut with reliable checkpoints in the folder the session names in
``spark.checkpoint.dir``; that folder must be shared by every executor on a
cluster. Job outputs default to a folder beside it unless a caller names one.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "creditstress.output.root"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Uses ``spark.checkpoint.dir``. When it is unset and the session runs in
    local mode (one machine, so a local folder is shared by every task), a
    fresh scratch folder is created; on a cluster an unset folder is an error.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A Spark Connect session has no SparkContext; the server reads the setting.
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            raise RuntimeError("spark.checkpoint.dir is not set: configure a folder shared by all executors")
        return path
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: configure a folder shared by all executors"
            )
        path = tempfile.mkdtemp(prefix="creditstress-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``creditstress.output.root``, else beside the checkpoints."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    # Spark adds a folder of the session's own to a checkpoint folder set in code; outputs go beside it.
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark).rstrip("/").rpartition("/")[0]
    return base.rstrip("/") + "/creditstress-output"


def job_dir(spark: SparkSession, job: str, source_root: str) -> str:
    """Stable output folder of one job over one input folder.

    Reruns over the same inputs land in the same folder, so they replace the
    earlier outputs and streaming jobs resume from their checkpoints.
    """
    tag = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{tag}"
