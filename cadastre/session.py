"""Session settings and the shared work folder of a job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


# Rows travel to Python in batches. A row can be a whole archive or a very long text, so what
# a batch holds is limited by size.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_LIMIT = 4 << 20

# Java never compiles a method of more than 8000 bytes to machine code. Cleaning thirty columns in
# one generated method exceeds that; beyond the limit Spark uses smaller methods, which are compiled.
METHOD_BYTES = "spark.sql.codegen.hugeMethodLimit"
_METHOD_LIMIT = 8000


def set_limits(spark: SparkSession) -> None:
    """Limit the size of batches and generated methods in a session that doesn't say how large they may be."""
    for name, limit in ((BATCH_BYTES, _BATCH_LIMIT), (METHOD_BYTES, _METHOD_LIMIT)):
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, str(limit))


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "cadastre") -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces or splits skewed shuffle
    partitions at run time; the session zone is UTC so that timestamps without
    zone round-trip unchanged.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config(BATCH_BYTES, str(_BATCH_LIMIT))
        .config(METHOD_BYTES, str(_METHOD_LIMIT))
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster's spark.checkpoint.dir.

    Only a local session without one gets a fresh folder of its own; on a
    cluster a missing setting is an error, since executors cannot share a
    machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cadastre-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = root.rstrip("/") + f"/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
