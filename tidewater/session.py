"""Session construction and the shared scratch location.

Jobs that write intermediate or sink tables put them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so written tables survive the loss of any one of them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import SparkSession


def build_session(app_name: str = "tidewater", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The session clock is UTC so that zone-free timestamps read from Parquet
    keep their wall-clock value; jobs that need a local day pass the offset
    explicitly.  Adaptive execution is on so shuffle partitions coalesce and
    skewed join partitions split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a single machine (a ``local`` master) an unset folder is replaced by
    a fresh temporary one.  On a cluster it must be set: scratch tables in a
    machine-local folder would be lost with the executor that wrote them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = None
    if not root:
        try:
            context = spark.sparkContext
            root = context.getCheckpointDir()
        except PySparkNotImplementedError:
            root = None
    if not root and context is not None and context.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tidewater-")
        context.setCheckpointDir(root)
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running jobs that stage tables")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tidewater/{job}/{uuid.uuid4().hex}"
