"""Session construction and the shared work folder.

All timestamps are handled in UTC.  Jobs that cut lineage or keep streaming progress write under
the folder named by ``spark.checkpoint.dir``; on a cluster that must be a shared file system.  A
private temporary folder is only used when the session runs in local mode and names none.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "signalyard",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs rely on.

    AQE stays on so shuffle partitions coalesce and skewed join partitions split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-written tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only a local-mode session without that
    setting gets a fresh private folder, which is then recorded in the session.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    context = _context(spark)
    if not root and context is not None:
        root = context.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        if context is None or not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running jobs on a cluster"
            )
        root = tempfile.mkdtemp(prefix="signalyard-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if context is not None:
        context.setCheckpointDir(root)
    return root


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions that do not expose one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def cluster_cores(spark: SparkSession) -> int:
    """Cores available to the session (its default parallelism), else its shuffle partitions."""
    context = _context(spark)
    if context is not None:
        return context.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    path = os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    return path
