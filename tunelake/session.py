"""Session settings and the shared folder the jobs write to.

Jobs read the shared folder from the session's `spark.checkpoint.dir`, the
place a cluster names for reliable intermediate data.  Only a local session
without that setting gets a fresh private folder, so a laptop run works
without configuration while a cluster never falls back to a machine-local path.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: every calendar part is a UTC part."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder, setting a private one only for an unconfigured local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="tunelake-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """Folder inside the configured checkpoint folder that jobs use for their own tables.

    Spark checkpoints into a per-application subfolder; the tables sit beside
    it so that a later application over the same setting finds them again.
    """
    app_dir = ensure_checkpoint_dir(spark).rstrip("/")
    return app_dir.rsplit("/", 1)[0] + "/tunelake-tables"


def dataset_tag(path: str) -> str:
    """A short stable name for an input folder, to keep outputs of different inputs apart."""
    norm = os.path.normpath(path)
    return os.path.basename(norm).replace(".", "_") + "-" + hashlib.sha1(norm.encode()).hexdigest()[:8]


def job_root(spark: SparkSession, data_dir: str, job: str) -> str:
    """Output folder of one job over one input folder; reruns reuse it."""
    return f"{shared_root(spark)}/{dataset_tag(data_dir)}/{job}"
