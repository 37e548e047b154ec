"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "loadscope") -> SparkSession:
    """A session with the settings every job here assumes.

    The session zone is UTC so that wall-clock timestamps never shift, AQE is on
    so shuffle partition counts and join strategies adapt at run time, and the
    web UI is off.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system visible to every executor.
    When the setting is absent (a bare local session), a private folder is
    created and registered so that local runs still work.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="loadscope-ckpt-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s (not for clusters)", root)
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing path under the shared checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    parent = f"{root}/loadscope/{purpose}"
    if spark.sparkContext.master.startswith("local") and ("://" not in parent or parent.startswith("file:")):
        os.makedirs(parent.replace("file:", ""), exist_ok=True)
    return f"{parent}/{uuid.uuid4().hex}"
