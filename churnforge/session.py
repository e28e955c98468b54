"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "churnforge") -> SparkSession:
    """A local session tuned like the cluster one: adaptive execution on, UTC clock, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="churnforge-warehouse-"))
        .config("spark.driver.memory", os.environ.get("CHURNFORGE_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables (``spark.checkpoint.dir``).

    On a cluster this setting names storage every executor can reach, and it must be set. Only a local
    session without it (tests, a laptop) gets a fresh temporary folder.
    """
    try:
        context = spark.sparkContext
    except Exception:
        context = None  # sessions without a local SparkContext (remote clients) rely on the setting alone
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and context is not None:
        configured = context.getCheckpointDir()
    if not configured:
        master = context.master if context is not None else spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
        configured = tempfile.mkdtemp(prefix="churnforge-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
