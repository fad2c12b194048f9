"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: a UTC session, ANSI semantics and adaptive
# execution with skew-join splitting (hot products and hot files are expected).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Skip capturing the Python call site of every DataFrame operation; the
    # serial ingest builds many small plans and the capture dominates them.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerloom", conf: dict | None = None):
    """Create (or reuse) a session with the settings the jobs expect.

    In local mode the driver is also the executor, so it gets the memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.driver.memory", "8g")
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints and work tables.

    It is read from the session (the checkpoint directory of the context, or
    the ``spark.checkpoint.dir`` setting).  There is no fallback to a
    machine-local folder: a cluster must name a shared one.
    """
    sc = spark.sparkContext
    found = None
    try:
        found = sc.getCheckpointDir()
    except Exception:
        found = None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
    if not found:
        raise RuntimeError("no checkpoint directory: set spark.checkpoint.dir to a shared folder")
    return found.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/ledgerloom-{label}-{uuid.uuid4().hex[:12]}"
