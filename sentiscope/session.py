"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar arithmetic and runtime re-planning.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "sentiscope",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    On a cluster pass no master and let spark-submit decide. The web UI is off
    because batch jobs never need it.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session.

    Calendar columns (days, hours, batch keys) are defined in UTC, so every job
    calls this before it builds a plan; expressions capture the zone when they
    are analysed.
    """
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    work_root(spark)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the cluster's ``spark.checkpoint.dir``. Only when no folder is
    configured and Spark runs in local mode does the library pick a private
    folder under the system temporary directory and register it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    import tempfile

    local = tempfile.mkdtemp(prefix="sentiscope-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the work root for one run of one job."""
    root = work_root(spark)
    return f"{root}/sentiscope/{purpose}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Location of one input table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def checkpointed(df):
    """Cut a DataFrame's lineage with a reliable checkpoint in the shared folder.

    The input is cached (memory, spilling to disk) while the checkpoint is
    written, so it is computed once rather than once for the action and again
    for the checkpoint files.
    """
    from pyspark import StorageLevel

    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()

