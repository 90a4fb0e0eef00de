"""Spark session settings and the shared work area of a job.

Every table this library writes lives below the folder the cluster names in
``spark.checkpoint.dir``: that folder is shared by all executors, so written
tables and checkpoints survive the loss of any one of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock UTC timestamps, adaptive execution
# for skewed keys and small shuffles, and dynamic partition overwrite so a
# refresh replaces only the days it recomputes. Long texts go to Python workers in
# small batches, which bounds the memory of both sides.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


# Set when a session is built: batch jobs serve no web page.
BUILD_CONF = {"spark.ui.enabled": "false"}


def build_session(master: str | None = None, app_name: str = "tillroll", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BUILD_CONF, **SESSION_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to an existing session."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session and never invented here: a folder
    that only one machine sees would break the job on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_area(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint folder for one job's tables."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/tillroll-{purpose}-{uuid.uuid4().hex[:12]}"
