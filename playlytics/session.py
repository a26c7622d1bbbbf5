"""Session helpers: a configured local session, UTC semantics and a shared work folder.

Every job in this package computes days and hours in UTC. ``use_utc`` pins the session
time zone so that timestamps shown to callers are UTC instants as well. Jobs that write
tables put them under ``work_root(spark)``: a fresh folder below the cluster's shared
``spark.checkpoint.dir``, never a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "playlytics", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    Adaptive execution coalesces small shuffle partitions and splits skewed join
    partitions at run time; the session time zone is UTC; the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, the zone every job reports in."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            value = None
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a shared folder for intermediate tables")
    return value.rstrip("/")


def work_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/playlytics/{job}/{uuid.uuid4().hex}"


def set_checkpoint_dir_if_unset(spark: SparkSession, path: str) -> None:
    """Name a checkpoint folder only when the cluster has not named one."""
    if spark.conf.get(CHECKPOINT_CONF, None):
        return
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        spark.conf.set(CHECKPOINT_CONF, current)
        return
    spark.conf.set(CHECKPOINT_CONF, path)
    try:
        spark.sparkContext.setCheckpointDir(path)
    except Exception:
        pass
