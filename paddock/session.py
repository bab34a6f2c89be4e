"""Spark session settings and the shared folders the jobs write to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# re-planning, partition coalescing and skew-join splitting) and ANSI SQL.
# Laps and results take some 35 times as much memory in a task as they do in a
# shuffle, so a task is given 8 MB of a shuffle at most where it could have more.
SESSION_SETTINGS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}

# Landed bytes to a partition of a shuffle; adaptive execution joins partitions that turn out small.
PARTITION_BYTES = 4 << 20

STORE_SETTING = "spark.paddock.store.dir"


def build_session(master: str | None = None, app_name: str = "paddock",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect.

    On a cluster the master and resources come from ``spark-submit``; pass
    ``master`` only for local runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Set the runtime SQL settings on an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def fit_shuffles(spark: SparkSession, landed_bytes: int) -> None:
    """Cut shuffles into more partitions the more has landed, so that a task's share stays level.

    Adaptive execution joins small partitions but splits no large ones, and a
    number fixed for the session would let each task's memory grow with the input.
    """
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-landed_bytes // PARTITION_BYTES))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", parts)


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints.

    The cluster names it in ``spark.checkpoint.dir``.  Only when that is
    unset does the session get one, under the warehouse folder, which is the
    shared location Spark already uses for managed tables.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():      # Spark puts a new folder into the one it is given, so it is set once
        context.setCheckpointDir(_conf(spark, "spark.checkpoint.dir") or os.path.join(_warehouse(spark), "_checkpoints"))
    return context.getCheckpointDir()


def _warehouse(spark: SparkSession) -> str:
    location = spark.conf.get("spark.sql.warehouse.dir")
    if location.startswith("file:"):
        location = location[len("file:"):]
    return location


def store_root(spark: SparkSession) -> str:
    """Root folder of the stored tables, models and logs.

    ``spark.paddock.store.dir`` names it; otherwise it sits beside the
    checkpoints in the shared checkpoint folder.
    """
    root = _conf(spark, STORE_SETTING)
    if root:
        return root
    base = spark.sparkContext.getCheckpointDir() or checkpoint_dir(spark)
    return os.path.join(os.path.dirname(base.rstrip("/")), "paddock_store")


def dataset_store(spark: SparkSession, data_dir: str) -> str:
    """Store folder of one input folder, so that inputs never share outputs."""
    clean = os.path.abspath(data_dir).rstrip("/")
    tag = hashlib.sha1(clean.encode()).hexdigest()[:10]
    name = os.path.basename(clean) or "data"
    return os.path.join(store_root(spark), f"{name}-{tag}")
