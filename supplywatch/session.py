"""Session settings the library relies on, and where it writes its tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Raw timestamps without an offset are UTC by definition, and day boundaries
    (ingestion days, ages in days) are UTC days, so every job runs in UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder before running supplywatch jobs on a cluster"
        )
    root = tempfile.mkdtemp(prefix="supplywatch-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for the tables of one run."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df: DataFrame, label: str, work_dir: str | None = None) -> DataFrame:
    """Write ``df`` once to a fresh folder under the checkpoint root and read it back.

    For intermediates that later steps read several times: the plan behind
    them runs once, and the lineage is cut at a copy on shared storage.
    """
    spark = df.sparkSession
    path = f"{work_dir or new_run_dir(spark, label)}/{label}"
    # the copy replaces the shuffles behind it, so their files can go at once
    cleanup = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, cleanup)
    return spark.read.schema(df.schema).parquet(path)
