"""Spark session and storage-location helpers.

Jobs never pick machine-local temporary folders: outputs go under a root the
caller passes in, or under the session's configured output/warehouse location,
and lineage is cut in the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.debitflow.output.dir"


def build_session(master: str = "local[*]", app_name: str = "debitflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE is on so shuffle partitions coalesce at run time and skewed join
    partitions are split; the UI is off because jobs run unattended.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs.

    ``spark.debitflow.output.dir`` wins; otherwise a ``debitflow`` folder under
    the session's warehouse directory (a shared location on a cluster).
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
    return os.path.join(warehouse.rstrip("/"), "debitflow")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; set one under the output root only when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    target = conf_dir or os.path.join(output_root(spark), "_checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder (survives executor loss)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the output root for one run of a job."""
    return os.path.join(output_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
