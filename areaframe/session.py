"""Spark session defaults and the shared working folder for written stages."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.areaframe.workDir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "areaframe") -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces partitions at run time,
    splits skewed join partitions, and the session time zone is pinned to UTC
    so survey timestamps compare the same everywhere.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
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
    """The shared folder named by the cluster for checkpoints and stages.

    ``spark.areaframe.workDir`` wins when set; otherwise the session's
    ``spark.checkpoint.dir``.  There is deliberately no fallback to a local
    temporary folder: on a cluster every executor must see the same path.
    """
    conf = spark.conf
    for key in (WORK_DIR_CONF, "spark.checkpoint.dir"):
        value = conf.get(key, None)
        if value:
            return value.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    raise ValueError(
        "no shared working folder: set spark.checkpoint.dir (or spark.areaframe.workDir) "
        "to a folder every executor can reach"
    )


def run_dir(spark: SparkSession, tables_dir: str) -> str:
    """Folder for the stages derived from one input folder."""
    digest = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/areaframe/{digest}"


def run_id(spark: SparkSession) -> str:
    """A folder-safe name for this application run; outputs of one run never overwrite another's."""
    return "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in spark.sparkContext.applicationId)
