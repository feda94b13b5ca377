"""Spark session setup and the shared directory where jobs store intermediate data."""

import math
import re
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_ROWS_PER_TASK = 500_000

# Performance tuning only. Results do not depend on these settings, the session time zone or ANSI mode.
_STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run or micro-batch generates more classes than the default cache size of 100, forcing recompilation each time.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
_DEFAULT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Journal files compress so well that even a small one is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "512k",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with `settings`, using the library's tuning defaults where the cluster sets none."""
    spark = (
        SparkSession.builder.appName("crossfoot")
        .config(map={**_STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    apply_default_settings(spark, _DEFAULT_SETTINGS)
    return spark


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes. A negative value means it is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate the partition count for a shuffle of `row_count` rows where each task holds its partition in memory.

    Spark sizes partitions by compressed bytes, which would assign many millions of journal lines to one task.
    """
    return max(get_shuffle_partitions(spark), math.ceil(row_count / _ROWS_PER_TASK))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which outlives any executor.

    A single-machine session without the setting gets a temporary folder. On a cluster that folder
    would differ from machine to machine, so there the setting is required.
    """
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="crossfoot-"))
    return spark.sparkContext.getCheckpointDir()


def resolve_work_dir(spark: SparkSession, work_dir: str | None = None) -> str:
    """Return `work_dir` if given, otherwise a unique path under the shared directory."""
    return (
        work_dir or f"{get_shared_dir(spark).rstrip('/')}/crossfoot-{uuid.uuid4().hex}"
    )
