"""Session and storage helpers.

The caller normally owns the SparkSession.  ``local_session`` builds one for
tests and command-line runs with settings that suit the jobs in this package
(UTC session time zone, adaptive execution, Arrow transfer for the few pandas
steps).  ``work_dir`` returns a folder for checkpoints and intermediate tables:
it is taken from ``spark.checkpoint.dir`` when the cluster names one, so that
every executor sees the same shared storage.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app_name: str = "depwatch", cores: str | int = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build or reuse a local session configured for this package."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only for a local session.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as
    is; a cluster session without it is an error, because a machine-local
    folder would not survive the loss of that machine.  A local session
    without the setting (tests, laptops) gets a fresh folder.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if current:
        current = current.removeprefix("file:")
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to shared storage before running depwatch jobs on a cluster")
    path = tempfile.mkdtemp(prefix="depwatch-ckpt-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, "depwatch", f"{name}-{uuid.uuid4().hex[:12]}")
