"""Spark session defaults and the shared work folder used by writing jobs."""

from __future__ import annotations

import atexit
import contextlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings every fleetpulse job relies on: UTC so that date arithmetic on
# zone-less timestamps is stable, adaptive execution for runtime re-planning and
# skew splitting, and the web UI off.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "fleetpulse") -> SparkSession:
    """Create (or reuse) a session with the fleetpulse defaults."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    On a cluster the folder comes from ``spark.checkpoint.dir`` and must be shared
    storage.  Only a local session without the setting gets a fresh folder of its own.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running fleetpulse jobs")
    folder = tempfile.mkdtemp(prefix="fleetpulse-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder for one run of a writing job, below the checkpoint folder.

    Spark creates the folder with the first file, in whatever file system the path is in.
    """
    return os.path.join(ensure_checkpoint_dir(spark), "fleetpulse-work", f"{name}-{uuid.uuid4().hex[:12]}")


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has made itself, once the application ends."""

    def delete() -> None:
        with contextlib.suppress(Exception):  # the session may have ended before
            place = spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)

    atexit.register(delete)
