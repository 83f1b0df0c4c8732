"""Building blocks shared by the operators: latest capture, stored intermediates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def capture_key(ts: Column | str, grain: str) -> Column:
    """Which capture a row belongs to.

    ``exact``: the captured_at value itself.  ``day``: the capture day, for collectors
    whose rows of one run carry jittered times (disks, services, role memberships).
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    if grain == "exact":
        return c
    if grain == "day":
        return F.date_trunc("day", c.cast("timestamp")).cast("timestamp_ntz")
    raise ValueError(f"unknown capture grain {grain!r}")


def latest_capture(df: DataFrame, key: str, ts: str = "captured_at", grain: str = "exact") -> DataFrame:
    """Rows of each key's latest capture.

    The per-key maximum is a partial aggregate (one row per server), joined back on
    (key, capture), so a server holding a large share of the rows never lands in one task;
    adaptive execution turns the join into a broadcast once the aggregate's size is known.
    """
    tagged = df.withColumn("_capture", capture_key(ts, grain))
    latest = tagged.groupBy(key).agg(F.max("_capture").alias("_capture"))
    return tagged.join(latest, [key, "_capture"], "left_semi").drop("_capture")


def with_instance(df: DataFrame, col: str = "instance_name", out: str = "instance") -> DataFrame:
    from fleetpulse.functions import fold_name

    return df.withColumn(out, fold_name(col))


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet below the session's shared checkpoint folder and read back.

    For an intermediate that a plan uses several times (the backup sets of a restore chain and
    its per-database anchors): without it every use re-reads and re-aggregates the raw table.
    The written copy also cuts the lineage, so a lost executor costs a re-read, not a recompute.
    One job writes it, in a new folder per call that is deleted when the application ends.
    """
    from fleetpulse.session import delete_at_exit, work_dir

    spark = df.sparkSession
    path = work_dir(spark, "materialized") + "/data"
    delete_at_exit(spark, path)
    df.write.parquet(path)
    return spark.read.parquet(path)
