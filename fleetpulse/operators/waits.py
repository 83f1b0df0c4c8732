"""Wait and latch statistics: the waits that make up most of an instance's wait time.

Input ``waits``: ``instance_name, wait_type, wait_ms, signal_ms, tasks``; ``latches``:
``instance_name, latch_class, wait_ms, tasks``.  Ignorable (idle) wait types are a
caller-supplied list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name


def _top_share(df: DataFrame, kind: str, threshold: float) -> DataFrame:
    """Keep rows while the share of all larger rows of the instance is under ``threshold``."""
    order = Window.partitionBy("instance_name").orderBy(F.desc("wait_ms"), kind)
    larger = F.coalesce(F.sum("wait_ms").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("wait_ms").over(Window.partitionBy("instance_name"))
    return (
        df.withColumn("percentage", 100.0 * F.col("wait_ms") / total)
        .withColumn("larger_share", 100.0 * larger / total)
        .filter(F.col("larger_share") < threshold)
        .drop("larger_share")
    )


def top_waits(waits: DataFrame, ignorable: list[str] | None = None, threshold: float = 95.0) -> DataFrame:
    """Waits making up ``threshold`` percent of wait time per instance, with totals and means in seconds."""
    w = waits.withColumn("instance_name", fold_name("instance_name")).filter(F.col("wait_ms") > 0)
    if ignorable:
        w = w.filter(~F.col("wait_type").isin(ignorable))
    top = _top_share(w, "wait_type", threshold)
    per_task = F.col("tasks")
    return top.select(
        "instance_name",
        "wait_type",
        (F.col("wait_ms") / 1000).alias("wait_seconds"),
        ((F.col("wait_ms") - F.col("signal_ms")) / 1000).alias("resource_seconds"),
        (F.col("signal_ms") / 1000).alias("signal_seconds"),
        "tasks",
        "percentage",
        F.when(per_task > 0, F.col("wait_ms") / 1000 / per_task).alias("avg_wait_seconds"),
        F.when(per_task > 0, (F.col("wait_ms") - F.col("signal_ms")) / 1000 / per_task).alias("avg_resource_seconds"),
        F.when(per_task > 0, F.col("signal_ms") / 1000 / per_task).alias("avg_signal_seconds"),
    )


def top_latches(latches: DataFrame, threshold: float = 95.0) -> DataFrame:
    """Latch classes other than BUFFER making up ``threshold`` percent of latch wait time."""
    lt = latches.withColumn("instance_name", fold_name("instance_name")).filter(
        (F.col("latch_class") != "BUFFER") & (F.col("wait_ms") > 0)
    )
    top = _top_share(lt, "latch_class", threshold)
    return top.select(
        "instance_name", "latch_class", (F.col("wait_ms") / 1000).alias("wait_seconds"), "tasks", "percentage",
        F.when(F.col("tasks") > 0, F.col("wait_ms") / 1000 / F.col("tasks")).alias("avg_wait_seconds"),
    )


PAGE_RESOURCE = r"^\s*PAGE:\s*(\d+):(\d+):(\d+)\s*$"
KEY_RESOURCE = r"^\s*KEY:\s*(\d+):(\d+)\s*\(([0-9a-fA-F]+)\)\s*$"


def resolve_wait_resource(waits: DataFrame, files: DataFrame, partitions: DataFrame) -> DataFrame:
    """Name what a waiting task waits on: ``PAGE: db:file:page`` gives the file,
    ``KEY: db:hobt (hash)`` gives the object through its partition.

    ``waits``: ``instance_name, session_id, wait_resource``; ``files``: ``instance_name,
    database_id, file_id, logical_name, physical_name``; ``partitions``: ``instance_name,
    database_id, hobt_id, schema_name, object_name, index_name``.
    """
    w = waits.withColumn("instance_name", fold_name("instance_name"))
    is_page = F.col("wait_resource").rlike(PAGE_RESOURCE)
    is_key = F.col("wait_resource").rlike(KEY_RESOURCE)
    parsed = w.select(
        "*",
        F.when(is_page, "PAGE").when(is_key, "KEY").alias("resource_type"),
        F.when(is_page, F.regexp_extract("wait_resource", PAGE_RESOURCE, 1))
        .when(is_key, F.regexp_extract("wait_resource", KEY_RESOURCE, 1)).cast("int").alias("database_id"),
        F.when(is_page, F.regexp_extract("wait_resource", PAGE_RESOURCE, 2)).cast("int").alias("file_id"),
        F.when(is_page, F.regexp_extract("wait_resource", PAGE_RESOURCE, 3)).cast("long").alias("page_id"),
        F.when(is_key, F.regexp_extract("wait_resource", KEY_RESOURCE, 2)).cast("long").alias("hobt_id"),
        F.when(is_key, F.regexp_extract("wait_resource", KEY_RESOURCE, 3)).alias("key_hash"),
    )
    f = files.withColumn("instance_name", fold_name("instance_name")).select(
        "instance_name", "database_id", "file_id", "logical_name", "physical_name"
    )
    p = partitions.withColumn("instance_name", fold_name("instance_name")).select(
        "instance_name", "database_id", "hobt_id", "schema_name", "object_name", "index_name"
    ).dropDuplicates(["instance_name", "database_id", "hobt_id"])
    return parsed.join(f, ["instance_name", "database_id", "file_id"], "left").join(
        p, ["instance_name", "database_id", "hobt_id"], "left"
    )


def request_progress(requests: DataFrame, as_of: str = "2027-01-01 00:00:00") -> DataFrame:
    """Running requests with running time, time to go as ``HH:MM:SS`` and estimated finish.

    ``requests``: ``instance_name, session_id, command, database_name, start_time,
    percent_complete, estimated_completion_ms``.
    """
    from fleetpulse.functions import seconds_between, ts_lit

    end = ts_lit(as_of)
    left_s = (F.col("estimated_completion_ms") / 1000).cast("long")
    return requests.filter(F.col("estimated_completion_ms") > 0).select(
        fold_name("instance_name").alias("instance_name"), "session_id", "command", "database_name", "start_time",
        "percent_complete",
        F.floor(seconds_between("start_time", end)).cast("long").alias("running_seconds"),
        F.format_string("%02d:%02d:%02d", (left_s / 3600).cast("long"), (left_s / 60).cast("long") % 60, left_s % 60).alias("time_to_go"),
        (end + F.make_dt_interval(secs=left_s)).alias("estimated_finish"),
    )
