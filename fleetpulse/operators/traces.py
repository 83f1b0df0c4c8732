"""Rows of the server's default trace: file growth and shrink events, and schema changes.

Input ``trace`` holds exported default-trace rows per instance:
``instance_name, event_class, event_subclass, database_id, database_name, file_name, duration,
start_time, end_time, integer_data, application_name, host_name, session_login_name,
nt_user_name, spid, object_id, object_type`` and, optionally, ``utc_offset_minutes`` (local time
minus UTC at capture; times are taken as UTC when it is missing).  ``duration`` is in
microseconds, ``integer_data`` in 8 KB pages for file size events.

The default trace is a bounded rollover set (a few files of fixed size per instance), so windows
over one instance's trace rows stay bounded whatever the fleet size.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name, ts_lit

# Trace event classes of file size changes: data grow, log grow, data shrink, log shrink.
DATA_GROW, LOG_GROW, DATA_SHRINK, LOG_SHRINK = 92, 93, 94, 95
# Trace event classes of schema changes and the operation each names.
DDL_CLASSES = {46: "Create", 47: "Drop", 164: "Alter"}
# Object type code of auto-created statistics, left out of schema changes.
AUTO_STATS_OBJECT_TYPE = 21587


def _utc(trace: DataFrame, col: str):
    if "utc_offset_minutes" in trace.columns:
        return F.timestamp_add("MINUTE", -F.coalesce(F.col("utc_offset_minutes"), F.lit(0)), F.col(col))
    return F.col(col)


def growth_events(
    trace: DataFrame,
    event_type: str | None = None,
    file_type: str | None = None,
    databases: list[str] | None = None,
    local_time: bool = False,
) -> DataFrame:
    """File growth and shrink events with the size change in MB, newest first per instance.

    ``event_type`` (``Growth`` or ``Shrink``) and ``file_type`` (``Data`` or ``Log``) narrow the
    event classes.  Times go to UTC unless ``local_time``.  ``order_rank`` is the dense rank of the
    start time (newest first) within the instance, modulo 2, which alternates between groups of
    events that started together.
    """
    classes = {DATA_GROW, LOG_GROW, DATA_SHRINK, LOG_SHRINK}
    if file_type == "Data":
        classes -= {LOG_GROW, LOG_SHRINK}
    elif file_type == "Log":
        classes -= {DATA_GROW, DATA_SHRINK}
    if event_type == "Growth":
        classes -= {DATA_SHRINK, LOG_SHRINK}
    elif event_type == "Shrink":
        classes -= {DATA_GROW, LOG_GROW}
    rows = trace.filter(F.col("event_class").isin(sorted(classes)))
    if databases:
        rows = rows.filter(F.col("database_name").isin(databases))
    start = F.col("start_time") if local_time else _utc(trace, "start_time")
    end = F.col("end_time") if local_time else _utc(trace, "end_time")
    rows = rows.select(
        fold_name("instance_name").alias("instance_name"),
        F.col("event_class").cast("int").alias("event_class"),
        "database_name",
        "file_name",
        (F.col("duration") / 1000).cast("int").alias("duration_ms"),
        start.alias("start_time"),
        end.alias("end_time"),
        (F.col("integer_data") * 8.0 / 1024).alias("change_mb"),
        "application_name",
        "host_name",
        "session_login_name",
        "spid",
    )
    newest = Window.partitionBy("instance_name").orderBy(F.col("start_time").desc())
    return rows.withColumn("order_rank", F.dense_rank().over(newest) % 2)


def schema_changes(
    trace: DataFrame,
    objects: DataFrame,
    since: str | datetime | None = None,
    names: list[str] | None = None,
) -> DataFrame:
    """Create, drop and alter events of objects that still exist, oldest first.

    ``objects`` lists each database's objects: ``instance_name, database_id, object_id,
    schema_name, object_name, type_desc``.  Only main events (subclass 0) count, statistics are
    left out, and ``since`` keeps events that started after it.
    """
    op = F.lit(None).cast("string")
    for code, name in DDL_CLASSES.items():
        op = F.when(F.col("event_class") == code, F.lit(name)).otherwise(op)
    events = trace.filter(
        F.col("event_class").isin(sorted(DDL_CLASSES))
        & (F.col("event_subclass") == 0)
        & (F.coalesce(F.col("object_type"), F.lit(0)) != AUTO_STATS_OBJECT_TYPE)
    )
    if since is not None:
        events = events.filter(F.col("start_time") > ts_lit(since))
    objs = objects.select(
        fold_name("instance_name").alias("instance_name"), "database_id", "object_id",
        "schema_name", "object_name", "type_desc",
    )
    if names:
        objs = objs.filter(F.col("object_name").isin(names))
    return (
        events.select(
            fold_name("instance_name").alias("instance_name"), "database_id", "object_id", "database_name",
            "start_time", "session_login_name", "nt_user_name", "application_name", op.alias("ddl_operation"),
        )
        .join(objs, ["instance_name", "database_id", "object_id"])
        .select(
            "instance_name", "database_name", F.col("start_time").alias("date_modified"),
            F.col("session_login_name").alias("login_name"), F.col("nt_user_name").alias("user_name"),
            "application_name", "ddl_operation",
            F.concat_ws(".", "schema_name", "object_name").alias("object"),
            F.col("type_desc").alias("object_type"),
        )
    )
