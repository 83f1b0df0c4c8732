"""Log shipping: monitor status per database and the errors its agents logged.

Inputs (captured per instance from the log shipping monitor tables):

* ``monitor``: ``instance_name, database_name, is_primary, status, time_since_last_backup,
  last_backup_file, backup_threshold, is_backup_alert_enabled, time_since_last_copy,
  last_copied_file, time_since_last_restore, last_restored_file, last_restored_latency,
  restore_threshold, is_restore_alert_enabled`` (times since in minutes, thresholds in minutes).
* ``errors``: ``instance_name, agent_id, agent_type, session_id, sequence_number, log_time, message``.
* ``primaries``: ``instance_name, primary_id, primary_database``;
  ``secondaries``: ``instance_name, secondary_id, secondary_database``.

Every join carries the instance key, so one plan covers the fleet.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name, ts_lit

# Agent types of the monitor's error detail, in code order 0, 1, 2.
AGENT_ACTIONS = {0: "Backup", 1: "Copy", 2: "Restore"}


def _minutes_before(as_of: str | datetime, minutes: str):
    return F.when(F.col(minutes).isNotNull(), F.timestamp_add("MINUTE", -F.col(minutes).cast("long"), ts_lit(as_of)))


def log_shipping_status(
    monitor: DataFrame, as_of: str | datetime = "2027-01-01 00:00:00", side: str | None = None
) -> DataFrame:
    """One status row per log-shipped database and side (``side``: ``primary``, ``secondary`` or all).

    A monitor status other than 0 or 1 gives ``N/A``; 0 gives ``All OK``.  Status 1 on a primary
    reads the backup (never run when the time since is missing or zero, late when at or over its
    threshold), on a secondary the restore (never run when missing, late at or over its threshold).
    Times since are turned into the moments of the last backup, copy and restore before ``as_of``.
    """
    rows = monitor
    if side == "primary":
        rows = rows.filter(F.col("is_primary"))
    elif side == "secondary":
        rows = rows.filter(~F.col("is_primary"))
    backup = F.col("time_since_last_backup")
    restore = F.col("time_since_last_restore")
    primary_alert = (
        F.when(backup.isNull() | (backup == 0), F.lit("The backup has never been executed."))
        .when(backup >= F.col("backup_threshold"),
              F.concat(F.lit("The backup has not been executed in the last "),
                       F.col("backup_threshold").cast("string"), F.lit(" minutes")))
        .otherwise(F.lit(""))
    )
    secondary_alert = (
        F.when(restore.isNull(), F.lit("The restore has never been executed."))
        .when(restore >= F.col("restore_threshold"),
              F.concat(F.lit("The restore has not been executed in the last "),
                       F.col("restore_threshold").cast("string"), F.lit(" minutes")))
        .otherwise(F.lit(""))
    )
    status = (
        F.when(~F.coalesce(F.col("status").cast("int").isin(0, 1), F.lit(False)), F.lit("N/A"))
        .when(F.col("status").cast("int") == 0, F.lit("All OK"))
        .when(F.col("is_primary"), primary_alert)
        .otherwise(secondary_alert)
    )
    return rows.select(
        fold_name("instance_name").alias("instance_name"),
        "database_name",
        F.when(F.col("is_primary"), F.lit("Primary Instance"))
        .when(~F.col("is_primary"), F.lit("Secondary Instance")).alias("instance_type"),
        _minutes_before(as_of, "time_since_last_backup").alias("last_backup"),
        "last_backup_file",
        "backup_threshold",
        "is_backup_alert_enabled",
        _minutes_before(as_of, "time_since_last_copy").alias("last_copy"),
        "last_copied_file",
        _minutes_before(as_of, "time_since_last_restore").alias("last_restore"),
        "last_restored_file",
        "last_restored_latency",
        "restore_threshold",
        "is_restore_alert_enabled",
        status.alias("status"),
    )


def log_shipping_errors(
    errors: DataFrame,
    primaries: DataFrame,
    secondaries: DataFrame,
    databases: list[str] | None = None,
    actions: list[str] | None = None,
    side: str | None = None,
    since: str | datetime | None = None,
    until: str | datetime | None = None,
) -> DataFrame:
    """Errors of the log shipping agents, labelled with database, side and action.

    An error belongs to the primary or secondary database whose agent id it carries; errors of
    unknown agents are dropped.  Filters (all optional) keep databases, actions (``Backup``,
    ``Copy``, ``Restore``), one side (``Primary`` or ``Secondary``) and a log time range.
    """
    agents = primaries.select(
        fold_name("instance_name").alias("instance_name"),
        F.col("primary_id").alias("agent_id"),
        F.col("primary_database").alias("database_name"),
        F.lit("Primary").alias("side"),
    ).unionByName(secondaries.select(
        fold_name("instance_name").alias("instance_name"),
        F.col("secondary_id").alias("agent_id"),
        F.col("secondary_database").alias("database_name"),
        F.lit("Secondary").alias("side"),
    ))
    action = F.lit("")
    for code, name in sorted(AGENT_ACTIONS.items(), reverse=True):
        action = F.when(F.col("agent_type") == code, F.lit(name)).otherwise(action)
    out = errors.select(
        fold_name("instance_name").alias("instance_name"),
        "agent_id", "agent_type", "session_id", "sequence_number", "log_time", "message",
    ).join(agents, ["instance_name", "agent_id"]).select(
        "instance_name", "database_name", "side", action.alias("action"),
        "agent_type", "session_id", "sequence_number", "log_time", "message",
    )
    if databases:
        out = out.filter(F.col("database_name").isin(databases))
    if actions:
        out = out.filter(F.col("action").isin(actions))
    if side:
        out = out.filter(F.col("side") == side)
    if since is not None:
        out = out.filter(F.col("log_time") >= ts_lit(since))
    if until is not None:
        out = out.filter(F.col("log_time") <= ts_lit(until))
    return out
