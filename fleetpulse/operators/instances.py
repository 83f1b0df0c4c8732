"""Instance properties: the instance report, uptime findings, settings and tempdb layout.

Inputs (captured per instance): ``instance_properties`` with ``instance_name, machine_name,
product_version, start_time, captured_at``; ``server_config`` with ``instance_name, name,
config_value, run_value``; ``tempdb_files`` with ``instance_name, file_type, state_desc,
size_pages, max_size, growth, is_percent_growth``; ``sys_info`` with ``instance_name,
scheduler_count``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name, round_to_minute, seconds_between, ts_lit


def instance_report(instances: DataFrame, servers: DataFrame, join_on: str = "machine") -> DataFrame:
    """Environment, instance, version and start time to the nearest minute.

    Joined on the machine by default (two instances registered on one machine give four
    rows), or on the instance with ``join_on="instance"``.
    """
    if join_on == "machine":
        env = servers.select(fold_name("machine_name").alias("_k"), "environment")
        key = fold_name("machine_name")
    elif join_on == "instance":
        env = servers.select(fold_name("instance_name").alias("_k"), "environment")
        key = fold_name("instance_name")
    else:
        raise ValueError("join_on must be 'machine' or 'instance'")
    joined = instances.withColumn("_k", key).join(env, "_k")
    return joined.select(
        "environment",
        fold_name("instance_name").alias("instance_name"),
        F.col("product_version").alias("version"),
        round_to_minute("start_time").alias("start_time"),
    ).orderBy(F.asc_nulls_first("environment"), F.asc_nulls_first("instance_name"))


def uptime_findings(instances: DataFrame, as_of: str | datetime = "2027-01-01 00:00:00", min_days: int = 7) -> DataFrame:
    """Uptime in seconds and as text per instance, flagging a restart within ``min_days``."""
    secs = F.floor(seconds_between("start_time", ts_lit(as_of))).cast("long")
    text = F.format_string(
        "%d days, %d hours, %d minutes, %d seconds",
        (F.col("uptime_seconds") / 86400).cast("long"),
        ((F.col("uptime_seconds") / 3600).cast("long") % 24),
        ((F.col("uptime_seconds") / 60).cast("long") % 60),
        F.col("uptime_seconds") % 60,
    )
    return instances.select(fold_name("instance_name").alias("instance_name"), "start_time", secs.alias("uptime_seconds")).select(
        "instance_name", "start_time", "uptime_seconds", text.alias("uptime_text"),
        (F.col("uptime_seconds") < min_days * 86400).alias("restarted_recently"),
    )


# The settings that the instance inventory widens, as (server setting name, column name).
CONFIG_SETTINGS = [
    ("show advanced options", "show_advanced_options"),
    ("min server memory (MB)", "min_memory_mb"),
    ("max server memory (MB)", "max_memory_mb"),
    ("max degree of parallelism", "max_dop"),
    ("cost threshold for parallelism", "cost_threshold"),
    ("filestream access level", "filestream"),
    ("contained database authentication", "contained_db_auth"),
    ("Ole Automation Procedures", "ole_automation"),
    ("xp_cmdshell", "xp_cmdshell"),
    ("Agent XPs", "agent_xps"),
    ("c2 audit mode", "c2_audit"),
    ("priority boost", "priority_boost"),
    ("Database Mail XPs", "database_mail"),
    ("remote admin connections", "dac_enabled"),
    ("backup compression default", "backup_compression"),
]


def config_pivot(config: DataFrame, use: str = "config_value") -> DataFrame:
    """One row per instance with a column per widened setting (configured value by default)."""
    names = [name.lower() for name, _ in CONFIG_SETTINGS]
    wide = (
        config.withColumn("_name", F.lower(F.trim("name")))
        .filter(F.col("_name").isin(names))
        .groupBy(fold_name("instance_name").alias("instance_name"))
        .pivot("_name", names)
        .agg(F.max(use))
    )
    return wide.select("instance_name", *[F.col(f"`{n.lower()}`").alias(c) for n, c in CONFIG_SETTINGS])


def tempdb_uniformity(tempdb_files: DataFrame, sys_info: DataFrame) -> DataFrame:
    """YES/NO layout checks over each instance's online tempdb data files.

    Multiple data files: the scheduler count lies between the file count and twice it.
    Equal size, maximum size and growth: every file equals the others.  No file grows by percent.
    """
    rows = tempdb_files.filter((F.col("file_type") == 0) & (F.upper("state_desc") == "ONLINE"))
    agg = rows.groupBy(fold_name("instance_name").alias("instance_name")).agg(
        F.count("*").alias("files"),
        (F.min("size_pages") == F.max("size_pages")).alias("eq_size"),
        (F.min("max_size") == F.max("max_size")).alias("eq_max"),
        (F.min("growth") == F.max("growth")).alias("eq_growth"),
        F.bool_or("is_percent_growth").alias("any_percent"),
    )
    sched = sys_info.select(fold_name("instance_name").alias("instance_name"), "scheduler_count")

    def yes(c):
        return F.when(F.coalesce(c, F.lit(False)), "YES").otherwise("NO")

    return agg.join(sched, "instance_name", "left").select(
        "instance_name",
        yes(F.col("scheduler_count").between(F.col("files"), F.col("files") * 2)).alias("multiple_data_files"),
        yes(F.col("eq_size")).alias("equal_size"),
        yes(F.col("eq_max")).alias("equal_max_size"),
        yes(F.col("eq_growth")).alias("equal_growth"),
        yes(~F.col("any_percent")).alias("no_percent_growth"),
    )


# Settings shown in the instance inventory, each as its own column (configured value).
INVENTORY_SETTINGS = {
    "show advanced options": "show_advanced_options",
    "min server memory (MB)": "min_memory_mb",
    "max server memory (MB)": "max_memory_mb",
    "max degree of parallelism": "max_dop",
    "cost threshold for parallelism": "cost_threshold_for_parallelism",
    "filestream access level": "filestream_access_level",
    "contained database authentication": "contained_db_authentication",
    "Ole Automation Procedures": "ole_automation_procedures",
    "xp_cmdshell": "xp_cmdshell",
    "Agent XPs": "agent_xps",
    "c2 audit mode": "c2_audit_mode",
    "priority boost": "priority_boost",
    "Database Mail XPs": "database_mail_xps",
    "remote admin connections": "dedicated_admin_connection",
    "backup compression default": "backup_compression_default",
}


def instance_inventory(properties: DataFrame, sys_info: DataFrame, config: DataFrame, tempdb_files: DataFrame) -> DataFrame:
    """One row per instance: identity, build, host facts, the inventory settings and tempdb layout.

    ``properties``: ``instance_name, machine_name, service_name, is_clustered, is_hadr_enabled,
    collation, edition, product_level, product_version, engine_edition, banner,
    is_integrated_security_only, is_single_user, is_full_text_installed, default_data_path,
    default_log_path``; ``sys_info``: ``instance_name, cpu_count, scheduler_count,
    physical_memory_kb, sqlserver_start_time``; ``config`` and ``tempdb_files`` as for the other
    operators here.  Memory is the captured physical memory in whole MB for every version, the
    start time is null when not captured, and the OS version is null when the banner does not
    name it.
    """
    from fleetpulse.functions import os_version

    inst = fold_name("instance_name").alias("instance_name")
    p = properties.select(inst, *[c for c in properties.columns if c != "instance_name"])
    s = sys_info.select(
        inst, "cpu_count", F.expr("physical_memory_kb div 1024").alias("memory_mb"), "sqlserver_start_time"
    )
    settings = config.filter(F.col("name").isin(list(INVENTORY_SETTINGS))).groupBy(inst).agg(
        *[F.max(F.when(F.col("name") == name, F.col("config_value"))).alias(col) for name, col in INVENTORY_SETTINGS.items()]
    )
    tempdb = tempdb_uniformity(tempdb_files, sys_info).select(
        "instance_name",
        F.col("multiple_data_files").alias("tempdb_multiple_data_files"),
        F.col("equal_size").alias("tempdb_equal_size"),
        F.col("equal_max_size").alias("tempdb_equal_max_size"),
        F.col("equal_growth").alias("tempdb_equal_growth"),
        F.col("no_percent_growth").alias("tempdb_no_percent_growth"),
    )
    return (
        p.join(s, "instance_name", "left")
        .join(settings, "instance_name", "left")
        .join(tempdb, "instance_name", "left")
        .select(
            "instance_name", "machine_name", "service_name", "is_clustered", "is_hadr_enabled", "sqlserver_start_time",
            "collation", "edition", "product_level", "product_version", "engine_edition",
            F.when(F.col("banner").contains("Windows NT"), os_version("banner")).alias("os_version"),
            "cpu_count", "memory_mb", *INVENTORY_SETTINGS.values(),
            "is_integrated_security_only", "is_single_user", "is_full_text_installed", "default_data_path",
            "default_log_path", "tempdb_multiple_data_files", "tempdb_equal_size", "tempdb_equal_max_size",
            "tempdb_equal_growth", "tempdb_no_percent_growth",
        )
    )
