"""Integrity checks: last known good check per database, findings and the report.

Input ``dbinfo`` holds the database-info fields captured per database (one row per field):
``instance_name, machine_name, database_name, create_date, is_accessible, field, value, captured_at``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name, seconds_between, ts_lit
from fleetpulse.operators.common import latest_capture

# Database-info fields read for the check: last known good time, creating version, check flags.
LAST_GOOD_FIELD = "dbi_dbccLastKnownGood"
CREATE_VERSION_FIELD = "dbi_createVersion"
DBCC_FLAGS_FIELD = "dbi_dbccFlags"
# The server's "never" value for the last good check.
NEVER_CHECKED = "1900-01-01 00:00:00"
INTEGRITY_COLUMNS = [
    "machine_name", "instance_name", "database_name", "database_created", "last_good_check", "days_since_created",
    "days_since_last_good", "status", "data_purity_enabled", "create_version", "dbcc_flags",
]


def integrity_inventory(dbinfo: DataFrame, as_of: str | datetime = "2027-01-01 00:00:00", max_days: int = 7) -> DataFrame:
    """Latest good integrity check per database (tempdb and inaccessible databases left out).

    Status: ``Ok`` under ``max_days`` whole elapsed days since the check, else ``New database,
    not checked yet`` when created under ``max_days`` days ago, else ``CheckDB should be
    performed``.  The server's 1900-01-01 means never and is reported as null.  Data purity
    checks are off only for databases created before version 611 with flags 0.
    """
    end = ts_lit(as_of)
    rows = dbinfo.filter(
        (F.lower("database_name") != "tempdb") & F.coalesce(F.col("is_accessible"), F.lit(True))
    )
    agg = rows.groupBy(
        fold_name("instance_name").alias("instance_name"), "database_name"
    ).agg(
        F.max("machine_name").alias("machine_name"),
        F.max("create_date").alias("database_created"),
        F.max(F.when(F.col("field") == LAST_GOOD_FIELD, F.col("value").try_cast("timestamp_ntz"))).alias("last_good"),
        F.max(F.when(F.col("field") == CREATE_VERSION_FIELD, F.col("value").try_cast("int"))).alias("create_version"),
        F.max(F.when(F.col("field") == DBCC_FLAGS_FIELD, F.col("value").try_cast("int"))).alias("dbcc_flags"),
    )
    never = ts_lit(NEVER_CHECKED)
    checked = F.coalesce(F.col("last_good"), never)
    whole_days = F.floor(seconds_between(checked, end) / 86400).cast("int")
    created_days = seconds_between("database_created", end) / 86400
    status = (
        F.when(whole_days < max_days, "Ok")
        .when(created_days < max_days, "New database, not checked yet")
        .otherwise("CheckDB should be performed")
    )
    is_never = F.col("last_good").isNull() | (F.col("last_good") == never)
    return agg.select(
        F.upper(F.trim("machine_name")).alias("machine_name"),
        "instance_name",
        "database_name",
        "database_created",
        F.when(~is_never, F.col("last_good")).alias("last_good_check"),
        created_days.alias("days_since_created"),
        F.when(~is_never, whole_days).alias("days_since_last_good"),
        status.alias("status"),
        (~((F.col("create_version") < 611) & (F.col("dbcc_flags") == 0))).alias("data_purity_enabled"),
        "create_version",
        "dbcc_flags",
    )


def integrity_findings(inventory: DataFrame, max_days: int = 7) -> DataFrame:
    """Databases whose status is not OK (in any case) or whose last good check is over ``max_days`` old."""
    return inventory.filter(
        F.coalesce(F.upper("status") != "OK", F.lit(True)) | F.coalesce(F.col("days_since_last_good") > max_days, F.lit(True))
    )


def overdue_checks(details: DataFrame, max_days: int = 7) -> DataFrame:
    """Databases whose last good check was ``max_days`` or more before their instance's latest capture, or never.

    ``details`` is the captured table ``database_details``; days are whole days of 24 hours.
    """
    rows = latest_capture(details.withColumn("instance", fold_name("instance_name")), "instance").filter(
        (F.lower("database_name") != "tempdb") & F.expr("is_accessible IS NOT false")
    ).dropDuplicates(["instance", "database_name"])
    last = F.array_max("last_known_good")
    rows = rows.withColumn("last_good", F.when(last != ts_lit(NEVER_CHECKED), last))
    days = F.floor(seconds_between("last_good", "captured_at") / 86400).cast("int")
    new = F.col("captured_at") - F.col("create_date") < F.make_dt_interval(F.lit(max_days))
    return rows.withColumn("days_since_good", days).filter(f"days_since_good IS NULL OR days_since_good >= {int(max_days)}").select(
        F.col("instance").alias("instance_name"), "database_name", "create_date", "last_good", "days_since_good",
        F.when(new, "New database, not checked yet").otherwise("CheckDB should be performed").alias("status"),
        (~((F.col("create_version") < 611) & (F.col("check_flags") == 0))).alias("data_purity_enabled"), "captured_at",
    )


def integrity_report(inventory: DataFrame, servers: DataFrame, join_on: str = "machine") -> DataFrame:
    """Every check row with its registry environment, ordered by environment, instance, database.

    Joined on the machine by default, so a machine registered with n instances repeats each
    row n times; ``join_on="instance"`` joins on the instance instead.
    """
    if join_on == "machine":
        env = servers.select(fold_name("machine_name").alias("machine_name"), "environment")
        joined = inventory.join(env, "machine_name")
    elif join_on == "instance":
        env = servers.select(fold_name("instance_name").alias("instance_name"), "environment")
        joined = inventory.join(env, "instance_name")
    else:
        raise ValueError("join_on must be 'machine' or 'instance'")
    return joined.select("environment", *INTEGRITY_COLUMNS).orderBy(
        F.asc_nulls_first("environment"), F.asc_nulls_first("instance_name"), F.asc_nulls_first("database_name")
    )
