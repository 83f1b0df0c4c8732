"""Database catalog: counts by version, policy drift and search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name, version_parts
from fleetpulse.operators.common import latest_capture

DATABASE_COLUMNS = ["instance_name", "database_id", "database_name", "owner_name", "state_desc", "create_date"]


def catalog_rows(databases: DataFrame) -> DataFrame:
    """Each instance's latest capture, one row per database id (copies collapse)."""
    cur = latest_capture(databases.withColumn("instance", fold_name("instance_name")), "instance")
    return cur.dropDuplicates(["instance", "database_id"])


def databases_by_version(databases: DataFrame, servers: DataFrame) -> DataFrame:
    """Databases counted by registry environment and version; duplicate registrations count twice."""
    active = servers.filter(F.col("active_status") == 1).select(
        fold_name("instance_name").alias("instance"), "environment", "sql_version"
    )
    return catalog_rows(databases).join(active, "instance").groupBy("environment", "sql_version").agg(
        F.count("*").alias("database_count")
    )


def database_drift(databases: DataFrame, backups: DataFrame, target_owner: str = "sa") -> DataFrame:
    """User databases whose owner, collation, compatibility level or recovery setting is off policy.

    ``pseudo_simple``: FULL recovery but no full or log backup of that database GUID, so
    the log is truncated as if the model were SIMPLE.
    """
    dbs = catalog_rows(databases).filter(F.col("database_id") >= 5)
    protected = backups.filter(F.col("backup_type").isin("D", "L")).select("database_guid").distinct().withColumn(
        "has_backup", F.lit(True)
    )
    dbs = dbs.join(protected, "database_guid", "left")
    major = version_parts("server_version")[0]
    expected_level = (major * 10).cast("string")

    def check(name: str, failed, actual, expected):
        return F.when(F.coalesce(failed, F.lit(False)), F.struct(
            F.lit(name).alias("check_name"), actual.cast("string").alias("actual"), expected.cast("string").alias("expected")
        ))

    checks = F.array_compact(F.array(
        check("owner", F.col("owner_name").isNull() | (F.lower("owner_name") != target_owner.lower()), F.col("owner_name"), F.lit(target_owner)),
        check("collation", F.col("collation_name") != F.col("server_collation"), F.col("collation_name"), F.col("server_collation")),
        check("compatibility", F.col("compatibility_level").cast("int") != major * 10, F.col("compatibility_level"), expected_level),
        check(
            "pseudo_simple",
            (fold_name("recovery_model_desc") == "FULL") & F.col("has_backup").isNull(),
            F.lit("FULL without a full or log backup"),
            F.lit("FULL with a full or log backup"),
        ),
    ))
    return dbs.select(F.col("instance").alias("instance_name"), "database_name", F.inline(checks))


def find_databases(databases: DataFrame, property: str = "name", pattern: str = "", exact: bool = False) -> DataFrame:
    """Databases of the latest capture whose name or owner matches ``pattern``."""
    column = {"name": "database_name", "owner": "owner_name"}.get(property)
    if column is None:
        raise ValueError("property must be 'name' or 'owner'")
    dbs = catalog_rows(databases)
    if exact:
        hit = F.lower(column) == F.lit(pattern.lower())
    else:
        hit = F.regexp(F.col(column), F.lit("(?iu)" + pattern))
    return dbs.filter(F.coalesce(hit, F.lit(False))).select(
        F.col("instance").alias("instance_name"), "database_id", "database_name", "owner_name", "state_desc", "create_date"
    )


def database_inventory(
    databases: DataFrame, files: DataFrame, backups: DataFrame, as_of: str = "2027-01-01 00:00:00", days: int = 7
) -> DataFrame:
    """Non-system databases of the latest capture with their file sizes and last-week backups.

    Sizes come from each instance's latest file capture; backups are the last to finish
    among those started in the ``days`` before ``as_of`` (sizes in units of 1,024,000 bytes).
    The replica role is ``NA`` when the database is not in an availability group; log
    shipping is ``Not Configured`` because it is not captured.
    """
    from fleetpulse.operators.backups import latest_backups
    from fleetpulse.operators.files import current_files, database_sizes

    dbs = catalog_rows(databases).filter(F.col("database_id") >= 5)
    cur_files = current_files(files).drop("instance")
    sizes = database_sizes(cur_files).select(
        F.col("instance_name").alias("instance"), "database_id", "rows_mb", "log_mb", "stream_mb"
    )
    last = latest_backups(backups, as_of, days)

    # one row per database with the full, differential and log columns side by side: a single
    # conditional aggregate over the (one row per database and type) latest backups
    wanted = {"D": ["backup_finish", "size_mb", "compressed_mb"], "I": ["backup_finish", "size_mb", "compressed_mb"],
              "L": ["backup_finish"]}
    kinds = last.groupBy(F.col("instance_name").alias("instance"), "database_name").agg(
        *[F.max(F.when(F.col("backup_type") == code, F.col(c))).alias(f"{code}_{c}")
          for code, cols in wanted.items() for c in cols]
    )
    out = dbs.join(sizes, ["instance", "database_id"], "left").join(kinds, ["instance", "database_name"], "left")
    return out.select(
        F.col("instance").alias("instance_name"),
        "database_id",
        "database_name",
        "server_version",
        "server_edition",
        "state_desc",
        "recovery_model_desc",
        "owner_name",
        "compatibility_level",
        "create_date",
        "rows_mb",
        "log_mb",
        "stream_mb",
        F.col("D_backup_finish").alias("last_full"),
        F.col("D_size_mb").alias("full_size_mb"),
        F.col("D_compressed_mb").alias("full_compressed_mb"),
        F.col("I_backup_finish").alias("last_diff"),
        F.col("I_size_mb").alias("diff_size_mb"),
        F.col("I_compressed_mb").alias("diff_compressed_mb"),
        F.col("L_backup_finish").alias("last_log"),
        F.coalesce(F.col("ag_replica_role"), F.lit("NA")).alias("ag_role"),
        F.lit("Not Configured").alias("log_shipping"),
        F.col("captured_at").alias("inventory_date"),
    )


# The backup report's columns after the environment.
BACKUP_REPORT_COLUMNS = [
    "instance_name", "database_name", "recovery_model_desc", "last_full", "days_since_full", "last_diff",
    "days_since_diff", "last_log", "hours_since_log", "ag_role", "inventory_date", "create_date", "state_desc",
    "log_shipping",
]


def backup_report(inventory: DataFrame, servers: DataFrame) -> DataFrame:
    """The database inventory as a backup report with registry environments.

    Days since the full and differential and hours since the log backup count calendar
    boundaries crossed up to the inventory date.  Secondary replicas and restoring databases
    drop; rows come in the report's order (environment, instance, recovery model descending,
    database), nulls lowest.
    """
    from fleetpulse.functions import boundary_diff
    from fleetpulse.operators.reports import BACKUP_REPORT_ORDER, order_report

    env = servers.select(fold_name("instance_name").alias("instance_name"), "environment")
    rows = inventory.filter(
        (F.coalesce(fold_name("ag_role"), F.lit("")) != "SECONDARY") & (fold_name("state_desc") != "RESTORING")
    ).withColumn("days_since_full", boundary_diff("day", "last_full", "inventory_date")).withColumn(
        "days_since_diff", boundary_diff("day", "last_diff", "inventory_date")
    ).withColumn("hours_since_log", boundary_diff("hour", "last_log", "inventory_date"))
    return order_report(rows.join(env, "instance_name").select("environment", *BACKUP_REPORT_COLUMNS), BACKUP_REPORT_ORDER)
