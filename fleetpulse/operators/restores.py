"""Restores: the history of restores a server performed, and a preflight check of a restore plan.

``backups`` has the columns of the captured backup history (one row per backup file);
restore inputs are captured from the target server:

* ``restores``: ``instance_name, restore_history_id, destination_database_name, user_name,
  restore_type, restore_date, backup_set_id``;
* ``restore_files``: ``instance_name, restore_history_id, destination_phys_name``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name, ts_lit
from fleetpulse.operators.backups import validate_lsn_chain

# Restore type codes and their names.
RESTORE_TYPES = {
    "D": "Database", "F": "File", "G": "Filegroup", "I": "Differential", "L": "Log", "V": "Verifyonly", "R": "Revert",
}


def _joined_list(col: str):
    return F.coalesce(F.array_join(F.array_sort(F.collect_set(col)), ", "), F.lit(""))


def restore_history(
    restores: DataFrame,
    restore_files: DataFrame,
    backups: DataFrame,
    databases: list[str] | None = None,
    exclude: list[str] | None = None,
    since: str | datetime | None = None,
    last: bool = False,
) -> DataFrame:
    """Restores with their decoded type, backup files read, database files written and LSNs.

    The backup files are every file of the restored backup set's media; both lists are joined
    with ``", "`` in name order.  ``last`` keeps, per destination database, the latest restore
    among those of its highest restored backup set.
    """
    inst = fold_name("instance_name").alias("instance_name")
    r = restores.select(inst, "restore_history_id", F.col("destination_database_name").alias("database_name"),
                        "user_name", "restore_type", F.col("restore_date").alias("date"), "backup_set_id")
    if exclude:
        r = r.filter(~F.col("database_name").isin(exclude))
    if databases:
        r = r.filter(F.col("database_name").isin(databases))
    if since is not None:
        r = r.filter(F.col("date") >= ts_lit(since))
    if last:
        top = restores.groupBy(inst, F.col("destination_database_name").alias("database_name")).agg(
            F.max("backup_set_id").alias("backup_set_id")
        )
        r = r.join(top, ["instance_name", "database_name", "backup_set_id"], "left_semi")
    sets = backups.groupBy(inst, "backup_set_id").agg(
        F.max("media_set_id").alias("media_set_id"),
        F.max("first_lsn").alias("first_lsn"),
        F.max("last_lsn").alias("last_lsn"),
        F.max("checkpoint_lsn").alias("checkpoint_lsn"),
        F.max("database_backup_lsn").alias("database_backup_lsn"),
        F.max("backup_finish").alias("backup_finish_date"),
    )
    media = backups.groupBy(inst, "media_set_id").agg(_joined_list("physical_device_name").alias("from_files"))
    targets = restore_files.groupBy(inst, "restore_history_id").agg(_joined_list("destination_phys_name").alias("to_files"))
    kind = F.col("restore_type")
    for code, name in RESTORE_TYPES.items():
        kind = F.when(F.col("restore_type") == code, F.lit(name)).otherwise(kind)
    out = (
        r.join(sets, ["instance_name", "backup_set_id"])
        .join(media, ["instance_name", "media_set_id"], "left")
        .join(targets, ["instance_name", "restore_history_id"], "left")
        .select(
            "instance_name", "database_name", F.col("user_name").alias("username"), kind.alias("restore_type"), "date",
            F.coalesce("from_files", F.lit("")).alias("from_files"), F.coalesce("to_files", F.lit("")).alias("to_files"),
            "first_lsn", "last_lsn", "checkpoint_lsn", "database_backup_lsn", "backup_finish_date",
        )
    )
    if last:
        best = out.groupBy("instance_name", "database_name").agg(F.max("date").alias("date"))
        out = out.join(best, ["instance_name", "database_name", "date"], "left_semi")
    return out


def restore_preflight(
    plan: DataFrame,
    target_databases: DataFrame,
    target_files: DataFrame,
    existing_paths: DataFrame,
    data_files: DataFrame | None = None,
    with_replace: bool = False,
    continue_restore: bool = False,
) -> DataFrame:
    """Whether each database of a restore plan can be restored as planned, with an error count.

    ``plan``: the restore plan rows (``instance_name`` is the target, with ``database_name``,
    ``step, backup_set_id, backup_type, physical_device_name, first_lsn, last_lsn`` and
    ``original_database``); ``target_databases``: ``instance_name, database_name`` present on
    the target; ``target_files``: ``instance_name, database_name, physical_name`` registered
    there; ``existing_paths``: ``instance_name, path`` of files the target can see;
    ``data_files``: ``instance_name, database_name, physical_name`` the restore will write.

    One error each for: more than one source database; a database that exists unless replacing
    or continuing; every path to write that already exists (owned by the database itself, unless
    replacing or continuing; owned by another database; or owned by none); every backup file the
    target cannot see; a broken LSN chain unless continuing.  A database is verified with none.
    """
    key = ["instance_name", "database_name"]
    p = plan.withColumn("instance_name", fold_name("instance_name"))
    seen = existing_paths.select(fold_name("instance_name").alias("instance_name"), F.upper("path").alias("_path")).distinct()
    sources = p.groupBy(*key).agg(F.count_distinct("original_database").alias("_sources"))
    errors = sources.select(*key, (F.col("_sources") > 1).cast("int").alias("_e_sources"))
    exists = target_databases.select(fold_name("instance_name").alias("instance_name"), "database_name").distinct()
    if with_replace or continue_restore:
        errors = errors.withColumn("_e_exists", F.lit(0))
    else:
        errors = errors.join(exists.withColumn("_e_exists", F.lit(1)), key, "left")
    unreadable = (
        p.select(*key, F.upper("physical_device_name").alias("_path")).distinct()
        .join(seen, ["instance_name", "_path"], "left_anti")
        .groupBy(*key).agg(F.count(F.lit(1)).alias("_e_unreadable"))
    )
    errors = errors.join(unreadable, key, "left")
    if data_files is not None:
        owners = target_files.select(
            fold_name("instance_name").alias("instance_name"), F.col("database_name").alias("_owner"),
            F.upper("physical_name").alias("_path"),
        ).distinct()
        writes = (
            data_files.select(fold_name("instance_name").alias("instance_name"), "database_name",
                              F.upper("physical_name").alias("_path")).distinct()
            .join(seen, ["instance_name", "_path"], "left_semi")
            .join(owners, ["instance_name", "_path"], "left")
        )
        own = F.coalesce(F.bool_or(F.col("_owner") == F.col("database_name")), F.lit(False))
        clash = (~own | F.lit(not (with_replace or continue_restore))).cast("int")
        path_err = writes.groupBy(*key, "_path").agg(clash.alias("_clash")).groupBy(*key).agg(
            F.sum("_clash").alias("_e_paths")
        )
        errors = errors.join(path_err, key, "left")
    else:
        errors = errors.withColumn("_e_paths", F.lit(0))
    if continue_restore:
        errors = errors.withColumn("_e_chain", F.lit(0))
    else:
        chain = validate_lsn_chain(
            p.select(*key, "step", "backup_set_id", "backup_type", "first_lsn", "last_lsn").distinct()
        ).select(*key, F.when(F.col("valid"), 0).otherwise(1).alias("_e_chain"))
        errors = errors.join(chain, key, "left")
    parts = ["_e_sources", "_e_exists", "_e_unreadable", "_e_paths", "_e_chain"]
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in parts), F.lit(0))
    return errors.select(*key, total.cast("int").alias("verification_errors"), (total == 0).alias("is_verified"))
