"""Backup jobs over the captured backup history and database catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import backups as ops
from fleetpulse.operators import restore_requests
from fleetpulse.operators.reports import backup_report
from fleetpulse.plans.common import AS_OF, load


def latest_backups(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 7) -> DataFrame:
    """Per database and type, the last backup to finish among those started in the last week."""
    return ops.latest_backups(load(spark, root, "backup_history"), as_of, days)


def backup_findings(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Databases breaking the full, differential or log backup rules."""
    return ops.backup_findings(
        load(spark, root, "backup_history"), load(spark, root, "database_catalog"), load(spark, root, "server_registry"), as_of
    )


def backup_sets(spark: SparkSession, root: str, include_copy_only: bool = False) -> DataFrame:
    """One row per backup set with its files, timing and compression."""
    return ops.backup_sets(load(spark, root, "backup_history"), include_copy_only)


def backup_throughput(spark: SparkSession, root: str, backup_type: str = "D", since: str | None = None) -> DataFrame:
    """Backup speed statistics per database for one backup type."""
    return ops.backup_throughput(load(spark, root, "backup_history"), backup_type, since)


def backup_status(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Latest full, differential and log backup per database with a status word."""
    return ops.backup_status(load(spark, root, "database_catalog"), load(spark, root, "backup_history"), as_of)


def report_order(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The backup status report with registry environments, in its defined order."""
    status = ops.backup_status(load(spark, root, "database_catalog"), load(spark, root, "backup_history"), as_of)
    return backup_report(status, load(spark, root, "server_registry"))


def last_backup_chain(spark: SparkSession, root: str) -> DataFrame:
    """Backups needed to restore each database's current incarnation."""
    return ops.last_backup_chain(load(spark, root, "backup_history"))


def lsn_chain_validation(spark: SparkSession, root: str) -> DataFrame:
    """Whether each database's restore chain is complete and unbroken."""
    return ops.validate_lsn_chain(ops.last_backup_chain(load(spark, root, "backup_history")))


def restore_plan(spark: SparkSession, root: str, restore_time: str | None = None) -> DataFrame:
    """Files to restore per database to reach its latest point (or ``restore_time``)."""
    return ops.restore_plan(load(spark, root, "backup_history"), restore_time)


def unprotected_databases(spark: SparkSession, root: str, kind: str = "full", since: str | None = None) -> DataFrame:
    """Databases with no full (or log) backup at all, or none since ``since``."""
    return ops.unprotected_databases(load(spark, root, "database_catalog"), load(spark, root, "backup_history"), kind, since)


def backup_path_remap(
    spark: SparkSession,
    root: str,
    new_prefix: str = "\\\\restore.fleet.internal\\sqlbackup\\",
    old_prefix: str = "\\\\bkp07.fleet.internal\\sqlbackup\\",
    name_suffix: str = "_restored",
) -> DataFrame:
    """The restore plan rewritten for a new server: new database names and backup paths."""
    plan = ops.restore_plan(load(spark, root, "backup_history"))
    return ops.remap_backup_paths(plan, new_prefix, old_prefix, name_suffix)


def backup_duration_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of backup duration per instance and type."""
    return ops.backup_duration_percentiles(load(spark, root, "backup_history"))


def expired_backups(spark: SparkSession, root: str, retention_days: int = 30, extension: str | None = None) -> DataFrame:
    """Backup files not written for ``retention_days`` (30 by default) before the evaluation time."""
    return ops.expired_backups(load(spark, root, "backup_history"), retention_days, extension, AS_OF)


def restore_continuation(spark: SparkSession, root: str) -> DataFrame:
    """The further backups for each standby database that is still restoring."""
    return restore_requests.restore_continuation(load(spark, root, "restore_requests"), load(spark, root, "backup_history"))


def restore_preflight(spark: SparkSession, root: str) -> DataFrame:
    """Whether each requested restore can run as planned, with the reasons why not."""
    tables = [load(spark, root, t) for t in ("restore_requests", "backup_history", "database_catalog", "file_stats")]
    return restore_requests.restore_preflight(*tables)


def space_requirement(spark: SparkSession, root: str) -> DataFrame:
    """The space that each requested restore needs, file by file, and on which volume."""
    return restore_requests.space_requirement(*[load(spark, root, t) for t in ("restore_requests", "file_stats", "disk_volumes")])
