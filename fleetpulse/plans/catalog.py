"""Database catalog, build and security jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import builds, database_history as history, databases, index_review, integrity, principals, security
from fleetpulse.plans.common import load
from fleetpulse.session import work_dir


def databases_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Databases by environment and version of their instance."""
    return databases.databases_by_version(load(spark, root, "database_catalog"), load(spark, root, "server_registry"))


def database_drift(spark: SparkSession, root: str, target_owner: str = "sa") -> DataFrame:
    """Owner, collation, compatibility and recovery checks per user database."""
    return databases.database_drift(load(spark, root, "database_catalog"), load(spark, root, "backup_history"), target_owner)


def find_databases(spark: SparkSession, root: str, property: str = "name", pattern: str = "^(master|model|msdb)$", exact: bool = False) -> DataFrame:
    """Databases whose name or owner matches a pattern (the system databases by default)."""
    return databases.find_databases(load(spark, root, "database_catalog"), property, pattern, exact)


def version_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each instance's version split into parts with its product name."""
    return builds.version_parse(load(spark, root, "database_catalog"))


def build_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Service pack, update and support end of each instance's build."""
    return builds.resolve_build(load(spark, root, "database_catalog"), load(spark, root, "build_catalog"))


def build_compliance(spark: SparkSession, root: str, minimum_build: str | None = None, max_behind: int | tuple[int, int] | None = None, latest: bool | None = None) -> DataFrame:
    """Each build against one patch policy (the latest build by default)."""
    if minimum_build is None and max_behind is None and latest is None:
        latest = True
    return builds.build_compliance(load(spark, root, "database_catalog"), load(spark, root, "build_catalog"), minimum_build, max_behind, bool(latest))


def patch_findings(spark: SparkSession, root: str, months: int = 3) -> DataFrame:
    """Instances not patched to within ``months`` of their version's newest update."""
    return builds.patch_findings(load(spark, root, "database_catalog"), load(spark, root, "build_catalog"), months)


def role_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Server logins with their fixed server role flags."""
    return security.role_inventory(load(spark, root, "role_memberships"))


def role_closure(spark: SparkSession, root: str) -> DataFrame:
    """Every nested-role path from a database member to a role."""
    return security.role_closure(load(spark, root, "role_memberships"))


def database_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Non-system databases with sizes and last-week backups."""
    return databases.database_inventory(
        load(spark, root, "database_catalog"), load(spark, root, "file_stats"), load(spark, root, "backup_history")
    )


def backup_report(spark: SparkSession, root: str) -> DataFrame:
    """Per database: last backups, days and hours since them, with environment, in report order."""
    inventory = databases.database_inventory(
        load(spark, root, "database_catalog"), load(spark, root, "file_stats"), load(spark, root, "backup_history")
    )
    return databases.backup_report(inventory, load(spark, root, "server_registry"))


def role_members(spark: SparkSession, root: str) -> DataFrame:
    """Everyone in each database role, directly or through nested roles."""
    return principals.role_members(load(spark, root, "role_memberships"))


def effective_permissions(spark: SparkSession, root: str) -> DataFrame:
    """What each database principal may do, itself and through roles, with DENY applied."""
    return principals.effective_permissions(load(spark, root, "database_details"), load(spark, root, "role_memberships"))


def index_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate, overlapping and unused indexes of all databases."""
    return index_review.index_cleanup(load(spark, root, "database_details"), load(spark, root, "instance_properties"))


def similar_tables(spark: SparkSession, root: str, min_percent: int = 0) -> DataFrame:
    """Pairs of tables of one database with column names in common."""
    return index_review.similar_tables(load(spark, root, "database_details"), min_percent)


def integrity_findings(spark: SparkSession, root: str) -> DataFrame:
    """Databases without a good integrity check in the week before the latest capture."""
    return integrity.overdue_checks(load(spark, root, "database_details"))


def database_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Periods without a change in each database's settings, kept at ``table`` (a new one by default)."""
    table = table or work_dir(spark, "database-history") + "/periods"
    history.add_captures(spark, load(spark, root, "database_catalog"), table)
    return history.read_history(spark, table)
