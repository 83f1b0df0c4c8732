"""Server logins and database role membership: role flags and nested-role closure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name
from fleetpulse.operators.common import latest_capture

ROLE_CAPTURE_GRAIN = "day"
# The eight fixed server roles.
FIXED_SERVER_ROLES = ["sysadmin", "securityadmin", "serveradmin", "setupadmin", "processadmin", "diskadmin", "dbcreator", "bulkadmin"]
# Built-in service accounts left out of the login inventory.
SERVICE_ACCOUNTS = [
    "NT SERVICE\\MSSQLSERVER",
    "NT SERVICE\\SQLSERVERAGENT",
    "NT SERVICE\\SQLWRITER",
    "NT SERVICE\\Winmgmt",
    "NT AUTHORITY\\SYSTEM",
]


def current_roles(roles: DataFrame, grain: str = ROLE_CAPTURE_GRAIN) -> DataFrame:
    return latest_capture(roles.withColumn("instance", fold_name("instance_name")), "instance", grain=grain)


def role_inventory(roles: DataFrame, grain: str = ROLE_CAPTURE_GRAIN) -> DataFrame:
    """One row per server login with a flag for each fixed server role it holds."""
    r = current_roles(roles, grain).filter(
        (F.col("scope") == "SERVER")
        & F.col("member_type").isin("S", "U", "G")
        & ~F.startswith("member_name", F.lit("##"))
        & ~fold_name("member_name").isin([a.upper() for a in SERVICE_ACCOUNTS])
    )
    role = F.lower(F.trim("role_name"))
    flags = [F.coalesce(F.bool_or(role == name), F.lit(False)).alias(name) for name in FIXED_SERVER_ROLES]
    return r.groupBy("instance", fold_name("member_name").alias("member_key")).agg(
        F.min("member_name").alias("member_name"),
        F.min("member_type").alias("member_type"),
        F.bool_or("is_disabled").alias("is_disabled"),
        *flags,
    ).select(F.col("instance").alias("instance_name"), "member_name", "member_type", "is_disabled", *FIXED_SERVER_ROLES)


def role_edges(roles: DataFrame, grain: str = ROLE_CAPTURE_GRAIN) -> DataFrame:
    """Distinct member-to-role edges of the latest capture, database scope, names folded."""
    r = current_roles(roles, grain).filter((F.col("scope") == "DATABASE") & F.col("role_name").isNotNull())
    return r.select(
        "instance",
        "database_name",
        fold_name("member_name").alias("member"),
        fold_name("role_name").alias("role"),
        (F.col("member_type") == "R").alias("member_is_role"),
    ).distinct()


def _spelled(edges: DataFrame, names: DataFrame, side: str) -> DataFrame:
    """``edges`` with the folded names in column ``side`` replaced by their stored spelling."""
    same = " AND ".join(f"e.{a} <=> n.{b}" for a, b in [("instance", "instance"), ("database_name", "database_name"), (side, "key")])
    columns = [F.col("n.name").alias(side) if c == side else F.col(f"e.{c}") for c in edges.columns]
    return edges.alias("e").join(names.alias("n"), F.expr(same)).select(*columns)


def role_closure(roles: DataFrame, grain: str = ROLE_CAPTURE_GRAIN, max_depth: int | None = None) -> DataFrame:
    """Every simple path from a non-role member to a role it holds through nested roles.

    Paths start at edges from non-role members and continue along edges whose member is a
    role; a path never visits a role twice, so cycles end (see ``graph.simple_paths``).
    Names that differ in case only are one, returned in the first of its stored spellings.
    """
    from fleetpulse.operators.graph import simple_paths

    scope = ["instance", "database_name"]
    stored = current_roles(roles, grain).filter((F.col("scope") == "DATABASE") & F.col("role_name").isNotNull())
    names = stored.select(*scope, F.explode(F.array("member_name", "role_name")).alias("name"))
    names = names.groupBy(*scope, fold_name("name").alias("key")).agg(F.min("name").alias("name"))
    edges = _spelled(_spelled(role_edges(roles, grain), names, "member"), names, "role")
    nested = edges.filter(F.col("member_is_role")).select(*scope, F.col("member").alias("src"), F.col("role").alias("dst"))
    starts = edges.filter(~F.col("member_is_role")).select(*scope, F.col("member").alias("src"), F.col("role").alias("dst"))
    paths = simple_paths(nested, starts, scope, max_depth)
    return paths.select(
        F.col("instance").alias("instance_name"),
        "database_name",
        F.col("start").alias("member_name"),
        F.col("node").alias("role_name"),
        (F.size("path") - 1).cast("int").alias("depth"),
        F.array_join("path", " > ").alias("chain"),
    )
