"""Directory (domain) groups and object dependencies.

Inputs: ``logins`` with ``instance_name, login_name, login_type`` (``G`` for a Windows group);
``group_edges`` with ``group_name, member_name, member_is_group`` from a directory export;
``dependencies`` with ``instance_name, database_name, object_name, referenced_object``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name
from fleetpulse.operators.graph import longest_tiers, simple_paths

# Built-in and service principals that are not expanded.
SKIPPED_PREFIXES = ["BUILTIN\\", "NT SERVICE\\", "NT AUTHORITY\\"]


def _skipped(col):
    c = F.upper(F.col(col))
    cond = F.lit(False)
    for p in SKIPPED_PREFIXES:
        cond = cond | F.startswith(c, F.lit(p))
    return cond


def expand_groups(logins: DataFrame, group_edges: DataFrame) -> DataFrame:
    """Leaf accounts that each Windows-group login reaches through nested directory groups,
    with the immediate group that holds the account and the login's top group."""
    g = group_edges.select(
        F.lit(0).alias("_scope"), F.upper(F.trim("group_name")).alias("src"), F.upper(F.trim("member_name")).alias("dst"),
        F.col("member_is_group").alias("is_group"),
    ).filter(~_skipped("src"))
    groups = logins.filter((F.col("login_type") == "G") & ~_skipped("login_name")).select(
        fold_name("instance_name").alias("instance_name"), F.upper(F.trim("login_name")).alias("top_group")
    ).distinct()
    starts = g.join(groups.select(F.col("top_group").alias("src")).distinct(), "src").select("_scope", "src", "dst")
    paths = simple_paths(g.select("_scope", "src", "dst"), starts, ["_scope"])
    leaves = g.filter(~F.col("is_group")).select(F.col("src").alias("immediate_group"), F.col("dst").alias("node")).distinct()
    reached = paths.withColumn("immediate_group", F.element_at("path", -2)).join(leaves, ["immediate_group", "node"])
    return reached.join(groups, reached["start"] == groups["top_group"]).select(
        "instance_name", F.col("top_group").alias("login_name"), F.col("node").alias("account"), "immediate_group",
        (F.size("path") - 1).cast("int").alias("depth"),
    ).distinct()


def dependency_tiers(dependencies: DataFrame, roots: DataFrame, parents: bool = False, include_self: bool = False) -> DataFrame:
    """Objects depending on each root (tier 1, 2, ...), or with ``parents`` the objects each root
    depends on (tiers -1, -2, ...); each object keeps its highest tier, sorted by tier.

    ``roots``: ``instance_name, database_name, object_name``.
    """
    scope = ["instance_name", "database_name"]
    deps = dependencies.withColumn("instance_name", fold_name("instance_name"))
    if parents:
        edges = deps.select(*scope, F.col("object_name").alias("src"), F.col("referenced_object").alias("dst"))
    else:
        edges = deps.select(*scope, F.col("referenced_object").alias("src"), F.col("object_name").alias("dst"))
    r = roots.withColumn("instance_name", fold_name("instance_name")).select(*scope, F.col("object_name").alias("root"))
    tiers = longest_tiers(edges, r, scope)
    if not include_self:
        tiers = tiers.filter(F.col("tier") > 0)
    sign = -1 if parents else 1
    return tiers.select(*scope, F.col("root").alias("root_object"), F.col("node").alias("object_name"),
                        (F.col("tier") * sign).alias("tier")).orderBy(*scope, "root_object", F.abs("tier"), "object_name")
