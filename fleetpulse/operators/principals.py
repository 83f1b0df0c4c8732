"""Database principals: who belongs to which role, and what everyone may do.

Input: captured ``role_memberships`` and the permissions in ``database_details``. Names of instances,
principals and roles are compared and returned in upper case, trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name
from fleetpulse.operators.common import latest_capture, materialize
from fleetpulse.operators.security import role_edges

SCOPE = ["instance", "database_name"]
SECURABLE = ["securable_class", "schema_name", "object_name", "column_name"]


def role_members(roles: DataFrame) -> DataFrame:
    """Everyone in each database role, directly or through nested roles, with the fewest steps to it.

    The search goes outwards from the roles, one membership a round. It keeps one row per pair of role
    and member, so neither cycles nor the number of ways to a member can multiply rows.
    """
    edges = role_edges(roles).filter("database_name IS NOT NULL")
    # A name can be a role in one membership and a login in another; only a role brings its members along.
    node = F.struct("member", "member_is_role").alias("node")
    step = edges.select(*SCOPE, F.struct(F.col("role").alias("member"), F.lit(True).alias("member_is_role")).alias("node"), node.alias("next"))
    reached = newest = materialize(edges.select(*SCOPE, "role", node).distinct().withColumn("depth", F.lit(1)))
    depth = 1
    while newest.take(1):
        depth += 1
        further = newest.filter("node.member_is_role").join(step, [*SCOPE, "node"]).select(*SCOPE, "role", F.col("next").alias("node")).distinct()
        newest = materialize(further.join(reached, [*SCOPE, "role", "node"], "left_anti").withColumn("depth", F.lit(depth)))
        reached = reached.unionByName(newest)
    members = reached.filter("node.member <> role").groupBy(*SCOPE, "role", F.col("node.member").alias("member_name"))
    return members.agg(F.min("depth").alias("depth")).select(
        F.col("instance").alias("instance_name"), "database_name", F.col("role").alias("role_name"), "member_name", "depth"
    )


def effective_permissions(details: DataFrame, roles: DataFrame) -> DataFrame:
    """Every permission a principal holds itself or through roles, marked where a DENY it also holds overrides it.

    A DENY counts on the schema of what is permitted, on the same thing, and on columns of the same object.
    """
    current = latest_capture(details.withColumn("instance", fold_name("instance_name")), "instance")
    item = F.explode("permissions").alias("p")
    own = current.select(*SCOPE, item).select(
        *SCOPE, fold_name("p.grantee_name").alias("grantee_name"), *[f"p.{c}" for c in [*SECURABLE, "permission", "state"]]
    ).distinct()
    members = role_members(roles).select(
        F.col("instance_name").alias("instance"), "database_name", F.col("role_name").alias("grantee_name"), F.col("member_name").alias("principal_name")
    )
    held = own.withColumn("principal_name", F.col("grantee_name")).unionByName(own.join(members, [*SCOPE, "grantee_name"]))

    def denied(where: str, *same: str):
        """Whether the principal holds such a DENY of the permission that is equal in ``same``."""
        rows = Window.partitionBy(*SCOPE, "principal_name", "permission", *same)
        return F.max(F.expr(f"state = 'DENY' AND {where}")).over(rows)

    # One exchange serves all three windows.
    held = held.repartition(*SCOPE, "principal_name", "permission").withColumns({
        "on_schema": denied("securable_class = 'SCHEMA'", "schema_name"),
        "on_same": denied("true", *SECURABLE),
        "on_column": denied("securable_class = 'COLUMN'", "schema_name", "object_name"),
    })
    state = F.expr("""
        CASE WHEN state = 'DENY' THEN state ELSE concat(state,
            IF(on_schema AND schema_name IS NOT NULL AND securable_class <> 'SCHEMA', ' (schema denied)', ''),
            IF(on_same, ' (denied)', ''),
            IF(on_column AND object_name IS NOT NULL AND securable_class <> 'COLUMN', ' (column(s) denied)', '')) END
    """)
    return held.select(
        F.col("instance").alias("instance_name"), "database_name", "principal_name", "grantee_name", *SECURABLE, "permission", state.alias("state")
    ).distinct()
