"""Availability group role of each database on its instance.

Inputs (captured per instance): ``groups`` with ``instance_name, group_id, group_name,
primary_replica`` (the group state's primary replica, may be null); ``replicas`` with
``instance_name, group_id, replica_id, is_local, role, role_desc`` (replica and replica state);
``db_replicas`` with ``instance_name, replica_id, group_database_id, database_name,
is_database_joined, synchronization_state, is_suspended`` (cluster state and, when known,
replica state of each database).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name

# Role code reported for a local replica whose state is unknown.
UNKNOWN_ROLE = 3


def replica_roles(groups: DataFrame, replicas: DataFrame, db_replicas: DataFrame) -> DataFrame:
    """Per database in an availability group: group, primary replica, the local replica's role
    and the database's synchronisation, suspension and join state, with defaults when unknown."""
    inst = fold_name("instance_name").alias("instance_name")
    g = groups.select(inst, "group_id", "group_name", "primary_replica")
    local = replicas.filter(F.col("is_local")).select(inst, "group_id", "replica_id", "role", "role_desc")
    d = db_replicas.select(inst, "replica_id", "database_name", "is_database_joined", "synchronization_state", "is_suspended")
    return (
        g.join(local, ["instance_name", "group_id"])
        .join(d, ["instance_name", "replica_id"])
        .select(
            "instance_name",
            F.col("group_name").alias("availability_group_name"),
            F.coalesce("primary_replica", F.lit("")).alias("primary_replica_server_name"),
            F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("local_replica_role"),
            F.coalesce("role_desc", F.lit("")).alias("ag_role"),
            "database_name",
            F.coalesce("synchronization_state", F.lit(0)).alias("synchronization_state"),
            F.coalesce("is_suspended", F.lit(False)).alias("is_suspended"),
            F.coalesce("is_database_joined", F.lit(False)).alias("is_joined"),
        )
    )
