"""Machine-level inventories: local administrators and security policy user rights.

Inputs: ``group_members`` with ``machine_name, group_name, member, captured_at`` (``member``
a string or an array of strings); ``user_rights`` with ``machine_name, right_name, account,
captured_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fleetpulse.functions import fold_name

# The policy rights the database service accounts need.
SQL_USER_RIGHTS = ["SeServiceLogonRight", "SeBatchLogonRight", "SeLockMemoryPrivilege", "SeManageVolumePrivilege"]


def local_admin_inventory(group_members: DataFrame, group: str = "Administrators") -> DataFrame:
    """One row per machine, capture and member of the local ``group``."""
    rows = group_members.filter(F.lower("group_name") == group.lower())
    member = F.explode_outer("member") if isinstance(group_members.schema["member"].dataType, ArrayType) else F.col("member")
    return rows.select(
        fold_name("machine_name").alias("machine_name"), F.col("group_name"), member.alias("member"), "captured_at"
    ).filter(F.col("member").isNotNull()).distinct()


def user_rights_inventory(user_rights: DataFrame, rights: list[str] | None = None) -> DataFrame:
    """Accounts holding each right per machine and capture, sorted and joined by ``;``."""
    wanted = rights or SQL_USER_RIGHTS
    rows = user_rights.filter(F.col("right_name").isin(wanted))
    return rows.groupBy(fold_name("machine_name").alias("machine_name"), "right_name", "captured_at").agg(
        F.array_join(F.array_sort(F.collect_set("account")), ";").alias("accounts")
    )
