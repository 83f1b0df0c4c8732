"""Report ordering: each report's multi-key, mixed-direction order, nulls lowest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name


def order_report(df: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
    """Sort by ``(column, 'asc'|'desc')`` keys; null is the lowest value in every key.

    Strings compare by code point.  The sort is the last step of a report.
    """
    cols = []
    for name, direction in keys:
        if direction == "asc":
            cols.append(F.asc_nulls_first(name))
        elif direction == "desc":
            cols.append(F.desc_nulls_last(name))
        else:
            raise ValueError(f"direction must be 'asc' or 'desc', not {direction!r}")
    return df.orderBy(*cols)


# The backup report's order: environment, instance, recovery model descending, database.
BACKUP_REPORT_ORDER = [("environment", "asc"), ("instance_name", "asc"), ("recovery_model_desc", "desc"), ("database_name", "asc")]


def backup_report(status: DataFrame, servers: DataFrame) -> DataFrame:
    """Backup status rows with their registry environment, in the report's order."""
    env = servers.select(fold_name("instance_name").alias("instance_name"), "environment")
    rows = status.join(env, "instance_name").select(
        "environment", "instance_name", "recovery_model_desc", "database_name", "status"
    )
    return order_report(rows, BACKUP_REPORT_ORDER)
