"""The daily findings table: one row per check, instance and subject across the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name
from fleetpulse.operators.registry import select_instances

FINDING_COLUMNS = ["check", "instance", "subject", "detail"]


def _findings(check: str, df: DataFrame, instance, subject, detail) -> DataFrame:
    return df.select(F.lit(check).alias("check"), instance.alias("instance"), subject.alias("subject"), detail.alias("detail"))


def health_findings(reports: dict[str, DataFrame], servers: DataFrame) -> DataFrame:
    """Union of the reports' findings for base-profile instances (and their machines)."""
    selected = select_instances(servers, "base")
    instances = selected.select(fold_name("instance_name").alias("instance")).distinct()
    machines = selected.select(fold_name("machine_name").alias("instance")).distinct()
    b = reports["backup_findings"]
    j = reports["job_findings"]
    d = reports["disk_free_report"]
    p = reports["patch_findings"]
    lg = reports["filtered_log"].groupBy("instance", "text").agg(
        F.count("*").alias("lines"), F.min("log_date").alias("first"), F.max("log_date").alias("last")
    )
    parts = [
        _findings("backup", b, F.col("instance_name"), F.col("database_name"), F.col("finding")).join(instances, "instance", "left_semi"),
        _findings("job", j, F.col("instance_name"), F.col("job_name"), F.col("finding")).join(instances, "instance", "left_semi"),
        _findings(
            "disk", d, fold_name("machine_name"), F.col("volume_name"),
            F.format_string("%s: %.2f%% free", F.col("band"), F.col("percent_free")),
        ).join(machines, "instance", "left_semi"),
        _findings(
            "patch", p, F.col("instance_name"), F.col("build"),
            F.format_string("%d newer builds; newest %s", F.col("behind_builds"), F.col("newest_build")),
        ).join(instances, "instance", "left_semi"),
        _findings(
            "log", lg, F.col("instance"), F.col("text"),
            F.format_string("%d lines from %s to %s", F.col("lines"), F.col("first").cast("string"), F.col("last").cast("string")),
        ).join(instances, "instance", "left_semi"),
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("check", "instance", "subject").agg(
        F.array_join(F.array_sort(F.collect_set("detail")), "; ").alias("detail")
    )
