"""Job runs and backups in one shape for a timeline chart: instance, lane, label, start, end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name, hhmmss_seconds, packed_datetime
from fleetpulse.operators.backups import set_rows
from fleetpulse.operators.jobs import distinct_runs


def activity_timeline(history: DataFrame, backups: DataFrame) -> DataFrame:
    runs = distinct_runs(history.filter((F.col("step_id") == 0) & (F.col("run_date") != 0)))
    start = packed_datetime("run_date", "run_time")
    jobs = runs.select(
        fold_name("instance_name").alias("instance_name"),
        F.lit("job").alias("lane"),
        F.col("job_id").alias("label"),
        start.alias("start"),
        (start + F.make_dt_interval(secs=hhmmss_seconds("run_duration"))).alias("end"),
    )
    sets = set_rows(backups, include_copy_only=True).select(
        F.col("instance").alias("instance_name"),
        F.concat(F.lit("backup_"), F.col("backup_type")).alias("lane"),
        F.col("database_name").alias("label"),
        "start",
        F.col("finish").alias("end"),
    )
    return jobs.unionByName(sets)
