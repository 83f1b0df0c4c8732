"""What the error log says while agent jobs fail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name
from fleetpulse.operators.jobs import job_runs

# Runs and lines meet by instance and time slot of this many seconds.
SLOT = 3600


def failed_job_logs(history: DataFrame, lines: DataFrame) -> DataFrame:
    """Each failed run with the log lines of its instance written while it ran; runs without lines keep one row.

    Runs end in the course of their last second, so that second counts. A run is sent to every slot that it
    touches, so a busy instance's lines stay spread by time and are never compared with all of its runs.
    """
    def slot(time: str) -> Column:
        return F.floor(F.unix_seconds(F.col(time).cast("timestamp")) / SLOT)

    run = ["instance_name", "job_id", "history_id", "run_start", "run_end"]
    # As one column, so that runs with a null in any of the fields are still joined to themselves.
    runs = job_runs(history).filter("status = 'Failed'").groupBy(F.struct(*run).alias("run")).agg(F.count("*").cast("int").alias("times"))
    slots = runs.select("run", F.col("run.instance_name").alias("instance"), F.explode(F.sequence(slot("run.run_start"), slot("run.run_end"))).alias("slot"))
    line = ["log_file", "line_no", "log_date", "process_info", "text"]
    written = lines.select(fold_name("instance_name").alias("instance"), slot("log_date").alias("slot"), *line)
    during = (F.col("log_date") >= F.col("run.run_start")) & (F.col("log_date") < F.col("run.run_end") + F.expr("INTERVAL 1 SECOND"))
    found = slots.join(written, ["instance", "slot"]).filter(during).select("run", *line).distinct()
    # Different runs can look the same here; each keeps its rows.
    each = F.explode(F.array_repeat(F.lit(0), F.col("times")))
    return runs.join(found, "run", "left").withColumn("each", each).select(*[f"run.{c}" for c in run], *line)
