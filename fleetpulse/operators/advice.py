"""Configuration advice: max server memory and max degree of parallelism.

Inputs: ``host_memory`` with ``instance_name, machine_name, total_mb, max_mb``;
``cpu_info`` with ``instance_name, cores, numa_nodes, max_dop``.  The number of engine
instances per host comes from the captured services (``service_states``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name
from fleetpulse.operators.common import capture_key, latest_capture


def recommended_memory_mb(total_mb: Column) -> Column:
    """Memory to give the engine: half of a host under 4 GB; otherwise the total less 1 GB,
    less 1 GB per 4 GB of the first 16 GB and 1 GB per 8 GB above 16 GB."""
    above = F.ceil(F.greatest(total_mb - 16384, F.lit(0)) / 8192)
    below = F.ceil((total_mb - 8192 * above) / 4096)
    return F.when(total_mb < 4096, total_mb * 0.5).otherwise(total_mb - 1024 * (1 + above + below))


def engine_instances_per_host(services: DataFrame) -> DataFrame:
    """Running database engine services (``MSSQLSERVER`` or ``MSSQL$<name>``) per machine,
    in the machine's latest capture day."""
    cur = latest_capture(services.withColumn("machine", fold_name("machine_name")), "machine", grain="day")
    engine = F.upper("service_name")
    running = cur.filter(
        ((engine == "MSSQLSERVER") | F.startswith(engine, F.lit("MSSQL$"))) & (F.col("state") == "Running")
    )
    return running.groupBy(F.col("machine").alias("machine_name")).agg(F.count_distinct(engine).alias("instance_count"))


def memory_advice(host_memory: DataFrame, services: DataFrame) -> DataFrame:
    """Recommended max server memory per instance, shared among the host's running engines."""
    counts = engine_instances_per_host(services)
    joined = host_memory.withColumn("machine_name", fold_name("machine_name")).join(counts, "machine_name", "left")
    n = F.coalesce(F.when(F.col("instance_count") > 0, F.col("instance_count")), F.lit(1))
    return joined.select(
        fold_name("instance_name").alias("instance_name"),
        "machine_name",
        n.alias("instance_count"),
        "total_mb",
        "max_mb",
        F.bround(recommended_memory_mb(F.col("total_mb")) / n, 0).cast("int").alias("recommended_mb"),
    )


def maxdop_advice(cpu_info: DataFrame) -> DataFrame:
    """Recommended max degree of parallelism (at most 8, at most the cores per NUMA node) and how
    the current setting compares: ``one``, ``zero``, ``lower``, ``higher`` or ``as recommended``."""
    per_node = F.when(F.col("numa_nodes") > 1, F.bround(F.col("cores") / F.col("numa_nodes"), 0)).otherwise(F.col("cores"))
    rec = F.least(per_node, F.lit(8)).cast("int")
    dop = F.col("max_dop")
    note = (
        F.when(dop == 1, "one")
        .when(dop == 0, "zero")
        .when(dop < F.col("recommended_max_dop"), "lower")
        .when(dop > F.col("recommended_max_dop"), "higher")
        .otherwise("as recommended")
    )
    return cpu_info.select(
        fold_name("instance_name").alias("instance_name"), "cores", "numa_nodes", "max_dop", rec.alias("recommended_max_dop")
    ).withColumn("setting", note)
