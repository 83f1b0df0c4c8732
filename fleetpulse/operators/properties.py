"""Reports over each instance's latest captured properties: versions, uptime, sizing, waits and queries."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name, round_to_minute, seconds_between
from fleetpulse.operators.common import latest_capture


def current_properties(properties: DataFrame) -> DataFrame:
    """The row of each instance's latest capture, with the folded ``instance``; any one on a tie."""
    return latest_capture(properties.withColumn("instance", fold_name("instance_name")), "instance").dropDuplicates(["instance"])


def instance_report(properties: DataFrame, servers: DataFrame) -> DataFrame:
    """Environment, version and start time of each instance, once per registration of its machine, in reading order."""
    registered = servers.select(fold_name("machine_name").alias("machine"), "environment")
    rows = current_properties(properties).withColumn("machine", fold_name("machine_name")).join(registered, "machine")
    return rows.select("environment", "instance_name", "product_version", round_to_minute("start_time").alias("up_since")).orderBy(
        F.asc_nulls_first("environment"), F.asc_nulls_first("instance_name")
    )


def uptime_findings(properties: DataFrame, min_days: int = 7) -> DataFrame:
    """Instances that had started less than ``min_days`` before their latest capture."""
    seconds = seconds_between("start_time", "captured_at").cast("long")
    rows = current_properties(properties).filter("start_time <= captured_at").filter(
        F.col("captured_at") - F.col("start_time") < F.make_dt_interval(F.lit(min_days))
    ).withColumn("uptime_seconds", seconds)
    uptime = F.expr("""concat_ws(' ', uptime_seconds DIV 86400, 'days', uptime_seconds DIV 3600 % 24, 'hours',
        uptime_seconds DIV 60 % 60, 'minutes', uptime_seconds % 60, 'seconds')""")
    return rows.select(F.col("instance").alias("instance_name"), "start_time", "captured_at", "uptime_seconds", uptime.alias("uptime"))


def sizing_advice(properties: DataFrame) -> DataFrame:
    """Memory limit and parallelism of each instance beside the values recommended for its machine.

    The system keeps 1 GB, 1 GB for each 4 GB up to 16 and 1 GB for each 8 GB above; instances of one
    machine share the rest. Parallelism is the processors of one node, 8 at most.
    """
    rows = current_properties(properties).withColumn("machine", fold_name("machine_name"))
    shared = rows.groupBy("machine").agg(F.count("*").cast("int").alias("instances_on_machine"))
    advised = rows.join(shared, "machine").withColumn(
        "above", F.expr("ceil(greatest(physical_memory_mb - 16384, 0) / 8192)")
    ).withColumns({
        "share": F.expr("""IF(physical_memory_mb < 4096, physical_memory_mb / 2,
            physical_memory_mb - 1024 * (1 + above + ceil((physical_memory_mb - 8192 * above) / 4096)))"""),
        "recommended_max_dop": F.expr("IF(numa_nodes = 0, NULL, cast(bround(least(8, cpu_count / nullif(numa_nodes, 0)), 0) AS int))"),
    })
    finding = F.expr("""CASE WHEN recommended_max_dop IS NULL THEN NULL WHEN max_dop = 0 THEN 'unlimited' WHEN max_dop = 1 THEN 'serial'
        WHEN max_dop < recommended_max_dop THEN 'lower' WHEN max_dop > recommended_max_dop THEN 'higher' ELSE 'as recommended' END""")
    return advised.select(
        F.col("instance").alias("instance_name"), "instances_on_machine", "physical_memory_mb", "max_server_memory_mb",
        F.expr("cast(bround(share / instances_on_machine, 0) AS bigint)").alias("recommended_memory_mb"),
        "max_dop", "recommended_max_dop", finding.alias("dop_finding"),
    )


def top_waits(properties: DataFrame, threshold: float = 95) -> DataFrame:
    """The waits that make up ``threshold`` percent of an instance's wait time, the one that crosses it included.

    The cut-off compares whole milliseconds, so no rounding can move it.
    """
    waits = current_properties(properties).select("instance", F.explode("waits").alias("w")).select("instance", "w.*").filter(
        "waiting_tasks_count <> 0 AND is_ignorable IS NOT true"
    )
    own = Window.partitionBy("instance").orderBy(F.desc("wait_time_ms"), "wait_type")
    before = F.coalesce(F.sum("wait_time_ms").over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    everything = own.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    waits = waits.withColumns({"before": before, "total": F.sum("wait_time_ms").over(everything)})
    wait, signal, tasks = F.col("wait_time_ms") / 1000, F.col("signal_wait_time_ms") / 1000, F.col("waiting_tasks_count")
    return waits.filter((F.col("total") > 0) & (F.col("before") * 100 < F.col("total") * F.lit(Decimal(str(threshold))))).select(
        F.col("instance").alias("instance_name"), "wait_type", "category", "waiting_tasks_count", wait.alias("wait_seconds"),
        (wait - signal).alias("resource_seconds"), signal.alias("signal_seconds"),
        (100 * F.col("wait_time_ms") / F.col("total")).alias("percentage"), (wait / tasks).alias("average_wait_seconds"),
    )


def top_queries(properties: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` costliest query shapes of each instance by duration, frequency, I/O and CPU, with all their statements."""
    statements = current_properties(properties).select("instance", F.explode("statements").alias("s")).select("instance", "s.*").filter(
        ~F.col("query_hash").rlike("^0x0*$")
    )
    measures = """stack(4, 'duration', total_elapsed_us, 'frequency', execution_count,
        'io', total_logical_reads + total_logical_writes, 'cpu', total_cpu_us) AS (metric, statement_total)"""
    costs = statements.select("instance", "query_hash", "database_name", "statement_text", "execution_count", F.expr(measures))
    key = ["instance", "metric"]
    order = Window.partitionBy(*key).orderBy(F.desc("query_total"), "query_hash")
    shapes = costs.groupBy(*key, "query_hash").agg(F.sum("statement_total").alias("query_total"))
    shapes = shapes.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit)
    return costs.join(shapes, [*key, "query_hash"]).select(
        F.col("instance").alias("instance_name"), "metric", "rank", "query_hash", "query_total", "database_name", "statement_text",
        "execution_count", "statement_total",
    )
