"""Query statistics: the statements that cost each instance the most.

Input ``query_stats``: ``instance_name, database_name, query_hash, statement_text, executions,
elapsed_us, cpu_us, logical_reads, logical_writes`` (one row per cached statement).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name

METRICS = {
    "duration": "elapsed_us",
    "frequency": "executions",
    "io": "logical_io",
    "cpu": "cpu_us",
}
# A hash of all zeros marks statements without a query hash.
EMPTY_HASH = "0x0000000000000000"


def top_queries(query_stats: DataFrame, metric: str = "duration", limit: int = 20) -> DataFrame:
    """Top ``limit`` query hashes per instance by summed duration, executions, I/O or CPU."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {sorted(METRICS)}")
    stats = query_stats.withColumn("logical_io", F.col("logical_reads") + F.col("logical_writes")).filter(
        F.col("query_hash").isNotNull() & (F.col("query_hash") != EMPTY_HASH) & (F.col("query_hash") != "0")
    )
    measure = METRICS[metric]
    per_hash = stats.groupBy(fold_name("instance_name").alias("instance_name"), "query_hash").agg(
        F.sum(measure).alias("total"),
        F.sum("executions").alias("executions"),
        F.max_by(F.struct("database_name", "statement_text"), measure).alias("_s"),
    )
    w = Window.partitionBy("instance_name").orderBy(F.desc("total"), "query_hash")
    return per_hash.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit).select(
        "instance_name", "rank", "query_hash", F.col("_s.database_name").alias("database_name"),
        F.col("_s.statement_text").alias("statement_text"), F.lit(metric).alias("metric"), "total", "executions",
    )


def slow_queries(
    proc_stats: DataFrame, statement_stats: DataFrame, k: int = 100, min_execs: int = 100, min_ms: int = 500
) -> DataFrame:
    """Procedures and statements with the highest mean CPU time, top ``k`` per database.

    ``proc_stats``: ``instance_name, database_name, object_name, object_id, type_desc,
    cached_time, last_execution_time, execution_count, total_worker_time, max_worker_time,
    total_elapsed_time`` (times in microseconds); ``statement_stats``: ``instance_name,
    database_name, object_name, object_id, statement_text, last_execution_time, execution_count,
    total_worker_time, max_worker_time, total_elapsed_time``.  Both keep rows with at least
    ``min_execs`` executions and a mean of at least ``min_ms`` ms (integer division, as the
    counters are kept); equal rows of the union count once.  The ranking window is limited to
    ``k`` rows per database before its shuffle, so a database with many statements sends only
    its own top rows.
    """
    inst = fold_name("instance_name").alias("instance_name")

    def common(df: DataFrame) -> list:
        return [
            inst, "database_name",
            F.expr("(total_worker_time div execution_count) div 1000").alias("avg_exec_ms"),
            "execution_count",
            F.expr("max_worker_time div 1000").alias("max_exec_ms"),
            F.col("object_name").alias("proc_name"), "object_id",
        ]

    procs = proc_stats.select(
        *common(proc_stats), "type_desc", F.col("cached_time").cast("timestamp_ntz").alias("cached_time"),
        "last_execution_time",
        F.expr("total_worker_time div 1000").alias("total_worker_time_ms"),
        F.expr("total_elapsed_time div 1000").alias("total_elapsed_time_ms"),
        F.col("object_name").alias("sql_text"), F.col("object_name").alias("full_statement_text"),
    )
    statements = statement_stats.select(
        *common(statement_stats), F.lit("STATEMENT").alias("type_desc"),
        F.lit("1901-01-01 00:00:00").cast("timestamp_ntz").alias("cached_time"), "last_execution_time",
        F.expr("total_worker_time div 1000").alias("total_worker_time_ms"),
        F.expr("total_elapsed_time div 1000").alias("total_elapsed_time_ms"),
        F.concat(F.substring("statement_text", 1, 50), F.lit("...")).alias("sql_text"),
        F.col("statement_text").alias("full_statement_text"),
    )
    both = procs.unionByName(statements).filter(
        (F.col("execution_count") >= min_execs) & (F.col("avg_exec_ms") >= min_ms)
    ).distinct()
    w = Window.partitionBy("instance_name", "database_name").orderBy(
        F.desc("avg_exec_ms"), F.desc("execution_count"), "proc_name", "full_statement_text"
    )
    return both.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
