"""Use of server resources: buffer pool, plan cache, tempdb, log fragments, changed extents and
compression advice.

Every input is a capture of a server view stamped with ``instance_name`` (and ``captured_at``
where several captures are kept); the column lists are in each function.  Each answer is a
grouped aggregate keyed by instance, so map-side partial aggregation does most of the work and
one busy instance never funnels its raw rows through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name

# Database id of the hidden resource database, reported under this name.
RESOURCE_DB_ID, RESOURCE_DB_NAME = 32767, "ResourceDb"
# Cached plan kinds counted as single-use plans when used only once.
SINGLE_USE_KINDS = ["Adhoc", "Prepared"]
# Virtual log file states: 2 is active, 0 inactive.
VLF_ACTIVE, VLF_INACTIVE = 2, 0
# Version from which tempdb allocates uniform extents without trace flag 1118.
UNIFORM_EXTENTS_VERSION = 13
# Largest tempdb data file count recommended, however many cores.
MAX_TEMPDB_FILES = 8


def buffer_usage(pages: DataFrame, totals: DataFrame, databases: DataFrame | None = None) -> DataFrame:
    """Cached pages per database and page type, in MB and as a share of the buffer pool.

    ``pages``: one row per buffer descriptor, ``instance_name, database_id, page_type`` (or a
    pre-counted capture with a ``page_count`` column); ``totals``: ``instance_name,
    database_pages`` (the buffer manager's database page counter); ``databases``:
    ``instance_name, database_id, database_name`` to name the ids.
    """
    count = F.sum("page_count") if "page_count" in pages.columns else F.count(F.lit(1))
    grouped = pages.groupBy(fold_name("instance_name").alias("instance_name"), "database_id", "page_type").agg(
        count.alias("page_count")
    )
    tot = totals.select(fold_name("instance_name").alias("instance_name"), "database_pages")
    out = grouped.join(tot, "instance_name", "left")
    name = F.lit(None).cast("string")
    if databases is not None:
        names = databases.select(fold_name("instance_name").alias("instance_name"), "database_id", "database_name").dropDuplicates(
            ["instance_name", "database_id"]
        )
        out = out.join(names, ["instance_name", "database_id"], "left")
        name = F.col("database_name")
    return out.select(
        "instance_name",
        F.when(F.col("database_id") == RESOURCE_DB_ID, F.lit(RESOURCE_DB_NAME)).otherwise(name).alias("database_name"),
        "page_type",
        "page_count",
        F.expr("(page_count * 8) div 1024").alias("size_mb"),
        (F.col("page_count") * 100.0 / F.col("database_pages")).cast("double").alias("percent_used"),
    )


def single_use_plans(cached_plans: DataFrame) -> DataFrame:
    """Per instance, MB and count of ad hoc or prepared plans that were used only once.

    ``cached_plans``: ``instance_name, objtype, usecounts, size_in_bytes``.
    """
    single = (F.col("usecounts") == 1) & F.col("objtype").isin(SINGLE_USE_KINDS)
    return cached_plans.groupBy(fold_name("instance_name").alias("instance_name")).agg(
        (F.sum(F.when(single, F.col("size_in_bytes").cast("decimal(12,2)")).otherwise(F.lit(0)))
         / 1024 / 1024).alias("mb"),
        F.count_if(single).alias("use_count"),
    )


def tempdb_usage(session_usage: DataFrame, task_usage: DataFrame, sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """Tempdb KB allocated and freed by each running request whose net allocation is not zero.

    ``session_usage`` and ``task_usage``: ``instance_name, session_id`` (tasks also
    ``request_id``) with ``user_objects_alloc_page_count, user_objects_dealloc_page_count,
    internal_objects_alloc_page_count, internal_objects_dealloc_page_count``; ``sessions``:
    ``instance_name, session_id, is_user_process, status, login_name, host_name, program_name``;
    ``requests``: ``instance_name, session_id, request_id, command, database_name, start_time,
    reads, writes, logical_reads, cpu_time``.  Totals add the session's finished allocations
    to the running tasks'.
    """
    inst = fold_name("instance_name").alias("instance_name")
    counters = ["user_objects_alloc_page_count", "user_objects_dealloc_page_count",
                "internal_objects_alloc_page_count", "internal_objects_dealloc_page_count"]
    tasks = task_usage.groupBy(inst, "session_id", "request_id").agg(
        F.sum("user_objects_alloc_page_count").alias("t_user_alloc"),
        F.sum("user_objects_dealloc_page_count").alias("t_user_dealloc"),
        F.sum("internal_objects_alloc_page_count").alias("t_int_alloc"),
        F.sum("internal_objects_dealloc_page_count").alias("t_int_dealloc"),
    )
    su = session_usage.select(inst, "session_id", *counters)
    s = sessions.select(inst, "session_id", "is_user_process", "status", "login_name", "host_name", "program_name")
    r = requests.select(inst, "session_id", "request_id", "command", "database_name", "start_time", "reads", "writes",
                        "logical_reads", "cpu_time")
    joined = (
        su.join(s, ["instance_name", "session_id"])
        .join(r, ["instance_name", "session_id"], "left")
        .join(tasks, ["instance_name", "session_id", "request_id"], "left")
    )
    net = F.col("t_user_alloc") - F.col("t_user_dealloc") + F.col("t_int_alloc") - F.col("t_int_dealloc")
    return joined.filter(net != 0).select(
        "instance_name", "session_id", "command", "database_name", "start_time",
        (F.col("t_user_alloc") * 8).alias("current_user_allocated_kb"),
        ((F.col("user_objects_alloc_page_count") + F.col("t_user_alloc")) * 8).alias("total_user_allocated_kb"),
        (F.col("t_user_dealloc") * 8).alias("user_deallocated_kb"),
        ((F.col("user_objects_dealloc_page_count") + F.col("t_user_dealloc")) * 8).alias("total_user_deallocated_kb"),
        (F.col("t_int_alloc") * 8).alias("internal_allocated_kb"),
        ((F.col("internal_objects_alloc_page_count") + F.col("t_int_alloc")) * 8).alias("total_internal_allocated_kb"),
        (F.col("t_int_dealloc") * 8).alias("internal_deallocated_kb"),
        ((F.col("internal_objects_dealloc_page_count") + F.col("t_int_dealloc")) * 8).alias("total_internal_deallocated_kb"),
        "reads", "writes", "logical_reads", "cpu_time", "is_user_process", "status", "login_name", "host_name",
        "program_name",
    )


def tempdb_audit(tempdb_files: DataFrame, instances: DataFrame, trace_flags: DataFrame) -> DataFrame:
    """Five tempdb rules per instance with the recommended and current setting.

    ``tempdb_files``: ``instance_name, file_type`` (1 is log), ``physical_name, is_percent_growth,
    max_size`` (above 0 when capped); ``instances``: ``instance_name, version_major, processors``;
    ``trace_flags``: ``instance_name, trace_flag`` of the globally enabled flags.  Rules: trace
    flag 1118 on (implied from version 13), data files equal to the cores up to 8, no percent
    growth, no file on C:, no size cap.
    """
    inst = fold_name("instance_name").alias("instance_name")
    files = tempdb_files.groupBy(inst).agg(
        F.count_if(F.col("file_type") != 1).alias("data_files"),
        F.bool_or(F.col("is_percent_growth")).alias("percent_growth"),
        F.bool_or(F.upper("physical_name").startswith("C:")).alias("on_c"),
        F.bool_or(F.col("max_size") > 0).alias("capped"),
    )
    flags = trace_flags.filter(F.col("trace_flag") == 1118).select(inst).distinct().withColumn("tf1118", F.lit(True))
    base = (
        instances.select(inst, "version_major", "processors")
        .join(files, "instance_name", "left")
        .join(flags, "instance_name", "left")
    )
    rules = F.array(
        F.struct(F.lit("TF 1118 Enabled").alias("rule"), F.lit("true").alias("recommended"),
                 F.when(F.col("version_major") >= UNIFORM_EXTENTS_VERSION, F.lit(True))
                 .otherwise(F.coalesce("tf1118", F.lit(False))).cast("string").alias("current_setting")),
        F.struct(F.lit("File Count").alias("rule"),
                 F.least(F.lit(MAX_TEMPDB_FILES), F.col("processors")).cast("string").alias("recommended"),
                 F.coalesce("data_files", F.lit(0)).cast("string").alias("current_setting")),
        F.struct(F.lit("File Growth in Percent").alias("rule"), F.lit("false").alias("recommended"),
                 F.coalesce("percent_growth", F.lit(False)).cast("string").alias("current_setting")),
        F.struct(F.lit("File Location").alias("rule"), F.lit("false").alias("recommended"),
                 F.coalesce("on_c", F.lit(False)).cast("string").alias("current_setting")),
        F.struct(F.lit("File MaxSize Set").alias("rule"), F.lit("false").alias("recommended"),
                 F.coalesce("capped", F.lit(False)).cast("string").alias("current_setting")),
    )
    return base.select("instance_name", F.inline(rules)).withColumn(
        "is_best_practice",
        F.col("recommended").isNull() | (F.col("recommended") == F.col("current_setting")),
    )


def log_fragment_counts(vlfs: DataFrame) -> DataFrame:
    """Total, active and inactive virtual log files per database.

    ``vlfs``: one row per virtual log file, ``instance_name, database_name, status``.
    """
    return vlfs.groupBy(fold_name("instance_name").alias("instance_name"), "database_name").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == VLF_ACTIVE).alias("active"),
        F.count_if(F.col("status") == VLF_INACTIVE).alias("inactive"),
    )


def changed_extents(file_usage: DataFrame) -> DataFrame:
    """Extents in total and changed since the last full backup, per database, with the percentage.

    ``file_usage``: ``instance_name, database_name, total_page_count, modified_extent_page_count``
    per data file.  An extent is 8 pages.
    """
    agg = file_usage.groupBy(fold_name("instance_name").alias("instance_name"), "database_name").agg(
        F.sum("total_page_count").alias("_total"), F.sum("modified_extent_page_count").alias("_changed")
    )
    return agg.select(
        "instance_name", "database_name",
        F.expr("_total div 8").alias("extents_total"),
        F.expr("_changed div 8").alias("extents_changed"),
        F.round(F.try_divide(F.col("_changed") * 100.0, F.col("_total")), 2).alias("changed_percent"),
    )


def compression_advice(op_stats: DataFrame, estimates: DataFrame) -> DataFrame:
    """Compression advice per table, index and partition: ``NO_GAIN``, ``ROW``, ``PAGE`` or ``?``.

    ``op_stats``: ``instance_name, database_name, schema_name, table_name, index_id,
    range_scan_count, leaf_insert_count, leaf_delete_count, leaf_update_count,
    leaf_page_merge_count, singleton_lookup_count``; ``estimates``: ``instance_name,
    database_name, schema_name, table_name, index_id, partition_number, row_sample_current,
    row_sample_requested, page_sample_current, page_sample_requested, size_current,
    size_requested`` (the row estimate's sizes, in KB).  Scan and update shares of all leaf
    operations, and the estimated size under each method, feed an ordered rule list; without
    operation counters only ``NO_GAIN`` or the closing ``ROW`` can apply.
    """
    key = ["instance_name", "database_name", "schema_name", "table_name", "index_id"]
    ops = op_stats.withColumn("instance_name", fold_name("instance_name")).groupBy(*key).agg(
        *[F.sum(c).alias(c) for c in ["range_scan_count", "leaf_insert_count", "leaf_delete_count",
                                      "leaf_update_count", "leaf_page_merge_count", "singleton_lookup_count"]]
    )
    total = (F.col("range_scan_count") + F.col("leaf_insert_count") + F.col("leaf_delete_count")
             + F.col("leaf_update_count") + F.col("leaf_page_merge_count") + F.col("singleton_lookup_count"))
    ops = ops.select(
        *key,
        F.when(total == 0, F.lit(0.0)).otherwise(F.col("range_scan_count") * 100.0 / total).alias("percent_scan"),
        F.when(total == 0, F.lit(0.0)).otherwise(F.col("leaf_update_count") * 100.0 / total).alias("percent_update"),
    )

    def share(requested: str, current: str):
        return F.expr(f"{requested} * 100 div greatest({current}, 1)")

    est = estimates.withColumn("instance_name", fold_name("instance_name")).select(
        *key, "partition_number", "size_current", "size_requested",
        share("row_sample_requested", "row_sample_current").alias("row_percent_original"),
        share("page_sample_requested", "page_sample_current").alias("page_percent_original"),
        (F.lit(100) - F.col("size_requested").cast("decimal(21,2)") * 100
         / F.greatest(F.col("size_current"), F.lit(1))).alias("percent_compression"),
    )
    scan, upd = F.col("percent_scan"), F.col("percent_update")
    row, page = F.col("row_percent_original"), F.col("page_percent_original")
    advice = (
        F.when((row >= 100) & (page >= 100), F.lit("NO_GAIN"))
        .when(upd >= 10, F.lit("ROW"))
        .when((scan <= 1) & (upd <= 1) & (row < page), F.lit("ROW"))
        .when((scan <= 1) & (upd <= 1) & (row > page), F.lit("PAGE"))
        .when((scan >= 60) & (upd <= 5), F.lit("PAGE"))
        .when((scan <= 35) & (upd <= 5), F.lit("?"))
        .otherwise(F.lit("ROW"))
    )
    return est.join(ops, key, "left").withColumn(
        "compression_type_recommendation", advice
    )
