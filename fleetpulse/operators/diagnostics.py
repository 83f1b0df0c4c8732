"""Diagnostics read from captured server structures: CPU history from the scheduler ring buffer,
statement attributes from cached plan XML, and deprecated feature use.

XML is read with Spark's XPath functions, row by row inside the scan stage; plan documents carry
a default namespace, so paths match on local element names.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name, ts_lit

# Attributes of a simple statement in a plan document, and the columns they fill.
STATEMENT_ATTRIBUTES = {
    "StatementId": "statement_id", "StatementCompId": "statement_comp_id", "StatementType": "statement_type",
    "RetrievedFromCache": "retrieved_from_cache", "StatementSubTreeCost": "statement_sub_tree_cost",
    "StatementEstRows": "statement_est_rows", "SecurityPolicyApplied": "security_policy_applied",
    "StatementOptmLevel": "statement_optm_level", "QueryHash": "query_hash", "QueryPlanHash": "query_plan_hash",
    "StatementOptmEarlyAbortReason": "statement_optm_early_abort_reason",
    "CardinalityEstimationModelVersion": "cardinality_estimation_model_version",
    "ParameterizedText": "parameterized_text",
}
# Counter object name part that marks deprecated feature counters.
DEPRECATED_OBJECT = "Deprecated"
# Module type of stored procedures.
PROCEDURE_TYPE = "P"


def _local(path: str) -> str:
    return "/".join(f"*[local-name()='{p}']" if p and not p.startswith("@") else p for p in path.split("/"))


def cpu_history(ring_buffer: DataFrame, as_of: str | datetime | None = None, minutes: int = 60) -> DataFrame:
    """Server and idle CPU per scheduler-monitor record, with the rest as other processes.

    ``ring_buffer``: ``instance_name, captured_at, ms_ticks`` (the server's tick count at
    capture), ``timestamp`` (the record's tick count) and ``record`` (the record XML).  A record's
    time is the capture time less the elapsed ticks, in whole seconds; records older than
    ``minutes`` before the capture (or before ``as_of`` when given) are dropped.
    """
    event = F.timestamp_add(
        "SECOND", F.floor(-(F.col("ms_ticks") - F.col("timestamp")) / 1000).cast("long"), F.col("captured_at")
    )
    ref = ts_lit(as_of) if as_of is not None else F.col("captured_at")
    rows = ring_buffer.select(
        fold_name("instance_name").alias("instance_name"),
        "captured_at",
        F.xpath_int("record", F.lit("/Record/@id")).alias("record_id"),
        event.alias("event_time"),
        F.xpath_int("record", F.lit("/Record/SchedulerMonitorEvent/SystemHealth/ProcessUtilization")).alias("sql_process_utilization"),
        F.xpath_int("record", F.lit("/Record/SchedulerMonitorEvent/SystemHealth/SystemIdle")).alias("system_idle"),
    )
    return rows.filter(F.col("event_time") > F.timestamp_add("MINUTE", F.lit(-minutes), ref)).withColumn(
        "other_process_utilization", F.lit(100) - F.col("system_idle") - F.col("sql_process_utilization")
    )


def plan_attributes(
    plans: DataFrame,
    databases: list[str] | None = None,
    exclude: list[str] | None = None,
    since_creation: str | datetime | None = None,
    since_last_execution: str | datetime | None = None,
    exclude_empty: bool = False,
) -> DataFrame:
    """Statement type, cost, estimated rows, hashes and warnings of each cached statement plan.

    ``plans``: ``instance_name, database_name, object_name, query_position, sql_handle,
    plan_handle`` (binary), ``creation_time, last_execution_time, statement_plan`` (the single
    statement's plan XML) and ``batch_plan``.  Handles are written as ``0x`` and upper-case hex.
    """
    rows = plans
    if databases:
        rows = rows.filter(F.col("database_name").isin(databases))
    if exclude:
        rows = rows.filter(~F.col("database_name").isin(exclude))
    if since_creation is not None:
        rows = rows.filter(F.col("creation_time") >= ts_lit(since_creation))
    if since_last_execution is not None:
        rows = rows.filter(F.col("last_execution_time") >= ts_lit(since_last_execution))
    if exclude_empty:
        rows = rows.filter(F.col("statement_plan").isNotNull())
    simple = _local("/ShowPlanXML/BatchSequence/Batch/Statements/StmtSimple")

    def attr(name: str) -> F.Column:
        return F.nullif(F.xpath_string("statement_plan", F.lit(f"{simple}/@{name}")), F.lit(""))

    return rows.select(
        fold_name("instance_name").alias("instance_name"), "database_name", "object_name", "query_position",
        F.concat(F.lit("0x"), F.hex("sql_handle")).alias("sql_handle"),
        F.concat(F.lit("0x"), F.hex("plan_handle")).alias("plan_handle"),
        "creation_time", "last_execution_time",
        *[attr(name).alias(col) for name, col in STATEMENT_ATTRIBUTES.items()],
        F.xpath("statement_plan", F.lit(f"{simple}/{_local('QueryPlan/Warnings/PlanAffectingConvert')}/@Expression"))
        .alias("plan_affecting_converts"),
        "statement_plan", "batch_plan",
    )


def deprecated_features(counters: DataFrame) -> DataFrame:
    """Deprecated features used since the server started, with their use count.

    ``counters``: ``instance_name, object_name, counter_name, instance_label, cntr_value`` (the
    performance counter view; ``instance_label`` is the counter instance, the feature's name).
    """
    return counters.filter(F.col("object_name").contains(DEPRECATED_OBJECT) & (F.col("cntr_value") > 0)).select(
        fold_name("instance_name").alias("instance_name"), "object_name",
        F.trim("instance_label").alias("deprecated_feature"), F.col("cntr_value").alias("usage_count"),
    )


def deprecated_usage(modules: DataFrame, counters: DataFrame) -> DataFrame:
    """User procedures whose text names a deprecated feature, one row per procedure and feature.

    ``modules``: ``instance_name, database_name, object_id, name, type, type_desc, is_ms_shipped,
    definition``; ``counters`` as for ``deprecated_features`` (every deprecated counter counts,
    used or not).  Names compare without regard to case.  Each instance's feature list (a fixed
    product list of a few hundred names) is attached to its procedures by a checked broadcast,
    and each procedure keeps only the names found in its text.
    """
    names = counters.filter(F.col("object_name").contains(DEPRECATED_OBJECT)).select(
        fold_name("instance_name").alias("instance_name"), F.trim("instance_label").alias("feature")
    ).filter(F.col("feature") != "").groupBy("instance_name").agg(F.array_sort(F.collect_set("feature")).alias("_features"))
    procs = modules.filter((F.col("type") == PROCEDURE_TYPE) & ~F.coalesce("is_ms_shipped", F.lit(False))).select(
        fold_name("instance_name").alias("instance_name"), "database_name", F.col("object_id").alias("id"), "name",
        F.col("type_desc").alias("type"), F.lower("definition").alias("_text"),
    )
    found = procs.join(names, "instance_name").select(
        "instance_name", "database_name", "id", "name", "type",
        F.explode(F.filter("_features", lambda f: F.contains(F.col("_text"), F.lower(f)))).alias("deprecated_feature"),
    )
    return found
