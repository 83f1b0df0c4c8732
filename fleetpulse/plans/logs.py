"""Error-log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import logs as ops
from fleetpulse.operators.job_logs import failed_job_logs as job_logs
from fleetpulse.operators.maintenance_log import maintenance_commands
from fleetpulse.plans.common import load


def filtered_log(spark: SparkSession, root: str) -> DataFrame:
    """Log lines of active instances that no enabled ignore pattern matches, in report order."""
    return ops.filtered_log(
        load(spark, root, "errorlog_lines"), load(spark, root, "log_ignore_patterns"), load(spark, root, "server_registry"), ordered=True
    )


def error_log_search(spark: SparkSession, root: str, source=None, text=None, after=None, before=None) -> DataFrame:
    """Log lines by source, text and time range (every distinct line without filters)."""
    return ops.search_log(load(spark, root, "errorlog_lines"), source, text, after, before)


def error_records(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Numbered error lines paired with their message lines."""
    return ops.parse_error_records(load(spark, root, "errorlog_lines"), start, end)


def ignore_pattern_hits(spark: SparkSession, root: str) -> DataFrame:
    """Lines suppressed by each enabled ignore pattern."""
    return ops.ignore_pattern_hits(load(spark, root, "errorlog_lines"), load(spark, root, "log_ignore_patterns"))


def distinct_login_clients_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct client addresses of logon lines per instance and day."""
    return ops.distinct_login_clients(load(spark, root, "errorlog_lines"))


def maintenance_log_commands(spark: SparkSession, root: str) -> DataFrame:
    """Index and statistics maintenance commands found in exported logs."""
    return maintenance_commands(load(spark, root, "exported_lines"))


def recurring_log_messages(spark: SparkSession, root: str) -> DataFrame:
    """Log lines that no ignore rule covers, boiled down to recurring messages."""
    return ops.recurring_messages(load(spark, root, "errorlog_lines"), load(spark, root, "log_ignore_patterns"), load(spark, root, "server_registry"))


def failed_job_logs(spark: SparkSession, root: str) -> DataFrame:
    """Failed job runs with what their instance logged meanwhile."""
    return job_logs(load(spark, root, "job_history"), load(spark, root, "errorlog_lines"))
