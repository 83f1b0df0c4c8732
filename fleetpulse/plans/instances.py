"""Jobs over the captured properties of instances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import properties as ops
from fleetpulse.plans.common import load


def instance_report(spark: SparkSession, root: str) -> DataFrame:
    """Environment, version and start time of each instance, in reading order."""
    return ops.instance_report(load(spark, root, "instance_properties"), load(spark, root, "server_registry"))


def uptime_findings(spark: SparkSession, root: str, min_days: int = 7) -> DataFrame:
    """Instances that restarted within ``min_days`` before their latest capture."""
    return ops.uptime_findings(load(spark, root, "instance_properties"), min_days)


def sizing_advice(spark: SparkSession, root: str) -> DataFrame:
    """Memory limits and parallelism beside the recommended values."""
    return ops.sizing_advice(load(spark, root, "instance_properties"))


def top_waits(spark: SparkSession, root: str, threshold: float = 95) -> DataFrame:
    """The waits that make up most of each instance's wait time."""
    return ops.top_waits(load(spark, root, "instance_properties"), threshold)


def top_queries(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    """The costliest query shapes of each instance by four measures."""
    return ops.top_queries(load(spark, root, "instance_properties"), limit)
