"""Registry jobs: target selection, registry import, rule seeding, version counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import registry as ops
from fleetpulse.plans.common import load
from fleetpulse.session import work_dir
from fleetpulse.sources.tables import SCHEMAS


def instance_selection(spark: SparkSession, root: str, profile: str = "base") -> DataFrame:
    """Registry instances a collection or report runs against (profile base by default)."""
    return ops.select_instances(load(spark, root, "server_registry"), profile)


def machine_selection(spark: SparkSession, root: str, profile: str = "base") -> DataFrame:
    """Distinct machines the machine-level collectors reach (profile base by default)."""
    return ops.select_machines(load(spark, root, "server_registry"), profile)


def instances_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Active instances by environment and version."""
    return ops.instances_by_version(load(spark, root, "server_registry"))


def registry_import(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild the registry from the master list of (name, category) pairs and store it.

    The master list here is the distinct (instance, environment) pairs of the captured
    registry; the new registry replaces whatever is stored at ``target``.
    """
    master = load(spark, root, "server_registry")
    target = target or os.path.join(work_dir(spark, "registry"), "server_registry")
    new = ops.import_registry(master)
    ops.full_registry_columns(new, SCHEMAS["server_registry"]).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*new.columns)


def ignore_rules_seed(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Give each active instance the standard ignore patterns and append them to the rule table."""
    rules = ops.seed_ignore_rules(load(spark, root, "server_registry"), load(spark, root, "log_ignore_patterns"))
    target = target or os.path.join(work_dir(spark, "ignore-rules"), "log_ignore_patterns")
    rules.write.mode("append").parquet(target)
    return rules


def registry_audit(spark: SparkSession, root: str) -> DataFrame:
    """Instances registered twice, unknown, not captured or of another version than registered."""
    return ops.registry_audit(load(spark, root, "server_registry"), load(spark, root, "instance_properties"), load(spark, root, "build_catalog"))
