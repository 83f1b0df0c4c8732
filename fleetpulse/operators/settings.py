"""Server settings against their defaults, the ad hoc optimisation setting and the server name.

Inputs (captured per instance): ``config`` with ``instance_name, name, description, is_advanced,
is_dynamic, minimum, maximum, config_value, run_value``; ``defaults`` with ``version_major,
name, default_value`` (the product's default of each setting per major version); and
``properties`` with ``instance_name, version_major, net_name, service_instance`` (empty for the
default instance) and ``server_name`` (the name the server reports for itself).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name

# Setting that caches a stub for single-use ad hoc plans, and its recommended value.
ADHOC_SETTING, ADHOC_RECOMMENDED = "optimize for ad hoc workloads", 1
ADHOC_NOTES_OK = "Configuration is already set as recommended."
ADHOC_NOTES_CHANGE = "Recommended configuration is 1 (enabled)."
# Name of the default instance when the service has no instance name.
DEFAULT_INSTANCE = "MSSQLSERVER"


def config_drift(config: DataFrame, defaults: DataFrame, properties: DataFrame) -> DataFrame:
    """Every setting with its configured, running and default value and whether it runs the default.

    Settings without a running value (not valid on that version) are left out; a setting with no
    known default is not running its default.
    """
    inst = fold_name("instance_name").alias("instance_name")
    versions = properties.select(inst, "version_major")
    d = defaults.select("version_major", F.lower("name").alias("_name"), "default_value")
    rows = (
        config.select(inst, *[c for c in config.columns if c != "instance_name"])
        .filter(F.col("run_value").isNotNull() & (F.trim(F.col("run_value").cast("string")) != ""))
        .join(versions, "instance_name", "left")
        .withColumn("_name", F.lower("name"))
        .join(d, ["version_major", "_name"], "left")
    )
    return rows.select(
        "instance_name", "name", "description", "is_advanced", "is_dynamic",
        F.col("minimum").alias("min_value"), F.col("maximum").alias("max_value"),
        F.col("config_value").alias("configured_value"), F.col("run_value").alias("running_value"),
        "default_value",
        F.coalesce(F.col("default_value").cast("string") == F.col("run_value").cast("string"), F.lit(False))
        .alias("is_running_default"),
    )


def optimize_adhoc_check(config: DataFrame) -> DataFrame:
    """Per instance, the configured ad hoc optimisation value against the recommended 1."""
    rows = config.filter(F.lower("name") == ADHOC_SETTING).select(
        fold_name("instance_name").alias("instance_name"), F.col("config_value").cast("int").alias("current_optimize_adhoc")
    )
    return rows.select(
        "instance_name", "current_optimize_adhoc", F.lit(ADHOC_RECOMMENDED).alias("recommended_optimize_adhoc"),
        F.when(F.col("current_optimize_adhoc") == ADHOC_RECOMMENDED, F.lit(ADHOC_NOTES_OK))
        .otherwise(F.lit(ADHOC_NOTES_CHANGE)).alias("notes"),
    )


def server_name_check(properties: DataFrame) -> DataFrame:
    """Whether the name a server reports differs from ``host`` or ``host\\instance`` (a rename is due)."""
    named = F.coalesce(F.col("service_instance"), F.lit("")) != ""
    expected = F.when(named, F.concat_ws("\\", "net_name", "service_instance")).otherwise(F.col("net_name"))
    return properties.select(
        fold_name("instance_name").alias("instance_name"),
        F.col("net_name").alias("computer_name"),
        "server_name",
        F.when(named, F.col("service_instance")).otherwise(F.lit(DEFAULT_INSTANCE)).alias("service_instance"),
        expected.alias("expected_name"),
        F.coalesce(expected != F.col("server_name"), F.lit(True)).alias("rename_required"),
    )
