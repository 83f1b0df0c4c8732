"""The server registry: which instances and machines the collectors and reports cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name

PROD_ENVIRONMENTS = ["STAGING", "PROD"]


def _is_prod(servers: DataFrame) -> Column:
    return fold_name(servers["environment"]).isin(PROD_ENVIRONMENTS)


def instance_filter(profile: str) -> Column:
    """Predicate for one instance profile; a null in a tested column fails the test."""
    base = (F.col("active_status") >= 1) & (F.col("sql_access") == 1) & (F.col("is_enabled") == F.lit(True))
    modern = base & (fold_name("sql_version") != "2005")
    profiles = {
        "base": base,
        "modern": modern,
        "prod": modern & fold_name("environment").isin(PROD_ENVIRONMENTS),
        "log_report": base & (F.col("active_status") == 1),
    }
    if profile not in profiles:
        raise ValueError(f"unknown instance profile {profile!r}; expected one of {sorted(profiles)}")
    return F.coalesce(profiles[profile], F.lit(False))


def select_instances(servers: DataFrame, profile: str = "base") -> DataFrame:
    """Registry rows a collection or report runs against, values as stored."""
    return servers.filter(instance_filter(profile)).select("server_id", "instance_name", "machine_name", "environment")


def select_machines(servers: DataFrame, profile: str = "base") -> DataFrame:
    """Distinct machines that machine-level collectors (disks, services, rights, admins) reach."""
    base = (F.col("active_status") >= 1) & (F.col("is_enabled") == F.lit(True)) & (F.col("rdp_access") == 1)
    disk = (F.col("os_version") != "5.2") & (F.col("uac_enabled") == 0)
    prod = fold_name("environment").isin(PROD_ENVIRONMENTS)
    profiles = {
        "base": base,
        "disk": base & disk,
        "admins": base & prod,
        "services": base & disk & prod,
        "rights": base & disk & prod,
    }
    if profile not in profiles:
        raise ValueError(f"unknown machine profile {profile!r}; expected one of {sorted(profiles)}")
    return servers.filter(F.coalesce(profiles[profile], F.lit(False))).select("machine_name").distinct()


def selected_instance_keys(servers: DataFrame, profile: str = "base") -> DataFrame:
    """Folded names of the selected instances, one row each (for semi joins)."""
    return select_instances(servers, profile).select(fold_name("instance_name").alias("instance")).distinct()


def instance_environment(servers: DataFrame, profile: str | None = None) -> DataFrame:
    """One environment per folded instance name: that of its lowest server id."""
    rows = servers if profile is None else servers.filter(instance_filter(profile))
    return rows.groupBy(fold_name("instance_name").alias("instance")).agg(
        F.min_by("environment", "server_id").alias("environment")
    )


def import_registry(master: DataFrame) -> DataFrame:
    """A new registry from a master list of (name, category) rows.

    The name feeds both instance and machine, the category becomes the environment,
    remote and SQL access are on, UAC is off, the row is active and enabled and every
    other column is null.  Each distinct master row gets a new distinct ``server_id``.
    """
    distinct = master.select(F.col("instance_name").alias("name"), F.col("environment").alias("category")).distinct()
    return distinct.select(
        F.monotonically_increasing_id().alias("server_id"),
        F.col("name").alias("instance_name"),
        F.col("name").alias("machine_name"),
        F.col("category").alias("environment"),
        F.lit(1).alias("rdp_access"),
        F.lit(1).alias("sql_access"),
        F.lit(0).alias("uac_enabled"),
        F.lit(1).alias("active_status"),
        F.lit(True).alias("is_enabled"),
    )


def full_registry_columns(registry: DataFrame, schema) -> DataFrame:
    """Pad a registry to the declared column list, unmapped columns null."""
    have = set(registry.columns)
    return registry.select(
        *[F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def seed_ignore_rules(servers: DataFrame, patterns: DataFrame) -> DataFrame:
    """Every active registry row paired with each standard ignore pattern, switched on.

    The result is the product by definition: one rule per instance and pattern.
    """
    active = servers.filter(F.col("active_status") == 1).select("instance_name")
    standard = patterns.filter(F.col("pattern").isNotNull()).select("pattern").distinct()
    return active.crossJoin(standard).select("instance_name", F.lit(1).alias("text_status"), "pattern")


def instances_by_version(servers: DataFrame) -> DataFrame:
    """Active instances counted by environment and version as stored; a null version counts 0."""
    return (
        servers.filter(F.col("active_status") == 1)
        .groupBy("environment", "sql_version")
        .agg(F.count("sql_version").alias("instance_count"))
    )


def registry_audit(servers: DataFrame, properties: DataFrame, builds: DataFrame, days: int = 7) -> DataFrame:
    """The registry compared with captured instance properties: one row per instance and finding.

    ``registered_twice``; ``not_captured`` in the ``days`` up to the latest capture of all, though selected for
    collection; ``not_registered``; ``wrong_version``: another version than the captured build belongs to.
    ``server_ids`` are the registry rows behind a finding.
    """
    def release(build: str) -> Column:
        return F.transform(F.slice(F.split(build, r"\."), 1, 2), lambda part: part.try_cast("int"))

    versions = builds.groupBy(release("build").alias("release")).agg(F.min("version_name").alias("captured_version"))
    seen = properties.groupBy(fold_name("instance_name").alias("instance")).agg(
        F.max("captured_at").alias("last"), F.max_by(release("product_version"), "captured_at").alias("release")
    )
    since = properties.agg((F.max("captured_at") - F.make_dt_interval(F.lit(days))).alias("since")).scalar()
    seen = seen.withColumn("recent", F.col("last") >= since).join(versions, "release", "left")
    rows = servers.select(
        fold_name("instance_name").alias("instance"), "server_id", instance_filter("base").alias("selected"), fold_name("sql_version").alias("version")
    ).join(seen, "instance", "full")

    def ids(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("server_id"))))

    captured = fold_name("captured_version")
    found = rows.groupBy("instance").agg(
        F.max("captured_version").alias("captured_version"),
        ids(F.lit(True)).alias("all"),
        ids(F.col("selected") & ~F.coalesce("recent", F.lit(False))).alias("unseen"),
        ids(captured.isNotNull() & ~captured.eqNullSafe(F.col("version"))).alias("wrong"),
    )
    findings = F.array(*[
        F.struct(F.lit(name).alias("finding"), F.col(column).alias("server_ids"), applies.alias("applies"))
        for name, column, applies in [
            ("registered_twice", "all", F.size("all") > 1),
            ("not_captured", "unseen", F.size("unseen") > 0),
            ("not_registered", "all", F.size("all") == 0),
            ("wrong_version", "wrong", F.size("wrong") > 0),
        ]
    ])
    found = found.select("instance", "captured_version", F.explode(F.filter(findings, lambda f: f["applies"])).alias("f"))
    return found.select(F.col("instance").alias("instance_name"), "f.finding", "f.server_ids", "captured_version")
