"""Requested restores: what each needs, and whether it can run on its target as planned.

All requests are planned together: the backup sets of a source meet the requests that name it, and
every later step works per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name, machine_of
from fleetpulse.operators.backups import CHAIN_SET_COLUMNS, choose_backups, current_databases, following_logs, set_rows, validate_lsn_chain
from fleetpulse.operators.common import latest_capture, materialize
from fleetpulse.operators.disks import current_volumes

REQUEST = ["request_id"]


def _path(name: Column | str) -> Column:
    """A file path as servers compare it."""
    return F.upper(F.rtrim(F.col(name) if isinstance(name, str) else name))


def _requested_sets(requests: DataFrame, backups: DataFrame) -> DataFrame:
    """The backup sets of each request's source, with its ``target`` time: the source's latest backup if none is given."""
    wanted = requests.select(
        "request_id", fold_name("source_instance").alias("instance"), F.col("source_database").alias("database_name"), "restore_time",
        "last_restore_type", "redo_start_lsn", "differential_base_lsn",
    )
    sets = set_rows(backups).select(*CHAIN_SET_COLUMNS).join(wanted, ["instance", "database_name"])
    latest = F.max("finish").over(Window.partitionBy(*REQUEST))
    return materialize(sets.withColumn("target", F.coalesce("restore_time", latest)))


def restore_continuation(requests: DataFrame, backups: DataFrame) -> DataFrame:
    """The further backups that bring each standby database up to date from its saved log position.

    First the newest differential on the database's base that passes the position, unless logs were
    restored already; then the logs after it. Sets are numbered in restore order.
    """
    standby = requests.filter("last_restore_type IS NOT NULL AND redo_start_lsn IS NOT NULL")
    sets = _requested_sets(standby, backups)
    usable = sets.filter("""backup_type = 'I' AND last_restore_type <> 'L' AND start <= target
        AND database_backup_lsn = differential_base_lsn AND last_lsn > redo_start_lsn""")
    fields = ["backup_set_id", "backup_type", "first_lsn", "last_lsn", "files"]
    best = usable.groupBy(*REQUEST).agg(F.max(F.struct("last_lsn", *[f for f in fields if f != "last_lsn"])).alias("d"))
    differential = best.select(*REQUEST, F.lit(1).alias("step"), *[f"d.{f}" for f in fields])
    after = standby.join(differential.select(*REQUEST, "last_lsn"), REQUEST, "left").select(
        *REQUEST, F.coalesce("last_lsn", "redo_start_lsn").alias("base_last"), F.col("last_lsn").isNotNull().cast("int").alias("steps")
    )
    steps = differential.unionByName(following_logs(sets, after, REQUEST).select(*REQUEST, "step", *fields))
    target = requests.select("request_id", fold_name("target_instance").alias("instance_name"), F.col("target_database").alias("database_name"))
    return steps.join(target, REQUEST).select(
        "request_id", "instance_name", "database_name", F.col("step").cast("int"), "backup_set_id", "backup_type",
        F.explode("files").alias("physical_device_name"), "first_lsn", "last_lsn",
    )


def restore_preflight(requests: DataFrame, backups: DataFrame, databases: DataFrame, files: DataFrame) -> DataFrame:
    """Whether each requested restore can run on its target server as planned, with the reasons why not.

    ``no_full``: no full backup to start from. ``broken_chain``: logs are missing. ``backup_missing``: the
    server cannot read a backup file. ``database_exists``: the name is taken and may not be replaced.
    ``file_taken``: a data file would overwrite one of another database.
    """
    requests = requests.filter("last_restore_type IS NULL")
    plan = materialize(choose_backups(_requested_sets(requests, backups), REQUEST))
    broken = validate_lsn_chain(plan, REQUEST).filter("NOT valid").select("request_id", F.lit("broken_chain").alias("error"))
    readable = requests.select("request_id", F.explode("target_files").alias("file")).select("request_id", _path("file").alias("path")).distinct()
    devices = backups.filter("device_type = 7").select("backup_set_id", F.col("physical_device_name").alias("file")).distinct()
    needed = plan.select("request_id", "backup_set_id", F.explode("files").alias("file")).join(devices, ["backup_set_id", "file"], "left_anti")
    missing = needed.select("request_id", _path("file").alias("path")).join(readable, ["request_id", "path"], "left_anti")

    targets = requests.select("request_id", "with_replace", fold_name("target_instance").alias("instance"), F.col("target_database").alias("database_name"))
    exists = targets.filter("NOT with_replace").join(current_databases(databases, keep_tempdb=True), ["instance", "database_name"], "left_semi")
    current = _current_files(files)
    source = requests.select("request_id", fold_name("source_instance").alias("instance"), F.col("source_database").alias("database_name"))
    planned = source.join(current, ["instance", "database_name"]).select("request_id", "path").distinct()
    own = targets.join(current, ["instance", "database_name"]).select("request_id", "path")
    taken = planned.join(readable, ["request_id", "path"], "left_semi").join(own, ["request_id", "path"], "left_anti")

    no_full = requests.join(plan, REQUEST, "left_anti")
    found = broken
    for rows, error in ((no_full, "no_full"), (missing, "backup_missing"), (exists, "database_exists"), (taken, "file_taken")):
        found = found.unionByName(rows.select("request_id", F.lit(error).alias("error")))
    errors = found.groupBy("request_id").agg(F.array_sort(F.collect_set("error")).alias("errors"))
    return requests.join(errors, REQUEST, "left").select(
        "request_id", fold_name("target_instance").alias("target_instance"), "target_database", F.col("errors").isNull().alias("verified"),
        F.coalesce("errors", F.array().cast("array<string>")).alias("errors"),
    )


def _current_files(files: DataFrame) -> DataFrame:
    """Database files of each instance's latest capture with their comparable ``path``."""
    rows = latest_capture(files.withColumn("instance", fold_name("instance_name")), "instance")
    return rows.withColumn("path", _path("physical_name")).dropDuplicates(["instance", "database_id", "file_id"])


def space_requirement(requests: DataFrame, files: DataFrame, disks: DataFrame) -> DataFrame:
    """The files of each planned restore beside those they replace, and the volume that has to hold them.

    A volume is found by the longest of its machine's names that the path begins with; a machine has few.
    """
    requests = requests.filter("last_restore_type IS NULL")
    current = materialize(_current_files(files).select(
        "instance", "database_name", _path("logical_name").alias("logical"), F.col("physical_name").alias("file"),
        (F.col("size_pages") * 8 / 1024).alias("mb"),
    ))

    def side(name: str) -> DataFrame:
        key = requests.select("request_id", fold_name(f"{name}_instance").alias("instance"), F.col(f"{name}_database").alias("database_name"))
        return key.join(current, ["instance", "database_name"]).select(
            "request_id", "logical", F.col("file").alias(f"{name}_file"), F.col("mb").alias(f"{name}_mb"), F.lit(True).alias(f"on_{name}")
        )

    pairs = side("source").join(side("target"), ["request_id", "logical"], "full").join(
        requests.select("request_id", machine_of("target_instance").alias("machine")), REQUEST
    )
    place = F.expr("""CASE WHEN on_source AND on_target THEN 'Source and Destination' WHEN on_source THEN 'Only on Source'
        ELSE 'Only on Destination' END""")
    volumes = current_volumes(disks).groupBy("machine").agg(F.collect_set("volume_name").alias("volumes"))
    path = F.upper(F.coalesce("target_file", "source_file"))
    holding = F.filter("volumes", lambda v: F.startswith(path, _path(v)))
    longest = F.array_max(F.transform(holding, lambda v: F.struct(F.length(F.rtrim(v)).alias("length"), v.alias("name"))))
    sizes = {c: F.coalesce(c, F.lit(0.0)) for c in ("source_mb", "target_mb")}
    return pairs.join(volumes, "machine", "left").select(
        "request_id", "source_file", "target_file", place.alias("file_location"), *[v.alias(c) for c, v in sizes.items()],
        (sizes["source_mb"] - sizes["target_mb"]).alias("difference_mb"), longest["name"].alias("mount_point"),
    )
