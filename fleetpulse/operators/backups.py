"""Backup history analytics: sets, latest backups, findings, restore chains and plans.

The input is one row per backup file (stripe) and capture.  Everything is first merged
to one row per backup set (``backup_set_id``); per-database answers are then partial
aggregates over the sets, so a server with many databases or backups never lands in
one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name, seconds_between, ts_lit
from fleetpulse.operators.common import latest_capture, materialize

DB_KEY = ["instance", "database_name"]
BACKUP_SET_COLUMNS = [
    "backup_set_id", "instance_name", "database_name", "backup_type", "start", "finish", "files",
    "stripes", "backup_size", "compressed_size", "compression_ratio", "first_lsn", "last_lsn",
]


def set_rows(backups: DataFrame, include_copy_only: bool = False) -> DataFrame:
    """One row per backup set, with every set-level column and the folded ``instance``.

    Repeated captures of a file row collapse; stripes are the distinct device names.
    """
    rows = backups if include_copy_only else backups.filter(F.col("is_copy_only") == F.lit(False))
    sets = rows.groupBy("backup_set_id").agg(
        F.min("instance_name").alias("instance_name"),
        F.min("database_name").alias("database_name"),
        F.min("database_guid").alias("database_guid"),
        F.min("backup_type").alias("backup_type"),
        F.min("backup_start").alias("start"),
        F.max("backup_finish").alias("finish"),
        F.array_sort(F.collect_set("physical_device_name")).alias("files"),
        F.max("backup_size").alias("backup_size"),
        F.max("compressed_size").alias("compressed_size"),
        F.min("first_lsn").alias("first_lsn"),
        F.max("last_lsn").alias("last_lsn"),
        F.max("checkpoint_lsn").alias("checkpoint_lsn"),
        F.max("database_backup_lsn").alias("database_backup_lsn"),
        F.min("fork_guid").alias("fork_guid"),
        F.bool_or("is_copy_only").alias("is_copy_only"),
    )
    return sets.withColumn("stripes", F.size("files").cast("int")).withColumn(
        "compression_ratio",
        F.when(F.col("compressed_size") != 0, F.col("backup_size") / F.col("compressed_size")),
    ).withColumn("instance", fold_name("instance_name"))


def backup_sets(backups: DataFrame, include_copy_only: bool = False) -> DataFrame:
    """One row per backup set: earliest start, latest finish, sorted file list, compression ratio."""
    return set_rows(backups, include_copy_only).select(*BACKUP_SET_COLUMNS)


def _latest_by(sets: DataFrame, keys: list[str], order: list[str], fields: list[str]) -> DataFrame:
    """Per key, the row with the greatest ``order`` tuple, as a partial aggregate."""
    packed = F.max(F.struct(*[F.col(c) for c in order + [f for f in fields if f not in order]])).alias("_best")
    return sets.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_best.{f}").alias(f) for f in fields])


def latest_backups(backups: DataFrame, as_of: str | datetime = "2027-01-01 00:00:00", days: int = 7) -> DataFrame:
    """Per database and type, the backup that finished last among those started in the window.

    A set's start is the earliest start of its file rows, so a set can only qualify when one of
    its rows starts in the window: that filter reaches the scan and picks the candidate set ids,
    and only the rows of those sets (all of them, so the set's start and finish stay exact) are
    merged into sets.  The rest of the history is never shuffled.
    """
    end = ts_lit(as_of)
    start = end - F.make_dt_interval(F.lit(days))
    candidates = backups.filter((F.col("backup_start") >= start) & (F.col("backup_start") <= end)).select("backup_set_id")
    rows = backups.join(candidates.distinct(), "backup_set_id", "left_semi")
    sets = set_rows(rows, include_copy_only=True).filter((F.col("start") >= start) & (F.col("start") <= end))
    best = _latest_by(
        sets,
        ["instance", "database_name", "backup_type"],
        ["finish", "backup_set_id"],
        ["finish", "backup_set_id", "start", "backup_size", "compressed_size"],
    )
    return best.select(
        F.col("instance").alias("instance_name"),
        "database_name",
        "backup_type",
        "backup_set_id",
        F.col("start").alias("backup_start"),
        F.col("finish").alias("backup_finish"),
        (F.col("backup_size") / 1024000).alias("size_mb"),
        (F.col("compressed_size") / 1024000).alias("compressed_mb"),
    )


def last_backup_times(backups: DataFrame) -> DataFrame:
    """Latest finish of a full, differential and log backup per database (copy-only included)."""
    def last(kind: str) -> Column:
        return F.max(F.when(F.col("backup_type") == kind, F.col("backup_finish")))

    return backups.groupBy(fold_name("instance_name").alias("instance"), "database_name").agg(
        last("D").alias("last_full"), last("I").alias("last_diff"), last("L").alias("last_log")
    )


def current_databases(databases: DataFrame, keep_tempdb: bool = False) -> DataFrame:
    """Databases of each instance's latest catalog capture, one row per (instance, name)."""
    dbs = latest_capture(databases.withColumn("instance", fold_name("instance_name")), "instance")
    if not keep_tempdb:
        dbs = dbs.filter(F.col("database_id") != 2)
    return dbs.dropDuplicates(DB_KEY)


def _within(ts: str, as_of: Column, hours: int) -> Column:
    return F.coalesce(F.col(ts) >= as_of - F.make_dt_interval(F.lit(0), F.lit(hours)), F.lit(False))


def backup_findings(
    backups: DataFrame, databases: DataFrame, servers: DataFrame, as_of: str | datetime = "2027-01-01 00:00:00"
) -> DataFrame:
    """Databases that break the runbook's backup rules, one row per rule broken.

    * ``no_full_or_diff``: no full within 4 days and no differential within 24 hours
    * ``no_recent_backup``: neither a full nor a differential within 24 hours
    * ``no_log``: FULL recovery and no log backup within 1 hour

    Databases are those of the latest capture on instances of the base profile, less
    tempdb, restoring databases and secondary replicas.  A missing backup is infinitely old.
    """
    from fleetpulse.operators.registry import selected_instance_keys

    end = ts_lit(as_of)
    dbs = current_databases(databases).filter(
        (fold_name("state_desc") != "RESTORING") & (F.coalesce(fold_name("ag_replica_role"), F.lit("")) != "SECONDARY")
    )
    dbs = dbs.join(selected_instance_keys(servers, "base"), "instance", "left_semi")
    joined = dbs.select(*DB_KEY, "recovery_model_desc").join(last_backup_times(backups), DB_KEY, "left")
    rules = F.array_compact(
        F.array(
            F.when(~_within("last_full", end, 96) & ~_within("last_diff", end, 24), F.lit("no_full_or_diff")),
            F.when(~_within("last_full", end, 24) & ~_within("last_diff", end, 24), F.lit("no_recent_backup")),
            F.when((fold_name("recovery_model_desc") == "FULL") & ~_within("last_log", end, 1), F.lit("no_log")),
        )
    )
    return joined.select(
        F.col("instance").alias("instance_name"),
        "database_name",
        F.explode(rules).alias("finding"),
        "last_full",
        "last_diff",
        "last_log",
    )


def backup_status(databases: DataFrame, backups: DataFrame, as_of: str | datetime = "2027-01-01 00:00:00") -> DataFrame:
    """Latest full, differential and log backup per database and one status word."""
    end = ts_lit(as_of)
    dbs = current_databases(databases).select(*DB_KEY, "recovery_model_desc", "create_date")
    joined = dbs.join(last_backup_times(backups), DB_KEY, "left")
    status = (
        F.when(
            F.col("last_full").isNull() & (F.col("create_date") >= end - F.make_dt_interval(F.lit(1))),
            F.lit("New database, not backed up yet"),
        )
        .when(~_within("last_full", end, 24) & ~_within("last_diff", end, 24), F.lit("No full or diff backup in the last day"))
        .when(
            (F.coalesce(fold_name("recovery_model_desc"), F.lit("")) != "SIMPLE") & ~_within("last_log", end, 1),
            F.lit("No log backup in the last hour"),
        )
        .otherwise(F.lit("OK"))
    )
    return joined.select(
        F.col("instance").alias("instance_name"),
        "database_name",
        "recovery_model_desc",
        "last_full",
        "last_diff",
        "last_log",
        status.alias("status"),
    )


def unprotected_databases(
    databases: DataFrame, backups: DataFrame, kind: str = "full", since: str | datetime | None = None
) -> DataFrame:
    """Databases with no full (or log) backup at all, or whose latest one ended before ``since``."""
    if kind not in ("full", "log"):
        raise ValueError("kind must be 'full' or 'log'")
    code = "D" if kind == "full" else "L"
    dbs = current_databases(databases)
    if kind == "log":
        dbs = dbs.filter(F.coalesce(fold_name("recovery_model_desc"), F.lit("")) != "SIMPLE")
    last = (
        backups.filter(F.col("backup_type") == code)
        .groupBy(fold_name("instance_name").alias("instance"), "database_name")
        .agg(F.max("backup_finish").alias("last_backup"))
    )
    joined = dbs.select(*DB_KEY, "recovery_model_desc").join(last, DB_KEY, "left")
    listed = F.col("last_backup").isNull()
    if since is not None:
        listed = listed | (F.col("last_backup") < ts_lit(since))
    return joined.filter(listed).select(
        F.col("instance").alias("instance_name"), "database_name", "recovery_model_desc", "last_backup"
    )


def backup_throughput(backups: DataFrame, backup_type: str = "D", since: str | datetime | None = None) -> DataFrame:
    """Per database: mean, min and max MB/s of its backups, mean size and duration, range and count."""
    sets = set_rows(backups).filter(F.col("backup_type") == backup_type)
    if since is not None:
        sets = sets.filter(F.col("finish") >= ts_lit(since))
    mb = F.col("backup_size") / 1048576
    seconds = seconds_between("start", "finish")
    sets = sets.withColumn("mb", mb).withColumn("seconds", seconds).withColumn(
        "rate", F.when(F.col("seconds") == 0, F.col("mb")).otherwise(F.col("mb") / F.col("seconds"))
    )
    return sets.groupBy(F.col("instance").alias("instance_name"), "database_name").agg(
        F.avg("rate").alias("avg_mbps"),
        F.min("rate").alias("min_mbps"),
        F.max("rate").alias("max_mbps"),
        F.avg("mb").alias("avg_size_mb"),
        F.avg("seconds").alias("avg_seconds"),
        F.min("start").alias("first_backup"),
        F.max("finish").alias("last_backup"),
        F.count("*").alias("backups"),
    )


def backup_duration_percentiles(backups: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of backup duration per instance and type.

    ``percentile_approx`` keeps a mergeable sketch per group, so the aggregate is partial
    on the map side; with ``accuracy`` 10000 the rank error is at most 0.01 percent.
    """
    sets = set_rows(backups, include_copy_only=True).withColumn("seconds", seconds_between("start", "finish"))
    q = F.percentile_approx("seconds", [0.5, 0.95], accuracy)
    return (
        sets.groupBy(F.col("instance").alias("instance_name"), "backup_type")
        .agg(F.count("*").alias("backups"), q.alias("q"))
        .select(
            "instance_name",
            "backup_type",
            "backups",
            F.col("q")[0].cast("double").alias("p50_seconds"),
            F.col("q")[1].cast("double").alias("p95_seconds"),
        )
    )


# Set-level columns the restore chain and plan read; the sets are written once with these.
CHAIN_SET_COLUMNS = [
    "instance", "database_name", "backup_set_id", "backup_type", "database_guid", "start", "finish", "files",
    "first_lsn", "last_lsn", "checkpoint_lsn", "database_backup_lsn", "fork_guid",
]
CHAIN_COLUMNS = ["instance_name", "database_name", "step", "backup_set_id", "backup_type", "first_lsn", "last_lsn", "finish"]


def last_backup_chain(backups: DataFrame) -> DataFrame:
    """The backups needed to restore each database's current incarnation to its latest point.

    Current incarnation: the GUID of the set that finished last.  Anchor: its full with the
    greatest last LSN (ties to the later finish).  Then the latest differential based on that
    full, then every log on the anchor's fork whose last LSN passes the full or differential.
    """
    # the current incarnation of each database, over its sets (one database's history per task)
    latest = F.max(F.struct("finish", "backup_set_id", "database_guid")).over(Window.partitionBy(*DB_KEY))
    sets = materialize(set_rows(backups).select(*CHAIN_SET_COLUMNS).withColumn("current_guid", latest["database_guid"]))
    own = sets.filter(F.col("database_guid") == F.col("current_guid"))
    fields = ["backup_set_id", "backup_type", "first_lsn", "last_lsn", "finish", "checkpoint_lsn", "fork_guid"]
    anchor = _latest_by(own.filter(F.col("backup_type") == "D"), DB_KEY, ["last_lsn", "finish", "backup_set_id"], fields)
    a = anchor.select(*DB_KEY, F.col("checkpoint_lsn").alias("a_ckpt"), F.col("fork_guid").alias("a_fork"), F.col("last_lsn").alias("a_last"))
    diff = _latest_by(
        own.filter(F.col("backup_type") == "I").join(a, DB_KEY).filter(F.col("database_backup_lsn") == F.col("a_ckpt")),
        DB_KEY,
        ["finish", "backup_set_id"],
        fields,
    )
    base = a.join(diff.select(*DB_KEY, F.col("last_lsn").alias("d_last")), DB_KEY, "left").select(
        *DB_KEY, "a_fork", F.coalesce("d_last", "a_last").alias("base_last"), F.col("d_last").isNotNull().alias("has_diff")
    )
    logs = (
        sets.filter(F.col("backup_type") == "L")
        .join(base, DB_KEY)
        .filter((F.col("fork_guid") == F.col("a_fork")) & (F.col("last_lsn") > F.col("base_last")))
    )
    order = Window.partitionBy(*DB_KEY).orderBy("first_lsn", "last_lsn", "backup_set_id")
    logs = logs.withColumn("step", F.row_number().over(order) + F.when(F.col("has_diff"), 2).otherwise(1))
    cols = [F.col("instance").alias("instance_name"), "database_name", F.col("step").cast("int").alias("step")] + fields[:5]
    return (
        anchor.withColumn("step", F.lit(1)).select(*cols)
        .unionByName(diff.withColumn("step", F.lit(2)).select(*cols))
        .unionByName(logs.select(*cols))
    )


def validate_lsn_chain(chain: DataFrame, key: tuple[str, ...] = ("instance_name", "database_name")) -> DataFrame:
    """Whether each database's chain is complete and unbroken, and where it first breaks.

    Valid: exactly one full, at most one differential, the first log starts at or before the
    last LSN of the backup it follows, and each later log starts where the previous ended.
    ``gap_after_set_id`` is the log before the first break; null if a full or differential is.
    """
    w = Window.partitionBy(*key).orderBy("step")
    marked = chain.withColumn("prev_last", F.lag("last_lsn").over(w)).withColumn(
        "prev_type", F.lag("backup_type").over(w)
    ).withColumn("prev_id", F.lag("backup_set_id").over(w))
    is_log = F.col("backup_type") == "L"
    broken = is_log & F.when(
        F.col("prev_type") == "L", F.col("first_lsn") != F.col("prev_last")
    ).otherwise(F.coalesce(F.col("first_lsn") > F.col("prev_last"), F.lit(True)))
    marked = marked.withColumn("broken", broken)
    agg = marked.groupBy(*key).agg(
        F.count_if(F.col("backup_type") == "D").alias("fulls"),
        F.count_if(F.col("backup_type") == "I").alias("diffs"),
        F.count_if(is_log).cast("int").alias("logs"),
        F.min(F.when(F.col("broken"), F.struct("step", F.when(F.col("prev_type") == "L", F.col("prev_id")).alias("prev_id")))).alias("first_break"),
    )
    return agg.select(
        *key,
        ((F.col("fulls") == 1) & (F.col("diffs") <= 1) & F.col("first_break").isNull()).alias("valid"),
        "logs",
        F.col("first_break.prev_id").alias("gap_after_set_id"),
    )


def restore_plan(
    backups: DataFrame,
    restore_time: str | datetime | None = None,
    ignore_diffs: bool = False,
    ignore_logs: bool = False,
) -> DataFrame:
    """Per database, the backup files to restore to reach ``restore_time``.

    Full: highest last LSN started by the target time.  Differential (unless ignored): highest
    last LSN based on that full and started by the target.  Logs (unless ignored): non-empty
    logs past the base, up to and including the first that finishes at or after the target.
    Without ``restore_time`` each database targets its own latest finish.
    """
    sets = set_rows(backups).select(*CHAIN_SET_COLUMNS)
    if restore_time is None:
        # each database's own latest finish, over its sets (one database's history per task)
        target = F.max("finish").over(Window.partitionBy(*DB_KEY))
    else:
        target = ts_lit(restore_time)
    chosen = choose_backups(materialize(sets.withColumn("target", target)), DB_KEY, ignore_diffs, ignore_logs)
    return chosen.select(
        F.col("instance").alias("instance_name"),
        "database_name",
        F.col("step").cast("int").alias("step"),
        "backup_set_id",
        "backup_type",
        F.explode("files").alias("physical_device_name"),
        "first_lsn",
        "last_lsn",
    )


def choose_backups(sets: DataFrame, key: list[str], ignore_diffs: bool = False, ignore_logs: bool = False) -> DataFrame:
    """The sets to restore for each ``key``, with their ``step``, to reach the ``target`` time of its sets."""
    fields = ["backup_set_id", "backup_type", "first_lsn", "last_lsn", "checkpoint_lsn", "files", "target"]
    full = _latest_by(
        sets.filter((F.col("backup_type") == "D") & (F.col("start") <= F.col("target"))),
        key, ["last_lsn", "backup_set_id"], fields,
    )
    chosen = full.withColumn("step", F.lit(1))
    base = full.select(*key, F.col("checkpoint_lsn").alias("f_ckpt"), F.col("last_lsn").alias("f_last"))
    if not ignore_diffs:
        diff = _latest_by(
            sets.filter((F.col("backup_type") == "I") & (F.col("start") <= F.col("target")))
            .join(base, key)
            .filter(F.col("database_backup_lsn") == F.col("f_ckpt")),
            key, ["last_lsn", "backup_set_id"], fields,
        )
        chosen = chosen.unionByName(diff.withColumn("step", F.lit(2)))
        base = base.join(diff.select(*key, F.col("last_lsn").alias("d_last")), key, "left")
    else:
        base = base.withColumn("d_last", F.lit(None).cast("decimal(25,0)"))
    if not ignore_logs:
        after = base.select(
            *key, F.coalesce("d_last", "f_last").alias("base_last"), F.when(F.col("d_last").isNotNull(), 2).otherwise(1).alias("steps")
        )
        chosen = chosen.unionByName(following_logs(sets, after, key).select(*chosen.columns))
    return chosen


def following_logs(sets: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """The logs past ``base_last``, up to and including the first that finishes at or after the target.

    ``after`` has one row per ``key`` with ``base_last`` and the number of ``steps`` before the logs.
    """
    logs = (
        sets.filter((F.col("backup_type") == "L") & (F.col("first_lsn") != F.col("last_lsn")))
        .join(after, key)
        .filter(F.col("last_lsn") > F.col("base_last"))
    )
    cutoff = logs.filter(F.col("finish") >= F.col("target")).groupBy(*key).agg(F.min("last_lsn").alias("cutoff"))
    logs = logs.join(cutoff, key, "left").filter(F.col("cutoff").isNull() | (F.col("last_lsn") <= F.col("cutoff")))
    order = Window.partitionBy(*key).orderBy("last_lsn", "first_lsn", "backup_set_id")
    return logs.withColumn("step", F.row_number().over(order) + F.col("steps"))


def remap_backup_paths(plan: DataFrame, new_prefix: str, old_prefix: str, name_suffix: str = "") -> DataFrame:
    """Restore-plan rows with the database renamed and a leading path prefix replaced."""
    path = F.col("physical_device_name")
    n = len(old_prefix)
    leading = F.lower(F.substring(path, 1, n)) == F.lit(old_prefix.lower())
    new_path = F.when(F.lit(n > 0) & leading, F.concat(F.lit(new_prefix), F.substring(path, n + 1, 1 << 30))).otherwise(path)
    return plan.select(
        "instance_name",
        "database_name",
        "backup_set_id",
        "physical_device_name",
        F.concat("database_name", F.lit(name_suffix)).alias("new_database_name"),
        new_path.alias("new_path"),
    )


def expired_backups(
    backups: DataFrame,
    retention_days: int = 30,
    extension: str | None = None,
    as_of: str | datetime = "2027-01-01 00:00:00",
) -> DataFrame:
    """Backup files last written more than ``retention_days`` before ``as_of`` (a list only).

    One row per instance and file path with the latest finish of any set written to it;
    ``extension`` (such as ``bak`` or ``trn``) keeps only files with that ending, in any case.
    """
    files = backups.select(
        fold_name("instance_name").alias("instance_name"), "physical_device_name", "backup_finish", "backup_set_id"
    )
    if extension is not None:
        files = files.filter(F.lower("physical_device_name").endswith("." + extension.lower().lstrip(".")))
    last = files.groupBy("instance_name", "physical_device_name").agg(
        F.max("backup_finish").alias("last_written"), F.count_distinct("backup_set_id").alias("backup_sets")
    )
    cutoff = ts_lit(as_of) - F.make_dt_interval(F.lit(retention_days))
    return last.filter(F.col("last_written") < cutoff)
