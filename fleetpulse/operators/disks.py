"""Volumes per machine: free space report, inventory with database-file marks, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name, machine_of
from fleetpulse.operators.common import latest_capture

# Machine collectors run once a week but stamp each volume row with its own time, so
# one capture is one capture day of the machine.
DISK_CAPTURE_GRAIN = "day"


def current_volumes(disks: DataFrame, grain: str = DISK_CAPTURE_GRAIN) -> DataFrame:
    return latest_capture(disks.withColumn("machine", fold_name("machine_name")), "machine", grain=grain)


def disk_free_report(disks: DataFrame, threshold: float = 25.0, grain: str = DISK_CAPTURE_GRAIN) -> DataFrame:
    """Volumes of each machine's latest capture below ``threshold`` percent free, banded."""
    v = current_volumes(disks, grain).filter(F.col("free_bytes").isNotNull() & (F.col("capacity_bytes") != 0))
    pct = 100.0 * F.col("free_bytes") / F.col("capacity_bytes")
    band = (
        F.when(F.col("percent_free") < 5, "under 5")
        .when(F.col("percent_free") < 10, "under 10")
        .when(F.col("percent_free") < 20, "under 20")
        .otherwise("under threshold")
    )
    return v.withColumn("percent_free", pct).filter(F.col("percent_free") < threshold).select(
        "machine_name", "volume_name", "label", "capacity_bytes", "free_bytes", "percent_free",
        band.alias("band"), "captured_at",
    )


def volumes_with_files(volumes: DataFrame, files: DataFrame) -> DataFrame:
    """(machine, prefix) of the volumes that hold database files; ``prefix`` is the name in upper case.

    A machine has few volumes, so each path is tested against an array of their names.
    """
    names = volumes.groupBy("machine").agg(F.collect_set(F.upper("volume_name")).alias("names"))
    paths = files.select(machine_of("instance_name").alias("machine"), F.upper("physical_name").alias("path")).distinct()
    holding = F.filter("names", lambda name: F.startswith(F.col("path"), name))
    return paths.join(names, "machine").select("machine", F.explode(holding).alias("prefix")).distinct()


def disk_inventory(disks: DataFrame, files: DataFrame, exclude: list[str] | None = None, grain: str = DISK_CAPTURE_GRAIN) -> DataFrame:
    """Volumes of each machine's latest capture with percent free and a database-file mark."""
    v = current_volumes(disks, grain).filter(
        F.col("drive_type").isin(2, 3) & ~F.startswith("volume_name", F.lit("\\\\"))
    )
    if exclude:
        v = v.filter(~F.col("volume_name").isin(exclude))
    marks = volumes_with_files(v, files).withColumn("has_database_files", F.lit(True))
    joined = v.withColumn("prefix", F.upper("volume_name")).join(marks, ["machine", "prefix"], "left")
    return joined.select(
        "machine_name",
        "volume_name",
        "label",
        "capacity_bytes",
        "free_bytes",
        F.round(F.try_divide(100 * F.col("free_bytes"), F.col("capacity_bytes")), 2).alias("percent_free"),
        "file_system",
        "block_size",
        F.coalesce("has_database_files", F.lit(False)).alias("has_database_files"),
    )


# Days from 1970 to the end of the year 9999, the last that a timestamp should name.
LAST_DAY = 2_932_897.0


def disk_full_forecast(disks: DataFrame, min_samples: int = 3) -> DataFrame:
    """Least-squares trend of free space per volume and the time (to the second) it reaches zero.

    ``full_at`` is null where free space does not fall, or so slowly that it lasts beyond the year 9999.
    """
    v = (
        disks.filter(F.col("free_bytes").isNotNull())
        .withColumn("machine", fold_name("machine_name"))
        .dropDuplicates(["machine", "volume_name", "captured_at"])
        .withColumn("day", F.unix_micros(F.col("captured_at").cast("timestamp")) / 86_400_000_000)
    )
    fit = v.groupBy("machine", "volume_name").agg(
        F.count("*").cast("int").alias("samples"),
        F.regr_slope("free_bytes", "day").alias("slope"),
        F.avg("day").alias("middle"),
        F.avg("free_bytes").alias("level"),
    ).filter(F.col("samples") >= min_samples)
    # The fitted line passes through the means; a nearly flat one reaches zero beyond the calendar.
    zero_day = F.col("middle") - F.col("level") / F.col("slope")
    full_at = F.when(
        (F.col("slope") < 0) & (zero_day < LAST_DAY),
        F.timestamp_seconds(F.round(F.least(zero_day, F.lit(LAST_DAY)) * 86_400).cast("long")).cast("timestamp_ntz"),
    )
    return fit.select(
        F.col("machine").alias("machine_name"), "volume_name", "samples",
        F.col("slope").alias("slope_bytes_per_day"), full_at.alias("full_at"),
    )


# The recommended allocation unit for volumes holding database files.
RECOMMENDED_BLOCK_SIZE = 65536


def disk_allocation_audit(
    disks: DataFrame, files: DataFrame, system_drive: str = "C:\\", grain: str = DISK_CAPTURE_GRAIN
) -> DataFrame:
    """NTFS volumes of each machine's latest capture with their allocation unit size.

    Best practice is a 64 KB allocation unit on every volume but the system drive; a volume
    is a SQL disk when a database file path on that machine starts with its name.
    """
    v = current_volumes(disks, grain).filter(
        ~F.startswith("volume_name", F.lit("\\\\")) & (F.upper(F.trim("file_system")) == "NTFS")
    )
    marks = volumes_with_files(v, files).withColumn("is_sql_disk", F.lit(True))
    joined = v.withColumn("prefix", F.upper("volume_name")).join(marks, ["machine", "prefix"], "left")
    best = (F.col("block_size") == RECOMMENDED_BLOCK_SIZE) & (F.upper("volume_name") != system_drive.upper())
    return joined.select(
        "machine_name",
        "volume_name",
        "label",
        "block_size",
        F.coalesce("is_sql_disk", F.lit(False)).alias("is_sql_disk"),
        F.coalesce(best, F.lit(False)).alias("is_best_practice"),
    )


# Stripe unit sizes (KB) a partition's starting offset is tested against.
STRIPE_UNITS_KB = [64, 128, 256, 512, 1024]
# Partition type of dynamic disks, whose reported offsets are not reliable.
DYNAMIC_DISK_TYPE = "Logical Disk Manager"


def partition_alignment(partitions: DataFrame) -> DataFrame:
    """Each partition's starting offset tested against every common stripe unit size.

    ``partitions``: ``machine_name, name, size_bytes, partition_type, starting_offset`` (bytes),
    ``number_of_blocks, boot_partition, block_size``.  One row per partition and stripe size:
    the offset is aligned when the stripe size divides it; the offset itself is best practice
    when it equals one of the stripe sizes.  Dynamic disks are marked, as their offsets are
    not to be trusted.
    """
    offset_kb = F.col("starting_offset") / 1024
    return partitions.select(
        F.upper(F.trim("machine_name")).alias("machine_name"), "name",
        (F.col("size_bytes") / (1024 * 1024)).alias("partition_size_mb"), "partition_type",
        F.explode(F.array(*[F.lit(s) for s in STRIPE_UNITS_KB])).alias("testing_stripe_size_kb"),
        offset_kb.alias("starting_offset_kb"),
        offset_kb.isin(STRIPE_UNITS_KB).alias("is_offset_best_practice"),
        "number_of_blocks", "boot_partition", F.col("block_size").alias("partition_block_size"),
        (F.col("partition_type") == DYNAMIC_DISK_TYPE).alias("is_dynamic_disk"),
    ).withColumn(
        "offset_modulo_kb", F.col("starting_offset_kb") % F.col("testing_stripe_size_kb")
    ).withColumn("is_best_practice", F.col("offset_modulo_kb") == 0)
