"""Text logs exported per instance, scanned line by line in file splits.

Layout below a root folder: ``<instance>/<log file>`` (``$`` in the folder name stands for the
``\\`` of a named instance, ``HOST$INST``), or the partitioned form
``instance=<instance>/log_file=<log file>/<part files>`` that Spark writes.  A large fleet has too many
logs for a file each: collected files hold the lines of many logs, each line after its instance, log
file and a tab after either.  The lines of a log are in order there, by name of the file and place in it.

A log is read like any text source, in splits, so a large file is spread over many tasks.  Order
inside a log is (file, split start, position in the split).  Running values that must cross
split boundaries (line numbers, the last entry seen, a count of block separators) are computed
per split first: a small table with one row per split carries them from split to split, and each
split then finishes its own lines with a window bounded by the split size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LOG_KEY = ["instance_name", "log_file"]
SPLIT_KEY = LOG_KEY + ["_file", "_block"]


def scan_logs(spark: SparkSession, root: str, collected: bool = False) -> DataFrame:
    """Lines of every log under ``root`` with their split and position: ``instance_name,
    log_file, _file, _block, _seq, line, captured_at`` (the file's modification time)."""
    raw = spark.read.option("basePath", root).text(root)
    partitioned = "instance" in raw.columns and "log_file" in raw.columns
    if not partitioned and not collected:
        raw = spark.read.option("recursiveFileLookup", "true").text(root)
    path, line = F.col("_metadata.file_path"), F.col("value")
    if collected:
        instance, log_file, line = (F.split("value", "\t", 3)[i] for i in range(3))
    elif partitioned:
        instance, log_file = F.col("instance").cast("string"), F.col("log_file").cast("string")
    else:
        elements = F.split(path, "/")
        instance, log_file = F.element_at(elements, -2), F.element_at(elements, -1)
    return raw.select(
        F.replace(instance, F.lit("$"), F.lit("\\")).alias("instance_name"),
        log_file.alias("log_file"),
        path.alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        line.alias("line"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("captured_at"),
    )


def number_lines(lines: DataFrame, counts: dict[str, Column] | None = None, carries: dict[str, Column] | None = None) -> DataFrame:
    """Add ``line_no`` (from 1 per log) and running values that cross split boundaries.

    ``counts``: name -> 0/1 column; adds the running sum up to and including each line.
    ``carries``: name -> column that is null on most lines; adds the last non-null value up to
    and including each line.
    """
    counts, carries = counts or {}, carries or {}
    marked = lines.select("*", *[c.alias(f"_c_{n}") for n, c in counts.items()],
                          *[c.alias(f"_k_{n}") for n, c in carries.items()])
    per_split = marked.groupBy(*SPLIT_KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(f"_c_{n}").alias(f"_sc_{n}") for n in counts],
        *[F.max_by(f"_k_{n}", F.when(F.col(f"_k_{n}").isNotNull(), F.col("_seq"))).alias(f"_lk_{n}") for n in carries],
    )
    before = Window.partitionBy(*LOG_KEY).orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    per_split = per_split.select(
        *SPLIT_KEY,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *[F.coalesce(F.sum(f"_sc_{n}").over(before), F.lit(0)).alias(f"_oc_{n}") for n in counts],
        *[F.last(f"_lk_{n}", ignorenulls=True).over(before).alias(f"_ok_{n}") for n in carries],
    )
    within = Window.partitionBy(*SPLIT_KEY).orderBy("_seq")
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    out = marked.join(per_split, SPLIT_KEY).select(
        *[c for c in lines.columns],
        (F.row_number().over(within) + F.col("_offset")).alias("line_no"),
        *[(F.sum(f"_c_{n}").over(upto) + F.col(f"_oc_{n}")).alias(n) for n in counts],
        *[F.coalesce(F.last(f"_k_{n}", ignorenulls=True).over(upto), F.col(f"_ok_{n}")).alias(n) for n in carries],
    )
    return out.drop("_file", "_block", "_seq")
