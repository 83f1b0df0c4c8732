"""Exported server error logs as text files, read into error-log lines.

An exported log holds the server's own line format: the entry time, one blank, the process
field left-justified in 12 columns (or followed by one blank when longer), then the text.  Lines
that do not start with a time continue the entry before them and take its time and process.

Files are laid out and scanned as described in ``fleetpulse.sources.textlogs``: in splits, with
line numbers and the last timed entry carried across split boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.sources.textlogs import LOG_KEY, number_lines, scan_logs

# Entry time at the start of a line: date, time and a fraction of a second of any length.
ENTRY_TIME = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?:\.\d+)?) "
# Width of the process field in an exported line.
PROCESS_WIDTH = 12


def _parts(line: F.Column):
    stamp = F.regexp_extract(line, ENTRY_TIME, 1)
    dated = stamp != ""
    rest = F.substring(line, F.length(stamp) + 2, 1 << 30)
    fixed = (F.length(rest) >= PROCESS_WIDTH) & (F.substring(rest, PROCESS_WIDTH, 1) == " ")
    long_process = F.regexp_extract(rest, r"^(\S+) ", 1)
    process = F.when(fixed, F.rtrim(F.substring(rest, 1, PROCESS_WIDTH))).otherwise(long_process)
    text = F.when(fixed, F.substring(rest, PROCESS_WIDTH + 1, 1 << 30)).otherwise(
        F.substring(rest, F.length(long_process) + 2, 1 << 30)
    )
    return dated, stamp, process, text


def read_error_log(spark: SparkSession, root: str, collected: bool = False) -> DataFrame:
    """Error-log lines of every exported log under ``root``, a file or folder each or ``collected``.

    Returns ``instance_name, log_file, line_no, log_date, process_info, text, captured_at``
    (``captured_at`` is the file's modification time, ``line_no`` counts from 1 in each log).
    """
    lines = scan_logs(spark, root, collected)
    dated, stamp, process, text = _parts(F.col("line"))
    entry = F.when(dated, F.struct(stamp.cast("timestamp_ntz").alias("log_date"), process.alias("process_info")))
    lines = lines.withColumn("text", F.when(dated, text).otherwise(F.col("line")))
    numbered = number_lines(lines, carries={"_e": entry})
    return numbered.select(
        *LOG_KEY, "line_no", F.col("_e.log_date").alias("log_date"),
        F.nullif(F.col("_e.process_info"), F.lit("")).alias("process_info"), "text", "captured_at",
    )


def export_error_log(lines: DataFrame, root: str, collected: bool = False) -> None:
    """Write error-log lines as text in the server's line format, one folder per instance and log.

    ``collected`` writes the lines of many logs to each file, so that their number follows the amount of text.

    ``root`` must not exist yet.  Lines are written in ``line_no`` order (numbers themselves are not kept: reading the files
    back numbers them 1, 2, ...); a missing process is written as blanks.
    """
    formatted = lines.select(
        F.replace(F.col("instance_name"), F.lit("\\"), F.lit("$")).alias("instance"),
        "log_file",
        "line_no",
        F.concat(
            F.date_format("log_date", "yyyy-MM-dd HH:mm:ss.SSSSSS"),
            F.lit(" "),
            F.when(F.length(F.coalesce("process_info", F.lit(""))) < PROCESS_WIDTH,
                   F.rpad(F.coalesce("process_info", F.lit("")), PROCESS_WIDTH, " "))
            .otherwise(F.concat(F.col("process_info"), F.lit(" "))),
            F.coalesce("text", F.lit("")),
        ).alias("value"),
    )
    # range partitions keep each log's lines in order across part files, whose names sort in
    # partition order, so a long log is written by several tasks
    ordered = formatted.repartitionByRange("instance", "log_file", "line_no").sortWithinPartitions("instance", "log_file", "line_no")
    if collected:
        # A text of several lines has the names before each. A return at its very end is part of the line end.
        line = F.explode(F.split("value", r"\r\n|\r(?!\z)|\n")).alias("line")
        ordered.select("instance", "log_file", line).select(F.concat_ws("\t", "instance", "log_file", "line")).write.text(root)
    else:
        ordered.select("instance", "log_file", "value").write.partitionBy("instance", "log_file").text(root)
