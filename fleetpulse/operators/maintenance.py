"""Index and statistics maintenance logs: one row per command with its database, target, timing
and the index facts the log's comment line reports.

A maintenance log is a series of blocks separated by blank lines; each block holds ``key: value``
lines.  A block with a ``Database`` key opens a database, whose name applies to the command
blocks after it; blocks with a ``Procedure`` key (the run's header) are skipped.  Lines that are
not ``key: value`` (a key of at most 20 characters) are the block's error text.

Input is ``fleetpulse.sources.textlogs.scan_logs`` output.  Block numbers are running counts of
blank lines, carried across file splits; the database carried to each command is a window over
one log's blocks (one row per block, not per line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.sources.textlogs import LOG_KEY, number_lines

# Longest key of a ``key: value`` line.
MAX_KEY_LENGTH = 20
# A bracketed name; a closing bracket within it is doubled.
NAME = r"\[((?:[^\]]|\]\])*)\]"
# Facts of the comment line (``key: value`` pairs separated by commas) kept as columns.
COMMENT_FACTS = {
    "ObjectType": "object_type", "IndexType": "index_type", "ImageText": "image_text", "NewLOB": "new_lob",
    "FileStream": "file_stream", "ColumnStore": "column_store", "AllowPageLocks": "allow_page_locks",
    "PageCount": "page_count", "Fragmentation": "fragmentation",
}
START_KEY = "Date and time"


def parse_maintenance_log(lines: DataFrame) -> DataFrame:
    """One row per logged command: ``instance_name, log_file, database, start_time,
    duration_seconds, outcome, command_kind, index_name, statistics, schema_name, table_name,
    action, options, lock_timeout, partition``, the comment facts and ``error``."""
    blank = (F.trim("line") == "").cast("int")
    numbered = number_lines(lines, counts={"block_no": blank})
    real = F.trim("line")
    pair = F.regexp_extract(real, r"^(.*?): (.*)$", 1)
    is_pair = F.locate(": ", real) > 0
    body = numbered.filter(F.trim("line") != "").select(
        *LOG_KEY, "block_no", "line_no", real.alias("real"),
        F.when(is_pair & (F.length(pair) <= MAX_KEY_LENGTH), pair).alias("k"),
        F.when(is_pair, F.regexp_extract(real, r"^.*?: (.*)$", 1)).alias("v"),
    )
    block = LOG_KEY + ["block_no"]
    # a repeated key keeps its last value, except the start time, which keeps its first
    values = body.filter(F.col("k").isNotNull()).groupBy(*block, "k").agg(
        F.when(F.col("k") == START_KEY, F.min_by("v", "line_no")).otherwise(F.max_by("v", "line_no")).alias("v")
    )
    kv = values.groupBy(*block).agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("kv"))
    errors = body.filter(F.col("k").isNull()).groupBy(*block).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "real"))), lambda s: s["real"]), "\n")
        .alias("error")
    )
    blocks = kv.join(errors, block, "full_outer").withColumn("kv", F.coalesce("kv", F.create_map().cast("map<string,string>")))
    blocks = blocks.filter(~F.map_contains_key("kv", "Procedure"))
    is_db = F.map_contains_key("kv", "Database")
    ordered = Window.partitionBy(*LOG_KEY).orderBy("block_no").rowsBetween(Window.unboundedPreceding, 0)
    blocks = blocks.withColumn(
        "database",
        F.last(F.when(is_db, F.regexp_replace(F.col("kv")["Database"], r"^\[+|\]+$", "")), ignorenulls=True).over(ordered),
    ).filter(~is_db)
    cmd = F.col("kv")["Command"]
    # The names come first, in brackets; what is left of the command are its keywords and options.
    names = F.transform(F.regexp_extract_all(cmd, F.lit(NAME), 1), lambda n: F.replace(n, F.lit("]]"), F.lit("]")))
    words = F.regexp_replace(cmd, NAME, "")
    idx, stat = F.contains(words, F.lit("ALTER INDEX ")), F.contains(words, F.lit("UPDATE STATISTICS "))

    def name(index_place: int | None, statistics_place: int | None):
        at = [F.lit(None).cast("string") if p is None else F.get(names, F.lit(p)) for p in (index_place, statistics_place)]
        return F.when(idx, at[0]).when(stat, at[1])

    def option(pattern: str, only=None):
        found = F.nullif(F.regexp_extract(words, pattern, 1), F.lit(""))
        return F.when(idx | stat if only is None else only, found)

    parts = F.split(F.coalesce(F.col("kv")["Comment"], F.lit("")), ", ")
    entries = F.transform(parts, lambda p: F.struct(
        F.substring_index(p, ": ", 1).alias("k"), F.regexp_extract(p, r"^.*?: (.*)$", 1).alias("v")
    ))

    def fact(key: str):
        # a repeated fact keeps its last value
        return F.try_element_at(F.filter(entries, lambda e: e["k"] == key), F.lit(-1))["v"]

    duration = F.split(F.col("kv")["Duration"], ":")
    seconds = (F.element_at(duration, 1).cast("int") * 3600 + F.element_at(duration, 2).cast("int") * 60
               + F.element_at(duration, 3).cast("double"))
    return blocks.select(
        *LOG_KEY,
        "database",
        F.to_timestamp(F.col("kv")[START_KEY], "yyyy-MM-dd HH:mm:ss").cast("timestamp_ntz").alias("start_time"),
        seconds.alias("duration_seconds"),
        F.col("kv")["Outcome"].alias("outcome"),
        F.when(idx, F.lit("index")).when(stat, F.lit("statistics")).alias("command_kind"),
        name(0, None).alias("index_name"),
        name(None, 3).alias("statistics"),
        name(2, 1).alias("schema_name"),
        name(3, 2).alias("table_name"),
        option(r"\b(REBUILD|REORGANIZE|DISABLE|SET)\b(?! LOCK_TIMEOUT)", idx).alias("action"),
        option(r"WITH \(([^)]*)", idx).alias("options"),
        option(r"LOCK_TIMEOUT (\d+)").cast("int").alias("lock_timeout"),
        option(r"PARTITION = (\d+)", idx).cast("int").alias("partition"),
        *[fact(key).alias(name) for key, name in COMMENT_FACTS.items()],
        "error",
    )
