"""Commands of index and statistics maintenance, read from exported logs.

A log is a sequence of blocks between blank lines. Block numbers, and the database that commands belong
to, are carried along the lines in parts of a log first and across parts afterwards, so that the lines of
one long log are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.operators.common import materialize

LOG = ["instance_name", "log_name"]
# Lines of a log that one task numbers at a time.
PART = 4096
# A name in brackets, in which ] is doubled, or without them.
NAME = r"(\[(?:[^\]]|\]\])*\]|[^\s.\[\]]+)"
LOCK = r"(?i)^(?:SET\s+LOCK_TIMEOUT\s+\d+\s*;?\s*)?"
INDEX = LOCK + rf"ALTER\s+INDEX\s+{NAME}\s+ON\s+{NAME}\.{NAME}\.{NAME}\s+(\w+)(?:\s+PARTITION\s*=\s*(\d+))?"
STATISTICS = LOCK + rf"UPDATE\s+STATISTICS\s+{NAME}\.{NAME}\.{NAME}(?:\s+{NAME})?"
# [days.]hours:minutes:seconds
SPAN = r"^(?:(\d+)\.)?(\d+):(\d+):(\d+)$"
# Longer beginnings of a line are text that happens to hold a colon.
KEY_LENGTH = 20


def _name(found: Column) -> Column:
    """A name without brackets; null where nothing was found."""
    bare = F.when(F.startswith(found, F.lit("[")), F.replace(F.substring(found, F.lit(2), F.length(found) - 2), F.lit("]]"), F.lit("]"))).otherwise(found)
    return F.when(found != "", bare)


def maintenance_commands(lines: DataFrame) -> DataFrame:
    """One row per block whose command rebuilds or reorganizes an index or updates statistics."""
    text = F.regexp_replace("text", r"^\s+|\s+$", "")
    place = F.instr("line", ": ")
    keyed = (place > 0) & (place <= KEY_LENGTH + 1)
    rows = lines.select(*LOG, "line_no", text.alias("line"), F.floor(F.col("line_no") / PART).alias("part")).withColumns({
        "key": F.when(keyed, F.lower(F.substring("line", F.lit(1), place - 1))), "value": F.when(keyed, F.substring("line", place + 2, F.length("line"))),
    })
    blank = (F.col("line") == "").cast("long")
    named = F.when(F.col("key") == "database", F.col("value"))
    rows = materialize(rows.withColumns({"blank": blank, "named": named}))
    # One row per part: what the parts before it pass on.
    earlier = Window.partitionBy(*LOG).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*LOG, "part").agg(F.sum("blank").alias("blanks"), F.max_by("named", F.when(F.col("named").isNotNull(), F.col("line_no"))).alias("last_named"))
    parts = parts.select(*LOG, "part", F.coalesce(F.sum("blanks").over(earlier), F.lit(0)).alias("blanks_before"), F.last("last_named", ignorenulls=True).over(earlier).alias("named_before"))
    inside = Window.partitionBy(*LOG, "part").orderBy("line_no")
    rows = rows.join(parts, [*LOG, "part"]).withColumns({
        "block": F.col("blanks_before") + F.sum("blank").over(inside),
        "database": F.coalesce(F.last("named", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.col("named_before")),
    }).filter("blank = 0")

    def first(key: str) -> Column:
        return F.expr(f"min_by(value, line_no) FILTER (WHERE key = '{key}')")

    errors = F.array_sort(F.collect_list(F.when(F.col("key").isNull(), F.struct("line_no", "line"))))
    blocks = rows.groupBy(*LOG, "block").agg(
        F.min("line_no").alias("line_no"), F.min_by("database", "line_no").alias("database"), first("command").alias("command"),
        first("comment").alias("comment"), first("date and time").alias("started"), first("outcome").alias("outcome"),
        first("duration").alias("duration"), errors.alias("errors"),
    )
    on_index, on_statistics = F.col("command").rlike(INDEX), F.col("command").rlike(STATISTICS)
    commands = blocks.filter(on_index | on_statistics)

    def part(index: int | None, statistics: int | None) -> Column:
        """A group of the pattern that the command matches."""
        found = [F.regexp_extract("command", p, g) if g else F.lit("") for p, g in ((INDEX, index), (STATISTICS, statistics))]
        return F.when(on_index, found[0]).otherwise(found[1])

    units = ((1, 86400), (2, 3600), (3, 60), (4, 1))
    seconds = sum((F.coalesce(F.regexp_extract("duration", SPAN, g).try_cast("bigint"), F.lit(0)) * unit for g, unit in units), F.lit(0))
    return commands.select(
        *LOG, "line_no", _name(F.regexp_extract("database", rf"^{NAME}$", 1)).alias("database_name"), _name(part(3, 2)).alias("schema_name"),
        _name(part(4, 3)).alias("table_name"), _name(part(1, None)).alias("index_name"), _name(part(None, 4)).alias("statistics_name"),
        F.nullif(part(5, None), F.lit("")).alias("action"), part(6, None).try_cast("int").alias("partition_number"),
        F.col("started").try_cast("timestamp_ntz").alias("start_time"), F.when(F.col("duration").rlike(SPAN), seconds).alias("duration_seconds"), "outcome",
        F.regexp_extract("comment", r"\bPageCount: (\d+)(?:,|$)", 1).try_cast("bigint").alias("page_count"),
        F.regexp_extract("comment", r"\bFragmentation: ([\d.]+)(?:,|$)", 1).try_cast("double").alias("fragmentation"),
        F.nullif(F.array_join(F.transform("errors", lambda e: e["line"]), "\n"), F.lit("")).alias("error_text"),
    )
