"""Text of procedures, views and triggers: search with line numbers.

Input ``modules``: ``instance_name, database_name, schema_name, object_name, object_type, definition``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name


def search_definitions(modules: DataFrame, pattern: str, object_types: list[str] | None = None) -> DataFrame:
    """Lines of module definitions matching ``pattern`` (a case-insensitive regular expression),
    with their 1-based line numbers.  Whole definitions are searched, every line."""
    rows = modules if not object_types else modules.filter(F.col("object_type").isin(object_types))
    rows = rows.filter(F.col("definition").rlike("(?is)" + pattern))
    lines = rows.select(
        fold_name("instance_name").alias("instance_name"), "database_name", "schema_name", "object_name", "object_type",
        F.posexplode(F.split("definition", r"\r?\n")).alias("pos", "line"),
    )
    return lines.filter(F.col("line").rlike("(?i)" + pattern)).select(
        "instance_name", "database_name", "schema_name", "object_name", "object_type",
        (F.col("pos") + 1).alias("line_number"), F.trim("line").alias("line"),
    )
