"""Combining snapshot tables captured in separate environments into one fleet table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Tables whose instance names are corrected when environments merge.
RENAMED_TABLES = ["database_catalog", "job_catalog", "file_stats"]


def merge_environments(copies: dict[str, list[DataFrame]]) -> dict[str, DataFrame]:
    """Bag union of each table's per-environment copies; nothing is de-duplicated."""
    return {name: reduce(lambda a, b: a.unionByName(b), frames) for name, frames in copies.items()}


def rename_servers(table: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace an ``instance_name`` equal to a mapped wrong name (exact) by the right name.

    ``mapping`` has columns ``wrong_name`` and ``right_name``.
    """
    m = mapping.select("wrong_name", "right_name").dropDuplicates(["wrong_name"])
    cols = [F.coalesce(F.col("right_name"), F.col("instance_name")).alias("instance_name") if c == "instance_name" else F.col(c) for c in table.columns]
    return table.join(m, table["instance_name"] == m["wrong_name"], "left").select(*cols)
