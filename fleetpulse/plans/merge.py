"""Merging snapshot tables captured in separate environments into one fleet copy."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.common import materialize
from fleetpulse.operators.merge import RENAMED_TABLES, merge_environments, rename_servers


# Tables written at the same time.
WRITE_THREADS = 4


def merge_snapshots(
    spark: SparkSession, copies: dict[str, list[DataFrame]], mapping: DataFrame, out_root: str
) -> DataFrame:
    """Union each table's environment copies, correct mapped instance names, write each table.

    ``copies`` maps a table name to its per-environment DataFrames; ``mapping`` has
    ``wrong_name`` and ``right_name``.  Only the database, job and file tables are renamed.
    Returns one row per table with the rows written (the sum of its copies).
    """
    merged = merge_environments(copies)
    if any(name in RENAMED_TABLES for name in merged):
        # Every renamed table joins the mapping. Stored, it is worked out once and its size is known.
        mapping = materialize(mapping.select("wrong_name", "right_name"))

    def write(name: str) -> tuple[str, int]:
        df = merged[name]
        if name in RENAMED_TABLES:
            df = rename_servers(df, mapping)
        obs = Observation(f"merge_{name}")
        df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(os.path.join(out_root, name))
        return name, int(obs.get["n"])

    # independent tables: their write jobs run side by side
    with ThreadPoolExecutor(max_workers=min(WRITE_THREADS, max(1, len(merged)))) as pool:
        results = list(pool.map(write, list(merged)))
    return spark.createDataFrame(results, "table_name string, rows bigint")
