"""Snapshot refresh: all captured tables stored under one snapshot id.

Each table lands in ``<root>/<table>/snapshot_id=<id>``; rows whose first column is null
go to ``<root>/_quarantine/<table>/snapshot_id=<id>``.  Every input schema is checked
before anything is written, so a bad file leaves the snapshot untouched.  Rewriting a
snapshot id replaces its partition (also when the new data is empty) and leaves the
other snapshot ids readable.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetpulse.sources.tables import CAPTURE_TABLES, SCHEMAS, check_schema, read_table


# Tables loaded at the same time.
LOAD_THREADS = 4


def snapshot_partition(root: str, table: str, snapshot_id: str, quarantine: bool = False) -> str:
    base = os.path.join(root, "_quarantine") if quarantine else root
    return os.path.join(base, table, f"snapshot_id={snapshot_id}")


def refresh_snapshot(
    spark: SparkSession,
    source_root: str,
    snapshot_root: str,
    snapshot_id: str,
    tables: list[str] | None = None,
) -> DataFrame:
    """Load every captured table into the snapshot ``snapshot_id`` and report row counts."""
    names = tables or CAPTURE_TABLES
    frames = {name: read_table(spark, source_root, name) for name in names}

    def check(file: tuple[str, str]) -> None:
        check_schema(file[0], spark.read.parquet(file[1]).schema, SCHEMAS[file[0]])

    # A table's schema is that of one of its files, so each file is checked before the first write.
    with ThreadPoolExecutor(max_workers=LOAD_THREADS) as pool:
        list(pool.map(check, [(n, f) for n, df in frames.items() if len(df.inputFiles()) > 1 for f in df.inputFiles()]))

    def load(name: str) -> tuple[str, int, int]:
        df = frames[name]
        first = SCHEMAS[name].fieldNames()[0]
        good_obs, bad_obs = Observation(f"{name}_ok"), Observation(f"{name}_bad")
        good = df.filter(F.col(first).isNotNull()).observe(good_obs, F.count(F.lit(1)).alias("n"))
        bad = df.filter(F.col(first).isNull()).observe(bad_obs, F.count(F.lit(1)).alias("n"))
        good.write.mode("overwrite").parquet(snapshot_partition(snapshot_root, name, snapshot_id))
        bad.write.mode("overwrite").parquet(snapshot_partition(snapshot_root, name, snapshot_id, quarantine=True))
        return name, int(good_obs.get["n"]), int(bad_obs.get["n"])

    # the tables are independent: their write jobs run side by side, so small tables do not
    # leave the cluster idle while they load one after another
    with ThreadPoolExecutor(max_workers=min(LOAD_THREADS, len(names))) as pool:
        results = list(pool.map(load, names))
    return spark.createDataFrame(results, "table_name string, rows_written bigint, rows_quarantined bigint")


def read_snapshot(spark: SparkSession, snapshot_root: str, table: str, snapshot_id: str | None = None) -> DataFrame:
    """A stored table, all snapshots (with ``snapshot_id``) or one of them."""
    schema = StructType(SCHEMAS[table].fields + [StructField("snapshot_id", StringType(), True)])
    df = spark.read.schema(schema).parquet(os.path.join(snapshot_root, table))
    if snapshot_id is not None:
        df = df.filter(F.col("snapshot_id") == snapshot_id)
    return df
