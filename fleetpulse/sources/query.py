"""Reading the captured tables for a fleet of targets, and ad hoc SQL over them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions import fold_name, ts_lit
from fleetpulse.sources.tables import SCHEMAS, read_table


def read_fleet(
    spark: SparkSession,
    root: str,
    name: str,
    targets: DataFrame,
    captured_at: str | datetime | None = None,
    key: str = "instance_name",
) -> DataFrame:
    """One captured table restricted to the selected targets (a semi join on the folded name),
    optionally stamped with one capture time for the whole run."""
    df = read_table(spark, root, name)
    chosen = targets.select(fold_name(key).alias("_target")).distinct()
    out = df.join(chosen, fold_name(df[key]) == chosen["_target"], "left_semi")
    if captured_at is not None and "captured_at" in df.columns:
        out = out.withColumn("captured_at", ts_lit(captured_at))
    return out


def register_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> list[str]:
    """Register the captured tables below ``root`` as temporary views named after them."""
    names = names or list(SCHEMAS)
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return names


def run_query(spark: SparkSession, root: str, sql: str, params: dict | None = None) -> DataFrame:
    """A parameterised ad hoc query over the captured tables, e.g.
    ``run_query(spark, root, "SELECT * FROM job_history WHERE run_status = :s", {"s": 0})``."""
    register_tables(spark, root)
    return spark.sql(sql, args=params or {})

