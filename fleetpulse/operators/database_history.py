"""The history of database settings: one row per period without a change.

The history is a table of periods, each with the captures that it covers. New captures, late ones too, are
merged into the periods of the instances that they touch; all other parts of the table stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name
from fleetpulse.operators.common import materialize
from fleetpulse.sources.sinks import table_exists

SETTINGS = [
    "database_name", "create_date", "owner_name", "collation_name", "compatibility_level", "recovery_model_desc", "state_desc", "is_read_only",
]
DATABASE = ["instance_name", "database_id"]
# Parts of the table; an instance lies in one.
PARTS = 64


def periods(seen: DataFrame) -> DataFrame:
    """Longest runs of consecutive captures of an instance that list a database with the same ``settings``.

    ``seen`` has one row or more per database and capture; of several, the lowest settings count.
    """
    seen = seen.groupBy(*DATABASE, "captured_at").agg(F.min("settings").alias("settings"))
    by_time = Window.partitionBy("instance_name").orderBy("captured_at")
    captures = seen.select("instance_name", "captured_at").distinct().select(
        "*", F.row_number().over(by_time).alias("place"), F.lead("captured_at").over(by_time).alias("next")
    )
    database = Window.partitionBy(*DATABASE).orderBy("place")
    goes_on = (F.lag("place").over(database) == F.col("place") - 1) & F.lag("settings").over(database).eqNullSafe(F.col("settings"))
    rows = seen.join(captures, ["instance_name", "captured_at"]).withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    return rows.withColumn("period", F.sum("starts").over(database)).groupBy(*DATABASE, "period").agg(
        F.first("settings").alias("settings"), F.min("captured_at").alias("valid_from"), F.max_by("next", "place").alias("valid_to"),
        F.sort_array(F.collect_list("captured_at")).alias("captures"),
    ).drop("period")


def add_captures(spark: SparkSession, catalog: DataFrame, table: str) -> None:
    """Merge captures of the database catalog into the history at ``table``, which is created if missing.

    The order in which captures are added does not matter, and adding one again changes nothing.
    """
    new = catalog.select(fold_name("instance_name").alias("instance_name"), "database_id", "captured_at", F.struct(*SETTINGS).alias("settings"))
    part = F.pmod(F.hash("instance_name"), F.lit(PARTS))
    if table_exists(spark, table):
        touched = [r[0] for r in new.select(part).distinct().collect()]
        stored = spark.read.parquet(table).filter(F.col("part").isin(touched))
        new = new.unionByName(stored.select(*DATABASE, F.explode("captures").alias("captured_at"), "settings"))
    # Written aside first, as it is read from the parts that it replaces.
    merged = materialize(periods(new).withColumn("part", part))
    merged.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(table)


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """The periods, ``valid_from`` the first capture and up to the one at ``valid_to`` (null: still so)."""
    return spark.read.parquet(table).select(*DATABASE, "settings.*", "valid_from", "valid_to")
