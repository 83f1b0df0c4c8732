"""Indexes and tables that repeat each other, from the index lists in ``database_details``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name
from fleetpulse.operators.common import latest_capture, materialize

TABLE = ["instance", "database_name", "schema_name", "table_name"]


def _current(details: DataFrame) -> DataFrame:
    """One row per database of each instance's latest capture."""
    rows = latest_capture(details.withColumn("instance", fold_name("instance_name")), "instance")
    return rows.dropDuplicates(["instance", "database_name"])


def index_cleanup(details: DataFrame, properties: DataFrame, min_days: int = 7) -> DataFrame:
    """Duplicate, overlapping and unused indexes with the space each takes.

    Indexes with the same leading keys are found by joining each index's keys with the beginnings of the
    others' keys. ``unused`` needs counters that cover ``min_days`` since the instance started.
    """
    current = _current(details)
    indexes = materialize(current.select("instance", "database_name", "captured_at", F.explode("indexes").alias("i")).select(
        "instance", "database_name", "captured_at", "i.*"
    ))
    columns = current.select("instance", "database_name", F.posexplode("index_columns").alias("place", "c")).select(
        "instance", "database_name", "place", "c.*"
    )
    # Schema names can be null: the join compares a key that cannot.
    keyed = columns.groupBy(*TABLE, "index_id").agg(
        F.array_sort(F.collect_list(F.when(~F.col("is_included"), F.struct("place", "column_name", "is_descending")))).alias("keys"),
        F.array_sort(F.collect_set(F.when(F.col("is_included"), F.col("column_name")))).alias("included"),
    ).withColumn("keys", F.transform("keys", lambda k: F.struct(k["column_name"], k["is_descending"]))).filter("size(keys) > 0")
    comparable = indexes.filter(F.col("index_type").isin("CLUSTERED", "NONCLUSTERED")).alias("i").join(
        keyed.alias("k"), F.expr(" AND ".join(f"i.{c} <=> k.{c}" for c in [*TABLE, "index_id"]))
    ).select(*[f"i.{c}" for c in [*TABLE, "index_id", "index_name", "is_filtered"]], "keys", "included")
    comparable = materialize(comparable.withColumn("scope", F.struct(*TABLE, "is_filtered")))
    one = comparable.select("scope", F.col("index_id").alias("a"), F.col("index_name").alias("name_a"), "keys", F.col("included").alias("in_a"))
    other = comparable.select(
        "scope", F.col("index_id").alias("b"), F.col("index_name").alias("name_b"), F.size("keys").alias("size_b"), F.col("included").alias("in_b"),
        F.explode(F.transform(F.sequence(F.lit(1), F.size("keys")), lambda n: F.slice("keys", 1, n))).alias("keys"),
    )
    same = (F.col("size_b") == F.size("keys")) & (F.col("in_a") == F.col("in_b"))
    pairs = one.join(other, ["scope", "keys"]).filter("a <> b").withColumn("finding", F.when(same, "duplicate").otherwise("overlapping"))
    # Each pair from both sides.
    sides = pairs.select("scope", "finding", F.explode(F.array(
        F.struct(F.col("a").alias("index_id"), F.col("name_b").alias("related")), F.struct(F.col("b").alias("index_id"), F.col("name_a").alias("related"))
    )).alias("s")).select("scope.*", "finding", "s.*")
    repeated = sides.groupBy(*TABLE, "index_id", "finding").agg(F.array_sort(F.collect_set("related")).alias("related_indexes"))
    started = properties.groupBy(fold_name("instance_name").alias("instance")).agg(F.max("start_time").alias("started"))
    idle = indexes.filter("user_seeks = 0 AND user_scans = 0 AND user_lookups = 0").filter(
        ~F.col("index_type").isin("HEAP", "CLUSTERED COLUMNSTORE")
    ).join(started, "instance").filter(F.col("captured_at") >= F.col("started") + F.make_dt_interval(F.lit(min_days)))
    unused = idle.select(*TABLE, "index_id", F.lit("unused").alias("finding"), F.array().cast("array<string>").alias("related_indexes"))
    found = repeated.unionByName(unused).alias("f").join(
        indexes.alias("i"), F.expr(" AND ".join(f"i.{c} <=> f.{c}" for c in [*TABLE, "index_id"]))
    )
    return found.select(
        F.col("i.instance").alias("instance_name"), *[f"i.{c}" for c in [*TABLE[1:], "index_id", "index_name"]], "finding", "related_indexes",
        (F.col("used_pages") * 8 / 1024).alias("size_mb"),
    )


def similar_tables(details: DataFrame, min_percent: int = 0) -> DataFrame:
    """Tables of a database that share column names with another of its tables, seen from each side.

    Two tables meet at each column they share, and only the first of these gives a row, so no pair is
    gathered or counted twice.
    """
    listed = _current(details).select("instance", "database_name", F.explode("index_columns").alias("c")).filter(
        "c.table_name IS NOT NULL AND c.column_name IS NOT NULL"
    )
    tables = materialize(
        listed.groupBy("instance", "database_name", F.col("c.schema_name").alias("schema_name"), F.col("c.table_name").alias("table_name"))
        .agg(F.collect_set("c.column_name").alias("columns"))
    )
    one = tables.withColumn("column", F.explode("columns"))
    other = one.select(
        "instance", "database_name", "column", F.col("schema_name").alias("matching_schema_name"), F.col("table_name").alias("matching_table_name"),
        F.col("columns").alias("others"),
    )
    shared = F.array_intersect("columns", "others")
    pairs = one.join(other, ["instance", "database_name", "column"]).filter("table_name <> matching_table_name").filter(F.array_min(shared) == F.col("column"))
    counted = pairs.withColumns({"column_count": F.size("columns"), "matching_column_count": F.size(shared)}).withColumn(
        "match_percent", F.expr("cast(100 * matching_column_count DIV column_count AS int)")
    )
    return counted.filter(F.col("match_percent") >= min_percent).select(
        F.col("instance").alias("instance_name"), "database_name", "schema_name", "table_name", "column_count", "matching_schema_name",
        "matching_table_name", "matching_column_count", "match_percent",
    )
