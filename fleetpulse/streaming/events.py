"""Event records (extended events, audit records, logins) as batch tables and streams.

An event is ``name, timestamp, fields map<string,string>, actions map<string,string>``
(plus ``instance_name``); exported JSON files of such records are read with ``EVENT_SCHEMA``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import MapType, StringType, StructField, StructType, TimestampNTZType

from fleetpulse.functions import fold_name, machine_of

EVENT_SCHEMA = StructType([
    StructField("instance_name", StringType()),
    StructField("name", StringType()),
    StructField("timestamp", TimestampNTZType()),
    StructField("fields", MapType(StringType(), StringType())),
    StructField("actions", MapType(StringType(), StringType())),
])

# Databases and client programs left out of the remote-login feed.
SYSTEM_DATABASES = ["master", "msdb", "model", "tempdb"]
EXCLUDED_PROGRAMS = ["Microsoft SQL Server Management Studio - Query", "SQL Management"]


def flatten_events(events: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per event: instance, name, time, the sorted names of its fields and actions, and
    a column per requested name.  A field overrides an action of the same name."""
    actions = F.coalesce("actions", F.create_map().cast("map<string,string>"))
    own = F.coalesce("fields", F.create_map().cast("map<string,string>"))
    merged = F.map_concat(F.map_filter(actions, lambda k, v: ~F.map_contains_key(own, k)), own)
    out = events.select(
        fold_name("instance_name").alias("instance_name"), "name", "timestamp",
        merged.alias("_all"),
    ).withColumn("names", F.array_sort(F.map_keys("_all")))
    return out.select(
        "instance_name", "name", "timestamp", "names", *[F.element_at("_all", F.lit(f)).alias(f) for f in (fields or [])]
    )


def stream_events(spark: SparkSession, path: str, fields: list[str] | None = None) -> DataFrame:
    """An unbounded feed of exported event files (JSON lines), flattened."""
    return flatten_events(spark.readStream.schema(EVENT_SCHEMA).json(path), fields)


def route_events(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    events: list[str] | None = None,
    columns: list[str] | None = None,
    predicate: str | None = None,
    fmt: str = "parquet",
    interval: str = "10 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append chosen events (by name and SQL predicate, projected) to a table or CSV files on an interval."""
    s = stream
    if events:
        s = s.filter(F.col("name").isin(events))
    if predicate:
        s = s.filter(F.expr(predicate))
    if columns:
        s = s.select(*columns)
    if fmt == "csv":
        s = s.select(*[F.col(c).cast("string") if dict(s.dtypes)[c] not in ("string",) else F.col(c) for c in s.columns])
    writer = s.writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode("append")
    if fmt == "csv":
        writer = writer.option("header", True)
    return writer.trigger(**(trigger or {"processingTime": interval})).start(table)


def remote_logins(sessions: DataFrame) -> DataFrame:
    """Logins from other hosts to user databases, less management tools (stateless, batch or stream).

    ``sessions``: ``instance_name, login_time, login_name, host_name, program_name, database_name,
    is_system, captured_at``.
    """
    host = F.coalesce(F.col("host_name"), F.lit(""))
    return sessions.filter(
        (host != "")
        & (F.upper(F.trim(host)) != machine_of("instance_name"))
        & ~F.coalesce(F.col("database_name"), F.lit("")).isin(SYSTEM_DATABASES)
        & ~F.coalesce(F.col("program_name"), F.lit("")).isin(EXCLUDED_PROGRAMS)
    ).withColumn("instance_name", fold_name("instance_name"))


# Columns of captured sessions read by the remote-login feed.
SESSION_SCHEMA = (
    "instance_name string, login_time timestamp_ntz, login_name string, host_name string, program_name string, "
    "database_name string, is_system boolean, captured_at timestamp_ntz"
)


def stream_logins(
    spark: SparkSession, path: str, table: str, checkpoint: str, fmt: str = "parquet", trigger: dict | None = None
) -> StreamingQuery:
    """Append remote logins from session captures arriving as files under ``path`` to ``table``.

    A stateless filter, so each batch appends only its own new rows and a restart resumes from
    the checkpoint without loss or repeats.
    """
    sessions = spark.readStream.schema(SESSION_SCHEMA).format(fmt).load(path)
    writer = remote_logins(sessions).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return writer.outputMode("append").trigger(**(trigger or {"availableNow": True})).start(table)
