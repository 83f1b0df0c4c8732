"""Writing reports and copies into path-addressed Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class TableMissing(FileNotFoundError):
    """The destination table does not exist and may not be created."""


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table (a folder with data or a success marker) exists at ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def _counted_write(df: DataFrame, path: str, mode: str) -> int:
    """Write ``df`` and return its row count, measured during the write itself."""
    obs = Observation("rows")
    df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode(mode).parquet(path)
    return int(obs.get["n"])


def create_table(spark: SparkSession, path: str, schema) -> None:
    """Create an empty table with ``schema`` at ``path`` (fails when it already exists)."""
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def write_table(spark: SparkSession, df: DataFrame, target: str, auto_create: bool = False, truncate: bool = False) -> int:
    """Bulk write ``df`` into the table at ``target`` and return the rows written.

    A missing target is an error unless ``auto_create``; then it is created with ``df``'s
    columns.  An existing target binds ``df``'s columns by name (all of its columns must be
    present).  Rows are appended, or with ``truncate`` they replace the table's rows; the new
    rows are first written to the checkpoint folder, as they may be read from the target.
    """
    if not table_exists(spark, target):
        if not auto_create:
            raise TableMissing(f"table {target} does not exist and auto_create is off")
        create_table(spark, target, df.schema)
        columns = df.columns
    else:
        columns = spark.read.parquet(target).columns
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"rows lack the table's columns {missing}")
    data = df.select(*columns)
    if truncate:
        from fleetpulse.operators.common import materialize

        data = materialize(data)
    return _counted_write(data, target, "overwrite" if truncate else "append")


def append_report(spark: SparkSession, report: DataFrame, target: str, auto_create: bool = False) -> DataFrame:
    """Append a report's rows to the table at ``target``.

    A missing target is an error unless ``auto_create``; then the table is created with the
    report's columns.  Rows go in unchanged, so running twice holds every row twice.
    """
    rows = write_table(spark, report, target, auto_create=auto_create)
    return spark.createDataFrame([(target, rows)], "target string, rows_appended bigint")


def _same_path(a: str, b: str) -> bool:
    return os.path.normpath(a.rstrip("/")) == os.path.normpath(b.rstrip("/"))


def copy_table(
    spark: SparkSession,
    dest: str,
    source: str | None = None,
    query: str | None = None,
    truncate: bool = False,
) -> DataFrame:
    """Copy a table, or the result of a SQL query, into an existing table.

    Columns bind by name to the destination's columns.  A copy onto the source table is
    refused; with ``truncate`` the destination ends with exactly the source rows, else
    they are appended.  Returns source, dest and rows copied.
    """
    if (source is None) == (query is None):
        raise ValueError("give exactly one of source or query")
    if source is not None and _same_path(source, dest):
        raise ValueError(f"refusing to copy {source} onto itself")
    if not table_exists(spark, dest):
        raise TableMissing(f"destination table {dest} does not exist")
    dest_columns = spark.read.parquet(dest).columns
    data = spark.read.parquet(source) if source is not None else spark.sql(query)
    missing = [c for c in dest_columns if c not in data.columns]
    if missing:
        raise ValueError(f"source lacks destination columns {missing}")
    if truncate and query is not None:
        # The query may read the destination; materialise it before replacing the files.
        data = data.select(*dest_columns).checkpoint()
    rows = _counted_write(data.select(*dest_columns), dest, "overwrite" if truncate else "append")
    label = source if source is not None else query
    return spark.createDataFrame([(label, dest, rows)], "source string, dest string, rows_copied bigint")
