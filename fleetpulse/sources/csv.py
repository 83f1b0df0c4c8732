"""Delimited text export and import.

Export writes a header, doubles quotes inside quoted values and never trims, so text
holding commas, quotes, line breaks, blanks or non-ASCII letters survives.  A null is an
unquoted empty field and an empty string a quoted one (``""``), so both survive too.
Import reads all columns as text and fails on a row whose column count differs.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetpulse.sources.sinks import write_table

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Import must not turn any real text into null: the parser already yields null for an
# unquoted empty field, so the null marker is set to a string no captured text holds.
_NO_NULL_MARKER = "\u0000\u0000"

_COMMON = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "timestampFormat": TIMESTAMP_TEXT,
    "timestampNTZFormat": TIMESTAMP_TEXT,
}


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to its text form (timestamps with six fractional digits)."""
    cols = []
    for field in df.schema.fields:
        kind = field.dataType.typeName()
        c = F.col(field.name)
        if kind in ("timestamp", "timestamp_ntz"):
            c = F.date_format(c.cast("timestamp"), TIMESTAMP_TEXT)
        cols.append(c.cast("string").alias(field.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> None:
    """Write ``df`` as delimited files under ``path``, each led by the column names unless ``header`` is off."""
    (
        as_text(df).write.mode("errorifexists")
        .options(**{**_COMMON, "sep": sep})
        .option("header", header)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def import_csv(
    spark: SparkSession,
    path: str | list[str],
    columns: list[str] | None = None,
    sep: str = ",",
    header: bool = True,
) -> DataFrame:
    """Read delimited files with every column as text.

    With ``columns`` the header must name exactly those columns; without them the header
    (or ``column1..n`` for headerless files) gives the names.  A row whose column count
    differs fails the read.
    """
    if columns is None:
        probe = spark.read.options(**{**_COMMON, "sep": sep}).option("header", header).option("multiLine", True).csv(path)
        columns = probe.columns if header else [f"column{i + 1}" for i in range(len(probe.columns))]
    return read_csv_strict(spark, path, columns, sep=sep, header=header)


def read_csv_strict(spark: SparkSession, path: str | list[str], columns: list[str], sep: str = ",", header: bool = True) -> DataFrame:
    """All-text read that fails fast on any malformed row or header mismatch."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return (
        spark.read.options(**{**_COMMON, "sep": sep})
        .option("header", header)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("nullValue", _NO_NULL_MARKER)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )


DELIMITERS = [",", "\t", "|", ";", " "]


def import_files(
    spark: SparkSession,
    files: str | list[str],
    table: str,
    delimiter: str = ",",
    first_row_columns: bool = False,
    first: int | None = None,
    query: str | None = None,
    single_column: bool = False,
    truncate: bool = False,
) -> DataFrame:
    """Import delimited files, all columns as text, into the table at ``table`` and return the table.

    ``first`` takes only that many rows of each file, ``query`` the result of a statement over each file, which
    it calls ``csv``. ``first_row_columns``: files start with their column names; without, columns are
    ``column1``, ``column2`` and so on. ``single_column`` takes each line as one value. A missing table is
    created, an existing one appended to, or emptied first with ``truncate``. Files whose column counts
    differ are refused, and nothing of them is written.
    """
    if first is not None and query is not None:
        raise ValueError("give first or query, not both")
    if delimiter not in DELIMITERS:
        raise ValueError(f"unknown delimiter {delimiter!r}; expected one of {DELIMITERS}")
    if single_column and first_row_columns:
        raise ValueError("lines taken as a single column have no column names")

    def read(path: str | list[str]) -> DataFrame:
        if single_column:
            return spark.read.text(path).toDF("column1")
        return import_csv(spark, path, sep=delimiter, header=first_row_columns)

    def select(path: str) -> DataFrame:
        if query is None:
            return read(path).limit(first)
        read(path).createOrReplaceTempView("csv")
        try:
            return spark.sql(query)
        finally:
            spark.catalog.dropTempView("csv")

    if first is None and query is None:
        rows = read(files)
    else:
        rows = reduce(DataFrame.union, [select(unquote(f)) for f in sorted(spark.read.text(files).inputFiles())])
    write_table(spark, rows, table, auto_create=True, truncate=truncate)
    return spark.read.parquet(table)
