"""Loose records into a typed table that any sink can hold.

Collected records carry spans of time, lists and nested values; a table wants plain columns.
Spans (day-time intervals) become numbers in a chosen unit, lists are joined with ``", "``,
maps and structs become JSON text, binary becomes hex text, and every other type is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Length of one unit in microseconds, for spans turned into numbers.
SPAN_UNITS_US = {"us": 1, "ms": 1000, "s": 1_000_000, "min": 60_000_000, "h": 3_600_000_000}
LIST_SEPARATOR = ", "


def _plain(col: Column, dtype: T.DataType, span_unit: str) -> Column:
    if isinstance(dtype, T.DayTimeIntervalType):
        micros = F.unix_micros(F.timestamp_seconds(F.lit(0)) + col)
        return micros / F.lit(SPAN_UNITS_US[span_unit])
    if isinstance(dtype, T.ArrayType):
        element = dtype.elementType
        if isinstance(element, (T.StructType, T.MapType, T.ArrayType)):
            return F.array_join(F.transform(col, lambda e: F.to_json(e)), LIST_SEPARATOR)
        return F.array_join(col.cast("array<string>"), LIST_SEPARATOR)
    if isinstance(dtype, (T.MapType, T.StructType)):
        return F.to_json(col)
    if isinstance(dtype, T.BinaryType):
        return F.concat(F.lit("0x"), F.hex(col))
    return col


def conform(df: DataFrame, span_unit: str = "ms", ignore_null: bool = False) -> DataFrame:
    """``df`` with plain columns only, names kept; ``ignore_null`` drops rows with every column null."""
    if span_unit not in SPAN_UNITS_US:
        raise ValueError(f"span_unit must be one of {sorted(SPAN_UNITS_US)}")
    rows = df.dropna(how="all") if ignore_null else df
    return rows.select(*[_plain(F.col(f"`{f.name}`"), f.dataType, span_unit).alias(f.name) for f in df.schema.fields])
