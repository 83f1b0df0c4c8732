"""Sizes in megabytes from the units the server keeps them in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Divisors to megabytes: 8 KB pages, kilobytes, and backup bytes (the backup reports divide by
# 1,024,000).
MEGABYTE_DIVISORS = {"pages": 128, "kb": 1024, "backup_bytes": 1024000}


def to_megabytes(value: Column | str, unit: str) -> Column:
    """``value`` in megabytes: pages / 128 (two decimals), KB / 1024 (whole megabytes, integer
    division) or backup bytes / 1,024,000."""
    c = F.col(value) if isinstance(value, str) else value
    if unit not in MEGABYTE_DIVISORS:
        raise ValueError(f"unit must be one of {sorted(MEGABYTE_DIVISORS)}")
    if unit == "pages":
        return (c / F.lit(128.0)).cast("decimal(18,2)")
    if unit == "kb":
        return (c.cast("long") / F.lit(1024)).cast("long")
    return c / F.lit(MEGABYTE_DIVISORS[unit])
