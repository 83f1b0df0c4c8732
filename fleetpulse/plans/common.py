"""Shared plumbing for the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.sources.tables import read_table

# The evaluation time of the daily checks and of every "how long ago" rule.
AS_OF = "2027-01-01 00:00:00"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One captured table below ``root``, schema checked."""
    return read_table(spark, root, name)
