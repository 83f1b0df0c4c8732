"""Typed reads of the captured tables, CSV round trips, table sinks and snapshots."""

from fleetpulse.sources.tables import SCHEMAS, SchemaMismatch, read_table, table_path

__all__ = ["SCHEMAS", "SchemaMismatch", "read_table", "table_path"]
