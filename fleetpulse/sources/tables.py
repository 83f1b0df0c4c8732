"""Declared schemas of the captured telemetry tables and a validating reader.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Columns bind by name;
a missing column or a column of another type fails the read before any work runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaMismatch(ValueError):
    """A captured file does not carry the declared columns and types."""


_DDL = {
    "server_registry": (
        "server_id bigint, instance_name string, machine_name string, environment string, domain string, "
        "rdp_access int, sql_access int, server_descr string, server_ip string, os_type string, "
        "os_version string, sql_version string, is_fci_clustered boolean, ag_configured int, "
        "active_status int, is_enabled boolean, uac_enabled int, backup_location string, "
        "backup_method string, comments string, decom_change_ref string"
    ),
    "build_catalog": (
        "build string, version_name string, service_pack string, cumulative_update string, "
        "kb_article string, released timestamp_ntz, supported_until timestamp_ntz"
    ),
    "log_ignore_patterns": "instance_name string, text_status int, pattern string",
    "errorlog_lines": (
        "instance_name string, log_file string, line_no bigint, log_date timestamp_ntz, "
        "process_info string, text string, captured_at timestamp_ntz"
    ),
    "backup_history": (
        "backup_set_id bigint, media_set_id bigint, family_sequence_number int, instance_name string, "
        "database_name string, database_guid string, backup_type string, backup_start timestamp_ntz, "
        "backup_finish timestamp_ntz, backup_size bigint, compressed_size bigint, first_lsn decimal(25,0), "
        "last_lsn decimal(25,0), checkpoint_lsn decimal(25,0), database_backup_lsn decimal(25,0), "
        "is_copy_only boolean, fork_guid string, device_type int, physical_device_name string, "
        "captured_at timestamp_ntz"
    ),
    "job_catalog": (
        "job_id string, instance_name string, job_name string, description string, owner_name string, "
        "category_name string, enabled smallint, operator_name string, notify_level_email int, "
        "date_created timestamp_ntz, date_modified timestamp_ntz, schedule_enabled smallint, freq_type int, "
        "freq_interval int, freq_subday_type int, freq_subday_interval int, next_run_date int, "
        "next_run_time int, captured_at timestamp_ntz"
    ),
    "job_history": (
        "history_id bigint, instance_name string, job_id string, step_id int, step_name string, "
        "run_status int, run_date int, run_time int, run_duration int, message string, "
        "captured_at timestamp_ntz"
    ),
    "database_catalog": (
        "instance_name string, database_id int, database_name string, database_guid string, "
        "server_version string, server_edition string, server_collation string, create_date timestamp_ntz, "
        "collation_name string, state_desc string, compatibility_level smallint, owner_name string, "
        "recovery_model_desc string, is_auto_shrink_on boolean, is_auto_close_on boolean, "
        "is_auto_create_stats_on boolean, is_auto_update_stats_on boolean, is_read_only boolean, "
        "ag_replica_role string, captured_at timestamp_ntz"
    ),
    "file_stats": (
        "instance_name string, database_id int, database_name string, file_id int, file_type int, "
        "logical_name string, physical_name string, state_desc string, size_pages bigint, used_pages bigint, "
        "max_size int, growth int, is_percent_growth boolean, num_of_reads bigint, num_of_writes bigint, "
        "io_stall_read_ms bigint, io_stall_write_ms bigint, num_of_bytes_read bigint, "
        "num_of_bytes_written bigint, captured_at timestamp_ntz"
    ),
    "disk_volumes": (
        "machine_name string, volume_name string, label string, capacity_bytes bigint, free_bytes bigint, "
        "block_size int, file_system string, drive_type int, captured_at timestamp_ntz"
    ),
    "service_states": (
        "machine_name string, service_name string, display_name string, state string, start_mode string, "
        "start_name string, path_name string, description string, captured_at timestamp_ntz"
    ),
    "role_memberships": (
        "instance_name string, scope string, database_name string, role_name string, member_name string, "
        "member_type string, member_sid string, is_disabled boolean, create_date timestamp_ntz, "
        "captured_at timestamp_ntz"
    ),
    "instance_properties": (
        "instance_name string, machine_name string, product_version string, edition string, start_time timestamp_ntz, "
        "cpu_count int, numa_nodes int, physical_memory_mb bigint, max_server_memory_mb bigint, max_dop int, "
        "captured_at timestamp_ntz"
    ),
    "database_details": (
        "instance_name string, database_name string, create_date timestamp_ntz, is_accessible boolean, "
        "create_version int, check_flags int, captured_at timestamp_ntz"
    ),
    "exported_lines": "instance_name string, log_name string, line_no bigint, text string, captured_at timestamp_ntz",
    "restore_requests": (
        "request_id bigint, source_instance string, source_database string, target_instance string, "
        "target_database string, restore_time timestamp_ntz, with_replace boolean, last_restore_type string, "
        "redo_start_lsn decimal(25,0), differential_base_lsn decimal(25,0)"
    ),
}

# Columns that hold lists: of plain values, or of structs with the given fields.
_LISTS = {
    "instance_properties": {
        "waits": (
            "wait_type string, category string, is_ignorable boolean, waiting_tasks_count bigint, wait_time_ms bigint, "
            "signal_wait_time_ms bigint"
        ),
        "statements": (
            "database_name string, query_hash string, statement_text string, execution_count bigint, "
            "total_elapsed_us bigint, total_cpu_us bigint, total_logical_reads bigint, total_logical_writes bigint"
        ),
    },
    "database_details": {
        "last_known_good": "timestamp_ntz",
        "permissions": (
            "grantee_name string, grantee_type string, securable_class string, schema_name string, object_name string, "
            "column_name string, permission string, state string"
        ),
        "indexes": (
            "schema_name string, table_name string, index_id int, index_name string, index_type string, "
            "is_filtered boolean, used_pages bigint, user_seeks bigint, user_scans bigint, user_lookups bigint, "
            "user_updates bigint"
        ),
        "index_columns": (
            "schema_name string, table_name string, index_id int, column_name string, is_descending boolean, "
            "is_included boolean"
        ),
    },
    "restore_requests": {"target_files": "string"},
}

_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "smallint": ShortType(),
    "boolean": BooleanType(),
    "timestamp_ntz": TimestampNTZType(),
    "decimal(25,0)": DecimalType(25, 0),
}


def _struct(columns: str) -> StructType:
    """``name type, ...`` column list (types of the table above only) to a StructType."""
    fields = []
    for item in columns.split(", "):
        name, kind = item.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {name: _struct(ddl) for name, ddl in _DDL.items()}
for _table, _columns in _LISTS.items():
    for _name, _items in _columns.items():
        SCHEMAS[_table].add(_name, ArrayType(_TYPES[_items] if _items in _TYPES else _struct(_items)))

# The eleven capture tables that a snapshot holds (the build catalog is a lookup table).
CAPTURE_TABLES = [
    "server_registry",
    "log_ignore_patterns",
    "errorlog_lines",
    "backup_history",
    "job_catalog",
    "job_history",
    "database_catalog",
    "file_stats",
    "disk_volumes",
    "service_states",
    "role_memberships",
]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def check_schema(name: str, found: StructType, declared: StructType | None = None) -> None:
    """Raise ``SchemaMismatch`` when a declared column is missing or has another type."""
    declared = declared or SCHEMAS[name]
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet", path: str | None = None) -> DataFrame:
    """Typed scan of one captured table, columns in declared order."""
    declared = SCHEMAS[name]
    df = spark.read.format(fmt).load(path or table_path(root, name))
    check_schema(name, df.schema, declared)
    return df.select(*declared.fieldNames())
