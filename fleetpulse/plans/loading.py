"""Loading jobs: snapshot refresh, CSV export round trip, table copy and report append."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators.disks import disk_free_report
from fleetpulse.plans.common import load
from fleetpulse.session import work_dir
from fleetpulse.sources.csv import export_csv, import_csv
from fleetpulse.sources.sinks import append_report, copy_table, create_table
from fleetpulse.sources.snapshot import refresh_snapshot
from fleetpulse.sources.tables import SCHEMAS, table_path


def snapshot_refresh(spark: SparkSession, root: str, snapshot_id: str = "2027-01-01", snapshot_root: str | None = None) -> DataFrame:
    """Store all eleven captured tables under ``snapshot_id`` and report rows written and quarantined."""
    snapshot_root = snapshot_root or work_dir(spark, "snapshots")
    return refresh_snapshot(spark, root, snapshot_root, snapshot_id)


def csv_report_export(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the error log as delimited text with a header and read it back as text."""
    folder = folder or os.path.join(work_dir(spark, "csv-export"), "errorlog_lines")
    export_csv(load(spark, root, "errorlog_lines"), folder)
    return import_csv(spark, folder, columns=SCHEMAS["errorlog_lines"].fieldNames())


def table_copy(spark: SparkSession, root: str, dest: str | None = None, truncate: bool = False) -> DataFrame:
    """Copy the job history into an archive table with the same columns.

    Without ``dest`` a new, empty archive table is created first.
    """
    if dest is None:
        dest = os.path.join(work_dir(spark, "table-copy"), "job_history_archive")
        create_table(spark, dest, SCHEMAS["job_history"])
    return copy_table(spark, dest, source=table_path(root, "job_history"), truncate=truncate)


def report_append(spark: SparkSession, root: str, target: str | None = None, auto_create: bool = False) -> DataFrame:
    """Append the disk free-space report to a history table of reports.

    Without ``target`` a new, empty history table is created first.
    """
    report = disk_free_report(load(spark, root, "disk_volumes"))
    if target is None:
        target = os.path.join(work_dir(spark, "report-append"), "disk_free_history")
        create_table(spark, target, report.schema)
    return append_report(spark, report, target, auto_create)
