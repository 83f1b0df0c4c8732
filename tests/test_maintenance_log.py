"""Maintenance logs parsed into commands, on a made-up log file."""

import datetime as dt

from fleetpulse.operators.maintenance import parse_maintenance_log
from fleetpulse.sources.textlogs import scan_logs

# a made-up maintenance log: header, two databases, an index rebuild, a statistics update,
# a failed command with error text, and no blank line after the last block
LOG = """Date and time: 2026-12-01 01:00:00
Server: SRV\\INST
Procedure: [master].[dbo].[IndexOptimize]
Parameters: @Databases = 'USER_DATABASES'

Date and time: 2026-12-01 01:00:01
Database: [sales]
Status: ONLINE
Standby: No

Date and time: 2026-12-01 01:00:02
Command: SET LOCK_TIMEOUT 600; ALTER INDEX [PK_orders] ON [sales].[dbo].[orders] REBUILD PARTITION = 3 WITH (SORT_IN_TEMPDB = OFF, ONLINE = ON)
Comment: ObjectType: Table, IndexType: Clustered, ImageText: No, NewLOB: No, FileStream: No, ColumnStore: No, AllowPageLocks: Yes, PageCount: 1200, Fragmentation: 45.2
Outcome: Succeeded
Duration: 00:01:05
Date and time: 2026-12-01 01:01:07

Date and time: 2026-12-01 01:01:08
Command: UPDATE STATISTICS [sales].[dbo].[orders] [st_orders_date] WITH FULLSCAN
Outcome: Succeeded
Duration: 00:00:02

Date and time: 2026-12-01 01:02:00
Database: [hr]
Status: ONLINE


Date and time: 2026-12-01 01:02:01
Command: ALTER INDEX [ix_people] ON [hr].[dbo].[people] REORGANIZE WITH (LOB_COMPACTION = ON)
Msg 2528, Level 16, State 1
a very long line without any key in it at all: but it has a colon
Outcome: Failed
Duration: 00:00:00"""


def test_parse_maintenance_log(spark, tmp_path):
    folder = tmp_path / "maint" / "SRV$INST"
    folder.mkdir(parents=True)
    (folder / "IndexOptimize_0001.txt").write_text(LOG + "\n")
    rows = parse_maintenance_log(scan_logs(spark, str(tmp_path / "maint"))).orderBy("start_time").collect()
    assert len(rows) == 3
    rebuild, stats, failed = rows
    assert (rebuild.instance_name, rebuild.database, rebuild.command_kind) == ("SRV\\INST", "sales", "index")
    assert (rebuild.index_name, rebuild.schema_name, rebuild.table_name, rebuild.action) == ("PK_orders", "dbo", "orders", "REBUILD")
    assert (rebuild.lock_timeout, rebuild.partition, rebuild.options) == (600, 3, "SORT_IN_TEMPDB = OFF, ONLINE = ON")
    assert rebuild.start_time == dt.datetime(2026, 12, 1, 1, 0, 2) and rebuild.duration_seconds == 65
    assert (rebuild.page_count, rebuild.fragmentation, rebuild.index_type) == ("1200", "45.2", "Clustered")
    assert rebuild.error is None
    assert (stats.command_kind, stats.statistics, stats.table_name, stats.database) == ("statistics", "st_orders_date", "orders", "sales")
    assert stats.index_name is None and stats.page_count is None
    assert failed.database == "hr" and failed.outcome == "Failed" and failed.action == "REORGANIZE"
    assert failed.error == "\n".join(
        ["Msg 2528, Level 16, State 1", "a very long line without any key in it at all: but it has a colon"])
