"""Log shipping, default-trace and object audits, on small made-up catalog rows."""

import datetime as dt
from decimal import Decimal

from fleetpulse.operators import logshipping, objects, traces

AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0)

MONITOR = (
    "instance_name string, database_name string, is_primary boolean, status int, time_since_last_backup int, "
    "last_backup_file string, backup_threshold int, is_backup_alert_enabled boolean, time_since_last_copy int, "
    "last_copied_file string, time_since_last_restore int, last_restored_file string, last_restored_latency int, "
    "restore_threshold int, is_restore_alert_enabled boolean"
)


def test_log_shipping_status_words(spark):
    rows = [
        ("srv\\a ", "ok", True, 0, 5, "f1", 60, True, None, None, None, None, None, 45, True),
        ("SRV\\A", "never", True, 1, 0, None, 60, True, None, None, None, None, None, 45, True),
        ("SRV\\A", "late", True, 1, 60, "f2", 60, True, None, None, None, None, None, 45, True),
        ("SRV\\B", "sec_never", False, 1, None, None, 60, True, 3, "c", None, None, None, 45, True),
        ("SRV\\B", "sec_late", False, 1, None, None, 60, True, 3, "c", 50, "r", 2, 45, True),
        ("SRV\\B", "sec_fine", False, 1, None, None, 60, True, 3, "c", 10, "r", 2, 45, True),
        ("SRV\\B", "unknown", False, 7, None, None, 60, True, None, None, None, None, None, 45, True),
    ]
    got = {r.database_name: r for r in logshipping.log_shipping_status(spark.createDataFrame(rows, MONITOR), AS_OF).collect()}
    assert got["ok"].status == "All OK" and got["ok"].instance_name == "SRV\\A"
    assert got["ok"].last_backup == AS_OF - dt.timedelta(minutes=5)
    assert got["never"].status == "The backup has never been executed."
    assert got["late"].status == "The backup has not been executed in the last 60 minutes"
    assert got["sec_never"].status == "The restore has never been executed."
    assert got["sec_late"].status == "The restore has not been executed in the last 45 minutes"
    assert got["sec_fine"].status == "" and got["sec_fine"].instance_type == "Secondary Instance"
    assert got["unknown"].status == "N/A" and got["unknown"].last_restore is None
    primaries = logshipping.log_shipping_status(spark.createDataFrame(rows, MONITOR), AS_OF, side="primary")
    assert {r.database_name for r in primaries.collect()} == {"ok", "never", "late"}


def test_log_shipping_errors_label_side_and_action(spark):
    errors = spark.createDataFrame(
        [("SRV\\A", "p1", 0, 1, 1, AS_OF, "backup failed"),
         ("SRV\\A", "s1", 2, 2, 1, AS_OF, "restore failed"),
         ("SRV\\A", "s1", 1, 3, 1, AS_OF - dt.timedelta(days=3), "copy failed"),
         ("SRV\\B", "p1", 0, 4, 1, AS_OF, "same agent id on another instance"),
         ("SRV\\A", "zz", 0, 5, 1, AS_OF, "unknown agent")],
        "instance_name string, agent_id string, agent_type int, session_id int, sequence_number int, "
        "log_time timestamp_ntz, message string")
    prim = spark.createDataFrame([("srv\\a", "p1", "sales")], "instance_name string, primary_id string, primary_database string")
    sec = spark.createDataFrame([("SRV\\A", "s1", "sales_copy")], "instance_name string, secondary_id string, secondary_database string")
    got = sorted((r.database_name, r.side, r.action) for r in logshipping.log_shipping_errors(errors, prim, sec).collect())
    assert got == [("sales", "Primary", "Backup"), ("sales_copy", "Secondary", "Copy"), ("sales_copy", "Secondary", "Restore")]
    recent = logshipping.log_shipping_errors(errors, prim, sec, side="Secondary", since=AS_OF - dt.timedelta(days=1))
    assert [r.action for r in recent.collect()] == ["Restore"]


TRACE = (
    "instance_name string, event_class int, event_subclass int, database_id int, database_name string, file_name string, "
    "duration long, start_time timestamp_ntz, end_time timestamp_ntz, integer_data long, application_name string, "
    "host_name string, session_login_name string, nt_user_name string, spid int, object_id int, object_type int, "
    "utc_offset_minutes int"
)


def trace_row(inst, cls, start, pages=0, sub=0, obj=None, otype=None, db="sales"):
    return (inst, cls, sub, 5, db, "f.mdf", 2_500_000, start, start + dt.timedelta(seconds=2), pages, "app",
            "host", "login", "user", 51, obj, otype, 60)


def test_growth_events_classes_utc_and_alternating_rank(spark):
    t0 = dt.datetime(2026, 12, 1, 10, 0, 0)
    rows = [trace_row("SRV\\A", 92, t0, 1024), trace_row("SRV\\A", 93, t0, 128),
            trace_row("SRV\\A", 94, t0 + dt.timedelta(hours=1), 256), trace_row("SRV\\A", 95, t0 + dt.timedelta(hours=2), 8),
            trace_row("SRV\\A", 46, t0, obj=1), trace_row("SRV\\B", 92, t0, 8)]
    trace = spark.createDataFrame(rows, TRACE)
    all_events = traces.growth_events(trace).collect()
    assert len(all_events) == 5
    a = sorted(((r.start_time, r.event_class, r.order_rank, float(r.change_mb), r.duration_ms)
                for r in all_events if r.instance_name == "SRV\\A"))
    assert a[0] == (t0 - dt.timedelta(hours=1), 92, 1, 8.0, 2500)
    assert [x[2] for x in a] == [1, 1, 0, 1]
    assert {r.event_class for r in traces.growth_events(trace, event_type="Growth", file_type="Log").collect()} == {93}
    assert {r.event_class for r in traces.growth_events(trace, event_type="Shrink").collect()} == {94, 95}
    local = traces.growth_events(trace, file_type="Data", local_time=True).collect()
    assert {r.start_time for r in local if r.event_class == 92} == {t0}


def test_schema_changes_keep_existing_objects(spark):
    t0 = dt.datetime(2026, 12, 1, 10, 0, 0)
    trace = spark.createDataFrame(
        [trace_row("SRV\\A", 46, t0, obj=10), trace_row("SRV\\A", 164, t0 + dt.timedelta(hours=1), obj=10),
         trace_row("SRV\\A", 164, t0, obj=10, sub=1), trace_row("SRV\\A", 47, t0, obj=99),
         trace_row("SRV\\A", 46, t0, obj=11, otype=21587), trace_row("SRV\\B", 46, t0, obj=10)], TRACE)
    objs = spark.createDataFrame(
        [("srv\\a", 5, 10, "dbo", "orders", "USER_TABLE"), ("SRV\\A", 5, 11, "dbo", "_WA_Sys", "USER_TABLE")],
        "instance_name string, database_id int, object_id int, schema_name string, object_name string, type_desc string")
    got = sorted((r.date_modified, r.ddl_operation, r.object) for r in traces.schema_changes(trace, objs).collect())
    assert got == [(t0, "Create", "dbo.orders"), (t0 + dt.timedelta(hours=1), "Alter", "dbo.orders")]
    assert traces.schema_changes(trace, objs, since=t0).count() == 1


def test_identity_usage_counts_both_directions(spark):
    cols = spark.createDataFrame(
        [("SRV\\A", "db", "dbo", "t1", "id", "int", 1, 1, 1073741824),
         ("SRV\\A", "db", "dbo", "t2", "id", "tinyint", 0, 1, 200),
         ("SRV\\A", "db", "dbo", "t3", "id", "smallint", -1, -1, None),
         ("SRV\\A", "db", "dbo", "t4", "id", "bigint", 1, 1, 5),
         ("SRV\\A", "db", "dbo", "t5", "id", "INT", None, 1, 5)],
        "instance_name string, database_name string, schema_name string, table_name string, column_name string, "
        "type_name string, seed_value long, increment_value long, last_value long")
    got = {r.table_name: r for r in objects.identity_usage(cols).collect()}
    assert set(got) == {"t1", "t2", "t3", "t4"}
    assert got["t1"].number_of_uses == 1073741824 and got["t1"].max_number_rows == Decimal(2147483647)
    assert got["t1"].percent_used == Decimal("50.00")
    assert got["t2"].number_of_uses == 201 and got["t2"].max_number_rows == Decimal(256)
    assert got["t3"].number_of_uses == 0 and got["t3"].last_value is None
    assert got["t3"].max_number_rows == Decimal(32768)
    assert got["t4"].max_number_rows == Decimal(9223372036854775807)
    assert {r.table_name for r in objects.identity_usage(cols, threshold=50).collect()} == {"t1", "t2"}


def test_orphaned_users_skip_builtin_contained_and_long_sids(spark):
    users = spark.createDataFrame(
        [("SRV\\A", "db", "app", 5, bytes([1] * 16), "WindowsUser"),
         ("SRV\\A", "db", "mapped", 6, bytes([2] * 16), "SqlLogin"),
         ("SRV\\A", "db", "guest", 2, bytes([3] * 16), "SqlLogin"),
         ("SRV\\A", "db", "certuser", 7, bytes([4] * 28), "SqlLogin"),
         ("SRV\\A", "contained", "c", 5, bytes([5] * 16), "SqlLogin"),
         ("SRV\\B", "db", "mapped", 6, bytes([2] * 16), "SqlLogin")],
        "instance_name string, database_name string, user_name string, principal_id int, sid binary, login_type string")
    logins = spark.createDataFrame([("srv\\a", bytes([2] * 16))], "instance_name string, sid binary")
    dbs = spark.createDataFrame(
        [("SRV\\A", "db", "NONE", 15), ("SRV\\A", "contained", "PARTIAL", 15), ("SRV\\B", "db", None, 10)],
        "instance_name string, database_name string, containment string, version_major int")
    got = sorted((r.instance_name, r.user_name) for r in objects.orphaned_users(users, logins, dbs).collect())
    assert got == [("SRV\\A", "app"), ("SRV\\B", "mapped")]


def test_owned_objects_default_owners_and_pattern(spark):
    objs = spark.createDataFrame(
        [("SRV\\A", "Database", "sa", "db1", "SRV\\A", False),
         ("SRV\\A", "Database", "DOMAIN\\bob", "db2", "SRV\\A", False),
         ("SRV\\A", "Agent Job", "renamed_sa", "job1", "SRV\\A", False),
         ("SRV\\A", "Schema", "dbo", "s1", "db1", False),
         ("SRV\\A", "Schema", "RSExecRole", "s2", "db1", False),
         ("SRV\\A", "Schema", "DOMAIN\\bob", "s3", "db1", False),
         ("SRV\\A", "Database Role", "DOMAIN\\bob", "r1", "db1", True),
         ("SRV\\A", "Credential", "DOMAIN\\svc", "cred", "SRV\\A", None)],
        "instance_name string, object_type string, owner string, name string, parent string, is_system_object boolean")
    sa = spark.createDataFrame([("SRV\\A", "sa")], "instance_name string, sa_name string")
    got = sorted(r.name for r in objects.owned_objects(objs, sa).collect())
    assert got == ["cred", "db2", "job1", "s3"]
    assert sorted(r.name for r in objects.owned_objects(objs, sa, pattern="bob").collect()) == ["db2", "s3"]


def test_orphaned_files_compare_normalised_paths(spark):
    listing = spark.createDataFrame(
        [("SRV\\A", "D:\\Data", "used.mdf"), ("SRV\\A", "D:\\Data\\", "Old.MDF"), ("SRV\\A", "D:\\Data", "notes.txt"),
         ("SRV\\A", "D:\\Data", "distmdl.mdf"), ("SRV\\A", "D:\\Data", "keep.bak"), ("SRV\\B", "D:\\Data", "used.mdf"),
         ("SRV\\B", "D:\\Data", "é.mdf"), ("SRV\\B", "D:\\Data", "è.mdf")],
        "instance_name string, parent string, file_name string")
    files = spark.createDataFrame([("srv\\a", " d:\\data\\USED.mdf"), ("srv\\b", "D:\\Data\\é.mdf")], "instance_name string, physical_name string")
    got = sorted((r.instance_name, r.file_name) for r in objects.orphaned_files(listing, files).collect())
    assert got == [("SRV\\A", "D:\\Data\\Old.MDF"), ("SRV\\B", "D:\\Data\\used.mdf"), ("SRV\\B", "D:\\Data\\è.mdf")]
    assert objects.orphaned_files(listing, files, extensions=[".bak"]).count() == 4


def test_space_requirement_labels_and_mount_points(spark):
    pairs = spark.createDataFrame([("SRC\\A", "sales", "DST\\B", "sales")],
                                  "source_instance string, source_database string, destination_instance string, destination_database string")
    files = spark.createDataFrame(
        [("SRC\\A", "sales", "sales_data", "E:\\d\\sales.mdf", 100, "Data"),
         ("SRC\\A", "sales", "sales_log", "F:\\l\\sales.ldf", 10, "Log"),
         ("DST\\B", "sales", "sales_data", "G:\\mnt\\data\\sales.mdf", 40, "Data"),
         ("DST\\B", "sales", "extra", "G:\\x.ndf", 5, "Data")],
        "instance_name string, database_name string, logical_name string, physical_name string, size_kb long, file_type string")
    mounts = spark.createDataFrame([("DST", "G:\\"), ("DST", "G:\\MNT\\DATA\\"), ("DST", "H:\\")],
                                   "machine_name string, mount_point string")
    defaults = spark.createDataFrame([("DST\\B", "Log", "H:\\logs")], "instance_name string, file_type string, path string")
    got = {r.file_location: r for r in objects.space_requirement(pairs, files, mounts, defaults).collect()}
    both = got["Source and Destination"]
    assert both.difference_size == 60_000 and both.destination_file_size == -40_000
    assert both.mount_point == "G:\\MNT\\DATA\\"
    assert got["Only on Source"].mount_point == "H:\\" and got["Only on Source"].difference_size == 10_000
    assert got["Only on Destination"].mount_point == "G:\\" and got["Only on Destination"].source_logical_name is None
