"""Operators over capture tables that the fleet sample does not hold, on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from fleetpulse.operators import hosts, instances, integrity, waits

AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0)


def servers(spark, rows):
    return spark.createDataFrame(rows, "server_id long, instance_name string, machine_name string, environment string")


def dbinfo(spark, rows):
    return spark.createDataFrame(
        rows, "instance_name string, machine_name string, database_name string, create_date timestamp_ntz, "
              "is_accessible boolean, field string, value string, captured_at timestamp_ntz")


def test_integrity_status_rules(spark):
    old = AS_OF - dt.timedelta(days=400)
    rows = []
    for db, last, created, version, flags in [
        ("ok", AS_OF - dt.timedelta(days=6, hours=23), old, 869, 2),
        ("due", AS_OF - dt.timedelta(days=7), old, 869, 2),
        ("new", "1900-01-01 00:00:00", AS_OF - dt.timedelta(days=2), 539, 0),
        ("never", "1900-01-01 00:00:00", old, 611, 0),
    ]:
        last_s = last if isinstance(last, str) else last.strftime("%Y-%m-%d %H:%M:%S")
        rows += [("SRV\\A", "srv", db, created, True, "dbi_dbccLastKnownGood", last_s, AS_OF),
                 ("SRV\\A", "srv", db, created, True, "dbi_createVersion", str(version), AS_OF),
                 ("SRV\\A", "srv", db, created, True, "dbi_dbccFlags", str(flags), AS_OF)]
    rows.append(("SRV\\A", "srv", "tempdb", old, True, "dbi_dbccLastKnownGood", "1900-01-01 00:00:00", AS_OF))
    rows.append(("SRV\\A", "srv", "offline", old, False, "dbi_dbccLastKnownGood", "1900-01-01 00:00:00", AS_OF))
    inv = integrity.integrity_inventory(dbinfo(spark, rows), AS_OF)
    got = {r.database_name: r for r in inv.collect()}
    assert set(got) == {"ok", "due", "new", "never"}
    assert got["ok"].status == "Ok" and got["ok"].days_since_last_good == 6
    assert got["due"].status == "CheckDB should be performed"
    assert got["new"].status == "New database, not checked yet" and got["new"].last_good_check is None
    assert got["new"].data_purity_enabled is False and got["never"].data_purity_enabled is True
    assert got["never"].days_since_last_good is None
    findings = {r.database_name for r in integrity.integrity_findings(inv).collect()}
    assert findings == {"due", "new", "never"}
    srv = servers(spark, [(1, "SRV\\A", "SRV", "PROD"), (2, "SRV\\B", "SRV", "PROD ")])
    assert integrity.integrity_report(inv, srv).count() == 8
    assert integrity.integrity_report(inv, srv, join_on="instance").count() == 4


def test_instance_report_joins_on_machine_and_rounds(spark):
    props = spark.createDataFrame(
        [("SRV\\A", "SRV", "15.0.4138.2", dt.datetime(2026, 12, 30, 10, 0, 29)),
         ("SRV\\B", "srv ", "16.0.1000.6", dt.datetime(2026, 12, 20, 10, 0, 30))],
        "instance_name string, machine_name string, product_version string, start_time timestamp_ntz")
    srv = servers(spark, [(1, "SRV\\A", "SRV", "PROD"), (2, "srv\\b", "SRV", "TEST")])
    by_machine = instances.instance_report(props, srv)
    assert by_machine.count() == 4
    by_instance = {r.instance_name: r for r in instances.instance_report(props, srv, join_on="instance").collect()}
    assert by_instance["SRV\\A"].start_time == dt.datetime(2026, 12, 30, 10, 0)
    assert by_instance["SRV\\B"].start_time == dt.datetime(2026, 12, 20, 10, 1)
    up = {r.instance_name: r for r in instances.uptime_findings(props, AS_OF).collect()}
    assert up["SRV\\A"].restarted_recently is True and up["SRV\\B"].restarted_recently is False
    assert up["SRV\\A"].uptime_text == "1 days, 13 hours, 59 minutes, 31 seconds"


def test_config_pivot_and_tempdb(spark):
    cfg = spark.createDataFrame(
        [("A", "max server memory (MB)", 4096, 2048), ("A", "xp_cmdshell", 0, 0), ("a ", "Max Degree of Parallelism", 8, 8),
         ("B", "optimize for ad hoc workloads", 1, 1)],
        "instance_name string, name string, config_value int, run_value int")
    got = {r.instance_name: r for r in instances.config_pivot(cfg).collect()}
    assert got["A"].max_memory_mb == 4096 and got["A"].max_dop == 8 and got["A"].xp_cmdshell == 0
    assert got["A"].agent_xps is None and "B" not in got
    files = spark.createDataFrame(
        [("A", 0, "ONLINE", 1024, -1, 64, False), ("A", 0, "ONLINE", 1024, -1, 64, False), ("A", 1, "ONLINE", 99, -1, 10, True),
         ("B", 0, "ONLINE", 1024, -1, 10, True), ("B", 0, "ONLINE", 2048, -1, 10, False), ("B", 0, "OFFLINE", 1, 1, 1, True)],
        "instance_name string, file_type int, state_desc string, size_pages long, max_size int, growth int, is_percent_growth boolean")
    info = spark.createDataFrame([("A", 4), ("B", 1)], "instance_name string, scheduler_count int")
    got = {r.instance_name: tuple(r)[1:] for r in instances.tempdb_uniformity(files, info).collect()}
    assert got == {"A": ("YES", "YES", "YES", "YES", "YES"), "B": ("NO", "NO", "YES", "YES", "NO")}


def test_host_inventories(spark):
    members = spark.createDataFrame(
        [("m1 ", "Administrators", ["DOM\\dba", "DOM\\ops", None], AS_OF), ("M1", "Users", ["x"], AS_OF),
         ("m2", "administrators", [], AS_OF)],
        "machine_name string, group_name string, member array<string>, captured_at timestamp_ntz")
    got = sorted((r.machine_name, r.member) for r in hosts.local_admin_inventory(members).collect())
    assert got == [("M1", "DOM\\dba"), ("M1", "DOM\\ops")]
    rights = spark.createDataFrame(
        [("m1", "SeServiceLogonRight", "NT SERVICE\\MSSQLSERVER", AS_OF), ("m1", "SeServiceLogonRight", "DOM\\svc", AS_OF),
         ("m1", "SeDebugPrivilege", "DOM\\dba", AS_OF)],
        "machine_name string, right_name string, account string, captured_at timestamp_ntz")
    got = [(r.right_name, r.accounts) for r in hosts.user_rights_inventory(rights).collect()]
    assert got == [("SeServiceLogonRight", "DOM\\svc;NT SERVICE\\MSSQLSERVER")]


def test_top_waits_cut_off(spark):
    w = spark.createDataFrame(
        [("A", "W1", 6000, 1000, 10), ("A", "W2", 3500, 0, 7), ("A", "W3", 500, 0, 1), ("A", "IDLE", 90000, 0, 1),
         ("B", "W1", 100, 0, 0)],
        "instance_name string, wait_type string, wait_ms long, signal_ms long, tasks long")
    got = {(r.instance_name, r.wait_type): r for r in waits.top_waits(w, ignorable=["IDLE"]).collect()}
    assert set(got) == {("A", "W1"), ("A", "W2"), ("B", "W1")}
    assert got[("A", "W1")].resource_seconds == 5.0 and got[("A", "W1")].avg_wait_seconds == 0.6
    assert got[("B", "W1")].avg_wait_seconds is None
    lt = spark.createDataFrame([("A", "BUFFER", 9000, 1), ("A", "L1", 80, 1), ("A", "L2", 20, 1)],
                               "instance_name string, latch_class string, wait_ms long, tasks long")
    assert [r.latch_class for r in waits.top_latches(lt).collect()] == ["L1", "L2"]
    assert [r.latch_class for r in waits.top_latches(lt, threshold=80).collect()] == ["L1"]


def test_memory_advice_closed_form_and_engine_count(spark):
    from fleetpulse.operators import advice

    mem = spark.createDataFrame(
        [("H1\\A", "h1", 2048, 0), ("H2", "H2", 16384, 0), ("H3", "h3", 32768, 0), ("H4\\X", "H4", 32768, 0)],
        "instance_name string, machine_name string, total_mb int, max_mb int")
    svc = spark.createDataFrame(
        [("H4", "MSSQL$X", "SQL Server (X)", "Running", AS_OF), ("H4", "MSSQL$Y", "SQL Server (Y)", "Running", AS_OF),
         ("H4", "MSSQL$Z", "SQL Server (Z)", "Stopped", AS_OF), ("H4", "SQLAgent$X", "SQL Agent (X)", "Running", AS_OF),
         ("H2", "MSSQLSERVER", "SQL Server", "Running", AS_OF - dt.timedelta(days=7)),
         ("H2", "MSSQLSERVER", "SQL Server", "Stopped", AS_OF)],
        "machine_name string, service_name string, display_name string, state string, captured_at timestamp_ntz")
    got = {r.instance_name: (r.instance_count, r.recommended_mb) for r in advice.memory_advice(mem, svc).collect()}
    assert got == {"H1\\A": (1, 1024), "H2": (1, 11264), "H3": (1, 25600), "H4\\X": (2, 12800)}
    assert [int(r[0]) for r in spark.range(4096, 300000, 997).select(advice.recommended_memory_mb(F.col("id"))).collect()] == [
        loop_reference(t) for t in range(4096, 300000, 997)]


def loop_reference(total):
    """The reserve loop of the original rule, stepwise."""
    reserve, current = 1, total
    while current > 0:
        reserve += 1
        current -= 8192 if current > 16384 else 4096
    return total - reserve * 1024


def test_maxdop_advice(spark):
    from fleetpulse.operators import advice

    cpu = spark.createDataFrame(
        [("A", 4, 1, 1), ("B", 16, 1, 0), ("C", 24, 2, 4), ("D", 12, 2, 8), ("E", 32, 2, 8)],
        "instance_name string, cores int, numa_nodes int, max_dop int")
    got = {r.instance_name: (r.recommended_max_dop, r.setting) for r in advice.maxdop_advice(cpu).collect()}
    assert got == {"A": (4, "one"), "B": (8, "zero"), "C": (8, "lower"), "D": (6, "higher"), "E": (8, "as recommended")}


def test_top_queries_per_instance(spark):
    from fleetpulse.operators import queries

    rows = [("A", "db1", f"0x{i:016X}", f"select {i}", i, i * 100, i * 10, i, 0) for i in range(1, 31)]
    rows += [("A", "db2", "0x0000000000000005", "select 5 again", 1, 10_000, 0, 0, 0),
             ("A", "db1", "0x0000000000000000", "no hash", 1, 10**9, 0, 0, 0), ("b ", "db", "0x1", "x", 1, 1, 1, 1, 1)]
    qs = spark.createDataFrame(rows, "instance_name string, database_name string, query_hash string, statement_text string, "
                                     "executions long, elapsed_us long, cpu_us long, logical_reads long, logical_writes long")
    top = queries.top_queries(qs, "duration", limit=3).orderBy("instance_name", "rank").collect()
    assert [(r.instance_name, r.query_hash, r.total) for r in top] == [
        ("A", "0x0000000000000005", 10_500), ("A", "0x000000000000001E", 3000), ("A", "0x000000000000001D", 2900), ("B", "0x1", 1)]
    assert top[0].statement_text == "select 5 again"


def index_columns(spark, rows):
    return spark.createDataFrame(
        rows, "instance_name string, database_name string, table_name string, index_name string, key_ordinal int, "
              "column_name string, is_included boolean, has_filter boolean")


def test_duplicate_and_overlapping_indexes(spark):
    from fleetpulse.operators import indexes

    rows = []
    for name, keys, inc in [("ix_a", ["a", "b"], ["c"]), ("ix_a2", ["A", "b"], ["c"]), ("ix_ab_d", ["a", "b"], ["d"]),
                            ("ix_a_only", ["a"], []), ("ix_abc", ["a", "b", "c"], []), ("ix_ba", ["b", "a"], ["c"])]:
        rows += [("SRV", "db", "t", name, i + 1, k, False, False) for i, k in enumerate(keys)]
        rows += [("SRV", "db", "t", name, 0, c, True, False) for c in inc]
    rows += [("SRV", "db", "other", "ix_a", 1, "a", False, False)]
    cols = index_columns(spark, rows)
    dups = {(r.index_name, tuple(r.duplicate_of)) for r in indexes.duplicate_indexes(cols).collect()}
    assert dups == {("ix_a", ("ix_a2",)), ("ix_a2", ("ix_a",))}
    over = {(r.narrow_index, r.wider_index) for r in indexes.overlapping_indexes(cols).collect()}
    assert over == {("ix_a_only", "ix_a"), ("ix_a_only", "ix_a2"), ("ix_a_only", "ix_ab_d"), ("ix_a_only", "ix_abc"),
                    ("ix_a", "ix_abc"), ("ix_a2", "ix_abc"), ("ix_ab_d", "ix_abc")}


def test_unused_indexes_and_last_use(spark):
    from fleetpulse.operators import indexes

    idx = spark.createDataFrame(
        [("S", "db", "t", "heap", 0), ("S", "db", "t", "ix1", 2), ("S", "db", "t", "ix2", 2), ("S", "db", "t", "cci", 5),
         ("S", "db", "t", "ix3", 2)],
        "instance_name string, database_name string, table_name string, index_name string, index_type int")
    ts = dt.datetime(2026, 12, 30)
    use = spark.createDataFrame(
        [("S", "db", "t", "heap", 0, 0, 0, 5, None, None, None, ts), ("S", "db", "t", "ix1", 0, 0, 0, 9, None, None, None, ts),
         ("S", "db", "t", "ix2", 1, 0, 0, 0, ts, None, None, None), ("S", "db", "t", "cci", 0, 0, 0, 0, None, None, None, None)],
        "instance_name string, database_name string, table_name string, index_name string, user_seeks long, user_scans long, "
        "user_lookups long, user_updates long, last_user_seek timestamp_ntz, last_user_scan timestamp_ntz, "
        "last_user_lookup timestamp_ntz, last_user_update timestamp_ntz")
    up = spark.createDataFrame([("s ", 30.0), ("T", 1.0)], "instance_name string, uptime_days double")
    short = spark.createDataFrame([("S", 3.0), ("T", 30.0)], "instance_name string, uptime_days double")
    assert [r.index_name for r in indexes.unused_indexes(idx, use, up).collect()] == ["ix1"]
    assert indexes.unused_indexes(idx, use, short).count() == 0
    assert indexes.unused_indexes(idx, use, short, min_uptime_days=0).count() == 1
    dbs = spark.createDataFrame([("S", 5, "db"), ("S", 6, "idle"), ("S", 1, "master")], "instance_name string, database_id int, database_name string")
    got = {r.database_name: (r.last_read, r.last_write) for r in indexes.database_last_used(use, dbs).collect()}
    assert got == {"db": (ts, ts), "idle": (None, None)}


def test_search_definitions_gives_line_numbers(spark):
    from fleetpulse.operators import definitions

    # Made-up procedure text for the test.
    mods = spark.createDataFrame(
        [("S", "db", "dbo", "p1", "P", "CREATE PROC p1 AS\r\nSELECT * FROM sys.sysprocesses\nRETURN"),
         ("S", "db", "dbo", "v1", "V", "CREATE VIEW v1 AS SELECT 1 AS x"),
         ("S", "db", "dbo", "p2", "P", None)],
        "instance_name string, database_name string, schema_name string, object_name string, object_type string, definition string")
    got = [(r.object_name, r.line_number, r.line) for r in definitions.search_definitions(mods, "SYSPROCESSES").collect()]
    assert got == [("p1", 2, "SELECT * FROM sys.sysprocesses")]


def test_wait_resource_and_request_progress(spark):
    from fleetpulse.operators import waits

    w = spark.createDataFrame([("S", 51, "PAGE: 7:1:4242"), ("S", 52, "KEY: 7:72057594038321152 (8194443284a0)"), ("S", 53, "OBJECT: 7:1:0")],
                              "instance_name string, session_id int, wait_resource string")
    files = spark.createDataFrame([("S", 7, 1, "app_data", "D:\\Data\\app.mdf")],
                                  "instance_name string, database_id int, file_id int, logical_name string, physical_name string")
    parts = spark.createDataFrame([("S", 7, 72057594038321152, "dbo", "orders", "pk_orders")],
                                  "instance_name string, database_id int, hobt_id long, schema_name string, object_name string, index_name string")
    got = {r.session_id: r for r in waits.resolve_wait_resource(w, files, parts).collect()}
    assert (got[51].resource_type, got[51].page_id, got[51].logical_name) == ("PAGE", 4242, "app_data")
    assert (got[52].resource_type, got[52].object_name, got[52].key_hash) == ("KEY", "orders", "8194443284a0")
    assert got[53].resource_type is None
    req = spark.createDataFrame([("S", 60, "BACKUP DATABASE", "db", AS_OF - dt.timedelta(minutes=10), 40.0, 3_725_000),
                                 ("S", 61, "SELECT", "db", AS_OF, 0.0, 0)],
                                "instance_name string, session_id int, command string, database_name string, start_time timestamp_ntz, "
                                "percent_complete double, estimated_completion_ms long")
    got = [(r.session_id, r.running_seconds, r.time_to_go, r.estimated_finish) for r in waits.request_progress(req).collect()]
    assert got == [(60, 600, "01:02:05", AS_OF + dt.timedelta(seconds=3725))]


def test_slow_queries_top_k_per_database(spark):
    from fleetpulse.operators import queries

    t = dt.datetime(2026, 12, 1)
    procs = spark.createDataFrame(
        [("SRV\\A", "db", "p_slow", 1, "SQL_STORED_PROCEDURE", t, t, 200, 200 * 900_000, 2_000_000, 200 * 950_000),
         ("SRV\\A", "db", "p_rare", 2, "SQL_STORED_PROCEDURE", t, t, 5, 5 * 900_000, 2_000_000, 1),
         ("SRV\\A", "db", "p_fast", 3, "SQL_STORED_PROCEDURE", t, t, 500, 500 * 1000, 2000, 1)],
        "instance_name string, database_name string, object_name string, object_id int, type_desc string, "
        "cached_time timestamp_ntz, last_execution_time timestamp_ntz, execution_count long, total_worker_time long, "
        "max_worker_time long, total_elapsed_time long")
    stmts = spark.createDataFrame(
        [("SRV\\A", "db", None, None, "select * from big_table where x = 1 and y = 2 and z = 3 order by w", t, 100,
          100 * 700_000, 800_000, 1)] * 2 +
        [("SRV\\A", "db2", None, None, f"select {i}", t, 1000, 1000 * 600_000 * (i + 1), 1, 1) for i in range(4)],
        "instance_name string, database_name string, object_name string, object_id int, statement_text string, "
        "last_execution_time timestamp_ntz, execution_count long, total_worker_time long, max_worker_time long, "
        "total_elapsed_time long")
    got = queries.slow_queries(procs, stmts, k=3).collect()
    db = sorted((r.rank, r.proc_name or r.sql_text, r.avg_exec_ms) for r in got if r.database_name == "db")
    text = "select * from big_table where x = 1 and y = 2 and z = 3 order by w"
    assert db == [(1, "p_slow", 900), (2, text[:50] + "...", 700)]
    assert [r.avg_exec_ms for r in sorted(got, key=lambda r: r.rank) if r.database_name == "db2"] == [2400, 1800, 1200]


def test_instance_inventory_one_row_per_instance(spark):
    props = spark.createDataFrame(
        [("srv\\a", "SRV", "A", 0, 1, "Latin1_General_CI_AS", "Enterprise Edition", "RTM", "15.0.4138.2", 3,
          "Microsoft SQL Server 2019 ... on Windows NT 6.3 <X64>", 0, 0, 1, "D:\\Data", "L:\\Log"),
         ("SRV\\B", "SRV", "B", 0, 0, "Latin1_General_CI_AS", "Standard Edition", "SP4", "10.50.6000.34", 2,
          "Microsoft SQL Server 2008 R2 (no os text)", 1, 0, 0, None, None)],
        "instance_name string, machine_name string, service_name string, is_clustered int, is_hadr_enabled int, "
        "collation string, edition string, product_level string, product_version string, engine_edition int, "
        "banner string, is_integrated_security_only int, is_single_user int, is_full_text_installed int, "
        "default_data_path string, default_log_path string")
    sysinfo = spark.createDataFrame([("SRV\\A", 8, 8, 16 * 1024 * 1024 + 100, AS_OF), ("SRV\\B", 4, 4, 8 * 1024 * 1024, None)],
                                    "instance_name string, cpu_count int, scheduler_count int, physical_memory_kb long, "
                                    "sqlserver_start_time timestamp_ntz")
    config = spark.createDataFrame(
        [("SRV\\A", "max degree of parallelism", 4, 4), ("SRV\\A", "max server memory (MB)", 12000, 12000),
         ("SRV\\B", "xp_cmdshell", 1, 1), ("SRV\\B", "some other", 1, 1)],
        "instance_name string, name string, config_value int, run_value int")
    tempdb = spark.createDataFrame(
        [("SRV\\A", 0, "ONLINE", 1024, -1, 8192, False)] * 4,
        "instance_name string, file_type int, state_desc string, size_pages long, max_size long, growth long, is_percent_growth boolean")
    got = {r.instance_name: r for r in instances.instance_inventory(props, sysinfo, config, tempdb).collect()}
    assert set(got) == {"SRV\\A", "SRV\\B"}
    a, b = got["SRV\\A"], got["SRV\\B"]
    assert (a.os_version, a.memory_mb, a.max_dop, a.max_memory_mb, a.xp_cmdshell) == ("6.3", 16384, 4, 12000, None)
    assert (a.tempdb_multiple_data_files, a.tempdb_equal_size) == ("YES", "YES")
    assert (b.os_version, b.memory_mb, b.sqlserver_start_time, b.xp_cmdshell, b.tempdb_equal_size) == (None, 8192, None, 1, None)


def test_index_profile(spark):
    from fleetpulse.operators import indexes as ix

    t = dt.datetime(2026, 12, 1)
    idx = spark.createDataFrame(
        [("SRV\\A", "db", "dbo", "orders", "PK_orders", "CLUSTERED", False, None, 100, "PAGE"),
         ("SRV\\A", "db", "dbo", "orders", "ix_old", "NONCLUSTERED", True, "[x] > 0", 90, "NONE")],
        "instance_name string, database_name string, schema_name string, table_name string, index_name string, "
        "index_type_desc string, is_disabled boolean, filter_definition string, fill_factor int, data_compression_desc string")
    cols = spark.createDataFrame(
        [("SRV\\A", "db", "orders", "PK_orders", 2, "b", False, False), ("SRV\\A", "db", "orders", "PK_orders", 1, "a", False, False),
         ("SRV\\A", "db", "orders", "ix_old", 1, "c", False, True), ("SRV\\A", "db", "orders", "ix_old", 0, "z", True, True),
         ("SRV\\A", "db", "orders", "ix_old", 0, "y", True, True)],
        "instance_name string, database_name string, table_name string, index_name string, key_ordinal int, "
        "column_name string, is_included boolean, has_filter boolean")
    parts = spark.createDataFrame([("SRV\\A", "db", "orders", "PK_orders", 100, 10), ("SRV\\A", "db", "orders", "PK_orders", 50, 5)],
                                  "instance_name string, database_name string, table_name string, index_name string, rows long, used_page_count long")
    usage = spark.createDataFrame(
        [("SRV\\A", "db", "orders", "PK_orders", 5, 3, 2, 7, t, t - dt.timedelta(days=1), None, None)],
        "instance_name string, database_name string, table_name string, index_name string, user_seeks long, user_scans long, "
        "user_lookups long, user_updates long, last_user_seek timestamp_ntz, last_user_scan timestamp_ntz, "
        "last_user_lookup timestamp_ntz, last_user_update timestamp_ntz")
    stats = spark.createDataFrame(
        [("SRV\\A", "db", "orders", "PK_orders", "a", 1, 150, 3, 12, t, 150),
         ("SRV\\A", "db", "orders", "_WA_Sys_d", "d", 1, 100, 9, 30, t, 150)],
        "instance_name string, database_name string, table_name string, stats_name string, column_name string, "
        "stats_column_id int, rows_sampled long, modification_counter long, steps int, last_updated timestamp_ntz, rows long")
    got = {r.index_name: r for r in ix.index_profile(idx, cols, parts, usage, stats).collect()}
    pk, old, st = got["PK_orders"], got["ix_old"], got["_WA_Sys_d"]
    assert (pk.key_columns, pk.include_columns, pk.index_reads, pk.index_updates, pk.size_kb, pk.index_rows) == ("a, b", "", 10, 7, 120, 150)
    assert pk.most_recently_used == t and pk.stats_row_mods == 3
    assert (old.key_columns, old.include_columns, old.filter_definition, old.index_reads) == ("c", "y, z", "[x] > 0", 0)
    assert (st.index_type, st.key_columns, st.histogram_steps) == ("STATISTICS", "d", 30)
    assert [r.index_name for r in ix.index_profile(idx, cols, parts, usage, stats, disabled_only=True).collect()] == ["ix_old"]
