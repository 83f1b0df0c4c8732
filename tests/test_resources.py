"""Buffer pool, plan cache, tempdb, log fragment, extent and compression operators on made-up captures."""

import datetime as dt
from decimal import Decimal

from fleetpulse.operators import resources


def test_buffer_usage_names_and_shares(spark):
    pages = spark.createDataFrame(
        [("SRV\\A", 5, "DATA_PAGE")] * 256 + [("srv\\a", 32767, "DATA_PAGE")] * 128 + [("SRV\\A", 5, "INDEX_PAGE")] * 64,
        "instance_name string, database_id int, page_type string")
    totals = spark.createDataFrame([("SRV\\A", 1024)], "instance_name string, database_pages long")
    dbs = spark.createDataFrame([("SRV\\A", 5, "sales"), ("SRV\\A", 5, "sales")], "instance_name string, database_id int, database_name string")
    got = {(r.database_name, r.page_type): r for r in resources.buffer_usage(pages, totals, dbs).collect()}
    assert got[("sales", "DATA_PAGE")].page_count == 256 and got[("sales", "DATA_PAGE")].size_mb == 2
    assert got[("sales", "DATA_PAGE")].percent_used == 25.0
    assert got[("ResourceDb", "DATA_PAGE")].size_mb == 1 and got[("sales", "INDEX_PAGE")].size_mb == 0


def test_single_use_plans(spark):
    plans = spark.createDataFrame(
        [("SRV\\A", "Adhoc", 1, 1048576), ("SRV\\A", "Prepared", 1, 1048576), ("SRV\\A", "Adhoc", 2, 999),
         ("SRV\\A", "Proc", 1, 999), ("SRV\\B", "Proc", 1, 10)],
        "instance_name string, objtype string, usecounts int, size_in_bytes long")
    got = {r.instance_name: r for r in resources.single_use_plans(plans).collect()}
    assert got["SRV\\A"].use_count == 2 and got["SRV\\A"].mb == Decimal(2)
    assert got["SRV\\B"].use_count == 0 and got["SRV\\B"].mb == 0


def test_tempdb_usage_keeps_nonzero_net(spark):
    counters = "user_objects_alloc_page_count long, user_objects_dealloc_page_count long, " \
               "internal_objects_alloc_page_count long, internal_objects_dealloc_page_count long"
    su = spark.createDataFrame([("SRV\\A", 51, 10, 2, 0, 0), ("SRV\\A", 52, 0, 0, 0, 0), ("SRV\\A", 53, 1, 1, 1, 1)],
                               "instance_name string, session_id int, " + counters)
    tu = spark.createDataFrame([("SRV\\A", 51, 0, 4, 1, 0, 0), ("SRV\\A", 51, 0, 4, 1, 2, 0), ("SRV\\A", 52, 0, 3, 3, 0, 0)],
                               "instance_name string, session_id int, request_id int, " + counters)
    s = spark.createDataFrame([("SRV\\A", sid, True, "running", "app", "h", "p") for sid in (51, 52, 53)],
                              "instance_name string, session_id int, is_user_process boolean, status string, "
                              "login_name string, host_name string, program_name string")
    r = spark.createDataFrame([("SRV\\A", 51, 0, "SELECT", "sales", dt.datetime(2026, 12, 1), 1, 2, 3, 4),
                               ("SRV\\A", 52, 0, "SELECT", "sales", dt.datetime(2026, 12, 1), 1, 2, 3, 4)],
                              "instance_name string, session_id int, request_id int, command string, database_name string, "
                              "start_time timestamp_ntz, reads long, writes long, logical_reads long, cpu_time long")
    got = resources.tempdb_usage(su, tu, s, r).collect()
    assert [x.session_id for x in got] == [51]
    row = got[0]
    assert row.current_user_allocated_kb == 64 and row.total_user_allocated_kb == 144
    assert row.user_deallocated_kb == 16 and row.internal_allocated_kb == 16 and row.total_user_deallocated_kb == 32


def test_tempdb_audit_rules(spark):
    files = spark.createDataFrame(
        [("SRV\\A", 0, "T:\\t1.mdf", False, 0), ("SRV\\A", 0, "T:\\t2.ndf", False, 0), ("SRV\\A", 1, "C:\\l.ldf", True, 100),
         ("SRV\\B", 0, "T:\\t1.mdf", False, -1)],
        "instance_name string, file_type int, physical_name string, is_percent_growth boolean, max_size long")
    inst = spark.createDataFrame([("SRV\\A", 12, 16), ("SRV\\B", 15, 1)], "instance_name string, version_major int, processors int")
    flags = spark.createDataFrame([("SRV\\A", 3226)], "instance_name string, trace_flag int")
    got = {(r.instance_name, r.rule): r for r in resources.tempdb_audit(files, inst, flags).collect()}
    assert len(got) == 10
    assert not got[("SRV\\A", "TF 1118 Enabled")].is_best_practice
    assert got[("SRV\\B", "TF 1118 Enabled")].is_best_practice
    assert got[("SRV\\A", "File Count")].recommended == "8" and got[("SRV\\A", "File Count")].current_setting == "2"
    assert got[("SRV\\B", "File Count")].is_best_practice
    for rule in ("File Growth in Percent", "File Location", "File MaxSize Set"):
        assert not got[("SRV\\A", rule)].is_best_practice and got[("SRV\\B", rule)].is_best_practice


def test_log_fragments_and_changed_extents(spark):
    vlfs = spark.createDataFrame([("SRV\\A", "db", 2), ("SRV\\A", "db", 0), ("SRV\\A", "db", 0), ("SRV\\A", "db", 1)],
                                 "instance_name string, database_name string, status int")
    (v,) = resources.log_fragment_counts(vlfs).collect()
    assert (v.total, v.active, v.inactive) == (4, 1, 2)
    usage = spark.createDataFrame([("SRV\\A", "db", 800, 16), ("SRV\\A", "db", 200, 8), ("SRV\\A", "empty", 0, 0)],
                                  "instance_name string, database_name string, total_page_count long, modified_extent_page_count long")
    got = {r.database_name: r for r in resources.changed_extents(usage).collect()}
    assert (got["db"].extents_total, got["db"].extents_changed, got["db"].changed_percent) == (125, 3, 2.4)
    assert got["empty"].changed_percent is None


def test_compression_advice_rule_order(spark):
    ops = spark.createDataFrame(
        [("SRV\\A", "db", "dbo", name, 1, scan, 0, 0, upd, 0, rest)
         for name, scan, upd, rest in [("nogain", 50, 0, 50), ("busy", 10, 20, 70), ("lookup_row", 0, 0, 100),
                                       ("lookup_page", 0, 0, 100), ("scan", 70, 2, 28), ("mixed", 30, 2, 68),
                                       ("other", 50, 8, 42)]],
        "instance_name string, database_name string, schema_name string, table_name string, index_id int, "
        "range_scan_count long, leaf_insert_count long, leaf_delete_count long, leaf_update_count long, "
        "leaf_page_merge_count long, singleton_lookup_count long")
    est = spark.createDataFrame(
        [("SRV\\A", "db", "dbo", name, 1, 1, 100, r, 100, p, 1000, 600)
         for name, r, p in [("nogain", 100, 120), ("busy", 50, 40), ("lookup_row", 50, 60), ("lookup_page", 60, 50),
                            ("scan", 80, 40), ("mixed", 80, 40), ("other", 80, 40), ("unseen", 80, 40)]],
        "instance_name string, database_name string, schema_name string, table_name string, index_id int, "
        "partition_number int, row_sample_current long, row_sample_requested long, page_sample_current long, "
        "page_sample_requested long, size_current long, size_requested long")
    got = {r.table_name: r for r in resources.compression_advice(ops, est).collect()}
    assert {k: v.compression_type_recommendation for k, v in got.items()} == {
        "nogain": "NO_GAIN", "busy": "ROW", "lookup_row": "ROW", "lookup_page": "PAGE", "scan": "PAGE",
        "mixed": "?", "other": "ROW", "unseen": "ROW"}
    assert got["scan"].percent_compression == Decimal(40)
