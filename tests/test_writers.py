"""Snapshot, registry, rule seeding, CSV, copy and append jobs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetpulse.plans import loading, registry
from fleetpulse.plans.merge import merge_snapshots
from fleetpulse.sources.sinks import TableMissing, append_report, copy_table, create_table
from fleetpulse.sources.snapshot import read_snapshot, refresh_snapshot
from fleetpulse.sources.tables import CAPTURE_TABLES, SCHEMAS, SchemaMismatch, read_table


@pytest.mark.parametrize("root_fixture", ["sf_dir", "odd_dir"])
def test_snapshot_counts_add_up_and_rerun_replaces(spark, request, root_fixture):
    root = request.getfixturevalue(root_fixture)
    store = tempfile.mkdtemp(prefix="fleetpulse-snap-")
    first = {r.table_name: r for r in refresh_snapshot(spark, root, store, "s1").collect()}
    assert set(first) == set(CAPTURE_TABLES)
    for name, r in first.items():
        src = read_table(spark, root, name)
        assert r.rows_written + r.rows_quarantined == src.count()
        assert r.rows_quarantined == src.filter(F.col(SCHEMAS[name].fieldNames()[0]).isNull()).count()
    again = {r.table_name: r for r in refresh_snapshot(spark, root, store, "s1").collect()}
    assert again == first
    refresh_snapshot(spark, root, store, "s2", tables=["job_history"])
    for name, r in first.items():
        assert read_snapshot(spark, store, name, "s1").count() == r.rows_written
    assert read_snapshot(spark, store, "job_history").select("snapshot_id").distinct().count() == 2


def test_snapshot_rejects_mistyped_file_and_writes_nothing(spark, sf_dir):
    bad_root = tempfile.mkdtemp(prefix="fleetpulse-bad-")
    for name in CAPTURE_TABLES:
        df = spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))
        if name == "file_stats":
            df = df.withColumn("size_pages", F.col("size_pages").cast("string"))
        if name == "disk_volumes":
            df = df.drop("free_bytes")
        df.write.parquet(os.path.join(bad_root, f"{name}.parquet"))
    store = tempfile.mkdtemp(prefix="fleetpulse-snap-")
    with pytest.raises(SchemaMismatch):
        refresh_snapshot(spark, bad_root, store, "s1")
    assert os.listdir(store) == []


def test_registry_import_defaults_and_new_ids(spark, sf_dir):
    target = os.path.join(tempfile.mkdtemp(prefix="fleetpulse-reg-"), "server_registry")
    out = registry.registry_import(spark, sf_dir, target=target)
    reg = spark.read.parquet(os.path.join(sf_dir, "server_registry.parquet"))
    assert out.count() == reg.select("instance_name", "environment").distinct().count()
    assert out.select("server_id").distinct().count() == out.count()
    assert out.filter(
        (F.col("instance_name") != F.col("machine_name")) | (F.col("rdp_access") != 1) | (F.col("sql_access") != 1)
        | (F.col("uac_enabled") != 0) | (F.col("active_status") != 1) | ~F.col("is_enabled")
    ).count() == 0
    stored = spark.read.parquet(target)
    assert stored.columns == SCHEMAS["server_registry"].fieldNames()
    assert stored.filter(F.col("os_version").isNotNull() | F.col("comments").isNotNull()).count() == 0
    n = out.count()
    registry.registry_import(spark, sf_dir, target=target)
    assert spark.read.parquet(target).count() == n


def test_ignore_rules_seed_is_the_product_and_appends(spark, sf_dir):
    target = os.path.join(tempfile.mkdtemp(prefix="fleetpulse-rules-"), "rules")
    rows = registry.ignore_rules_seed(spark, sf_dir, target=target)
    reg = spark.read.parquet(os.path.join(sf_dir, "server_registry.parquet"))
    pats = spark.read.parquet(os.path.join(sf_dir, "log_ignore_patterns.parquet"))
    n_active = reg.filter(F.col("active_status") == 1).count()
    n_pats = pats.filter(F.col("pattern").isNotNull()).select("pattern").distinct().count()
    assert rows.count() == n_active * n_pats
    assert rows.filter(F.col("text_status") != 1).count() == 0
    assert rows.filter(F.col("pattern") == "% ").count() == n_active
    registry.ignore_rules_seed(spark, sf_dir, target=target)
    assert spark.read.parquet(target).count() == 2 * n_active * n_pats


@pytest.mark.parametrize("root_fixture", ["sf_dir", "odd_dir"])
def test_csv_round_trip_is_exact(spark, request, root_fixture):
    root = request.getfixturevalue(root_fixture)
    folder = os.path.join(tempfile.mkdtemp(prefix="fleetpulse-csv-"), "out")
    back = loading.csv_report_export(spark, root, folder=folder)
    src = spark.read.parquet(os.path.join(root, "errorlog_lines.parquet"))
    expected = src.select(
        "instance_name", "log_file", F.col("line_no").cast("string"),
        F.date_format(F.col("log_date").cast("timestamp"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("log_date"),
        "process_info", "text",
        F.date_format(F.col("captured_at").cast("timestamp"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("captured_at"),
    )
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_csv_rejects_rows_with_other_column_counts(spark):
    from fleetpulse.sources.csv import import_csv

    folder = tempfile.mkdtemp(prefix="fleetpulse-csv-")
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write('a,b\n1,2\n3,4,5\n')
    with pytest.raises(Exception):
        import_csv(spark, folder).collect()


def test_table_copy_refuses_self_and_missing_and_appends_or_replaces(spark, sf_dir):
    src = os.path.join(sf_dir, "job_history.parquet")
    n = spark.read.parquet(src).count()
    dest = os.path.join(tempfile.mkdtemp(prefix="fleetpulse-copy-"), "archive")
    with pytest.raises(TableMissing):
        copy_table(spark, dest, source=src)
    create_table(spark, dest, SCHEMAS["job_history"])
    with pytest.raises(ValueError):
        copy_table(spark, src, source=src)
    assert copy_table(spark, dest, source=src).collect()[0].rows_copied == n
    copy_table(spark, dest, source=src)
    assert spark.read.parquet(dest).count() == 2 * n
    copy_table(spark, dest, source=src, truncate=True)
    assert spark.read.parquet(dest).count() == n
    spark.read.parquet(src).createOrReplaceTempView("job_history_view")
    r = copy_table(spark, dest, query="SELECT * FROM job_history_view WHERE run_status = 0").collect()[0]
    assert spark.read.parquet(dest).count() == n + r.rows_copied


def test_report_append_needs_target_unless_auto_create(spark, sf_dir):
    report = spark.createDataFrame([("M1", "C:\\", 3.5)], "machine_name string, volume_name string, percent_free double")
    target = os.path.join(tempfile.mkdtemp(prefix="fleetpulse-app-"), "history")
    with pytest.raises(TableMissing):
        append_report(spark, report, target)
    assert not os.path.exists(target)
    assert append_report(spark, report, target, auto_create=True).collect()[0].rows_appended == 1
    append_report(spark, report, target)
    assert spark.read.parquet(target).count() == 2
    out = loading.report_append(spark, sf_dir)
    assert out.collect()[0].rows_appended == spark.read.parquet(out.collect()[0].target).count()


def test_read_fleet_keeps_selected_targets_only(spark, sf_dir):
    from fleetpulse.sources.query import read_fleet

    targets = registry.instance_selection(spark, sf_dir, "prod")
    wanted = {r.i for r in targets.select(F.upper(F.trim("instance_name")).alias("i")).collect()}
    got = read_fleet(spark, sf_dir, "job_history", targets, captured_at="2027-01-01 06:05:00")
    assert {r.i for r in got.select(F.upper(F.trim("instance_name")).alias("i")).distinct().collect()} <= wanted
    src = spark.read.parquet(os.path.join(sf_dir, "job_history.parquet"))
    assert got.count() == src.filter(F.upper(F.trim("instance_name")).isin(list(wanted))).count()
    assert got.select("captured_at").distinct().count() == 1


def test_run_query_with_parameters(spark, sf_dir):
    from fleetpulse.sources.query import run_query

    df = run_query(spark, sf_dir, "SELECT count(*) AS n FROM job_history WHERE run_status = :s", {"s": 0})
    src = spark.read.parquet(os.path.join(sf_dir, "job_history.parquet"))
    assert df.collect()[0].n == src.filter("run_status = 0").count()


def test_conform_plain_columns(spark):
    import datetime as dt

    from fleetpulse.sources.conform import conform

    df = spark.createDataFrame(
        [(1, dt.timedelta(seconds=90, milliseconds=5), ["a", "b"], {"k": "v"}, b"\x01\xff", [(1, "x")]),
         (None, None, None, None, None, None)],
        "id int, span interval day to second, tags array<string>, props map<string,string>, raw binary, "
        "items array<struct<n:int,s:string>>")
    rows = conform(df).collect()
    assert rows[0].span == 90005.0 and rows[0].tags == "a, b" and rows[0].props == '{"k":"v"}'
    assert rows[0].raw == "0x01FF" and rows[0].items == '{"n":1,"s":"x"}'
    assert len(rows) == 2 and len(conform(df, ignore_null=True).collect()) == 1
    assert conform(df, span_unit="s").collect()[0].span == 90.005


def test_write_table_append_truncate_and_create(spark, tmp_path):
    import pytest

    from fleetpulse.sources.sinks import TableMissing, write_table

    target = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    with pytest.raises(TableMissing):
        write_table(spark, df, target)
    assert write_table(spark, df, target, auto_create=True) == 2
    assert write_table(spark, df.select("name", "id"), target) == 2
    assert spark.read.parquet(target).count() == 4
    # replace the table's rows with rows read from the table itself
    again = spark.read.parquet(target).filter("id = 1")
    assert write_table(spark, again, target, truncate=True) == 2
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == [(1, "a"), (1, "a")]
    with pytest.raises(ValueError):
        write_table(spark, spark.createDataFrame([(3,)], "id int"), target)


def test_snapshot_rejects_a_folder_with_one_bad_file(spark, tmp_path):
    from fleetpulse.sources.tables import SCHEMAS, SchemaMismatch

    schema = SCHEMAS["log_ignore_patterns"]
    good = spark.createDataFrame([("SRV", 1, "%x%")] * 50, "instance_name string, text_status int, pattern string").select(*schema.fieldNames())
    folder = str(tmp_path / "in" / "log_ignore_patterns.parquet")
    good.repartition(3).write.parquet(folder)
    good.drop("pattern").coalesce(1).write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch):
        refresh_snapshot(spark, str(tmp_path / "in"), str(tmp_path / "store"), "s1", tables=["log_ignore_patterns"])
    assert not (tmp_path / "store").exists()


def test_merge_works_out_the_mapping_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    names = "wrong_name string, right_name string"
    mapping = spark.createDataFrame([("db1 ", "DB1"), ("db1 ", "DB1"), (None, "DB9")], names).mapInArrow(counted, names)
    copies = [spark.createDataFrame(rows, "instance_name string, n int") for rows in ([("db1 ", 1), ("db1 ", 1), (None, 2)], [("db2", 3)], [])]
    tables = ["database_catalog", "job_catalog", "file_stats", "backup_history"]
    merged = merge_snapshots(spark, dict.fromkeys(tables, copies), mapping, str(tmp_path))
    assert {tuple(r) for r in merged.collect()} == {(t, 4) for t in tables}
    assert read.value == 3
    for t in tables:
        first = "db1 " if t == "backup_history" else "DB1"
        rows = [tuple(r) for r in spark.read.parquet(str(tmp_path / t)).orderBy("n").collect()]
        assert rows == [(first, 1), (first, 1), (None, 2), ("db2", 3)]
