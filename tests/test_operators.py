"""Properties and brute-force checks of operators whose result SQL does not state."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import backups, security
from fleetpulse.plans import backups as backup_plans
from fleetpulse.plans import catalog, logs

T0 = dt.datetime(2026, 12, 1, 6, 0, 0)


def role_rows(spark, rows):
    return spark.createDataFrame(
        [(i, s, d, r, m, t, None, False, T0, T0) for i, s, d, r, m, t in rows],
        "instance_name string, scope string, database_name string, role_name string, member_name string, "
        "member_type string, member_sid string, is_disabled boolean, create_date timestamp_ntz, captured_at timestamp_ntz",
    )


def brute_paths(edges):
    """All simple paths from non-role members, by depth-first search."""
    out = set()
    by_member = defaultdict(set)
    starts = set()
    for inst, db, member, role, is_role in edges:
        by_member[(inst, db, member, is_role)].add(role)
        if not is_role:
            starts.add((inst, db, member))

    def walk(inst, db, path):
        for nxt in sorted(by_member.get((inst, db, path[-1], len(path) > 1), ())):
            if nxt in path:
                continue
            out.add((inst, db, path[0], nxt, len(path), " > ".join(path + [nxt])))
            walk(inst, db, path + [nxt])

    for inst, db, m in starts:
        walk(inst, db, [m])
    return out


def test_role_closure_diamond_cycle_and_case(spark):
    rows = [
        ("SRV", "DATABASE", "db1", "r_a", "alice", "U"),
        ("srv ", "DATABASE", "db1", "R_A", "Alice", "U"),
        ("SRV", "DATABASE", "db1", "r_b", "alice", "U"),
        ("SRV", "DATABASE", "db1", "r_top", "r_a", "R"),
        ("SRV", "DATABASE", "db1", "r_top", "r_b", "R"),
        ("SRV", "DATABASE", "db1", "r_a", "r_top", "R"),
        ("SRV", "DATABASE", "db2", "r_a", "bob", "S"),
        ("SRV", "SERVER", None, "sysadmin", "carol", "U"),
        ("OTHER", "DATABASE", "db1", "r_top", "r_a", "R"),
    ]
    got = {tuple(r) for r in security.role_closure(role_rows(spark, rows)).collect()}
    assert got == {
        ("SRV", "db1", "Alice", "R_A", 1, "Alice > R_A"),
        ("SRV", "db1", "Alice", "r_b", 1, "Alice > r_b"),
        ("SRV", "db1", "Alice", "r_top", 2, "Alice > R_A > r_top"),
        ("SRV", "db1", "Alice", "r_top", 2, "Alice > r_b > r_top"),
        ("SRV", "db1", "Alice", "R_A", 3, "Alice > r_b > r_top > R_A"),
        ("SRV", "db2", "bob", "r_a", 1, "bob > r_a"),
    }


@pytest.mark.parametrize("root_fixture", ["sf_dir", "odd_dir"])
def test_role_closure_matches_depth_first_search(spark, request, root_fixture):
    root = request.getfixturevalue(root_fixture)
    roles = spark.read.parquet(os.path.join(root, "role_memberships.parquet"))
    edges = {tuple(r) for r in security.role_edges(roles).collect()}
    expected = brute_paths(edges)
    got = [tuple(r) for r in catalog.role_closure(spark, root).collect()]
    assert len(got) == len(set(got))

    def fold(name):
        return name.strip(" ").upper()

    folded = {(i, d, fold(m), fold(r), n, " > ".join(map(fold, c.split(" > ")))) for i, d, m, r, n, c in got}
    assert len(folded) == len(got) and folded == expected
    stored = roles.select("member_name").union(roles.select("role_name")).distinct().collect()
    assert {name for r in got for name in r[5].split(" > ")} <= {r[0] for r in stored}


def test_percentiles_are_data_values_within_rank_tolerance(spark, sf_dir):
    bh = spark.read.parquet(os.path.join(sf_dir, "backup_history.parquet"))
    sets = backups.set_rows(bh, include_copy_only=True).withColumn(
        "s", (F.unix_micros(F.col("finish").cast("timestamp")) - F.unix_micros(F.col("start").cast("timestamp"))) / 1e6
    )
    groups = defaultdict(list)
    for r in sets.select("instance", "backup_type", "s").collect():
        groups[(r.instance, r.backup_type)].append(r.s)
    got = {(r.instance_name, r.backup_type): r for r in backup_plans.backup_duration_percentiles_approx(spark, sf_dir).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].backups == n
        for q, v in ((0.5, got[key].p50_seconds), (0.95, got[key].p95_seconds)):
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks, "percentile must be one of the durations"
            target = q * n
            assert min(abs(i + 1 - target) for i in ranks) <= max(1, 0.01 * n) + 1


def catalog_rows(spark):
    rows = [
        ("15.0.2000.5", "2019", "RTM", None, None, T0 - dt.timedelta(days=900), T0 + dt.timedelta(days=900)),
        ("15.0.4003.23", "2019", None, "CU1", None, T0 - dt.timedelta(days=800), None),
        ("15.0.4033.1", "2019", None, "CU2", None, T0 - dt.timedelta(days=700), None),
        ("15.0.4050.1", "2019", None, None, None, T0 - dt.timedelta(days=650), None),
        ("15.0.4100.1", "2019", "SP1", None, None, T0 - dt.timedelta(days=300), T0 + dt.timedelta(days=2000)),
        ("15.0.4200.1", "2019", None, "CU1", None, T0 - dt.timedelta(days=100), None),
        ("15.0.4300.1", "2019", None, "CU2", None, T0 - dt.timedelta(days=10), None),
        ("16.0.1000.6", "2022", "RTM", None, None, T0 - dt.timedelta(days=400), None),
    ]
    return spark.createDataFrame(rows, "build string, version_name string, service_pack string, cumulative_update string, "
                                       "kb_article string, released timestamp_ntz, supported_until timestamp_ntz")


def instance_rows(spark, versions):
    return spark.createDataFrame(
        [(inst, 5, "db", "g", v, T0) for inst, v in versions],
        "instance_name string, database_id int, database_name string, database_guid string, server_version string, captured_at timestamp_ntz",
    )


def test_backup_path_remap(spark):
    plan = spark.createDataFrame(
        [("S", "db", 1, "\\\\OLD\\share\\db_1.bak"), ("S", "db", 2, "D:\\local\\db_2.trn")],
        "instance_name string, database_name string, backup_set_id long, physical_device_name string",
    )
    got = [tuple(r) for r in backups.remap_backup_paths(plan, "\\\\new\\x\\", "\\\\old\\share\\", "_copy").orderBy("backup_set_id").collect()]
    assert got[0][4:] == ("db_copy", "\\\\new\\x\\db_1.bak")
    assert got[1][4:] == ("db_copy", "D:\\local\\db_2.trn")


def test_backup_status_keeps_servers_apart(spark):
    # Two made-up instances with the same database name: backups of one never count for the other.
    dbs = spark.createDataFrame(
        [("SRV1", 5, "app", "g1", "FULL", T0, T0), ("SRV2", 5, "app", "g2", "SIMPLE", T0, T0)],
        "instance_name string, database_id int, database_name string, database_guid string, recovery_model_desc string, "
        "create_date timestamp_ntz, captured_at timestamp_ntz",
    )
    bh = spark.createDataFrame(
        [("srv1 ", "app", "D", dt.datetime(2026, 12, 31, 23, 0)), ("SRV1", "app", "L", dt.datetime(2026, 12, 31, 23, 30))],
        "instance_name string, database_name string, backup_type string, backup_finish timestamp_ntz",
    )
    got = {r.instance_name: r.status for r in backups.backup_status(dbs, bh).collect()}
    assert got == {"SRV1": "OK", "SRV2": "No full or diff backup in the last day"}


def test_partition_alignment(spark):
    from fleetpulse.operators.disks import partition_alignment

    parts = spark.createDataFrame(
        [("srv1 ", "Disk #0, Partition #0", 1 << 30, "GPT: Basic Data", 1024 * 1024, 100, True, 512),
         ("SRV1", "Disk #1, Partition #0", 1 << 30, "Logical Disk Manager", 32256, 100, False, 512)],
        "machine_name string, name string, size_bytes long, partition_type string, starting_offset long, "
        "number_of_blocks long, boot_partition boolean, block_size long")
    rows = partition_alignment(parts).collect()
    assert len(rows) == 10
    aligned = {(r.name, r.testing_stripe_size_kb): r.is_best_practice for r in rows}
    assert all(v for (n, _), v in aligned.items() if n.startswith("Disk #0"))
    assert not any(v for (n, _), v in aligned.items() if n.startswith("Disk #1"))
    first = [r for r in rows if r.name.startswith("Disk #0")][0]
    assert first.is_offset_best_practice and first.machine_name == "SRV1" and first.partition_size_mb == 1024
    second = [r for r in rows if r.name.startswith("Disk #1")][0]
    assert second.is_dynamic_disk and not second.is_offset_best_practice and second.starting_offset_kb == 31.5


def test_restore_chains_read_the_history_once(spark, sf_dir):
    # the raw history is read while the per-set table is written; the plans read only that copy
    for job in (backup_plans.restore_plan, backup_plans.last_backup_chain, backup_plans.lsn_chain_validation,
                backup_plans.backup_path_remap):
        plan = job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
        assert "backup_history.parquet" not in plan
        assert "FileScan parquet" in plan


def test_latest_backups_push_the_window_to_the_scan(spark, sf_dir):
    plan = backup_plans.latest_backups(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    # the printed plan shortens the filter list; the lower bound is printed first
    assert "PushedFilters: [IsNotNull(backup_start), GreaterThanOrEqual(backup_start" in plan
    assert "LeftSemi" in plan


def test_error_records_do_not_join_lines_with_themselves(spark, sf_dir):
    plan = logs.error_records(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("errorlog_lines.parquet") <= 2
