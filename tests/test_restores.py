"""Restore history, restore preflight and replica roles on made-up captures."""

import datetime as dt
from decimal import Decimal

from fleetpulse.operators import replicas, restores
from fleetpulse.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 12, 1, 0, 0, 0)


def backup(set_id, media, device, kind="D", first=1, last=10, db="sales"):
    return (set_id, media, 1, "SRV\\A", db, "g", kind, T0, T0 + dt.timedelta(minutes=5), 100, 50, Decimal(first),
            Decimal(last), Decimal(first), Decimal(0), False, "f", 2, device, T0)


def test_restore_history_lists_and_last(spark):
    backups = spark.createDataFrame(
        [backup(1, 7, "B:\\b.bak"), backup(1, 7, "A:\\a.bak"), backup(2, 8, "L:\\l.trn", "L", 10, 20)],
        SCHEMAS["backup_history"])
    rs = spark.createDataFrame(
        [("srv\\a", 100, "sales", "dba", "D", T0, 1), ("SRV\\A", 101, "sales", "dba", "L", T0 + dt.timedelta(hours=1), 2),
         ("SRV\\A", 102, "other", "dba", "V", T0, 1), ("SRV\\A", 103, "sales", "dba", "X", T0, 99)],
        "instance_name string, restore_history_id int, destination_database_name string, user_name string, "
        "restore_type string, restore_date timestamp_ntz, backup_set_id long")
    files = spark.createDataFrame([("SRV\\A", 100, "D:\\s.mdf"), ("SRV\\A", 100, "C:\\s.ldf")],
                                  "instance_name string, restore_history_id int, destination_phys_name string")
    got = {(r.database_name, r.restore_type): r for r in restores.restore_history(rs, files, backups).collect()}
    assert set(got) == {("sales", "Database"), ("sales", "Log"), ("other", "Verifyonly")}
    full = got[("sales", "Database")]
    assert full.from_files == "A:\\a.bak, B:\\b.bak" and full.to_files == "C:\\s.ldf, D:\\s.mdf"
    assert got[("sales", "Log")].to_files == "" and got[("sales", "Log")].last_lsn == Decimal(20)
    latest = sorted((r.database_name, r.restore_type) for r in restores.restore_history(rs, files, backups, last=True).collect())
    # the highest restored set of "sales" (99) is not in the backup history, so "sales" has no latest row
    assert latest == [("other", "Verifyonly")]
    kept = rs.filter("backup_set_id != 99")
    latest = sorted((r.database_name, r.restore_type) for r in restores.restore_history(kept, files, backups, last=True).collect())
    assert latest == [("other", "Verifyonly"), ("sales", "Log")]
    assert restores.restore_history(rs, files, backups, exclude=["sales"]).count() == 1


def test_restore_preflight_counts_errors(spark):
    plan = spark.createDataFrame(
        [("DST\\B", "ok", "ok", 1, 1, "D", "X:\\ok_full.bak", 1, 10),
         ("DST\\B", "ok", "ok", 2, 2, "L", "X:\\ok_log.trn", 10, 20),
         ("DST\\B", "bad", "bad", 1, 3, "D", "X:\\missing.bak", 1, 10),
         ("DST\\B", "bad", "other_src", 2, 4, "L", "X:\\bad_log.trn", 15, 20)],
        "instance_name string, database_name string, original_database string, step int, backup_set_id long, "
        "backup_type string, physical_device_name string, first_lsn long, last_lsn long")
    dbs = spark.createDataFrame([("DST\\B", "bad")], "instance_name string, database_name string")
    reg = spark.createDataFrame([("DST\\B", "bad", "D:\\bad.mdf"), ("DST\\B", "third", "D:\\taken.mdf")],
                                "instance_name string, database_name string, physical_name string")
    seen = spark.createDataFrame(
        [("DST\\B", p) for p in ["x:\\ok_full.bak", "X:\\ok_log.trn", "X:\\bad_log.trn", "D:\\bad.mdf", "D:\\taken.mdf", "D:\\stray.mdf"]],
        "instance_name string, path string")
    writes = spark.createDataFrame(
        [("DST\\B", "ok", "D:\\ok.mdf"), ("DST\\B", "bad", "D:\\bad.mdf"), ("DST\\B", "bad", "D:\\taken.mdf"),
         ("DST\\B", "bad", "D:\\stray.mdf")],
        "instance_name string, database_name string, physical_name string")
    got = {r.database_name: r for r in restores.restore_preflight(plan, dbs, reg, seen, writes).collect()}
    assert got["ok"].is_verified and got["ok"].verification_errors == 0
    # two sources, exists, one unreadable backup, three taken paths, broken chain
    assert got["bad"].verification_errors == 7 and not got["bad"].is_verified
    replace = {r.database_name: r.verification_errors for r in restores.restore_preflight(plan, dbs, reg, seen, writes, with_replace=True).collect()}
    assert replace["bad"] == 5


def test_replica_roles_defaults(spark):
    groups = spark.createDataFrame([("SRV\\A", 1, "ag1", None), ("SRV\\A", 2, "ag2", "SRV\\B")],
                                   "instance_name string, group_id int, group_name string, primary_replica string")
    reps = spark.createDataFrame(
        [("SRV\\A", 1, 11, True, None, None), ("SRV\\A", 2, 21, True, 1, "PRIMARY"), ("SRV\\A", 2, 22, False, 2, "SECONDARY")],
        "instance_name string, group_id int, replica_id int, is_local boolean, role int, role_desc string")
    dbr = spark.createDataFrame(
        [("SRV\\A", 11, 1, "a", True, None, None), ("SRV\\A", 21, 2, "b", True, 2, False), ("SRV\\A", 22, 3, "c", True, 2, False)],
        "instance_name string, replica_id int, group_database_id int, database_name string, is_database_joined boolean, "
        "synchronization_state int, is_suspended boolean")
    got = {r.database_name: r for r in replicas.replica_roles(groups, reps, dbr).collect()}
    assert set(got) == {"a", "b"}
    assert (got["a"].local_replica_role, got["a"].ag_role, got["a"].primary_replica_server_name) == (3, "", "")
    assert (got["a"].synchronization_state, got["a"].is_suspended) == (0, False)
    assert (got["b"].availability_group_name, got["b"].ag_role, got["b"].primary_replica_server_name) == ("ag2", "PRIMARY", "SRV\\B")
