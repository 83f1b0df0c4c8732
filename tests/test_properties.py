"""Properties that must hold whatever the data: monotone filters, broken chains, partitioning."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import backups

T0 = dt.datetime(2026, 12, 1)


def _t(spark, root, name):
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def _d(v):
    return None if v is None else Decimal(v)


def _history(spark, rows):
    return spark.createDataFrame(
        [(sid, sid, 1, "SRV", "db", "g", kind, start, start + dt.timedelta(minutes=5), 100, None,
          _d(first), _d(last), _d(ckpt), _d(base), False, "f", 2, f"d:\\b\\{sid}.bak", start)
         for sid, kind, start, first, last, ckpt, base in rows],
        "backup_set_id long, media_set_id long, family_sequence_number int, instance_name string, database_name string, "
        "database_guid string, backup_type string, backup_start timestamp_ntz, backup_finish timestamp_ntz, backup_size long, "
        "compressed_size long, first_lsn decimal(25,0), last_lsn decimal(25,0), checkpoint_lsn decimal(25,0), "
        "database_backup_lsn decimal(25,0), is_copy_only boolean, fork_guid string, device_type int, "
        "physical_device_name string, captured_at timestamp_ntz")


CHAIN = [
    (1, "D", T0, 100, 200, 150, None),
    (2, "L", T0 + dt.timedelta(hours=1), 150, 300, 150, 150),
    (3, "L", T0 + dt.timedelta(hours=2), 300, 400, 150, 150),
    (4, "L", T0 + dt.timedelta(hours=3), 400, 500, 150, 150),
]


def test_complete_chain_is_valid_and_removing_a_middle_log_breaks_it(spark):
    ok = backups.validate_lsn_chain(backups.last_backup_chain(_history(spark, CHAIN))).collect()
    assert [(r.valid, r.logs, r.gap_after_set_id) for r in ok] == [(True, 3, None)]
    broken = [r for r in CHAIN if r[0] != 3]
    bad = backups.validate_lsn_chain(backups.last_backup_chain(_history(spark, broken))).collect()
    assert [(r.valid, r.logs, r.gap_after_set_id) for r in bad] == [(False, 2, 2)]


def test_logs_that_leave_a_gap_are_invalid(spark):
    rows = [(1, "D", T0, 5, 10, 10, None), (2, "L", T0 + dt.timedelta(hours=1), 10, 20, 10, 10),
            (3, "L", T0 + dt.timedelta(hours=2), 21, 30, 10, 10)]
    got = backups.validate_lsn_chain(backups.last_backup_chain(_history(spark, rows))).collect()
    assert [(r.valid, r.gap_after_set_id) for r in got] == [(False, 2)]


def test_restore_plan_stops_at_first_log_past_target(spark):
    plan = backups.restore_plan(_history(spark, CHAIN), restore_time=T0 + dt.timedelta(hours=1, minutes=2))
    assert [r.backup_set_id for r in plan.orderBy("step").collect()] == [1, 2]
    plan = backups.restore_plan(_history(spark, CHAIN), ignore_logs=True)
    assert [r.backup_set_id for r in plan.collect()] == [1]


@pytest.mark.parametrize("op,table", [
    (lambda df: backups.latest_backups(df), "backup_history"),
    (lambda df: backups.backup_sets(df), "backup_history"),
])
def test_repartitioning_changes_nothing(spark, sf_dir, op, table):
    df = _t(spark, sf_dir, table)
    a = Counter(tuple(map(str, r)) for r in op(df).collect())
    b = Counter(tuple(map(str, r)) for r in op(df.repartition(13).sortWithinPartitions(F.rand(5))).collect())
    assert a == b
