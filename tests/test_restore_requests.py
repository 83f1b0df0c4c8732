"""Checks before a restore against a plain planner that takes one request at a time."""

from collections import defaultdict

import pytest

from fleetpulse.plans import backups


def fold(text):
    return text.strip().upper()


def path(text):
    return text.rstrip(" ").upper()


def latest(rows):
    last = defaultdict(lambda: rows[0].captured_at)
    for r in rows:
        last[fold(r.instance_name)] = max(last[fold(r.instance_name)], r.captured_at)
    return [r for r in rows if r.captured_at == last[fold(r.instance_name)]]


@pytest.mark.parametrize("root_fixture", ["sf_dir", "odd_dir"])
def test_restore_preflight_matches_plain_planner(spark, request, root_fixture):
    root = request.getfixturevalue(root_fixture)
    tables = {t: spark.read.parquet(f"{root}/{t}.parquet").collect() for t in ("restore_requests", "backup_history", "database_catalog", "file_stats")}
    grouped, sets = defaultdict(list), defaultdict(list)
    for r in tables["backup_history"]:
        if not r.is_copy_only:
            grouped[r.backup_set_id].append(r)
    for key, rows in grouped.items():
        sets[fold(min(r.instance_name for r in rows)), min(r.database_name for r in rows)].append({
            "id": key, "type": min(r.backup_type for r in rows), "start": min(r.backup_start for r in rows), "finish": max(r.backup_finish for r in rows),
            "first": min(r.first_lsn for r in rows), "last": max(r.last_lsn for r in rows), "checkpoint": max(r.checkpoint_lsn for r in rows),
            "base": max((r.database_backup_lsn for r in rows if r.database_backup_lsn is not None), default=None),
            "files": {(path(r.physical_device_name), r.device_type) for r in rows},
        })
    catalog = {(fold(r.instance_name), r.database_name) for r in latest(tables["database_catalog"])}
    files = defaultdict(set)
    for r in latest(tables["file_stats"]):
        files[fold(r.instance_name), r.database_name].add(path(r.physical_name))
    want = {}
    for r in tables["restore_requests"]:
        if r.last_restore_type is not None:
            continue
        errors, own = set(), sets[fold(r.source_instance), r.source_database]
        target = r.restore_time or max((s["finish"] for s in own), default=None)
        fulls = [s for s in own if s["type"] == "D" and s["start"] <= target]
        if not fulls:
            errors.add("no_full")
        else:
            full = max(fulls, key=lambda s: (s["last"], s["id"]))
            diffs = [s for s in own if s["type"] == "I" and s["start"] <= target and s["base"] == full["checkpoint"]]
            plan = [full, *sorted(diffs, key=lambda s: (s["last"], s["id"]))[-1:]]
            for s in sorted((s for s in own if s["type"] == "L" and s["first"] != s["last"] and s["last"] > plan[-1]["last"]), key=lambda s: s["last"]):
                before = plan[-1]
                if s["first"] != before["last"] if before["type"] == "L" else s["first"] > before["last"]:
                    errors.add("broken_chain")
                plan.append(s)
                if s["finish"] >= target:
                    break
            readable = {path(f) for f in r.target_files or []}
            if any(f not in readable and device != 7 for s in plan for f, device in s["files"]):
                errors.add("backup_missing")
        place = fold(r.target_instance), r.target_database
        if place in catalog and not r.with_replace:
            errors.add("database_exists")
        if files[fold(r.source_instance), r.source_database] & {path(f) for f in r.target_files or []} - files[place]:
            errors.add("file_taken")
        want[r.request_id] = (place[0], r.target_database, not errors, sorted(errors))
    got = backups.restore_preflight(spark, root).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(want)
    assert len({e for w in want.values() for e in w[3]}) >= 3
