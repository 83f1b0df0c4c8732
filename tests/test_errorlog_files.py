"""Exported error logs read back as lines: exact round trips, continuation lines, both layouts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetpulse.sources.errorlog import export_error_log, read_error_log

LINES = "instance_name string, log_file string, line_no long, log_date timestamp_ntz, process_info string, text string"
T = dt.datetime(2026, 12, 1, 10, 0, 0, 123456)


def test_round_trip_keeps_order_text_and_blanks(spark, tmp_path):
    rows = [
        ("SRV\\INST", "ERRORLOG", 3, T, "spid51", "  leading and trailing blanks  "),
        ("SRV\\INST", "ERRORLOG", 7, T + dt.timedelta(seconds=1), "Logon", "Login failed for user 'x'. [CLIENT: 10.0.0.1]"),
        ("SRV\\INST", "ERRORLOG", 9, T + dt.timedelta(seconds=2), "averylongprocessname", "text after a long process"),
        ("SRV\\INST", "ERRORLOG", 11, T + dt.timedelta(seconds=3), "Server", ""),
        ("SRV\\INST", "ERRORLOG.1", 1, T, "Backup", "Log was backed up."),
        ("HOST", "ERRORLOG", 1, T, "spid7s", "Starting up database 'master'."),
    ]
    lines = spark.createDataFrame(rows, LINES)
    root = str(tmp_path / "logs")
    export_error_log(lines, root)
    back = read_error_log(spark, root)
    got = sorted((r.instance_name, r.log_file, r.line_no, r.log_date, r.process_info, r.text) for r in back.collect())
    want = []
    for (inst, log), group in sorted({(r[0], r[1]): None for r in rows}.items()):
        ordered = sorted((r for r in rows if (r[0], r[1]) == (inst, log)), key=lambda r: r[2])
        want += [(inst, log, i + 1, r[3], r[4], r[5]) for i, r in enumerate(ordered)]
    assert got == sorted(want)


def test_plain_layout_with_continuation_lines(spark, tmp_path):
    folder = tmp_path / "export" / "SRV$INST"
    folder.mkdir(parents=True)
    # a made-up exported log: a two-line entry and a line that starts the file without a time
    (folder / "ERRORLOG.2").write_text(
        "orphan line before any entry\n"
        "2026-12-01 10:00:00.12 spid51      Error: 18456, Severity: 14, State: 8.\n"
        "    continued detail of the error\n"
        "2026-12-01 10:00:01.50 Logon       Login failed for user 'sa'.\n"
    )
    got = {r.line_no: r for r in read_error_log(spark, str(tmp_path / "export")).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert got[1].log_date is None and got[1].text == "orphan line before any entry"
    assert got[3].log_date == dt.datetime(2026, 12, 1, 10, 0, 0, 120000) and got[3].process_info == "spid51"
    assert got[3].text == "    continued detail of the error"
    assert got[4].process_info == "Logon" and got[4].instance_name == "SRV\\INST" and got[4].log_file == "ERRORLOG.2"


def test_split_boundaries_carry_line_numbers_and_entries(spark, tmp_path):
    folder = tmp_path / "big" / "HOST"
    folder.mkdir(parents=True)
    body = []
    for i in range(3000):
        body.append(f"2026-12-01 10:{i // 60 % 60:02d}:{i % 60:02d}.00 spid{i % 90:<8d}entry {i}")
        body.append(f"  detail of entry {i}")
    (folder / "ERRORLOG").write_text("\n".join(body) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        assert spark.read.text(str(tmp_path / "big" / "HOST")).rdd.getNumPartitions() > 5
        back = read_error_log(spark, str(tmp_path / "big"))
        rows = back.orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.line_no for r in rows] == list(range(1, 6001))
    for r in rows[1::2]:
        i = (r.line_no - 2) // 2
        assert r.text == f"  detail of entry {i}" and r.process_info == f"spid{i % 90}"


def test_collected_logs_equal_those_in_folders_of_their_own(spark, tmp_path):
    text = F.element_at(F.array(*map(F.lit, ["a\tb", "two\nlines", "", "  x ", "end\r", "y\r\n\rz"])), (F.col("id") % 6 + 1).cast("int"))
    lines = spark.range(600).select(
        F.concat(F.lit("HOST\\I"), (F.col("id") % 40).cast("string")).alias("instance_name"), F.lit("ERRORLOG").alias("log_file"),
        F.col("id").alias("line_no"), F.lit(T).cast("timestamp_ntz").alias("log_date"), F.lit("spid7").alias("process_info"), text.alias("text"),
    )
    found = []
    for collected in (False, True):
        root = tmp_path / str(collected)
        export_error_log(lines, str(root), collected)
        found.append(sorted(map(repr, read_error_log(spark, str(root), collected).drop("captured_at").collect())))
    assert found[0] == found[1] and len(found[0]) > 600
    assert len(list((tmp_path / "True").rglob("part-*.txt"))) < 40
