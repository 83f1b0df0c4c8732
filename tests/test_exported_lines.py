"""Maintenance commands and session events in exported text lines, against plain parsers."""

import datetime as dt
import json
import re

import pytest

from fleetpulse.operators.maintenance_log import PART, maintenance_commands
from fleetpulse.plans import logs

NAME = r"\[((?:[^\]]|\]\])*)\]"
NAMES = ["database_name", "username", "client_hostname", "duration", "cpu_time", "error_number", "batch_text", "statement"]


def plain_commands(lines):
    """Blocks parsed one after the other."""
    found, files = [], {}
    for instance, log, no, text in lines:
        files.setdefault((instance, log), []).append((no, text))
    for key, rows in files.items():
        database, block = None, []
        for no, text in [*sorted(rows), (None, "")]:
            if text.strip():
                block.append((no, text.strip()))
                continue
            pairs, errors = {}, []
            for _, line in block:
                head, colon, value = line.partition(": ")
                if colon and len(head) <= 20:
                    pairs.setdefault(head.lower(), value)
                    last = value if head.lower() == "database" else None
                    if last:
                        pairs["last database"] = last
                else:
                    errors.append(line)
            command = re.sub(r"^SET LOCK_TIMEOUT \d+; ", "", pairs.get("command", ""))
            index = re.match(rf"ALTER INDEX {NAME} ON {NAME}\.{NAME}\.{NAME} (\w+)(?: PARTITION = (\d+))?", command)
            statistics = re.match(rf"UPDATE STATISTICS {NAME}\.{NAME}\.{NAME} {NAME}", command)
            if index or statistics:
                g = [x and x.replace("]]", "]") for x in (index or statistics).groups()]
                i, sch, tab, st, act, part = (g[0], g[2], g[3], None, g[4], g[5]) if index else (None, g[1], g[2], g[3], None, None)
                span = re.fullmatch(r"(?:(\d+)\.)?(\d+):(\d+):(\d+)", pairs.get("duration", ""))
                seconds = sum(int(x or 0) * u for x, u in zip(span.groups(), (86400, 3600, 60, 1))) if span else None
                pages, split = (re.search(p, pairs.get("comment", "")) for p in (r"PageCount: (\d+)", r"Fragmentation: ([\d.]+)"))
                start = dt.datetime.fromisoformat(pairs["date and time"]) if "date and time" in pairs else None
                found.append((
                    *key, block[0][0], database, sch, tab, i, st, act, part and int(part), start, seconds, pairs.get("outcome"),
                    pages and int(pages[1]), split and float(split[1]), "\n".join(errors) or None,
                ))
            if "last database" in pairs:
                database = re.fullmatch(NAME, pairs["last database"])[1].replace("]]", "]")
            block = []
    return found


def by_text(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("root_fixture", ["sf_dir", "odd_dir"])
def test_maintenance_commands_match_plain_parser(spark, request, root_fixture):
    root = request.getfixturevalue(root_fixture)
    lines = spark.read.parquet(f"{root}/exported_lines.parquet").select("instance_name", "log_name", "line_no", "text").collect()
    got = logs.maintenance_log_commands(spark, root).collect()
    assert by_text(map(tuple, got)) == by_text(plain_commands(lines)) and got


def test_maintenance_blocks_across_parts_of_a_log(spark):
    # Made up for the test: a log longer than one part, with names that hold brackets, dots and colons.
    text = ["Database: [a]]b: c.d]", "", *["filler"] * (PART - 5), ""]
    text += ["Command: ALTER INDEX [i]].x] ON [a]]b: c.d].[s s].[t: ]]] REBUILD PARTITION = 7 WITH (X = ON)", "DURATION: 2.01:02:03",
             "Msg 1: a text that is longer than any key: yes", "no colon", "Duration: bad", "   ",
             "command: UPDATE STATISTICS [x].[y].[z] [w]", "Duration: soon", "Date and time: never"]
    rows = [("H", "log", n + 1, t) for n, t in enumerate(text)]
    got = maintenance_commands(spark.createDataFrame(rows, "instance_name string, log_name string, line_no long, text string")).collect()
    first, second = sorted(got, key=lambda r: r.line_no)
    assert (first.database_name, first.index_name, first.schema_name, first.table_name) == ("a]b: c.d", "i].x", "s s", "t: ]")
    assert (first.action, first.partition_number, first.duration_seconds, first.line_no) == ("REBUILD", 7, 176523, PART - 1)
    assert first.error_text == "no colon"
    assert (second.statistics_name, second.duration_seconds, second.start_time, second.error_text) == ("w", None, None, None)


def plain_events(lines):
    found = set()
    for instance, text in lines:
        try:
            event = json.loads(text)
        except ValueError:
            continue
        if not isinstance(event, dict) or type(event.get("event_id")) is not int:
            continue
        values = {}
        for entries in (event.get("actions"), event.get("fields")):
            values |= {e["name"]: e["value"] for e in entries or []}
        time = dt.datetime.fromisoformat(event["timestamp"])
        found.add((event["event_id"], instance.strip().upper(), event["name"], time, *[values.get(n) for n in NAMES]))
    return found
