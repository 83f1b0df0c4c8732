"""Error-log jobs against plain-Python statements of the same rules."""

import os
import re
from collections import Counter, defaultdict

import pandas as pd
import pyarrow.parquet as pq
import pytest

from fleetpulse.functions import like_regex, matches
from fleetpulse.functions.like import anchored
from fleetpulse.plans import logs as plans
from tests.like_plain import like

LIKE_CASES = [
    ("%100[%] complete%", "Backup 100% complete", True),
    ("%100[%] complete%", "Backup 1000 complete", False),
    ("%[Cc]lient: 10.%", "x CLIENT: 10.1.2.3", True),
    ("%[Cc]lient: 10.%", "x client: 1001", False),
    ("%[^a-z]trace started%", "1trace started", True),
    ("%[^a-z]trace started%", "xtrace started", False),
    ("%C:\\Temp\\%", "wrote c:\\temp\\x.trc", True),
    ("% ", "anything at all", True),
    ("abc", "ABC   ", True),
    ("abc ", "abc", True),
    ("a[bc", "a[bc", True),
    ("a_c", "a\nc", True),
    ("50[_]x", "50_x", True),
    ("50[_]x", "50ax", False),
    ("%(%)%", "f(x)", True),
    ("%$.^%", "cost $.^ here", True),
    ("%ÉCHEC%", "connexion échec totale", True),
    ("Login%", "\u00a0Login failed", False),
]


@pytest.mark.parametrize("pattern,text,expected", LIKE_CASES)
def test_plain_like_cases(pattern, text, expected):
    assert like(text, pattern) is expected


def test_spark_like_matches_plain_statement(spark):
    df = spark.createDataFrame([(p, t) for p, t, _ in LIKE_CASES], "p string, t string")
    got = df.select(matches("t", anchored(like_regex("p"))).alias("m")).collect()
    assert [r.m for r in got] == [e for _, _, e in LIKE_CASES]


def _pdf(spark, root, name):
    return spark.read.parquet(os.path.join(root, f"{name}.parquet")).toPandas()


def _fold(s):
    return None if s is None else s.strip().upper()


def _distinct_lines(lines: pd.DataFrame) -> pd.DataFrame:
    lines = lines.assign(instance=[_fold(x) for x in lines.instance_name])
    return lines.drop_duplicates(subset=["instance", "log_file", "line_no", "log_date", "text"])


def _enabled_rules(rules: pd.DataFrame) -> dict[str, set[str]]:
    out: dict[str, set[str]] = {}
    for r in rules.itertuples():
        if r.text_status == 1 and r.pattern is not None:
            out.setdefault(_fold(r.instance_name), set()).add(r.pattern)
    return out


@pytest.mark.parametrize("root_fixture", ["sf_dir", "odd_dir"])
def test_ignore_pattern_hits_brute_force(spark, request, root_fixture):
    root = request.getfixturevalue(root_fixture)
    lines = _distinct_lines(_pdf(spark, root, "errorlog_lines"))
    rules = _enabled_rules(_pdf(spark, root, "log_ignore_patterns"))
    expected = Counter()
    for inst, pats in rules.items():
        texts = [t for t in lines.loc[lines.instance == inst, "text"] if t is not None]
        for p in pats:
            expected[(inst, p)] = sum(like(t, p) for t in texts)
    got = {(r.instance_name, r.pattern): r.matched_lines for r in plans.ignore_pattern_hits(spark, root).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("root_fixture", ["sf_dir", "odd_dir"])
def test_filtered_log_brute_force(spark, request, root_fixture):
    root = request.getfixturevalue(root_fixture)
    lines = _distinct_lines(_pdf(spark, root, "errorlog_lines"))
    rules = _enabled_rules(_pdf(spark, root, "log_ignore_patterns"))
    reg = _pdf(spark, root, "server_registry")
    active = reg[(reg.sql_access == 1) & (reg.active_status == 1) & (reg.is_enabled == True)]
    env = {}
    for r in active.sort_values("server_id").itertuples():
        env.setdefault(_fold(r.instance_name), r.environment)
    expected = Counter()
    for r in lines.itertuples():
        if r.instance not in env or r.text is None or r.text.rstrip(" ") == "":
            continue
        if any(like(r.text, p) for p in rules.get(r.instance, ())):
            continue
        expected[(env[r.instance], r.instance, r.log_date, r.process_info, r.text, r.line_no, r.log_file)] += 1
    got = Counter(tuple(r) for r in plans.filtered_log(spark, root).collect())
    assert got == expected


def test_filtered_log_plan_broadcasts_rules_and_keeps_lines_local(spark, sf_dir):
    plan = plans.filtered_log(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def plain_message(text):
    words = re.sub("'[^']*'", "'?'", text)
    words = [w for w in re.split("[ \\t\\n\\r\\v\\f\u00a0]", words) if w]
    out = []
    for i, w in enumerate(words):
        if re.search("[0-9]", w) and not (i == 1 and words[0] == "Error:"):
            w = "#"
        if w != "#" or out[-1:] != ["#"]:
            out.append(w)
    return " ".join(out)


def test_recurring_messages_match_plain_version(spark, odd_dir):
    rules, active = defaultdict(set), set()
    for r in pq.read_table(os.path.join(odd_dir, "log_ignore_patterns.parquet")).to_pylist():
        if r["text_status"] == 1:
            rules[r["instance_name"].strip(" ").upper()].add(r["pattern"])
    for r in pq.read_table(os.path.join(odd_dir, "server_registry.parquet")).to_pylist():
        if r["active_status"] == 1 and r["sql_access"] == 1 and r["is_enabled"]:
            active.add(r["instance_name"].strip(" ").upper())
    lines = {
        (r["instance_name"].strip(" ").upper(), r["log_file"], r["line_no"], r["log_date"], r["process_info"], r["text"])
        for r in pq.read_table(os.path.join(odd_dir, "errorlog_lines.parquet")).to_pylist()
    }
    groups = defaultdict(list)
    for line in lines:
        inst, text = line[0], line[5]
        if inst in active and text and plain_message(text) and not any(like(text, p) for p in rules[inst]):
            groups[plain_message(text)].append(line)
    expected = {
        (m, len(g), len({x[0] for x in g}), len({x[3].date() for x in g}), min(x[3] for x in g), max(x[3] for x in g)) for m, g in groups.items()
    }
    assert {tuple(r) for r in plans.recurring_log_messages(spark, odd_dir).collect()} == expected
