"""CPU ring buffer, plan XML attributes and deprecated features on made-up captures."""

import datetime as dt

from fleetpulse.operators import diagnostics

T = dt.datetime(2026, 12, 1, 12, 0, 0)


def record(rid, idle, sql):
    return (f"<Record id=\"{rid}\" type=\"RING_BUFFER_SCHEDULER_MONITOR\"><SchedulerMonitorEvent><SystemHealth>"
            f"<ProcessUtilization>{sql}</ProcessUtilization><SystemIdle>{idle}</SystemIdle></SystemHealth>"
            f"</SchedulerMonitorEvent></Record>")


def test_cpu_history(spark):
    rows = spark.createDataFrame(
        [("SRV\\A", T, 10_000_000, 10_000_000 - 60_500, record(1, 80, 15)),
         ("SRV\\A", T, 10_000_000, 10_000_000 - 7_200_000, record(2, 10, 85))],
        "instance_name string, captured_at timestamp_ntz, ms_ticks long, timestamp long, record string")
    got = diagnostics.cpu_history(rows).collect()
    assert len(got) == 1
    (r,) = got
    assert (r.record_id, r.system_idle, r.sql_process_utilization, r.other_process_utilization) == (1, 80, 15, 5)
    assert r.event_time == T - dt.timedelta(seconds=61)
    assert diagnostics.cpu_history(rows, minutes=180).count() == 2


PLAN = ("<ShowPlanXML xmlns=\"http://schemas.microsoft.com/sqlserver/2004/07/showplan\" Version=\"1.5\"><BatchSequence><Batch>"
        "<Statements><StmtSimple StatementText=\"select 1\" StatementId=\"1\" StatementCompId=\"1\" StatementType=\"SELECT\" "
        "StatementSubTreeCost=\"0.0032\" StatementEstRows=\"1\" QueryHash=\"0xAB\" QueryPlanHash=\"0xCD\">"
        "<QueryPlan><Warnings><PlanAffectingConvert ConvertIssue=\"Seek Plan\" Expression=\"CONVERT(int,[x])\"/>"
        "</Warnings></QueryPlan></StmtSimple></Statements></Batch></BatchSequence></ShowPlanXML>")


def test_plan_attributes(spark):
    plans = spark.createDataFrame(
        [("SRV\\A", "sales", "p", 1, b"\x01\xab", b"\x0f", T, T, PLAN, PLAN),
         ("SRV\\A", "hr", None, 1, b"\x02", b"\x03", T - dt.timedelta(days=3), T, None, None)],
        "instance_name string, database_name string, object_name string, query_position int, sql_handle binary, "
        "plan_handle binary, creation_time timestamp_ntz, last_execution_time timestamp_ntz, statement_plan string, batch_plan string")
    got = {r.database_name: r for r in diagnostics.plan_attributes(plans).collect()}
    s = got["sales"]
    assert (s.sql_handle, s.plan_handle, s.statement_type, s.statement_sub_tree_cost) == ("0x01AB", "0x0F", "SELECT", "0.0032")
    assert s.query_hash == "0xAB" and s.plan_affecting_converts == ["CONVERT(int,[x])"]
    assert got["hr"].statement_type is None
    assert [r.database_name for r in diagnostics.plan_attributes(plans, exclude_empty=True).collect()] == ["sales"]
    assert [r.database_name for r in diagnostics.plan_attributes(plans, since_creation=T - dt.timedelta(days=1)).collect()] == ["sales"]


def test_deprecated_features_and_usage(spark):
    counters = spark.createDataFrame(
        [("SRV\\A", "SQLServer:Deprecated Features", "Usage", "sp_dboption          ", 3),
         ("SRV\\A", "SQLServer:Deprecated Features", "Usage", "Text/ntext/image", 0),
         ("SRV\\A", "SQLServer:Buffer Manager", "Page life expectancy", "", 300),
         ("SRV\\B", "SQLServer:Deprecated Features", "Usage", "sp_dboption", 0)],
        "instance_name string, object_name string, counter_name string, instance_label string, cntr_value long")
    used = diagnostics.deprecated_features(counters).collect()
    assert [(r.instance_name, r.deprecated_feature, r.usage_count) for r in used] == [("SRV\\A", "sp_dboption", 3)]
    modules = spark.createDataFrame(
        [("SRV\\A", "db", 1, "p_old", "P", "SQL_STORED_PROCEDURE", False, "EXEC SP_DBOPTION 'db'; select cast(x as TEXT/NTEXT/IMAGE)"),
         ("SRV\\A", "db", 2, "p_new", "P", "SQL_STORED_PROCEDURE", False, "select 1"),
         ("SRV\\A", "db", 3, "v_old", "V", "VIEW", False, "sp_dboption"),
         ("SRV\\A", "db", 4, "sys_p", "P", "SQL_STORED_PROCEDURE", True, "sp_dboption"),
         ("SRV\\B", "db", 5, "p_b", "P", "SQL_STORED_PROCEDURE", False, "sp_dboption")],
        "instance_name string, database_name string, object_id int, name string, type string, type_desc string, "
        "is_ms_shipped boolean, definition string")
    got = sorted((r.instance_name, r.name, r.deprecated_feature) for r in diagnostics.deprecated_usage(modules, counters).collect())
    assert got == [("SRV\\A", "p_old", "Text/ntext/image"), ("SRV\\A", "p_old", "sp_dboption"), ("SRV\\B", "p_b", "sp_dboption")]
