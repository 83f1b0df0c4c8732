"""Event flattening, routing and the remote-login feed."""

import datetime as dt
import json
import os
import tempfile

from fleetpulse.streaming import events

T = dt.datetime(2026, 12, 1, 8, 0, 0)


def test_flatten_fields_override_actions(spark):
    # Made-up event records for the test.
    df = spark.createDataFrame(
        [("srv ", "sql_batch_completed", T, {"duration": "10", "statement": "select 1"}, {"duration": "99", "client_hostname": "app01"}),
         ("SRV", "error_reported", T, None, {"username": "x"})],
        events.EVENT_SCHEMA)
    got = {r.name: r for r in events.flatten_events(df, ["duration", "client_hostname", "username"]).collect()}
    b = got["sql_batch_completed"]
    assert (b.instance_name, b.duration, b.client_hostname, b.username) == ("SRV", "10", "app01", None)
    assert b.names == ["client_hostname", "duration", "statement"]
    assert got["error_reported"].username == "x" and got["error_reported"].names == ["username"]


def test_stream_and_route_events_to_table(spark):
    src = tempfile.mkdtemp(prefix="fleetpulse-events-")
    rows = [{"instance_name": "S", "name": "login", "timestamp": "2026-12-01T08:00:00", "fields": {"user": f"u{i}"}, "actions": {}}
            for i in range(5)]
    rows.append({"instance_name": "S", "name": "logout", "timestamp": "2026-12-01T08:01:00", "fields": {"user": "u9"}, "actions": {}})
    with open(os.path.join(src, "part-0.json"), "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in rows))
    work = tempfile.mkdtemp(prefix="fleetpulse-route-")
    stream = events.stream_events(spark, src, ["user"])
    q = events.route_events(stream, os.path.join(work, "t"), os.path.join(work, "c"), events=["login"],
                            columns=["instance_name", "timestamp", "user"], predicate="user <> 'u3'",
                            trigger={"availableNow": True})
    q.awaitTermination()
    got = sorted(r.user for r in spark.read.parquet(os.path.join(work, "t")).collect())
    assert got == ["u0", "u1", "u2", "u4"]


def test_remote_logins_filter(spark):
    sessions = spark.createDataFrame(
        [("SRV1\\A", T, "app", "APP01", "AppClient", "sales", False, T),
         ("SRV1\\A", T, "app", "srv1", "AppClient", "sales", False, T),
         ("SRV1\\A", T, "app", None, "AppClient", "sales", False, T),
         ("SRV1\\A", T, "dba", "DESK7", "Microsoft SQL Server Management Studio - Query", "sales", False, T),
         ("SRV1\\A", T, "app", "APP02", "AppClient", "msdb", False, T)],
        "instance_name string, login_time timestamp_ntz, login_name string, host_name string, program_name string, "
        "database_name string, is_system boolean, captured_at timestamp_ntz")
    assert [r.host_name for r in events.remote_logins(sessions).collect()] == ["APP01"]


def test_stream_logins_appends_and_resumes(spark, tmp_path):
    import datetime as dt

    from fleetpulse.streaming.events import SESSION_SCHEMA, stream_logins

    t = dt.datetime(2026, 12, 1, 9, 0, 0)
    src, table, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = spark.createDataFrame(
        [("SRV\\A", t, "alice", "LAPTOP1", "app", "sales", False, t),
         ("SRV\\A", t, "sa", "SRV", "app", "sales", False, t),
         ("SRV\\A", t, "bob", "LAPTOP2", "app", "master", False, t)], SESSION_SCHEMA)
    first.write.mode("errorifexists").parquet(src + "/batch=1")
    stream_logins(spark, src, table, ckpt).awaitTermination()
    assert [r.login_name for r in spark.read.parquet(table).collect()] == ["alice"]
    second = spark.createDataFrame([("SRV\\A", t, "carol", "LAPTOP3", "app", "hr", False, t)], SESSION_SCHEMA)
    second.write.parquet(src + "/batch=2")
    stream_logins(spark, src, table, ckpt).awaitTermination()
    assert sorted(r.login_name for r in spark.read.parquet(table).collect()) == ["alice", "carol"]
