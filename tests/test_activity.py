"""Sessions, busy threads, package runs and mail history on made-up captures."""

import datetime as dt

from fleetpulse.operators import activity

T = dt.datetime(2026, 12, 1, 12, 0, 0)
SESSIONS = ("instance_name string, captured_at timestamp_ntz, session_id int, login_name string, host_name string, "
            "program_name string, database_name string, status string, login_time timestamp_ntz, "
            "last_request_start_time timestamp_ntz, last_request_end_time timestamp_ntz, client_net_address string, "
            "last_query string")


def session(sid, login, host="h1", db="sales", idle_min=5):
    end = T - dt.timedelta(minutes=idle_min, seconds=30)
    return ("SRV\\A", T, sid, login, host, "app", db, "sleeping", T - dt.timedelta(days=1), end, end, "10.0.0.1", "select 1")


def test_session_activity_filters_are_ored(spark):
    s = spark.createDataFrame([session(10, "sa"), session(51, "alice"), session(52, "bob", host="h2"),
                               session(53, "carol", db="hr")], SESSIONS)
    r = spark.createDataFrame([("SRV\\A", T, 53, "UPDATE", 51, "LCK_M_X", 900, "update t")],
                              "instance_name string, captured_at timestamp_ntz, session_id int, command string, "
                              "blocking_session_id int, wait_type string, wait_time long, statement_text string")
    w = spark.createDataFrame([("SRV\\A", T, 53, "LCK_M_X", 900, 51, "keylock"), ("SRV\\A", T, 53, "CXPACKET", 10, None, None)],
                              "instance_name string, captured_at timestamp_ntz, session_id int, wait_type string, "
                              "wait_duration_ms long, blocking_session_id int, resource_description string")
    t = spark.createDataFrame([("SRV\\A", T, 51, T - dt.timedelta(hours=1), 1000, 2000), ("SRV\\A", T, 51, T, 10, 20)],
                              "instance_name string, captured_at timestamp_ntz, session_id int, transaction_begin_time timestamp_ntz, "
                              "log_bytes_used long, log_bytes_reserved long")
    all_rows = {x.session_id: x for x in activity.session_activity(s, r, w, t).collect()}
    assert set(all_rows) == {10, 51, 52, 53}
    assert all_rows[53].task_wait_type == "LCK_M_X" and all_rows[53].blocking_spid == 51
    # ended 11:54:30, captured 12:00:00: six minute boundaries crossed
    assert all_rows[51].log_bytes_used == 1010 and all_rows[51].minutes_asleep == 6
    got = {x.session_id for x in activity.session_activity(s, r, w, t, logins=["bob"], spids=[51]).collect()}
    assert got == {51, 52, 53}
    got = {x.session_id for x in activity.session_activity(s, r, w, t, databases=["sales"], no_system=True, exclude_spids=[52]).collect()}
    assert got == {51}


def test_thread_cpu_attributes_threads(spark):
    threads = spark.createDataFrame(
        [("SRV\\A", T, "sqlservr/12", 400, 7001, 55.0, 2, 0), ("SRV\\A", T, "sqlservr/13", 400, 7002, 5.0, 5, 15),
         ("SRV\\A", T, "explorer/1", 99, 7003, 90.0, 2, 0)],
        "instance_name string, captured_at timestamp_ntz, name string, id_process int, id_thread int, "
        "percent_processor_time double, thread_state int, thread_wait_reason int")
    ts = spark.createDataFrame([("SRV\\A", T, 7001, 51)], "instance_name string, captured_at timestamp_ntz, kpid int, spid int")
    s = spark.createDataFrame([("SRV\\A", T, 51, "alice", "h", "p", "sales", "exec big_proc")],
                              "instance_name string, captured_at timestamp_ntz, session_id int, login_name string, host_name string, "
                              "program_name string, database_name string, last_query string")
    got = {x.id_thread: x for x in activity.thread_cpu(threads, ts, s, threshold=10).collect()}
    assert set(got) == {7001}
    assert got[7001].query == "exec big_proc" and got[7001].thread_state_value.startswith("Running")
    assert {x.thread_wait_reason_value for x in activity.thread_cpu(threads, ts, s).collect()} == {"Executive", "EventPairLow"}


def test_package_runs_decode_and_filter(spark):
    ex = spark.createDataFrame(
        [("SRV\\A", 1, "etl", "load", "a.dtsx", 10, "envs", "prod", 7, T, T + dt.timedelta(minutes=2)),
         ("SRV\\A", 2, "etl", "load", "b.dtsx", 10, None, None, 4, T, T + dt.timedelta(seconds=5)),
         ("SRV\\A", 3, "etl", "other", "c.dtsx", 11, None, "dev", 2, T, None)],
        "instance_name string, execution_id long, folder_name string, project_name string, package_name string, "
        "project_lsn long, environment_folder_name string, environment_name string, status int, "
        "start_time timestamp_ntz, end_time timestamp_ntz")
    params = spark.createDataFrame([("SRV\\A", 1, "LOGGING_LEVEL", "3"), ("SRV\\A", 1, "OTHER", "x")],
                                   "instance_name string, execution_id long, parameter_name string, parameter_value string")
    got = {x.execution_id: x for x in activity.package_runs(ex, params).collect()}
    assert got[1].status_code == "Succeeded" and got[1].elapsed_seconds == 120 and got[1].logging_level == 3
    assert got[1].environment == "envs\\prod" and got[2].environment == "" and got[3].environment == "\\dev"
    assert got[3].elapsed_seconds is None
    assert [x.execution_id for x in activity.package_runs(ex, params, statuses=["Failed"]).collect()] == [2]
    assert {x.execution_id for x in activity.package_runs(ex, params, projects=["load"]).collect()} == {1, 2}


def test_mail_history_with_log_events(spark):
    # made-up mail rows for the test
    items = spark.createDataFrame(
        [("SRV\\A", 1, 9, "ops@example.com", None, None, "job failed", "body", T, "agent", "failed", None, T),
         ("SRV\\A", 2, 9, "ops@example.com", None, None, "job ok", "body", T - dt.timedelta(days=9), "agent", "sent", T, T)],
        "instance_name string, mailitem_id int, profile_id int, recipients string, copy_recipients string, "
        "blind_copy_recipients string, subject string, body string, send_request_date timestamp_ntz, "
        "send_request_user string, sent_status string, sent_date timestamp_ntz, last_mod_date timestamp_ntz")
    profiles = spark.createDataFrame([("SRV\\A", 9, "alerts")], "instance_name string, profile_id int, name string")
    log = spark.createDataFrame([("SRV\\A", 100, "error", T, "smtp refused", 1), ("SRV\\A", 101, "information", T, "started", None)],
                                "instance_name string, log_id int, event_type string, log_date timestamp_ntz, "
                                "description string, mailitem_id int")
    got = {x.mailitem_id: x for x in activity.mail_history(items, profiles, log).collect()}
    assert got[1].sent_status == "Failed" and got[1].profile == "alerts"
    assert [e.description for e in got[1].log_events] == ["smtp refused"] and got[2].log_events is None
    assert [x.mailitem_id for x in activity.mail_history(items, profiles, since=T - dt.timedelta(days=1)).collect()] == [1]
    assert [x.mailitem_id for x in activity.mail_history(items, profiles, statuses=["sent"]).collect()] == [2]
