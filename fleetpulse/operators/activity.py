"""What servers are doing: sessions with their waits and open transactions, busy threads,
ETL package runs and alert e-mail.

All inputs are captures stamped with ``instance_name`` (and ``captured_at`` for the live
views, so several captures can be kept side by side); column lists are in each function.  Every
join carries the instance and capture keys.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import boundary_diff, fold_name, ts_lit

# Highest session id the server reserves for its own tasks.
LAST_SYSTEM_SESSION = 50
# Windows thread states, by code.
THREAD_STATES = {
    0: "Initialized. It is recognized by the microkernel.",
    1: "Ready. It is prepared to run on the next available processor.",
    2: "Running. It is executing.",
    3: "Standby. It is about to run. Only one thread may be in this state at a time.",
    4: "Terminated. It is finished executing.",
    5: "Waiting. It is not ready for the processor. When ready, it will be rescheduled.",
    6: "Transition. The thread is waiting for resources other than the processor.",
    7: "Unknown. The thread state is unknown.",
}
# Windows thread wait reasons, by code.
THREAD_WAIT_REASONS = {
    0: "Executive", 1: "FreePage", 2: "PageIn", 3: "PoolAllocation", 4: "ExecutionDelay", 5: "FreePage", 6: "PageIn",
    7: "Executive", 8: "FreePage", 9: "PageIn", 10: "PoolAllocation", 11: "ExecutionDelay", 12: "FreePage",
    13: "PageIn", 14: "EventPairHigh", 15: "EventPairLow", 16: "LPCReceive", 17: "LPCReply", 18: "VirtualMemory",
    19: "PageOut", 20: "Unknown",
}
# Integration-services execution states, by code.
PACKAGE_STATUSES = {
    1: "Created", 2: "Running", 3: "Cancelled", 4: "Failed", 5: "Pending", 6: "Halted", 7: "Succeeded", 8: "Stopping",
    9: "Completed",
}
# Parameter of an execution that holds its logging level.
LOGGING_LEVEL_PARAMETER = "LOGGING_LEVEL"
# Mail item send states and their display names.
MAIL_STATUSES = {"unsent": "Unsent", "sent": "Sent", "failed": "Failed", "retrying": "Retrying"}


def _decode(col: str, mapping: dict) -> F.Column:
    out = F.lit(None).cast("string")
    for code, name in mapping.items():
        out = F.when(F.col(col) == F.lit(code), F.lit(name)).otherwise(out)
    return out


def session_activity(
    sessions: DataFrame,
    requests: DataFrame,
    waits: DataFrame | None = None,
    transactions: DataFrame | None = None,
    logins: list[str] | None = None,
    spids: list[int] | None = None,
    hosts: list[str] | None = None,
    programs: list[str] | None = None,
    databases: list[str] | None = None,
    exclude_spids: list[int] | None = None,
    no_system: bool = False,
) -> DataFrame:
    """Sessions of each capture with idle minutes, current request, wait, blocker and open transaction.

    ``sessions``: ``instance_name, captured_at, session_id, login_name, host_name, program_name,
    database_name, status, login_time, last_request_start_time, last_request_end_time,
    client_net_address, last_query``; ``requests``: ``instance_name, captured_at, session_id,
    command, blocking_session_id, wait_type, wait_time, statement_text``; ``waits``:
    ``instance_name, captured_at, session_id, wait_type, wait_duration_ms, blocking_session_id,
    resource_description`` (one row per waiting task, the longest wait is kept); ``transactions``:
    ``instance_name, captured_at, session_id, transaction_begin_time, log_bytes_used,
    log_bytes_reserved``.  Filters are ORed: a session is kept when it matches any given login,
    session id (or is blocked by one), host, program or database; without filters all are kept.
    """
    key = ["instance_name", "captured_at", "session_id"]
    s = sessions.withColumn("instance_name", fold_name("instance_name"))
    r = requests.withColumn("instance_name", fold_name("instance_name")).select(
        *key, "command", F.col("blocking_session_id").alias("blocking_spid"),
        F.col("wait_type").alias("request_wait_type"), F.col("wait_time").alias("request_wait_ms"), "statement_text",
    )
    out = s.join(r, key, "left")
    if waits is not None:
        w = waits.withColumn("instance_name", fold_name("instance_name")).groupBy(*key).agg(
            F.max_by(F.struct("wait_type", "wait_duration_ms", "blocking_session_id", "resource_description"),
                     "wait_duration_ms").alias("_w")
        ).select(*key, F.col("_w.wait_type").alias("task_wait_type"), F.col("_w.wait_duration_ms").alias("task_wait_ms"),
                 F.col("_w.blocking_session_id").alias("task_blocker"), F.col("_w.resource_description").alias("wait_resource"))
        out = out.join(w, key, "left")
    if transactions is not None:
        t = transactions.withColumn("instance_name", fold_name("instance_name")).groupBy(*key).agg(
            F.min("transaction_begin_time").alias("transaction_begin_time"),
            F.sum("log_bytes_used").alias("log_bytes_used"),
            F.sum("log_bytes_reserved").alias("log_bytes_reserved"),
        )
        out = out.join(t, key, "left")
    keep = None
    for values, cond in [
        (logins, lambda v: F.col("login_name").isin(v)),
        (spids, lambda v: F.col("session_id").isin(v) | F.col("blocking_spid").isin(v)),
        (hosts, lambda v: F.col("host_name").isin(v)),
        (programs, lambda v: F.col("program_name").isin(v)),
        (databases, lambda v: F.col("database_name").isin(v)),
    ]:
        if values:
            c = F.coalesce(cond(values), F.lit(False))
            keep = c if keep is None else keep | c
    if keep is not None:
        out = out.filter(keep)
    if exclude_spids:
        out = out.filter(~F.col("session_id").isin(exclude_spids))
    if no_system:
        out = out.filter(F.col("session_id") > LAST_SYSTEM_SESSION)
    # minute boundaries crossed since the last request ended, as the server counts them
    return out.withColumn("minutes_asleep", boundary_diff("minute", "last_request_end_time", "captured_at"))


def thread_cpu(threads: DataFrame, thread_sessions: DataFrame, sessions: DataFrame, threshold: float = 0) -> DataFrame:
    """Server threads at or above a CPU percentage, with their session and decoded state.

    ``threads``: ``instance_name, captured_at, name, id_process, id_thread, percent_processor_time,
    thread_state, thread_wait_reason`` (operating-system thread counters of the server's
    processes); ``thread_sessions``: ``instance_name, captured_at, kpid, spid`` (thread to
    session map); ``sessions``: ``instance_name, captured_at, session_id, login_name, host_name,
    program_name, database_name, last_query``.
    """
    key = ["instance_name", "captured_at"]
    t = threads.withColumn("instance_name", fold_name("instance_name")).filter(
        F.lower("name").startswith("sql") & (F.col("percent_processor_time") >= threshold)
    )
    ts = thread_sessions.withColumn("instance_name", fold_name("instance_name")).select(
        *key, F.col("kpid").alias("id_thread"), "spid"
    ).dropDuplicates(key + ["id_thread"])
    s = sessions.withColumn("instance_name", fold_name("instance_name")).select(
        *key, F.col("session_id").alias("spid"), "login_name", "host_name", "program_name", "database_name",
        F.col("last_query").alias("query"),
    )
    return (
        t.join(ts, key + ["id_thread"], "left")
        .join(s, key + ["spid"], "left")
        .withColumn("thread_state_value", _decode("thread_state", THREAD_STATES))
        .withColumn("thread_wait_reason_value", _decode("thread_wait_reason", THREAD_WAIT_REASONS))
    )


def package_runs(
    executions: DataFrame,
    parameters: DataFrame,
    statuses: list[str] | None = None,
    projects: list[str] | None = None,
    folders: list[str] | None = None,
    environments: list[str] | None = None,
    since: str | datetime | None = None,
) -> DataFrame:
    """Package executions with decoded status, logging level and elapsed seconds.

    ``executions``: ``instance_name, execution_id, folder_name, project_name, package_name,
    project_lsn, environment_folder_name, environment_name, status, start_time, end_time``;
    ``parameters``: ``instance_name, execution_id, parameter_name, parameter_value``.  Each
    filter keeps rows matching any of its values.
    """
    inst = fold_name("instance_name").alias("instance_name")
    levels = parameters.filter(F.col("parameter_name") == LOGGING_LEVEL_PARAMETER).select(
        inst, "execution_id", F.col("parameter_value").cast("int").alias("logging_level")
    ).dropDuplicates(["instance_name", "execution_id"])
    e = executions.select(inst, *[c for c in executions.columns if c != "instance_name"])
    codes = {v: k for k, v in PACKAGE_STATUSES.items()}
    if statuses:
        e = e.filter(F.col("status").isin([codes[s] for s in statuses if s in codes]))
    if projects:
        e = e.filter(F.col("project_name").isin(projects))
    if folders:
        e = e.filter(F.col("folder_name").isin(folders))
    if environments:
        e = e.filter(F.col("environment_name").isin(environments))
    if since is not None:
        e = e.filter(F.col("start_time") >= ts_lit(since))
    environment = F.concat(
        F.coalesce("environment_folder_name", F.lit("")),
        F.coalesce(F.concat(F.lit("\\"), F.col("environment_name")), F.lit("")),
    )
    return e.join(levels, ["instance_name", "execution_id"], "left").select(
        "instance_name", "execution_id", "folder_name", "project_name", "package_name", "project_lsn",
        environment.alias("environment"), _decode("status", PACKAGE_STATUSES).alias("status_code"),
        "start_time", "end_time",
        (F.unix_timestamp("end_time") - F.unix_timestamp("start_time")).alias("elapsed_seconds"),
        "logging_level",
    )


def mail_history(
    items: DataFrame,
    profiles: DataFrame,
    mail_log: DataFrame | None = None,
    since: str | datetime | None = None,
    statuses: list[str] | None = None,
) -> DataFrame:
    """Alert e-mails with their profile and decoded send status, and the mail log's events for each.

    ``items``: ``instance_name, mailitem_id, profile_id, recipients, copy_recipients,
    blind_copy_recipients, subject, body, send_request_date, send_request_user, sent_status,
    sent_date, last_mod_date``; ``profiles``: ``instance_name, profile_id, name``; ``mail_log``:
    ``instance_name, log_id, event_type, log_date, description, mailitem_id``.  ``statuses``
    keeps raw states (``unsent``, ``sent``, ``failed``, ``retrying``).
    """
    inst = fold_name("instance_name").alias("instance_name")
    i = items.select(inst, *[c for c in items.columns if c != "instance_name"])
    if since is not None:
        i = i.filter(F.col("send_request_date") >= ts_lit(since))
    if statuses:
        i = i.filter(F.col("sent_status").isin(statuses))
    p = profiles.select(inst, "profile_id", F.col("name").alias("profile"))
    out = i.join(p, ["instance_name", "profile_id"]).withColumn("sent_status", _decode("sent_status", MAIL_STATUSES))
    if mail_log is not None:
        events = mail_log.filter(F.col("mailitem_id").isNotNull()).groupBy(inst, "mailitem_id").agg(
            F.sort_array(F.collect_list(F.struct("log_date", "log_id", "event_type", "description"))).alias("log_events")
        )
        out = out.join(events, ["instance_name", "mailitem_id"], "left")
    return out
