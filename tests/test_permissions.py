"""Permission report, role chains, effective permissions and directory login checks on made-up catalogs."""

from fleetpulse.operators import permissions


def test_permission_report_explicit_and_fixed(spark):
    sp = spark.createDataFrame(
        [("SRV\\A", 100, "SERVER", 0, None, None, 300, "VIEW SERVER STATE", "GRANT"),
         ("SRV\\A", 105, "ENDPOINT", 5, None, "ep", 300, "CONNECT", "GRANT")],
        "instance_name string, class int, class_desc string, major_id int, object_type_desc string, object_name string, "
        "grantee_principal_id int, permission_name string, state_desc string")
    spr = spark.createDataFrame([("SRV\\A", 300, "monitor", "S", "SQL_LOGIN"), ("SRV\\A", 3, "sysadmin", "R", "SERVER_ROLE"),
                                 ("SRV\\A", 11, "serveradmin", "R", "SERVER_ROLE")],
                                "instance_name string, principal_id int, name string, type string, type_desc string")
    dp = spark.createDataFrame(
        [("SRV\\A", "sales", 1, "OBJECT_OR_COLUMN", 77, "USER_TABLE", "dbo", "orders", None, None, 5, "SELECT", "DENY"),
         ("SRV\\A", "sales", 3, "SCHEMA", 1, None, "dbo", None, None, None, 5, "EXECUTE", "GRANT"),
         ("SRV\\A", "sales", 0, "DATABASE", 0, None, None, None, None, None, 5, "CONNECT", "GRANT")],
        "instance_name string, database_name string, class int, class_desc string, major_id int, object_type_desc string, "
        "schema_name string, object_name string, type_schema string, type_name string, grantee_principal_id int, "
        "permission_name string, state_desc string")
    dpr = spark.createDataFrame(
        [("SRV\\A", "sales", 5, "app", "S", "SQL_USER", False), ("SRV\\A", "sales", 16384, "db_owner", "R", "DATABASE_ROLE", True),
         ("SRV\\A", "sales", 16390, "db_datawriter", "R", "DATABASE_ROLE", True),
         ("SRV\\A", "sales", 7, "reporting", "R", "DATABASE_ROLE", False)],
        "instance_name string, database_name string, principal_id int, name string, type string, type_desc string, is_fixed_role boolean")
    rows = permissions.permission_report(sp, spr, dp, dpr).collect()
    got = {(r.database_name, r.grantee, r.permission_name): r for r in rows}
    assert got[("", "monitor", "VIEW SERVER STATE")].securable == "SRV\\A"
    assert got[("", "monitor", "CONNECT")].securable == "ep" and got[("", "monitor", "CONNECT")].grant_statement == "GRANT CONNECT ep TO [monitor]"
    assert got[("", "sysadmin", "CONTROL SERVER")].perm_state == "GRANT"
    assert len([r for r in rows if r.grantee == "serveradmin"]) == 6
    deny = got[("sales", "app", "SELECT")]
    assert (deny.perm_state, deny.securable_type, deny.securable) == ("DENY", "USER_TABLE", "dbo.orders")
    assert deny.revoke_statement == "REVOKE SELECT ON dbo.orders FROM [app]"
    assert got[("sales", "app", "EXECUTE")].securable == "dbo" and got[("sales", "app", "CONNECT")].securable == "sales"
    assert got[("sales", "db_owner", "CONTROL")].perm_state == "" and got[("sales", "db_owner", "CONTROL")].securable == "sales"
    assert len([r for r in rows if r.grantee == "db_datawriter"]) == 3
    assert not [r for r in rows if r.grantee == "reporting"]
    assert len(permissions.permission_report(sp, spr, dp, dpr, exclude_system_objects=True).collect()) == 1 + 2 + 6 + 1 + 1 + 3


MEMBERS = "instance_name string, database_name string, member_name string, role_name string"


def test_database_roles_of_chains_stop_at_cycles(spark):
    members = spark.createDataFrame(
        [("SRV\\A", "db", "alice", "readers"), ("SRV\\A", "db", "readers", "staff"), ("SRV\\A", "db", "staff", "readers")], MEMBERS)
    got = sorted((r.member_name, r.role_name, r.via_member, r.membership_chain)
                 for r in permissions.database_roles_of(members).collect() if r.member_name == "alice")
    assert got == [("alice", "readers", "alice", "alice < readers"), ("alice", "staff", "readers", "alice < readers < staff")]


def test_effective_permissions_deny_marks(spark):
    members = spark.createDataFrame([("SRV\\A", "db", "alice", "readers")], MEMBERS)
    grants = spark.createDataFrame(
        [("SRV\\A", "db", "OBJECT", "dbo", "orders", None, "readers", "ROLE", "SELECT", "GRANT", "dbo", "USER"),
         ("SRV\\A", "db", "OBJECT", "dbo", "orders", None, "alice", "USER", "SELECT", "DENY", "dbo", "USER"),
         ("SRV\\A", "db", "SCHEMA", None, "dbo", None, "alice", "USER", "UPDATE", "DENY", "dbo", "USER"),
         ("SRV\\A", "db", "OBJECT", "dbo", "items", None, "readers", "ROLE", "UPDATE", "GRANT", "dbo", "USER"),
         ("SRV\\A", "db", "COLUMN", "dbo", "items", "price", "readers", "ROLE", "INSERT", "DENY", "dbo", "USER"),
         ("SRV\\A", "db", "OBJECT", "dbo", "items", None, "readers", "ROLE", "INSERT", "GRANT", "dbo", "USER")],
        "instance_name string, database_name string, securable_class string, schema_owner string, securable string, "
        "column_name string, grantee string, grantee_type string, permission_name string, state string, grantor string, "
        "grantor_type string")
    rows = permissions.effective_permissions(grants, members).collect()
    alice = {(r.securable, r.permission_name, r.direct_grantee, r.securable_class): r for r in rows if r.effective_grantee == "alice"}
    assert alice[("orders", "SELECT", "readers", "OBJECT")].state == "GRANT (denied)"
    assert alice[("orders", "SELECT", "readers", "OBJECT")].membership_chain == "alice < readers"
    assert alice[("orders", "SELECT", "alice", "OBJECT")].state == "DENY"
    assert alice[("items", "UPDATE", "readers", "OBJECT")].state == "GRANT (schema denied)"
    assert alice[("items", "INSERT", "readers", "OBJECT")].state == "GRANT (column(s) denied)"
    assert alice[("items", "INSERT", "readers", "COLUMN")].state == "DENY"
    readers = {(r.securable, r.permission_name): r.state for r in rows if r.effective_grantee == "readers" and r.securable_class == "OBJECT"}
    assert readers[("orders", "SELECT")] == "GRANT" and readers[("items", "UPDATE")] == "GRANT"
    assert len(rows) == 6 + 4


def test_directory_login_audit(spark):
    # made-up accounts and SIDs for the test
    logins = spark.createDataFrame(
        [("SRV\\A", "SRV", "CORP\\alice", "WindowsUser", b"\x01", False),
         ("SRV\\A", "SRV", "CORP\\bob", "WindowsUser", b"\x02", True),
         ("SRV\\A", "SRV", "CORP\\web01$", "WindowsUser", b"\x03", False),
         ("SRV\\A", "SRV", "CORP\\dbas", "WindowsGroup", b"\x04", False),
         ("SRV\\A", "SRV", "NT SERVICE\\MSSQLSERVER", "WindowsUser", b"\x05", False),
         ("SRV\\A", "SRV", "SRV\\localuser", "WindowsUser", b"\x06", False),
         ("SRV\\A", "SRV", "LAB\\carol", "WindowsUser", b"\x07", False),
         ("SRV\\A", "SRV", "sa", "SqlLogin", b"\x08", False)],
        "instance_name string, machine_name string, name string, login_type string, sid binary, is_disabled boolean")
    accounts = spark.createDataFrame(
        [("corp", "alice", "user", b"\x01", 0x200 | 0x10000), ("CORP", "bob", "user", b"\x99", 0x202),
         ("CORP", "web01$", "computer", b"\x03", 0x1000), ("CORP", "dbas", "group", b"\x04", None)],
        "domain string, account_name string, object_class string, sid binary, user_account_control int")
    got = {r.login: r for r in permissions.directory_login_audit(logins, accounts, ignore_domains=["lab"]).collect()}
    assert set(got) == {"alice", "bob", "web01$", "dbas"}
    assert got["alice"].found and got["alice"].enabled and got["alice"].password_never_expires and got["alice"].type == "User"
    assert not got["bob"].found and got["bob"].enabled is False and got["bob"].disabled_in_sql_server
    assert got["web01$"].found and got["web01$"].type == "Computer"
    assert got["dbas"].found and got["dbas"].type == "Group" and got["dbas"].enabled is None
