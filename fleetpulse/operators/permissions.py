"""Permissions: the explicit and fixed-role permission report, role membership chains,
effective permissions with DENY marks, and a check of Windows logins against a directory export.

Inputs are captured catalog rows, each with ``instance_name`` (and ``database_name`` for
database-level rows); column lists are in each function.  Fixed-role permissions come from the
constant tables below through an equi join, and role chains from the shared frontier walk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name
from fleetpulse.operators.graph import simple_paths

# Server permissions implied by each fixed server role.
FIXED_SERVER_ROLE_PERMISSIONS = {
    "bulkadmin": ["ADMINISTER BULK OPERATIONS"],
    "dbcreator": ["CREATE ANY DATABASE"],
    "diskadmin": ["ALTER RESOURCES"],
    "processadmin": ["ALTER ANY CONNECTION", "ALTER SERVER STATE"],
    "sysadmin": ["CONTROL SERVER"],
    "securityadmin": ["ALTER ANY LOGIN"],
    "serveradmin": ["ALTER ANY ENDPOINT", "ALTER RESOURCES", "ALTER SERVER STATE", "ALTER SETTINGS", "SHUTDOWN",
                    "VIEW SERVER STATE"],
    "setupadmin": ["ALTER ANY LINKED SERVER"],
}
# Database permissions implied by each fixed database role.
FIXED_DATABASE_ROLE_PERMISSIONS = {
    "db_accessadmin": ["ALTER ANY USER", "CREATE SCHEMA"],
    "db_backupoperator": ["BACKUP DATABASE", "BACKUP LOG", "CHECKPOINT"],
    "db_datareader": ["SELECT"],
    "db_denydatareader": ["SELECT"],
    "db_datawriter": ["INSERT", "DELETE", "UPDATE"],
    "db_denydatawriter": ["INSERT", "DELETE", "UPDATE"],
    "db_ddladmin": [
        "ALTER ANY ASSEMBLY", "ALTER ANY ASYMMETRIC KEY", "ALTER ANY CERTIFICATE", "ALTER ANY CONTRACT",
        "ALTER ANY DATABASE DDL TRIGGER", "ALTER ANY DATABASE EVENT NOTIFICATION", "ALTER ANY DATASPACE",
        "ALTER ANY FULLTEXT CATALOG", "ALTER ANY MESSAGE TYPE", "ALTER ANY REMOTE SERVICE BINDING", "ALTER ANY ROUTE",
        "ALTER ANY SCHEMA", "ALTER ANY SERVICE", "ALTER ANY SYMMETRIC KEY", "CHECKPOINT", "CREATE AGGREGATE",
        "CREATE DEFAULT", "CREATE FUNCTION", "CREATE PROCEDURE", "CREATE QUEUE", "CREATE RULE", "CREATE SYNONYM",
        "CREATE TABLE", "CREATE TYPE", "CREATE VIEW", "CREATE XML SCHEMA COLLECTION", "REFERENCES",
    ],
    "db_owner": ["CONTROL"],
    "db_securityadmin": ["ALTER ANY APPLICATION ROLE", "ALTER ANY ROLE", "CREATE SCHEMA", "VIEW DEFINITION"],
}
# Directory account-control bits (userAccountControl) decoded for each login.
ACCOUNT_FLAGS = {
    "account_disabled": 0x2,
    "locked_out": 0x10,
    "password_not_required": 0x20,
    "cannot_change_password": 0x40,
    "allow_reversible_password_encryption": 0x80,
    "password_never_expires": 0x10000,
    "smartcard_logon_required": 0x40000,
    "trusted_for_delegation": 0x80000,
    "account_not_delegated": 0x100000,
    "password_expired": 0x800000,
}
# Login name prefixes of local and built-in accounts, which a directory cannot confirm.
LOCAL_LOGIN_PREFIXES = ["NT ", "BUILTIN"]


def _role_table(spark: SparkSession, mapping: dict[str, list[str]]) -> DataFrame:
    rows = [(role, perm) for role, perms in mapping.items() for perm in perms]
    return F.broadcast(spark.createDataFrame(rows, "role_name string, permission_name string"))


def permission_report(
    server_perms: DataFrame,
    server_principals: DataFrame,
    database_perms: DataFrame,
    database_principals: DataFrame,
    exclude_system_objects: bool = False,
) -> DataFrame:
    """Explicit server and database permissions with resolved names, plus what fixed roles imply.

    ``server_perms``: ``instance_name, class, class_desc, major_id, object_type_desc,
    object_name, grantee_principal_id, permission_name, state_desc``; ``server_principals``:
    ``instance_name, principal_id, name, type, type_desc``; ``database_perms``: the same plus
    ``database_name, schema_name, type_schema, type_name``; ``database_principals``:
    ``instance_name, database_name, principal_id, name, type, type_desc, is_fixed_role``.
    Server rows carry an empty database name; ``exclude_system_objects`` keeps explicit
    permissions on objects with a positive id only.  Fixed roles imply a granted (server) or
    stateless (database) permission on the server or database itself.
    """
    spark = server_perms.sparkSession
    inst = fold_name("instance_name").alias("instance_name")
    sp = server_perms.select(inst, *[c for c in server_perms.columns if c != "instance_name"])
    dp = database_perms.select(inst, *[c for c in database_perms.columns if c != "instance_name"])
    if exclude_system_objects:
        sp = sp.filter(F.col("major_id") > 0)
        dp = dp.filter(F.col("major_id") > 0)
    spr = server_principals.select(inst, F.col("principal_id").alias("grantee_principal_id"),
                                   F.col("name").alias("grantee"), F.col("type_desc").alias("grantee_type"), "type")
    dpr = database_principals.select(inst, "database_name", F.col("principal_id").alias("grantee_principal_id"),
                                     F.col("name").alias("grantee"), F.col("type_desc").alias("grantee_type"), "type",
                                     "is_fixed_role")

    def statements(securable_sql: F.Column, on: bool):
        target = F.concat(F.lit(" ON ") if on else F.lit(" "), F.coalesce(securable_sql, F.lit("")))
        revoke = F.concat(F.lit("REVOKE "), F.col("permission_name"), target, F.lit(" FROM ["), F.col("grantee"), F.lit("]"))
        grant = F.concat(F.lit("GRANT "), F.col("permission_name"), target, F.lit(" TO ["), F.col("grantee"), F.lit("]"))
        return revoke.alias("revoke_statement"), grant.alias("grant_statement")

    server_explicit = sp.join(spr, ["instance_name", "grantee_principal_id"]).select(
        "instance_name", F.lit("").alias("database_name"), F.col("state_desc").alias("perm_state"), "permission_name",
        F.coalesce("object_type_desc", "class_desc").alias("securable_type"),
        F.when(F.col("class") == 100, F.col("instance_name")).otherwise(F.col("object_name")).alias("securable"),
        "grantee", "grantee_type", *statements(F.col("object_name"), on=False),
    )
    qualified = F.concat(F.coalesce(F.concat(F.col("schema_name"), F.lit(".")), F.lit("")), F.col("object_name"))
    database_explicit = dp.join(dpr.drop("is_fixed_role", "type"), ["instance_name", "database_name", "grantee_principal_id"]).select(
        "instance_name", "database_name", F.col("state_desc").alias("perm_state"), "permission_name",
        F.coalesce("object_type_desc", "class_desc").alias("securable_type"),
        F.when(F.col("class") == 0, F.col("database_name"))
        .when(F.col("class") == 1, qualified)
        .when(F.col("class") == 3, F.col("schema_name"))
        .when(F.col("class") == 6, F.concat_ws(".", "type_schema", "type_name")).alias("securable"),
        "grantee", "grantee_type", *statements(qualified, on=True),
    )
    server_fixed = spr.filter(F.col("type") == "R").join(
        _role_table(spark, FIXED_SERVER_ROLE_PERMISSIONS), F.col("grantee") == F.col("role_name")
    ).select(
        "instance_name", F.lit("").alias("database_name"), F.lit("GRANT").alias("perm_state"), "permission_name",
        F.lit("SERVER").alias("securable_type"), F.col("instance_name").alias("securable"), "grantee", "grantee_type",
        F.lit("").alias("revoke_statement"), F.lit("").alias("grant_statement"),
    )
    database_fixed = dpr.filter((F.col("type") == "R") & F.col("is_fixed_role")).join(
        _role_table(spark, FIXED_DATABASE_ROLE_PERMISSIONS), F.col("grantee") == F.col("role_name")
    ).select(
        "instance_name", "database_name", F.lit("").alias("perm_state"), "permission_name",
        F.lit("DATABASE").alias("securable_type"), F.col("database_name").alias("securable"), "grantee", "grantee_type",
        F.lit("").alias("revoke_statement"), F.lit("").alias("grant_statement"),
    )
    return server_explicit.unionByName(server_fixed).unionByName(database_explicit).unionByName(database_fixed)


def database_roles_of(members: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Every role each database principal belongs to, directly or through nested roles.

    ``members``: ``instance_name, database_name, member_name, role_name``.  Returns
    ``instance_name, database_name, member_name, role_name, via_member, membership_chain``
    with the chain written ``member < role < role``; a chain never repeats a role.
    """
    scope = ["instance_name", "database_name"]
    edges = members.select(
        fold_name("instance_name").alias("instance_name"), "database_name",
        F.col("member_name").alias("src"), F.col("role_name").alias("dst"),
    ).distinct()
    paths = simple_paths(edges, edges, scope, max_depth)
    return paths.select(
        *scope, F.col("start").alias("member_name"), F.col("node").alias("role_name"),
        F.element_at("path", -2).alias("via_member"), F.array_join("path", " < ").alias("membership_chain"),
    )


def effective_permissions(grants: DataFrame, members: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Permissions every database principal holds directly or through its roles, with DENY marks.

    ``grants``: ``instance_name, database_name, securable_class, schema_owner, securable,
    column_name, grantee, grantee_type, permission_name, state, grantor, grantor_type``;
    ``members`` as for ``database_roles_of``.  For each effective grantee, a non-DENY state gains
    `` (schema denied)`` when the same permission is denied on the securable's schema,
    `` (denied)`` when denied on the same securable and column, and any row on a non-column
    securable gains `` (column(s) denied)`` when a column of it is denied; in that order.
    """
    scope = ["instance_name", "database_name"]
    g = grants.withColumn("instance_name", fold_name("instance_name"))
    roles = database_roles_of(members, max_depth).select(
        *scope, F.col("member_name").alias("effective_grantee"), F.col("role_name").alias("principal"), "membership_chain"
    )
    principals = g.select(*scope, F.col("grantee").alias("p")).union(
        members.select(fold_name("instance_name").alias("instance_name"), "database_name", F.col("member_name").alias("p"))
    ).distinct()
    selves = principals.select(*scope, F.col("p").alias("effective_grantee"), F.col("p").alias("principal"),
                               F.col("p").alias("membership_chain"))
    targets = roles.unionByName(selves).withColumnRenamed("principal", "grantee")
    rows = g.join(targets, scope + ["grantee"]).select(
        *scope, "effective_grantee", "membership_chain", "securable_class", "schema_owner", "securable", "column_name",
        F.col("grantee").alias("direct_grantee"), F.col("grantee_type").alias("direct_grantee_type"),
        "permission_name", "state", "grantor", "grantor_type",
    )
    key = scope + ["effective_grantee"]
    denied = rows.filter(F.col("state") == "DENY")
    schema_deny = denied.filter(F.col("securable_class") == "SCHEMA").select(
        *key, F.col("securable").alias("schema_owner"), "permission_name", F.lit(True).alias("_schema_denied")
    ).distinct()
    same = key + ["securable_class", "schema_owner", "securable", "column_name", "permission_name"]
    object_deny = denied.select(*[F.col(c).alias(f"_d_{c}") for c in same]).distinct()
    on = [
        rows[c].eqNullSafe(object_deny[f"_d_{c}"]) if c == "column_name" else rows[c] == object_deny[f"_d_{c}"]
        for c in same
    ]
    column_deny = denied.filter(F.col("securable_class") == "COLUMN").select(
        *key, "schema_owner", "securable", "permission_name", F.lit(True).alias("_column_denied")
    ).distinct()
    marked = (
        rows.join(object_deny, on, "left")
        .withColumn("_denied", F.col("_d_permission_name").isNotNull())
        .drop(*[f"_d_{c}" for c in same])
        .join(schema_deny, key + ["schema_owner", "permission_name"], "left")
    )
    marked = marked.join(column_deny, key + ["schema_owner", "securable", "permission_name"], "left")
    not_deny = F.col("state") != "DENY"
    state = F.concat(
        F.col("state"),
        F.when(not_deny & (F.col("securable_class") != "SCHEMA") & F.coalesce("_schema_denied", F.lit(False)),
               F.lit(" (schema denied)")).otherwise(F.lit("")),
        F.when(not_deny & F.coalesce("_denied", F.lit(False)), F.lit(" (denied)")).otherwise(F.lit("")),
        F.when((F.col("securable_class") != "COLUMN") & F.coalesce("_column_denied", F.lit(False)),
               F.lit(" (column(s) denied)")).otherwise(F.lit("")),
    )
    return marked.withColumn("state", state).drop("_schema_denied", "_denied", "_column_denied")


def directory_login_audit(logins: DataFrame, accounts: DataFrame, ignore_domains: list[str] | None = None) -> DataFrame:
    """Whether each Windows login of each instance exists in a directory export with the same SID.

    ``logins``: ``instance_name, machine_name, name, login_type`` (``WindowsUser`` or
    ``WindowsGroup``), ``sid, is_disabled``; ``accounts``: a directory export with
    ``domain, account_name, object_class`` (``user``, ``computer`` or ``group``), ``sid,
    user_account_control``.  Local and built-in logins (and those of ``ignore_domains``) are
    skipped.  Users fall back to a computer account for names ending in ``$``.  Account-control
    bits are decoded into flags; ``enabled`` is the negation of the disabled bit.
    """
    ignore = [d.upper() for d in (ignore_domains or [])]
    name = F.col("name")
    local = F.lit(False)
    for prefix in LOCAL_LOGIN_PREFIXES:
        local = local | name.startswith(prefix)
    local = local | F.upper(name).startswith(F.concat(F.upper(F.trim("machine_name")), F.lit("\\")))
    w = logins.filter(F.col("login_type").isin("WindowsUser", "WindowsGroup") & ~local).select(
        fold_name("instance_name").alias("instance_name"),
        F.upper(F.substring_index(name, "\\", 1)).alias("domain_key"),
        F.substring_index(name, "\\", 1).alias("domain"),
        F.substring_index(name, "\\", -1).alias("login"),
        F.upper(F.substring_index(name, "\\", -1)).alias("login_key"),
        "login_type", F.col("sid").alias("login_sid"), F.col("is_disabled").alias("disabled_in_sql_server"),
    )
    if ignore:
        w = w.filter(~F.col("domain_key").isin(ignore))
    acc = accounts.select(
        F.upper("domain").alias("domain_key"), F.upper("account_name").alias("login_key"),
        F.lower("object_class").alias("object_class"), F.col("sid").alias("found_sid"), "user_account_control",
    )
    kind = (
        F.when(F.col("login_type") == "WindowsGroup", F.lit("group"))
        .when(F.col("object_class") == "computer", F.lit("computer"))
        .otherwise(F.lit("user"))
    )
    # a user login matches a user account, or a computer account when its name ends in $
    users = acc.filter(F.col("object_class") == "user")
    computers = acc.filter(F.col("object_class") == "computer")
    groups = acc.filter(F.col("object_class") == "group")
    u = w.filter(F.col("login_type") == "WindowsUser")
    found_user = u.join(users, ["domain_key", "login_key"], "left")
    missing = found_user.filter(F.col("object_class").isNull() & F.col("login").endswith("$")).select(*u.columns)
    found_user = found_user.filter(F.col("object_class").isNotNull() | ~F.col("login").endswith("$")).unionByName(
        missing.join(computers, ["domain_key", "login_key"], "left")
    )
    found_group = w.filter(F.col("login_type") == "WindowsGroup").join(groups, ["domain_key", "login_key"], "left")
    both = found_user.unionByName(found_group)
    uac = F.col("user_account_control")
    flags = [
        F.when(uac.isNotNull(), (uac.bitwiseAND(bit) != 0)).alias(flag)
        for flag, bit in ACCOUNT_FLAGS.items() if flag != "account_disabled"
    ]
    return both.select(
        "instance_name", "domain", "login",
        F.initcap(kind).alias("type"),
        F.coalesce(F.col("found_sid") == F.col("login_sid"), F.lit(False)).alias("found"),
        "disabled_in_sql_server",
        F.when(uac.isNotNull(), uac.bitwiseAND(ACCOUNT_FLAGS["account_disabled"]) == 0).alias("enabled"),
        *flags,
        F.col("user_account_control"),
    )
