"""Object-level audits: identity headroom, orphaned users and files, non-default owners, and the
disk space a database copy needs on its destination.

Inputs are captured catalog rows per instance (column lists in each function).  All joins carry
the instance (or machine) key; path matching is an equi join on exploded prefixes, never a pair
of every file with every mount point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name, machine_of

# Value range of each integer type an identity column can have: type name, minimum, maximum.
IDENTITY_TYPE_LIMITS = [
    ("tinyint", 0, 255),
    ("smallint", -32768, 32767),
    ("int", -2147483648, 2147483647),
    ("bigint", -9223372036854775808, 9223372036854775807),
]
# Database file extensions searched for on disk, and the system files that are never orphans.
DATABASE_FILE_EXTENSIONS = ["mdf", "ldf", "ndf"]
SYSTEM_FILES = ["distmdl.ldf", "distmdl.mdf", "mssqlsystemresource.ldf", "mssqlsystemresource.mdf"]
# Object types owned at server level, whose default owner is the instance's sa login.
SERVER_OWNED_TYPES = ["Database", "Agent Job", "Server Role", "Endpoint"]
# Object types owned in a database, whose default owner is dbo.
DATABASE_OWNED_TYPES = ["Schema", "Database Role", "Database Assembly", "Database Synonyms"]
# Object types that are always listed: they run as another identity by design.
IDENTITY_TYPES = ["Credential", "Proxy", "Agent Step"]
# Owners of schemas created by the product's own features, never reported as schema owners.
SYSTEM_SCHEMA_OWNERS = [
    "DatabaseMailUserRole", "db_ssisadmin", "db_ssisltduser", "db_ssisoperator", "SQLAgentOperatorRole",
    "SQLAgentReaderRole", "SQLAgentUserRole", "TargetServersRole", "RSExecRole",
]
# Sizes of database files are captured in KB and scaled by this factor for the space report.
FILE_SIZE_FACTOR = 1000

_DEC = "decimal(38,0)"


def identity_usage(identity_columns: DataFrame, threshold: float = 0) -> DataFrame:
    """Values used and values left for every identity column, as a percentage.

    Input: ``instance_name, database_name, schema_name, table_name, column_name, type_name,
    seed_value, increment_value, last_value``.A column has used the values from its
    seed to its last value, none if nothing was inserted yet; it can take those from the seed to the
    bound of its type in the direction of the increment. With ``threshold`` above 0 only columns at or
    above that percentage are kept.
    """
    limits = identity_columns.sparkSession.createDataFrame(
        [(name, str(low), str(high)) for name, low, high in IDENTITY_TYPE_LIMITS],
        "type_name string, min_value string, max_value string",
    )
    seed, last = F.col("seed_value").cast(_DEC), F.col("last_value").cast(_DEC)
    step = F.col("increment_value").cast(_DEC)
    bound = F.when(step < 0, F.col("min_value")).otherwise(F.col("max_value")).cast(_DEC)

    def values_to(end: F.Column) -> F.Column:
        """How many values the column takes from its seed to ``end``, both included."""
        return F.floor((end - seed) / step) + 1

    rows = (
        identity_columns.filter(F.col("seed_value").isNotNull())
        .withColumn("type_name", F.lower("type_name"))
        .join(F.broadcast(limits), "type_name")
        .select(
            fold_name("instance_name").alias("instance_name"),
            "database_name", "schema_name", "table_name", "column_name", "seed_value", "increment_value", "last_value",
            F.coalesce(values_to(last), F.lit(0)).cast("long").alias("number_of_uses"),
            values_to(bound).cast("decimal(20,0)").alias("max_number_rows"),
        )
        .withColumn(
            "percent_used",
            (100 * F.col("number_of_uses").cast("double") / F.col("max_number_rows").cast("double")).cast("decimal(18,2)"),
        )
    )
    if threshold > 0:
        rows = rows.filter(F.col("percent_used") >= threshold)
    return rows


def orphaned_users(users: DataFrame, logins: DataFrame, databases: DataFrame) -> DataFrame:
    """Database users that map to no server login.

    ``users``: ``instance_name, database_name, user_name, principal_id, sid, login_type``;
    ``logins``: ``instance_name, sid``; ``databases``: ``instance_name, database_name,
    containment, version_major``.  Built-in users (id up to 4) are skipped, as are SQL users
    whose SID is longer than 16 bytes (they have no login by design), and every user of a
    contained database on version 11 or later.
    """
    dbs = databases.select(
        fold_name("instance_name").alias("instance_name"), "database_name",
        ((F.col("version_major") > 10) & (F.upper(F.coalesce("containment", F.lit("NONE"))) != "NONE")).alias("_contained"),
    )
    candidates = users.select(
        fold_name("instance_name").alias("instance_name"), "database_name", "user_name", "principal_id", "sid", "login_type",
    ).filter(
        (F.col("principal_id") > 4)
        & ~((F.octet_length("sid") > 16) & (F.col("login_type") == "SqlLogin"))
    )
    known = logins.select(fold_name("instance_name").alias("instance_name"), "sid").where(F.col("sid").isNotNull()).distinct()
    return (
        candidates.join(dbs, ["instance_name", "database_name"], "left")
        .filter(~F.coalesce("_contained", F.lit(False)))
        .join(known, ["instance_name", "sid"], "left_anti")
        .select("instance_name", "database_name", "user_name")
    )


def owned_objects(objects: DataFrame, sa_logins: DataFrame, pattern: str | None = None) -> DataFrame:
    """Objects with a non-default owner (or, with ``pattern``, an owner matching that regex).

    ``objects`` is the union of the captured owner lists: ``instance_name, object_type, owner,
    name, parent, is_system_object``, with the object types named in this module.  Server
    objects default to the instance's sa login (``sa_logins``: ``instance_name, sa_name``),
    database objects to ``dbo`` (system objects and schemas of built-in owners never count);
    credentials, proxies and proxied job steps are always listed (with ``pattern``, when their
    identity matches it).
    """
    sa = sa_logins.select(fold_name("instance_name").alias("instance_name"), "sa_name")
    rows = objects.withColumn("instance_name", fold_name("instance_name")).join(sa, "instance_name", "left")
    not_system = ~F.coalesce(F.col("is_system_object"), F.lit(False))
    if pattern is None:
        server_rule = F.coalesce(F.col("owner") != F.col("sa_name"), F.col("owner").isNotNull())
        db_rule = not_system & (F.col("owner") != "dbo")
        identity_rule = F.lit(True)
    else:
        server_rule = F.col("owner").rlike(pattern)
        db_rule = not_system & F.col("owner").rlike(pattern)
        identity_rule = F.col("owner").rlike(pattern)
    schema_rule = ~F.col("owner").isin(SYSTEM_SCHEMA_OWNERS)
    keep = (
        (F.col("object_type").isin(SERVER_OWNED_TYPES) & server_rule)
        | (F.col("object_type").isin(DATABASE_OWNED_TYPES) & db_rule
           & ((F.col("object_type") != "Schema") | schema_rule))
        | (F.col("object_type").isin(IDENTITY_TYPES) & identity_rule)
    )
    return rows.filter(keep).select("instance_name", "object_type", "owner", "name", "parent")


def _normal_path(path):
    return F.upper(F.trim(path))


def orphaned_files(listing: DataFrame, files: DataFrame, extensions: list[str] | None = None) -> DataFrame:
    """Database files on disk that no database of the instance uses.

    ``listing``: ``instance_name, parent, file_name`` from the data and log folders;
    ``files``: ``instance_name, physical_name`` of every database file.  Paths compare after
    trimming and ignoring case; the extensions searched are
    mdf, ldf, ndf plus ``extensions``; system database files are never reported.
    """
    exts = sorted({e.lower().lstrip(".") for e in DATABASE_FILE_EXTENSIONS + (extensions or []) if e})
    on_disk = listing.select(
        fold_name("instance_name").alias("instance_name"),
        F.when(F.endswith(F.col("parent"), F.lit("\\")), F.concat("parent", "file_name"))
        .otherwise(F.concat_ws("\\", "parent", "file_name")).alias("file_path"),
        F.lower("file_name").alias("_leaf"),
    ).withColumn("_cmp", _normal_path(F.col("file_path")))
    ext_match = F.lit(False)
    for e in exts:
        ext_match = ext_match | F.endswith(F.lower("_cmp"), F.lit(e))
    used = files.select(fold_name("instance_name").alias("instance_name"), _normal_path(F.col("physical_name")).alias("_cmp")).distinct()
    return (
        on_disk.filter(ext_match & ~F.col("_leaf").isin(SYSTEM_FILES))
        .join(used, ["instance_name", "_cmp"], "left_anti")
        .groupBy("instance_name", "_cmp").agg(F.min("file_path").alias("file_name"))
        .select("instance_name", "file_name")
    )


def _mount_of(paths: DataFrame, mounts: DataFrame, path_col: str) -> DataFrame:
    """Longest mount point of each (machine, path) that is a prefix of the path."""
    distinct = paths.select("machine", F.upper(path_col).alias("_path")).where(F.col("_path").isNotNull()).distinct()
    prefixes = distinct.select(
        "machine", "_path",
        F.explode(F.transform(F.sequence(F.lit(1), F.length("_path")), lambda i: F.substring("_path", 1, i))).alias("_prefix"),
    )
    m = mounts.select(F.upper(F.trim("machine_name")).alias("machine"), F.upper("mount_point").alias("_prefix"), F.col("mount_point"))
    return (
        prefixes.join(m, ["machine", "_prefix"])
        .groupBy("machine", "_path")
        .agg(F.max_by("mount_point", F.length("_prefix")).alias("mount_point"))
    )


def space_requirement(
    pairs: DataFrame, files: DataFrame, mounts: DataFrame, default_paths: DataFrame | None = None
) -> DataFrame:
    """Space a database copy needs on its destination, file by file.

    ``pairs``: ``source_instance, source_database, destination_instance, destination_database``;
    ``files``: ``instance_name, database_name, logical_name, physical_name, size_kb, file_type``
    (``Data`` or ``Log``) for sources and destinations alike; ``mounts``: ``machine_name,
    mount_point``; ``default_paths``: ``instance_name, file_type, path``.  Files match on logical
    name and are labelled ``Source and Destination``, ``Only on Source`` or ``Only on
    Destination``.  The mount point is the destination file's, or for a new file the one holding
    the destination's default path of that type.
    """
    p = pairs.select(
        fold_name("source_instance").alias("source_instance"), "source_database",
        fold_name("destination_instance").alias("destination_instance"), "destination_database",
    )
    f = files.select(fold_name("instance_name").alias("_inst"), F.col("database_name").alias("_db"), "logical_name",
                     "physical_name", "size_kb", "file_type")
    src = p.join(f, (F.col("_inst") == F.col("source_instance")) & (F.col("_db") == F.col("source_database"))).select(
        *p.columns, "logical_name", F.col("physical_name").alias("source_file_name"),
        (F.col("size_kb") * FILE_SIZE_FACTOR).alias("source_file_size"), F.col("file_type").alias("source_type"),
    )
    dst = p.join(f, (F.col("_inst") == F.col("destination_instance")) & (F.col("_db") == F.col("destination_database"))).select(
        *p.columns, "logical_name", F.col("physical_name").alias("destination_file_name"),
        (F.col("size_kb") * FILE_SIZE_FACTOR).alias("destination_file_size"),
    )
    both = src.join(dst, [*p.columns, "logical_name"], "full_outer")
    location = (
        F.when(F.col("source_file_name").isNotNull() & F.col("destination_file_name").isNotNull(), F.lit("Source and Destination"))
        .when(F.col("source_file_name").isNotNull(), F.lit("Only on Source"))
        .otherwise(F.lit("Only on Destination"))
    )
    both = both.withColumn("file_location", location).withColumn("machine", machine_of("destination_instance"))
    if default_paths is not None:
        d = default_paths.select(
            fold_name("instance_name").alias("destination_instance"), F.col("file_type").alias("source_type"),
            F.col("path").alias("_default_path"),
        )
        both = both.join(d, ["destination_instance", "source_type"], "left")
    else:
        both = both.withColumn("_default_path", F.lit(None).cast("string"))
    both = both.withColumn("_mount_path", F.coalesce("destination_file_name", "_default_path"))
    resolved = _mount_of(both, mounts, "_mount_path")
    return (
        both.withColumn("_path", F.upper("_mount_path"))
        .join(resolved, ["machine", "_path"], "left")
        .select(
            "source_instance", "source_database",
            F.when(F.col("source_file_name").isNotNull(), F.col("logical_name")).alias("source_logical_name"),
            "source_file_name", F.coalesce("source_file_size", F.lit(0)).alias("source_file_size"),
            "destination_instance", "destination_database",
            F.when(F.col("destination_file_name").isNotNull(), F.col("logical_name")).alias("destination_logical_name"),
            "destination_file_name",
            (-F.coalesce("destination_file_size", F.lit(0))).alias("destination_file_size"),
            (F.coalesce("source_file_size", F.lit(0)) - F.coalesce("destination_file_size", F.lit(0))).alias("difference_size"),
            "mount_point", "file_location",
        )
    )
