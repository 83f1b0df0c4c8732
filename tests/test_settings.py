"""Settings drift, ad hoc optimisation, server names and migration readiness on made-up captures."""

from fleetpulse.operators import migration, settings

CONFIG = ("instance_name string, name string, description string, is_advanced boolean, is_dynamic boolean, "
          "minimum int, maximum int, config_value int, run_value int")


def test_config_drift_and_adhoc(spark):
    config = spark.createDataFrame(
        [("SRV\\A", "max degree of parallelism", "maxdop", True, True, 0, 32767, 4, 4),
         ("SRV\\A", "cost threshold for parallelism", "ctfp", True, True, 0, 32767, 5, 5),
         ("SRV\\A", "optimize for ad hoc workloads", "adhoc", True, True, 0, 1, 0, 0),
         ("SRV\\A", "new setting", "n/a here", False, False, 0, 1, 0, None),
         ("SRV\\B", "optimize for ad hoc workloads", "adhoc", True, True, 0, 1, 1, 1),
         ("SRV\\B", "unknown default", "x", False, False, 0, 1, 1, 1)], CONFIG)
    defaults = spark.createDataFrame(
        [(15, "max degree of parallelism", 0), (15, "cost threshold for parallelism", 5), (15, "optimize for ad hoc workloads", 0)],
        "version_major int, name string, default_value int")
    props = spark.createDataFrame([("SRV\\A", 15, "SRV", "A", "SRV\\A"), ("SRV\\B", 15, "SRV", "B", "OLDNAME\\B")],
                                  "instance_name string, version_major int, net_name string, service_instance string, server_name string")
    got = {(r.instance_name, r.name): r for r in settings.config_drift(config, defaults, props).collect()}
    assert len(got) == 5
    assert not got[("SRV\\A", "max degree of parallelism")].is_running_default
    assert got[("SRV\\A", "cost threshold for parallelism")].is_running_default
    assert not got[("SRV\\B", "unknown default")].is_running_default
    adhoc = {r.instance_name: r for r in settings.optimize_adhoc_check(config).collect()}
    assert adhoc["SRV\\A"].notes == settings.ADHOC_NOTES_CHANGE and adhoc["SRV\\B"].notes == settings.ADHOC_NOTES_OK
    names = {r.instance_name: r for r in settings.server_name_check(props).collect()}
    assert not names["SRV\\A"].rename_required and names["SRV\\B"].rename_required
    default = spark.createDataFrame([("HOST", 15, "HOST", "", "HOST")], props.schema)
    (d,) = settings.server_name_check(default).collect()
    assert d.service_instance == "MSSQLSERVER" and not d.rename_required


def test_migration_readiness_rules(spark):
    inst = spark.createDataFrame(
        [("SRC\\OLD", 9, "9.0.5000.0", "Enterprise Edition", "SP4", 0),
         ("SRC\\A", 12, "12.0.6024.0", "Enterprise Edition", "SP3", 2),
         ("DST\\EXP", 14, "14.0.1000.169", "Express Edition", "RTM", 2),
         ("DST\\STD12", 12, "12.0.6024.0", "Standard Edition", "SP3", 0),
         ("DST\\LOW", 11, "11.0.7001.0", "Enterprise Edition", "SP4", 2)],
        "instance_name string, version_major int, version_string string, edition string, product_level string, filestream_level int")
    pairs = spark.createDataFrame(
        [("SRC\\A", "DST\\EXP", "cdc_db"), ("SRC\\A", "DST\\EXP", "plain"), ("SRC\\A", "DST\\STD12", "partitioned"),
         ("SRC\\A", "DST\\STD12", "fs_db"), ("SRC\\A", "DST\\STD12", "offline"), ("SRC\\A", "DST\\LOW", "plain"),
         ("SRC\\OLD", "DST\\EXP", "legacy")],
        "source_instance string, destination_instance string, database_name string")
    dbs = spark.createDataFrame(
        [("SRC\\A", "cdc_db", "Normal", True, False), ("SRC\\A", "plain", "Normal", True, False),
         ("SRC\\A", "partitioned", "Normal", True, False), ("SRC\\A", "fs_db", "Normal", True, True),
         ("SRC\\A", "offline", "Offline", False, False), ("SRC\\OLD", "legacy", "Normal", True, False)],
        "instance_name string, database_name string, status string, is_accessible boolean, has_filestream boolean")
    feats = spark.createDataFrame([("SRC\\A", "cdc_db", "ChangeCapture"), ("SRC\\A", "partitioned", "Partitioning")],
                                  "instance_name string, database_name string, feature_name string")
    got = {(r.destination_instance, r.database_name): r for r in migration.migration_readiness(pairs, inst, dbs, feats).collect()}
    assert ("DST\\STD12", "offline") not in got
    assert not got[("DST\\EXP", "cdc_db")].is_migratable and got[("DST\\EXP", "cdc_db")].reason == "edition_lacks_change_capture"
    assert got[("DST\\EXP", "plain")].is_migratable and got[("DST\\EXP", "plain")].features_in_use == ""
    assert not got[("DST\\STD12", "partitioned")].is_migratable
    assert not got[("DST\\STD12", "fs_db")].is_migratable and got[("DST\\STD12", "fs_db")].reason == "filestream_level_differs"
    assert not got[("DST\\LOW", "plain")].is_migratable and got[("DST\\LOW", "plain")].reason == "older_destination"
    assert not got[("DST\\EXP", "legacy")].is_migratable
    assert got[("DST\\EXP", "plain")].source_version == "Enterprise Edition SP3 (12.0.6024.0)"
