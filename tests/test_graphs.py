"""Graph operators: nested directory groups and dependency tiers, against plain walks."""

import pytest

from fleetpulse.operators import directory


def test_expand_groups_reaches_leaves_through_nesting(spark):
    # Made-up directory groups and accounts for the test.
    edges = spark.createDataFrame(
        [("DOM\\dba", "DOM\\alice", False), ("DOM\\dba", "DOM\\ops", True), ("DOM\\ops", "DOM\\bob", False),
         ("DOM\\ops", "DOM\\dba", True), ("DOM\\ops", "DOM\\carol", False), ("BUILTIN\\Administrators", "DOM\\eve", False)],
        "group_name string, member_name string, member_is_group boolean")
    logins = spark.createDataFrame(
        [("SRV", "dom\\DBA", "G"), ("SRV", "DOM\\alice", "U"), ("SRV", "BUILTIN\\Administrators", "G")],
        "instance_name string, login_name string, login_type string")
    got = {(r.login_name, r.account, r.immediate_group, r.depth) for r in directory.expand_groups(logins, edges).collect()}
    assert got == {("DOM\\DBA", "DOM\\ALICE", "DOM\\DBA", 1), ("DOM\\DBA", "DOM\\BOB", "DOM\\OPS", 2),
                   ("DOM\\DBA", "DOM\\CAROL", "DOM\\OPS", 2)}


def deps(spark, rows):
    return spark.createDataFrame([("S", "db", o, r) for o, r in rows],
                                 "instance_name string, database_name string, object_name string, referenced_object string")


def test_dependency_tiers_keep_highest_tier(spark):
    # v1 and p1 use t; v2 uses v1; p2 uses v2 and t directly (a short and a long path).
    d = deps(spark, [("v1", "t"), ("p1", "t"), ("v2", "v1"), ("p2", "v2"), ("p2", "t")])
    roots = spark.createDataFrame([("S", "db", "t")], "instance_name string, database_name string, object_name string")
    got = [(r.object_name, r.tier) for r in directory.dependency_tiers(d, roots).collect()]
    assert got == [("p1", 1), ("v1", 1), ("v2", 2), ("p2", 3)]
    up_roots = spark.createDataFrame([("S", "db", "p2")], "instance_name string, database_name string, object_name string")
    up = [(r.object_name, r.tier) for r in directory.dependency_tiers(d, up_roots, parents=True, include_self=True).collect()]
    assert up == [("p2", 0), ("v2", -1), ("v1", -2), ("t", -3)]


def test_dependency_cycle_is_reported(spark):
    d = deps(spark, [("a", "b"), ("b", "a")])
    roots = spark.createDataFrame([("S", "db", "a")], "instance_name string, database_name string, object_name string")
    with pytest.raises(ValueError):
        directory.dependency_tiers(d, roots).collect()
