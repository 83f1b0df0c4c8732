"""Graph walks over edge DataFrames: simple paths and longest-path tiers.

Both are frontier loops: each round joins the current frontier to the edges once and is
checkpointed to the session's checkpoint folder, so the plan stays short however deep the
graph, and nothing is collected to the driver but a row count per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def simple_paths(edges: DataFrame, starts: DataFrame, scope: list[str], max_depth: int | None = None) -> DataFrame:
    """Every simple path that begins with a ``starts`` edge and continues along ``edges``.

    ``edges`` and ``starts`` have the ``scope`` columns plus ``src`` and ``dst``; a path never
    visits a node twice, so cycles end.  Returns ``scope, start, node, path`` (path as an
    array of node names, ``node`` its last element).
    """
    step = edges.select(*scope, F.col("src").alias("node"), F.col("dst").alias("next_node")).distinct()
    frontier = starts.select(
        *scope, F.col("src").alias("start"), F.col("dst").alias("node"), F.array("src", "dst").alias("path")
    ).distinct().checkpoint()
    found = [frontier]
    depth = 1
    while frontier.limit(1).count() > 0 and (max_depth is None or depth < max_depth):
        frontier = (
            frontier.join(step, scope + ["node"])
            .filter(~F.array_contains("path", F.col("next_node")))
            .select(*scope, "start", F.col("next_node").alias("node"), F.concat("path", F.array("next_node")).alias("path"))
            .checkpoint()
        )
        found.append(frontier)
        depth += 1
    paths = found[0]
    for f in found[1:]:
        paths = paths.unionByName(f)
    return paths


def longest_tiers(edges: DataFrame, roots: DataFrame, scope: list[str]) -> DataFrame:
    """Each node reachable from a root with its highest tier (the longest path from the root).

    ``edges``: ``scope, src, dst``; ``roots``: ``scope, root``.  Tiers are relaxed round by
    round; a graph with a cycle reachable from a root has no highest tier and raises.
    """
    step = edges.select(*scope, F.col("src").alias("node"), F.col("dst").alias("next_node")).distinct()
    tiers = roots.select(*scope, "root", F.col("root").alias("node"), F.lit(0).alias("tier")).distinct().checkpoint()
    nodes = edges.select(*scope, F.col("src").alias("n")).union(edges.select(*scope, F.col("dst").alias("n"))).distinct().count()
    changed = tiers
    rounds = 0
    while changed.limit(1).count() > 0:
        rounds += 1
        if rounds > nodes + 1:
            raise ValueError("the dependency graph has a cycle reachable from a root")
        cand = changed.join(step, scope + ["node"]).select(
            *scope, "root", F.col("next_node").alias("node"), (F.col("tier") + 1).alias("tier")
        ).groupBy(*scope, "root", "node").agg(F.max("tier").alias("tier"))
        old = tiers.withColumnRenamed("tier", "old_tier")
        changed = cand.join(old, scope + ["root", "node"], "left").filter(
            F.col("old_tier").isNull() | (F.col("tier") > F.col("old_tier"))
        ).select(*scope, "root", "node", "tier").checkpoint()
        tiers = tiers.join(changed.select(*scope, "root", "node"), scope + ["root", "node"], "left_anti").unionByName(changed).checkpoint()
    return tiers
