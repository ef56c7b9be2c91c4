"""Collaborations: groups of logins connected through shared charge accounts.

Logins and accounts are the nodes of an undirected graph with an edge for every
(login, account) pair that ran a job. Its connected parts are found with the
alternating large-star / small-star rounds of Kiveris et al. ("Connected
Components in MapReduce and Beyond", SoCC 2014), which need a number of rounds
logarithmic in the graph size rather than in proportion to its longest chain.
Each round is a few joins and grouped minimums over the edge list; the edge
list is checkpointed every round so the plan does not grow.

Node names put every account before every login (``0<account>`` and
``1<login>``), so the least node of a group is its least account key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpuledger.functions.keys import norm
from cpuledger.operators.current import JobSource
from cpuledger.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    sym = edges.select(F.col("x").alias("n"), F.col("y").alias("v")).unionByName(
        edges.select(F.col("y").alias("n"), F.col("x").alias("v"))
    )
    low = sym.groupBy("n").agg(F.least(F.min("v"), F.col("n")).alias("m"))
    return (
        sym.join(low, "n")
        .where(F.col("v") > F.col("n"))
        .select(F.col("v").alias("x"), F.col("m").alias("y"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest("x", "y").alias("n"), F.least("x", "y").alias("v")
    ).where(F.col("n") != F.col("v"))
    low = oriented.groupBy("n").agg(F.min("v").alias("m"))
    joined = oriented.join(low, "n")
    return joined.select(F.col("v").alias("x"), F.col("m").alias("y")).unionByName(
        joined.select(F.col("n").alias("x"), F.col("m").alias("y"))
    )


def _canonical(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y"))
        .where(F.col("x") != F.col("y"))
        .distinct()
    )


def connected_components(spark: SparkSession, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(node, root)`` for every node of the undirected graph ``edges(x, y)``;
    ``root`` is the least node of the node's connected part."""
    checkpoint_root(spark)
    first = current = _canonical(edges).checkpoint()
    size = current.count()
    for _ in range(max_rounds):
        nxt = _canonical(_small_star(_canonical(_large_star(current)))).checkpoint()
        nxt_size = nxt.count()
        # Different sizes mean a change; equal sizes need the exact comparison.
        changed = nxt_size != size or nxt.exceptAll(current).limit(1).count() > 0
        current, size = nxt, nxt_size
        if not changed:
            break
    else:
        raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    nodes = first.select(F.col("x").alias("node")).unionByName(first.select(F.col("y").alias("node"))).distinct()
    roots = current.groupBy(F.col("x").alias("node")).agg(F.min("y").alias("root"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))


def collaboration_groups(spark: SparkSession, jobs: JobSource, max_rounds: int = 64) -> DataFrame:
    """Each login's collaboration group: its least account key, logins and accounts."""
    j = jobs.current(["user_id", "account"]).where(F.col("user_id").isNotNull() & F.col("account").isNotNull())
    edges = j.select(
        F.concat(F.lit("1"), norm("user_id")).alias("x"), F.concat(F.lit("0"), norm("account")).alias("y")
    ).distinct()
    comp = connected_components(spark, edges, max_rounds)
    sizes = comp.groupBy("root").agg(
        F.count(F.when(F.col("node").startswith("1"), True)).alias("group_users"),
        F.count(F.when(F.col("node").startswith("0"), True)).alias("group_accounts"),
    )
    users = comp.where(F.col("node").startswith("1")).join(sizes, "root")
    return users.select(
        F.expr("substring(node, 2)").alias("user_key"),
        F.expr("substring(root, 2)").alias("group_id"),
        "group_users",
        "group_accounts",
    ).orderBy("user_key")
