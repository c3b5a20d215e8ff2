"""Connected components of an edge list, as alternating large-star / small-star rounds.

Each round is a few joins and aggregates over the edge table; a hub node is handled
by aggregates (min over neighbours) and joins, never by collecting its neighbour
list. Rounds repeat until the edge set stops changing, which takes O(log^2 n)
rounds. Every round's edge table is checkpointed to cut the lineage.

After convergence every node points to the smallest node id of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.sources.store import work_root


MOST_HUBS = 10_000


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _join_least(edges: DataFrame, mins: DataFrame, hub_edges: int) -> DataFrame:
    """Edges with their node's least neighbour ``m``.

    Nodes of more than ``hub_edges`` edges, of which there are few, are broadcast, so that
    a hub's edges stay where they are instead of meeting in one task.
    """
    hubs = mins.filter(F.col("n") > hub_edges).select("u", "m")
    few = edges.join(F.broadcast(hubs), "u", "left")
    rest = few.filter("m is null").drop("m").join(mins.select("u", "m"), "u")
    return few.filter("m is not null").select("u", "v", "m").unionByName(rest.select("u", "v", "m"))


def _large_star(edges: DataFrame, hub_edges: int) -> DataFrame:
    directed = _both_ways(edges)
    mins = directed.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"), F.count(F.lit(1)).alias("n"))
    linked = _join_least(directed.filter(F.col("v") > F.col("u")), mins, hub_edges)
    return linked.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame, hub_edges: int) -> DataFrame:
    directed = _both_ways(edges).filter(F.col("v") <= F.col("u"))
    mins = directed.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
    linked = _join_least(directed, mins, hub_edges)
    out = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        mins.select("u", F.col("m").alias("v"))
    )
    return out.filter(F.col("u") != F.col("v")).distinct()


def _normalise(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter(
        F.col("u") != F.col("v")
    ).distinct()


def connected_components(edges: DataFrame, src: str, dst: str, max_rounds: int = 200) -> DataFrame:
    """(node, component): component is the smallest node id reachable from node.

    Each round's edge table is checkpointed, so the convergence test and the next
    round read it instead of recomputing the round. Both tables are sets, so they
    are equal when their sizes match and one holds nothing the other lacks.
    """
    work_root(edges.sparkSession)  # checkpoints go to the session's shared checkpoint dir
    current = _normalise(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))).checkpoint()
    current_n = current.count()
    for _ in range(max_rounds):
        hub_edges = max(2 * current_n // MOST_HUBS, 100)
        nxt = _normalise(_small_star(_large_star(current, hub_edges), hub_edges)).checkpoint()
        nxt_n = nxt.count()
        same = nxt_n == current_n and nxt.exceptAll(current).limit(1).count() == 0
        current, current_n = nxt, nxt_n
        if same:
            break
    else:
        raise RuntimeError("connected components did not converge")
    nodes = _both_ways(current).groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("component"))
    return nodes.select(F.col("u").alias("node"), "component")
