"""Connected components of an edge table by alternating large-star / small-star rounds.

Each round is two grouped minimum aggregates and two joins on the edge table
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014); it
converges in O(log^2 n) rounds.  No node's neighbour list is ever collected,
so a hub node of huge degree costs one partial aggregate, not one task's memory.
The edge table is checkpointed every round; only the count of changed edges
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _undirected(edges: DataFrame) -> DataFrame:
    e = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).where(F.col("u") != F.col("v"))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    # m(u) = min of u and its neighbours; link every larger neighbour v of u to m(u).
    m = e.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least(F.col("u"), F.col("mv")).alias("m"))
    out = e.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    # Orient every edge from the larger to the smaller end, m(u) = min over u and
    # its smaller neighbours; link u and each of those neighbours to m(u).
    d = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    m = d.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least(F.col("u"), F.col("mv")).alias("m"))
    linked = d.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    out = linked.unionByName(own).where(F.col("u") != F.col("v")).distinct()
    return out.unionByName(out.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id") -> DataFrame:
    """(id, component): component = the smallest node id of the node's component.

    ``edges`` has columns (src, dst) over node ids; isolated nodes label themselves.
    """
    e = cut_lineage(_undirected(edges))
    while True:
        nxt = cut_lineage(_small_star(_large_star(e)))
        # One action over both differences: any row found means the edges moved.
        changed = nxt.exceptAll(e).unionByName(e.exceptAll(nxt)).limit(1).count()
        e = nxt
        if changed == 0:
            break
    labels = e.groupBy("u").agg(F.min("v").alias("mv")).select(
        F.col("u").alias(node), F.least(F.col("u"), F.col("mv")).alias("component")
    )
    ids = nodes.select(node).distinct()
    return ids.join(labels, node, "left").select(node, F.coalesce(F.col("component"), F.col(node)).alias("component"))


def star_edges(memberships: DataFrame, group_cols: list[str], member: str) -> DataFrame:
    """(src, dst) linking every member of a group to the group's smallest member.

    The star has the connectivity of the group's clique with one edge per
    member, so groups of any size never emit all their pairs.
    """
    heads = memberships.groupBy(*group_cols).agg(F.min(member).alias("_head"))
    return (
        memberships.join(heads, group_cols)
        .where(F.col(member) != F.col("_head"))
        .select(F.col(member).alias("src"), F.col("_head").alias("dst"))
        .distinct()
    )
