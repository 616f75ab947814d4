"""Connected components of an undirected graph given as an edge table.

The alternating large-star / small-star method of Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii ("Connected Components in MapReduce and
Beyond", SoCC 2014) needs O(log^2 n) rounds whatever the diameter, and each
round is a few aggregations and joins on the edge table, whose size never
grows.  A node with a huge neighbourhood becomes one aggregated row joined
back to its edges, which adaptive skew-join handling splits over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed


def _undirected(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(u, v) with u > v, self loops and repeats removed."""
    return (edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
            .select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its closed neighbourhood."""
    sym = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = sym.groupBy("u").agg(F.min("v").alias("_mv")).select("u", F.least("_mv", "u").alias("m"))
    return (sym.where(F.col("v") > F.col("u")).join(m, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    out = (e.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
           .unionByName(m.select(F.col("u").alias("a"), F.col("m").alias("b"))))
    return (out.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())


def _is_star_forest(e: DataFrame) -> bool:
    """True when every larger end has one smaller neighbour and no smaller end is a larger end."""
    if e.groupBy("u").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1).limit(1).count():
        return False
    centers = e.select(F.col("v").alias("u")).distinct()
    return centers.join(e.select("u").distinct(), "u", "left_semi").limit(1).count() == 0


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, component) for every node named by an edge; component is the smallest node id of its group.

    Rounds run until the edges form stars around each group's smallest node,
    which the method guarantees; every round's edges are checkpointed, so the
    lineage stays one round long.
    """
    nodes = (edges.select(F.col(src).alias("node")).unionByName(edges.select(F.col(dst).alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    e = checkpointed(_undirected(edges, src, dst))
    while True:
        e = checkpointed(_small_star(checkpointed(_large_star(e))))
        if _is_star_forest(e):
            break
    labels = e.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return (nodes.join(labels, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
