"""Connected components of large sparse graphs with DataFrames.

Implements the alternating Large-Star / Small-Star algorithm of Kiveris,
Lattanzi, Mirrokni, Rastogi and Vassilvitskii ("Connected Components in
MapReduce and Beyond", SoCC 2014).  Every step is a grouped minimum plus an
equi-join, so no node's neighbour list is ever collected into one row, and the
number of rounds grows with the logarithm of the component size, not its
diameter.  Each round's edges are checkpointed to the shared checkpoint folder,
which keeps the plan short and lets a lost executor recompute only the last
round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesight.session import cut_lineage


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, without self-loops or repeats."""
    e = edges.where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of a node to the minimum of its
    closed neighbourhood."""
    both = _undirected(edges)
    m = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    larger = both.where(F.col("dst") > F.col("src"))
    return larger.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the minimum of those neighbours."""
    oriented = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).distinct()
    m = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    spokes = oriented.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    hubs = m.select("src", F.col("m").alias("dst"))
    return spokes.unionByName(hubs).where(F.col("src") != F.col("dst")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge points from a leaf to its only centre and no centre is a leaf."""
    leaves = edges.groupBy("src").agg(F.count_distinct("dst").alias("centres"))
    if leaves.where(F.col("centres") > 1).limit(1).count() > 0:
        return False
    centres = edges.select(F.col("dst").alias("src")).distinct()
    return centres.join(edges.select("src"), "src", "left_semi").limit(1).count() == 0


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every vertex; ``component`` is the smallest vertex
    of its component.  ``vertices`` has a column ``id``; ``edges`` has ``src, dst``."""
    current = cut_lineage(edges.select("src", "dst"))
    while True:
        current = cut_lineage(small_star(large_star(current)))
        if _is_star_forest(current):
            break
    labels = current.select(F.col("src").alias("id"), F.col("dst").alias("component"))
    return vertices.select("id").distinct().join(labels, "id", "left").select(
        F.col("id").alias("vertex"), F.coalesce(F.col("component"), F.col("id")).alias("component")
    )
