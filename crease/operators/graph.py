"""Connected components of a graph held as an edge DataFrame.

Every node points to its smallest neighbour if that is smaller than itself.
Following the pointers to their ends gives trees, and each tree becomes one
node of a smaller graph, whose edges are those between different trees. That
repeats until no edge is left. A node either joins another or is joined by
one within two rounds, so the graph shrinks by half in that time, and edges
within a tree are not read again. Each round is stored below
``spark.checkpoint.dir``, so a lost executor never replays the whole history,
and Spark knows how large both sides of a join are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.sources.tables import stored


def _tree_roots(parents: DataFrame) -> DataFrame:
    """``parents`` with each node's ``component`` moved to the end of its chain of components."""
    while True:
        above = parents.select(F.col("node").alias("component"), F.col("component").alias("_above"))
        moved = stored(parents.join(above, "component").select("node", "component", "_above"), "graph-parents")
        parents = moved.select("node", F.col("_above").alias("component"))
        if moved.filter("component != _above").isEmpty():
            return parents


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` where component is the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst``; edges are taken as undirected
    and those with a null end are left out.
    """
    edges = edges.select("src", "dst").dropna()
    both = stored(edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct(), "graph-edges")
    labels = None
    while labels is None or not both.isEmpty():
        least = both.groupBy(F.col("src").alias("node")).agg(F.least("node", F.min("dst")).alias("component"))
        roots = _tree_roots(stored(least, "graph-parents"))
        if labels is None:
            labels = roots
        else:
            later = roots.select(F.col("node").alias("component"), F.col("component").alias("_root"))
            labels = labels.join(later, "component", "left").select("node", F.coalesce("_root", "component").alias("component"))
            labels = stored(labels, "graph-labels")
        start = roots.select(F.col("node").alias("src"), F.col("component").alias("_start"))
        end = roots.select(F.col("node").alias("dst"), F.col("component").alias("_end"))
        between = both.join(start, "src").join(end, "dst").filter("_start != _end")
        both = stored(between.select(F.col("_start").alias("src"), F.col("_end").alias("dst")).distinct(), "graph-edges")
    return labels


def teammate_components(players: DataFrame) -> DataFrame:
    """Players linked by appearing in the same team list of the same match.

    Each team list is linked as a star around its smallest name, which
    connects the same players as all pairs would with a tenth of the edges.
    """
    hub = players.groupBy("match_id", "team").agg(F.min("player").alias("_hub"))
    edges = players.join(hub, ["match_id", "team"]).select(F.col("player").alias("src"), F.col("_hub").alias("dst"))
    comp = connected_components(edges)
    sized = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sized, "component").select(F.col("node").alias("player"), "component", "component_size")
