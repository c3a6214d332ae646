"""Connected components by alternating star steps, as DataFrame joins and aggregations.

Each round links every node's neighbours to the smallest node among them: first the
larger ones (large star), then the smaller ones (small star). Paths shrink by a constant
factor, so the number of rounds grows with the logarithm of the longest chain, and at
the end every node points to the smallest one of its component. No pairs of a node's
neighbours are ever made: a step leaves at most as many edges as it was given. Each
round is checkpointed to the session's checkpoint folder, which cuts the lineage; Spark
removes old checkpoints where ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.session import scratch_root


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from a larger node to a smaller one, and so do those returned."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    others = edges.join(smallest, "u").filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()


def components_of_edges(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    Edges with a null end are ignored. An edge from a node to itself makes it a component.
    """
    scratch_root(edges.sparkSession)
    known = edges.select("a", "b").filter(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct().checkpoint()
    current = known.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    state = None
    while True:
        current = _small_star(_large_star(current)).checkpoint()
        digest = F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))
        before, state = state, current.agg(F.count(F.lit(1)), digest).first()
        if state == before:
            break
    roots = known.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return roots.join(current.select(F.col("u").alias("node"), "v"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``links(node, hub)``, which are linked when they share a hub.

    A hub links each of its nodes to the smallest one, so a hub of very many nodes costs
    one edge for each. Null nodes or hubs are ignored.
    """
    known = links.select("node", "hub").filter(F.col("node").isNotNull() & F.col("hub").isNotNull())
    smallest = known.groupBy("hub").agg(F.min("node").alias("b"))
    return components_of_edges(known.join(smallest, "hub").select(F.col("node").alias("a"), "b"))
