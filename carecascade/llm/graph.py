"""Connected components of large graphs, computed by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecascade.llm.tables import dealt_apart, stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """For rows (node, other): ``other`` beside the smallest of the node and all its others."""
    smallest = edges.groupBy(F.col("node").alias("_node")).agg(F.min("other").alias("_least"))
    return (edges.join(dealt_apart(smallest, "_node"), F.col("node") == F.col("_node"))
            .select("node", "other", F.least("node", "_least").alias("least")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Rounds of large-star and small-star steps: first every node's larger
    neighbours, then its smaller ones, are linked to the smallest neighbour
    instead, until every component is a star.  Rounds grow with the logarithm
    of the longest path.  Links with a null end, and from a node to itself, say
    nothing and are left out.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                   .filter("a is not null and b is not null and a <> b").distinct())
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return (edges.select("node", F.col("other").alias("component"))
                    .union(edges.select("other", "other").distinct()))
        before = now
        both = edges.union(edges.select("other", "node"))
        large = (_to_smallest(both).filter("other > node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        moved = _to_smallest(large).select(F.explode(F.array(
            F.struct("node", F.col("least").alias("other")),
            F.struct(F.col("other").alias("node"), F.col("least").alias("other")))).alias("e"))
        edges = stored(moved.select("e.node", "e.other").filter("node <> other").distinct())
