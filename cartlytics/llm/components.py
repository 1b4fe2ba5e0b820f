"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


#: Links in a partition of the link table, on average; most link tables are small.
_PARTITION_LINKS = 1 << 19


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node, root: each linked node and the smallest node it reaches.

    ``links`` has long columns a and b. Roots themselves are not listed. A
    round points every node's larger neighbours, then its smaller ones, at the
    smallest neighbour; the number of rounds grows with the logarithm of a
    component's size. Each round is checkpointed, so lost executors cost one
    round at most.
    """
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
             .distinct().checkpoint())
    parts = 1 + edges.count() // _PARTITION_LINKS
    edges, before = edges.coalesce(parts), None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        edges = _to_smallest(_to_smallest(both, larger=True), larger=False).distinct().coalesce(parts).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if state == before:
            return edges
        before = state


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of each node to its smallest neighbour."""
    smallest = edges.groupBy("node").agg(F.min("root").alias("least"))
    seen = edges.join(smallest, "node")
    if larger:
        moved = seen.where("root > node").select(F.col("root").alias("node"),
                                                 F.least("node", "least").alias("root"))
    else:
        moved = (seen.where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .unionByName(smallest.select("node", F.col("least").alias("root"))))
    return moved.where("node <> root")
