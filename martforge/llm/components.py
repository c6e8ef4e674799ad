"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.tables import store


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node, component``.

    ``links`` has two columns, ``a`` and ``b``. Every round ties each node's larger
    neighbours, and then its smaller ones, to its smallest neighbour. Rounds
    only ever take minima, so no task gathers a node's neighbours, and their
    number follows the logarithm of the longest chain. Nodes linked only to
    themselves are left out.
    """
    edges = store(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        outward = both.join(nearest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        outward = outward.unionByName(nearest.filter("root < a").select("a", F.col("root").alias("b"))).distinct()
        nearest = outward.groupBy("a").agg(F.min("b").alias("root"))
        inward = outward.join(nearest, "a").filter("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = store(
            inward.unionByName(nearest.select("a", F.col("root").alias("b"))).distinct(), "components"
        )
        # Sums of hashes in decimals can't overflow, and tell whether anything changed.
        before, state = state, edges.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
