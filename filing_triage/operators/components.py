"""Connected components of a graph given as links.

Alternates two steps until nothing changes. In the first, every node hands
the smallest node of its neighbourhood to its larger neighbours; in the
second, to its smaller ones. Either step keeps the components and brings
the graph closer to one star around each component's smallest node. The
number of rounds grows with the logarithm of the longest chain, not with
its length, and there is no limit on it. Minima are combined before the
shuffle and handed out by a join, so a node with very many links is never
gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filing_triage.session import shared_folder


def _hand_out(links: DataFrame, to: Column) -> DataFrame:
    """Link the neighbours chosen by ``to`` with the smallest of node and neighbours."""
    smallest = links.groupBy("node").agg(F.min("other").alias("_min"))
    return (links.join(smallest, "node")
            .withColumn("_min", F.least("_min", "node"))
            .where(to)
            .select(F.col("other").alias("node"), F.col("_min").alias("other")))


def _to_larger(stars: DataFrame) -> DataFrame:
    both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return _hand_out(both, F.col("other") > F.col("node")).distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    smallest = down.groupBy("node").agg(F.min("other").alias("_min"))
    moved = (down.join(smallest, "node").where(F.col("other") != F.col("_min"))
             .select(F.col("other").alias("node"), F.col("_min").alias("other")))
    return moved.unionByName(smallest.withColumnRenamed("_min", "other")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): for every node of ``links`` its component's smallest node.

    ``links`` has two columns of one type; order, repeats, loops and rows
    with a NULL don't matter. Nodes that are linked with no other node are
    left out.
    """
    a, b = links.columns[:2]
    shared_folder(links.sparkSession)
    stars = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
             .distinct().checkpoint())
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other")),
                          F.bit_xor(F.xxhash64("other", "node"))).first()
        if state == before or state[0] == 0:
            return stars.withColumnRenamed("other", "component")
        before = state
        stars = _to_smaller(_to_larger(stars)).checkpoint()
