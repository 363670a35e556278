"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.llm.common import stored


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Connect every node's neighbours to the smallest id around it: the
    larger neighbours, or (otherwise) the smaller ones and the node itself."""
    if larger_only:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links  # a > b holds for every link
    # Stored, so that both sides of the join are shuffled for it and a hot node is split.
    least = stored(sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least_neighbours")
    joined = sides.join(least, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every linked node; ``component`` is the
    smallest node reachable.

    ``links`` has two bigint columns ``a`` and ``b``.  Each round moves links
    towards the smallest node around them; the number of rounds grows with
    the logarithm of the longest chain.  Sizes of hot nodes are reduced by
    partial aggregation before the joins, which adaptive execution splits.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    state = None
    while True:
        links = stored(_star(_star(links, True), False), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
