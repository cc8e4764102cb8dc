"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staybook.session import reliable_checkpoint


def _towards_lowest(links: DataFrame) -> DataFrame:
    """One round: every node's neighbours are linked to the lowest node seen, larger ones first."""
    both = links.union(links.select("low", "node"))
    lowest = both.groupBy("node").agg(F.min("low").alias("lowest")).withColumn("lowest", F.least("node", "lowest"))
    links = both.join(lowest, "node").filter("low > node").select(F.col("low").alias("node"), F.col("lowest").alias("low")).distinct()
    lowest = links.groupBy("node").agg(F.min("low").alias("lowest"))
    moved = links.join(lowest, "node").filter("low > lowest").select("low", "lowest")
    return lowest.union(moved).toDF("node", "low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The lowest node that each linked node can reach: columns `node` and `low`.

    `links` has two columns of ids. Nodes that are the lowest of their component
    are left out, and so are links of a node to itself. The rounds needed grow
    with the logarithm of the longest path; each writes no more links than it read.
    """
    a, b = links.columns
    links = links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct()
    state = None
    while True:
        links = reliable_checkpoint(links)
        before, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == before:
            return links
        links = _towards_lowest(links)
