"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.session import cut


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest node among them and itself.

    larger_only: tie neighbours above the node only (else those below it, and the node).
    """
    ways = links if not larger_only else links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ways.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    tied = ways.join(least, "a")
    if larger_only:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return tied.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; component is its smallest reachable node.

    links: (a, b) of one orderable type, in either direction; repeated rows and
    self-links change nothing, rows with a null are ignored. Each pass ties
    nodes to ever smaller neighbours until stars remain, which takes a number
    of passes that grows with the logarithm of the longest path. Nothing but
    two totals per pass reaches the driver.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before = cut(links), None
    while True:
        count, total = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not count or (count, total) == before:
            break
        before = count, total
        links = cut(_to_smallest(_to_smallest(links, True), False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
