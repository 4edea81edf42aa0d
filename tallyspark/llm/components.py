"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tallyspark.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node of ``links`` (columns ``a`` and ``b``), where
    ``root`` is the smallest node of the component.

    Every round first hangs each node's larger neighbours, then its smaller ones, on its
    smallest neighbour, until nothing moves; the number of rounds grows with the
    logarithm of the longest path.  Each round is written to the checkpoint folder.
    """
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .filter("a != b").distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = cut_lineage(
            edges.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b")).distinct()
