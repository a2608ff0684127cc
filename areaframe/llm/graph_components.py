"""Connected components of links between 64-bit nodes, by shuffles alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areaframe.llm.written import written


def _to_least(links: DataFrame, strictly_above: bool) -> DataFrame:
    """Link each neighbour of a node (only larger ones, if asked) to the node's least neighbour or itself."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
    met = links.join(least, F.col("a") == F.col("node"))
    moved = met.where(F.col("b") > F.col("a")) if strictly_above else met.where(F.col("b") != F.col("least"))
    out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not strictly_above:
        out = out.union(least.where(F.col("node") != F.col("least")).select("node", "least"))
    return out.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the component's least node.

    Alternates two steps until nothing changes: every node links its larger neighbours to its
    least one, then all its smaller neighbours and itself. Each keeps components whole and never
    adds links, and the number of passes grows with the logarithm of the longest chain. Empty
    links give an empty result; loops and repeated links do no harm.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    mark = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = mark(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        links = written(_to_least(_to_least(both, True), False), "links")
        now = mark(links)
        if now == before:
            break
        before = now
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select("b", "b")).distinct()
