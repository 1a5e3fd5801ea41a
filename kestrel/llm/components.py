"""Connected components of a graph of links, without a hot or growing task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.storage import written


def _with_least(edges: DataFrame) -> DataFrame:
    """Rows ``u, v`` with ``least``: the smallest of ``u`` and all its ``v``."""
    least = edges.groupBy(F.col("u").alias("_u")).agg(F.min("v").alias("_v"))
    return edges.join(least, F.col("u") == F.col("_u")).select("u", "v", F.least("u", "_v").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; the component is its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones,
    below the smallest node beside it, until every component is a star.  The
    number of rounds grows with the logarithm of the longest chain.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = written(edges, "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        smaller = _with_least(larger.distinct())
        hung = smaller.select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(smaller.select("u", F.col("least").alias("v")))
        edges = written(hung.where("u <> v").distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
