"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larch.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` (columns ``a``, ``b``).

    A component is named by its smallest node. Alternating star contractions:
    each step links a node's neighbours to the smallest of them, so the number
    of edges never grows and long chains shrink by halves. Steps end when the
    edges no longer change. Self-links and nulls are ignored.
    """
    smaller, larger = F.least("a", "b"), F.greatest("a", "b")
    edges = edges.where("a <> b").select(larger.alias("a"), smaller.alias("b")).distinct()
    edges, before = stored(edges, "component-edges"), None
    while True:
        # Larger neighbours of each node move to its smallest neighbour.
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Smaller neighbours, and the node itself, move to the smallest one.
        edges = edges.where("a <> b").distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = moved.union(lowest.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        edges = stored(edges, "component-edges")
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.union(roots).select(F.col("a").alias("node"), F.col("b").alias("component"))
