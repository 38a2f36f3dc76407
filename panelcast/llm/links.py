"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.texts import stored

#: Links from which on the tables of nodes are merged, as too large for the driver. Their files are
#: compressed, so Spark would take them for small ones.
MANY_LINKS = 500_000


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for each node of ``a``-``b``; a stored table.

    Each step links every node's larger neighbours, then its smaller ones, to the smallest
    (the alternating stars of Kiveris et al., 2014). Edges to nulls are left out.
    """
    links = stored(edges.select("a", "b").where("a <> b").distinct(), "links")
    seen = None
    while (state := tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())) != seen:
        seen = state
        sized = lambda nodes, n=state[0]: nodes.hint("merge") if n > MANY_LINKS else nodes
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(sized(least), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(sized(least), "a")
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        links = stored(small.where("a <> b").distinct(), "links")
    own = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stored(links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(own), "components")
