"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.common import stored


def _towards_minimum(links: DataFrame) -> DataFrame:
    """``(node, near)``: every node with the smallest node among itself and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("near"))


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node in ``links`` (``a``, ``b``): the smallest node it is connected with.

    Alternates two steps until nothing changes: each node's larger
    neighbours are linked to its smallest one, then its smaller neighbours
    are. Trees flatten into stars within a few rounds, whatever their depth,
    and minima are combined before each shuffle, so a node with very many
    links is no bottleneck. Each round is stored, not kept in executors.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _towards_minimum(both)
        large = both.join(low, F.col("a") == F.col("node")).where("b > a").select(F.col("b").alias("a"), F.col("near").alias("b"))
        large = large.unionByName(low.where("near < node").select(F.col("node").alias("a"), F.col("near").alias("b"))).distinct()
        low = _towards_minimum(large)
        small = large.join(low, F.col("a") == F.col("node")).where("b != near").select(F.col("b").alias("a"), F.col("near").alias("b"))
        edges = stored(small.unionByName(low.select(F.col("node").alias("a"), F.col("near").alias("b"))).where("a != b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
