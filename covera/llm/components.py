"""Connected components of a link table, without holding it in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covera.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: (node, component).

    ``links`` has two long columns a and b.  Each round hangs the neighbours
    of every node on the smallest of them, first the larger neighbours, then
    the smaller ones, until every node hangs on its component's smallest node
    (O(log^2 n) rounds).  A node with very many neighbours is aggregated
    map-side and joined, never collected.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                    .distinct(), "component-links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.least("node", F.min("low")).alias("root"))
        large = (both.join(lowest, "node").where("low > node")
                 .select(F.col("low").alias("node"), F.col("root").alias("low")).distinct())
        lowest = large.groupBy("node").agg(F.min("low").alias("root"))
        small = (large.join(lowest, "node")
                 .select(F.explode(F.array("low", "node")).alias("node"), F.col("root").alias("low"))
                 .where("node <> low").distinct())
        edges = written(small, "component-links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select("node", F.col("low").alias("component"))
        before = now
