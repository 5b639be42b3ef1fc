"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horizoncast.llm.rows import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: rows (node, root), root the component's least node.

    ``links`` has two columns of node numbers.  Each pass points all larger neighbours
    of a node at the least node it knows, then all smaller ones, until nothing changes;
    chains shorten geometrically and no group is ever gathered in one task.  Nodes
    without a link to another node do not appear.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                   .where("node > root").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = (both.join(least, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        low = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(low, "node").where("root > least")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")))
        edges = stored(small.union(low.select("node", "least")).distinct(), "links")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges
        state = seen
