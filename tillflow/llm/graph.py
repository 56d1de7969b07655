"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that is not the smallest of its component.

    ``links`` has integer columns ``a`` and ``b``.  Alternates the large-star
    and small-star steps of Kiveris et al. (2014): every node hands its
    neighbours its smallest neighbour, until all links point at the smallest
    node.  Each round is a grouped minimum and a join, so a node may have any
    number of links, and no part of the graph reaches the driver.
    """
    pairs = stored(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
    )
    seen = None
    while True:
        size = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if not size[0] or size == seen:
            return pairs
        seen = size
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = stored(large.distinct())
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (
            large.join(lowest, "node")
            .select(F.explode(F.array(F.struct("node", "low"), F.struct(F.col("root").alias("node"), "low"))).alias("x"))
            .select("x.node", F.col("x.low").alias("root"))
        )
        pairs = stored(small.where("node <> root").distinct())
