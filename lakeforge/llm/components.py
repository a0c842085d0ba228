"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.batches import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) of every node that has a link.

    Alternates two steps until nothing changes: every node ties its larger neighbours to its
    smallest one (large star), then its smaller neighbours and itself (small star). The number
    of links never grows, and the rounds grow with the logarithm of the longest path. Links
    with a null end or to the node itself are ignored.
    """
    links = stored(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = (both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        pairs = F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v"))))
        links = stored(large.join(lowest, "u").select(pairs.alias("p")).select("p.u", "p.v").where("u != v").distinct(), "links")
