"""Connected components of a graph given as pairs, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.frames import settled


def _to_least(pairs: DataFrame) -> DataFrame:
    """Each node's neighbours in ``pairs`` (node, other), next to the least of them and itself.

    The join is never a broadcast: a few megabytes in each of many rounds would pile up on the driver.
    """
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return pairs.join(least.hint("merge"), "node")


def component_roots(links: DataFrame) -> DataFrame:
    """For links (a long, b long), each linked node with the least node that it can reach.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    least one, then its smaller neighbours and itself. The links end as stars around the least
    node of each component after a number of rounds that grows with the logarithm of its size.
    """
    stars = settled(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                    .distinct())
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        near = _to_least(large.distinct())
        small = near.where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = small.unionByName(near.select("node", F.col("least").alias("other"))).distinct()
        stars = settled(small)
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select("node", F.col("other").alias("root"))
        state = now
