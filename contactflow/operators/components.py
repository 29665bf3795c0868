"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.sources.scratch import Scratch


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``, a table of two id columns.

    ``component`` is the smallest node reachable.  Links are rewired round by round
    until each component is a star around its smallest node: first every node hands
    its smallest neighbour to its larger neighbours, then to its smaller ones.  The
    number of rounds grows with the logarithm of the longest chain; they go on until
    a round changes nothing.  Each node's smallest neighbour is a partial aggregate,
    stored before it is joined back, so adaptive execution can split the join for a
    node with very many links.  Links to null and links of a node to itself are ignored.
    """
    scratch = Scratch(links.sparkSession, "components")
    a, b = links.columns[:2]
    stars = scratch.store(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .distinct()
    )
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before or state[0] == 0:
            return (
                stars.select("node", F.col("other").alias("component"))
                .union(stars.select("other", "other"))
                .distinct()
            )
        before = state

        both = stars.union(stars.select("other", "node"))
        lowest = scratch.store(both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low")))
        outward = scratch.store(
            both.join(lowest, "node")
            .where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.col("low").alias("other"))
            .distinct()
        )
        low_inward = scratch.store(outward.groupBy("node").agg(F.min("other").alias("low")))
        inward = outward.join(low_inward, "node").where(F.col("other") != F.col("low")).select("other", "low")
        settled = scratch.store(low_inward.union(inward).toDF("node", "other").distinct())
        scratch.drop(stars, lowest, outward, low_inward)
        stars = settled
