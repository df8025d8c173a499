"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerpulse.llm.shared_storage import saved


def _ranked(node: str, round_number: int) -> F.Column:
    """A node with a pseudo-random rank, drawn anew in each round."""
    return F.struct(F.xxhash64(node, F.lit(round_number)).alias("rank"), F.col(node).alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node in ``links(a long, b long)``; a component's nodes share one root.

    In each round every node merges into the lowest-ranked of itself and its
    neighbours, and what is left is linked again.  Random ranks make the number
    of nodes shrink geometrically, in long chains too.  The merges are then
    followed to their end.  A node's neighbours are only ever reduced to one,
    never gathered.
    """
    links = links.where("a <> b").select("a", "b")
    left = saved(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    merges: list[DataFrame] = []
    while not left.isEmpty():
        lowest = left.groupBy("a").agg(F.min(_ranked("b", len(merges))).alias("b"))
        merge = saved(lowest.select("a", F.least(_ranked("a", len(merges)), "b")["node"].alias("into")))
        merges.append(merge)
        to = merge.select(F.col("a").alias("b"), F.col("into").alias("b_into"))
        left = saved(
            left.join(merge, "a").join(to, "b").where("into <> b_into")
            .select(F.col("into").alias("a"), F.col("b_into").alias("b")).distinct()
        )

    def follow(found: DataFrame, merge: DataFrame) -> DataFrame:
        step = merge.select(F.col("a").alias("root"), F.col("into").alias("next"))
        return found.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))

    nodes = links.limit(0).select("a", F.col("b").alias("into")) if not merges else merges[0]
    return reduce(follow, merges[1:], nodes.select(F.col("a").alias("node"), F.col("into").alias("root")))
