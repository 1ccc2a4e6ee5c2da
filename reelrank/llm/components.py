"""Connected components of an undirected graph, by contraction."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The component of each node that has a link.

    ``links`` holds pairs ``a``, ``b`` of long ids, in any direction, repeated
    or not; pairs with a null and links of a node to itself are ignored.
    Returns ``node`` and ``root``, the smallest id of the node's component.

    In each round every node joins the smallest of itself and its neighbours,
    in an order that changes from round to round (ids xor a random number), and
    links between joined nodes vanish. A fair share of the nodes goes in each
    round whatever the shape of the graph, so long chains take few rounds.
    """
    rng = random.Random(0)
    left = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    roots = left.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not left.isEmpty():
        salt = F.lit(rng.getrandbits(62))
        both = left.union(left.select("b", "a"))
        joined = stored(
            both.groupBy("a")
            .agg(F.min(F.col("b").bitwiseXOR(salt)).alias("near"))
            .select(F.col("a").alias("from"), F.least("near", F.col("a").bitwiseXOR(salt)).bitwiseXOR(salt).alias("to")),
            "joined",
        )
        roots = roots.join(joined, F.col("root") == F.col("from"), "left").select("node", F.coalesce("to", "root").alias("root"))
        ends = left.join(joined, F.col("a") == F.col("from")).select(F.col("to").alias("a"), "b")
        ends = ends.join(joined, F.col("b") == F.col("from")).select("a", F.col("to").alias("b"))
        left = stored(ends.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    roots = stored(roots, "roots")
    smallest = roots.groupBy("root").agg(F.min("node").alias("smallest"))
    return roots.join(smallest, "root").select("node", F.col("smallest").alias("root"))
