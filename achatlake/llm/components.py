"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from achatlake.llm.staging import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node that it can reach.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and self-links do not matter.
    Returns ``node`` and ``root`` for every node that has a link to another one; roots are included.

    Each round hangs a node's larger neighbours on its smallest neighbour, then does the same with
    the smaller ones, until only stars are left. That takes about log(n) rounds, even for long chains.
    Minimums are combined before the shuffle, so a node with very many links is no bottleneck.
    """
    edges = stored(_downward(links), "components")
    state = None
    while state != (state := _digest(edges)) and state[0]:
        both = edges.union(edges.select("b", "a")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        large = (both.where("near > node").join(least, "node")
                 .select(F.col("near").alias("a"), F.least("node", "least").alias("b")))
        large = stored(_downward(large), "components")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(_downward(small.union(least.select("a", "least"))), "components")
    return (edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
            .union(edges.select("b", "b").distinct()))


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node ``a`` to the smaller node ``b``."""
    return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where("a <> b").distinct())


def _digest(edges: DataFrame) -> tuple[int, int]:
    """Count and order-free hash of the links, to see whether a round changed anything."""
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("hash")).first()
    return row["n"], row["hash"]
