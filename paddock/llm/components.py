"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import keep


def _smallest(frame: DataFrame, node: str, other: str) -> DataFrame:
    return frame.groupBy(node).agg(F.min(other).alias("low"))


def connected(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Give each linked node the smallest node it can reach.

    Returns ``node, root``, one row per node that has a link to another one,
    roots included.  Null ends and self-links are ignored; repeated links count
    once.  Each round hangs every node's larger neighbours, then its smaller
    ones, under its smallest neighbour, until each component is a star; the
    number of rounds grows with the logarithm of a component's diameter.  No
    step gathers a component in one place.
    """
    edges = keep(links.where(F.col(a) != F.col(b))
                 .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        large = (both.join(_smallest(both, "u", "v"), "u").where("v > u")
                 .select(F.col("v").alias("hi"), F.least("u", "low").alias("lo")).distinct())
        small = large.join(_smallest(large, "hi", "lo"), "hi")
        edges = keep(small.select("hi", F.col("low").alias("lo"))
                     .unionByName(small.select(F.col("lo").alias("hi"), F.col("low").alias("lo")))
                     .where("hi != lo").distinct())
    return (edges.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
            .unionByName(edges.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct()))
