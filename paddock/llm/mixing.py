"""Mixing sources to target weights with a limit on repetition.

Every source gets words in proportion to its weight.  A source that would be repeated
more than the limit is held there, and what it can't take is shared out again among the
others by weight, until all fit.  Documents are then taken a whole number of times plus,
for the fraction that is left, a seeded choice among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.tables import keep

STRATUM_ROWS = 10_000
PHASES = 16
SEED = 17


def count_words(text: Column) -> Column:
    """Words separated by ASCII blanks; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, by code point with null last, the listed weights in turn."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double"))


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``: ``share`` of all words by weight, ``max_epochs`` times its own at most.

    ``sources`` has one row per source with ``source_size`` and ``weight``.  Sorted by
    the level at which each is full, the final level is the highest one at which the
    sources before a row are full and the rest share what is left.
    """
    full = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    held = F.coalesce(F.sum(full).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - held) / rest
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(full, F.col("weight") * F.col("level"))).drop("level"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                max_epochs: float = 2, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id, source, text``; other columns are ignored, and so is a
    null source treated as a source of its own.  Returns ``doc_id, size, source_size,
    target, times``, one row per input row: the words of the document and of its
    source, the words the source should give, and the whole times the document is
    taken.  A text that is null or blank has size 0.

    For the fraction of a repetition, a source's documents stand in order of size and
    every so many-th is taken, so that long and short ones are taken alike; of some
    starting points, drawn by ``seed``, the one that comes nearest to the target
    serves.  Documents of equal size are numbered in parts of bounded size.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    sized = keep(docs.select("doc_id", F.col("source").cast("string").alias("source"), count_words(F.col("text")).alias("size"))
                 .withColumn("key", key).withColumn("draw", F.xxhash64(F.lit(seed), "doc_id")))
    sources = sized.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    targets = water_fill(cycled_weights(sources, weights), share, max_epochs)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = keep(targets.withColumn("rate", rate))

    equal = sized.groupBy("key", "size").agg(F.ceil(F.count("*") / STRATUM_ROWS).alias("parts"))
    parted = sized.join(equal, ["key", "size"]).withColumn("part", F.pmod("draw", "parts"))
    before = Window.partitionBy("key").orderBy("size", "part").rowsBetween(Window.unboundedPreceding, -1)
    strata = (parted.groupBy("key", "size", "part").agg(F.count("*").alias("rows"))
              .withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0))).drop("rows"))
    inside = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy("draw", "doc_id"))
    placed = keep(parted.withColumn("inside", inside).join(strata, ["key", "size", "part"])
                  .select("doc_id", "key", "size", (F.col("before") + F.col("inside")).alias("place"))
                  .join(targets.select("key", "source_size", "target", "rate"), "key"))

    fraction = F.col("rate") - F.floor("rate")
    start = lambda phase: (phase + F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(997)) / 997) / PHASES
    taken = lambda phase: (F.floor((F.col("place") + start(phase)) * fraction)
                           - F.floor((F.col("place") - 1 + start(phase)) * fraction) + F.floor("rate"))
    sums = placed.groupBy("key").agg(F.first("target").alias("aim"),
                                     *[F.sum(F.col("size") * taken(F.lit(k))).alias(f"sum_{k}") for k in range(PHASES)])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"sum_{k}") - F.col("aim")).alias("off"), F.lit(k).alias("phase")) for k in range(PHASES)]))
    phases = sums.select("key", nearest["phase"].alias("phase"))
    return (placed.join(phases, "key")
            .select("doc_id", "size", "source_size", "target", taken(F.col("phase")).cast("int").alias("times")))
