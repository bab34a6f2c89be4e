"""Race-ordered validation folds, the tail holdout and class balance.

Ordering all races (or all rows) of every series needs a global position,
which is computed without a window over the whole table (see :func:`in_order`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import round_half_even
from paddock.session import checkpoint_dir

RACE = ["series_id", "year", "round"]


def in_order(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Adds ``position``, 0 to ``total`` - 1, in the order given.

    Rows are dealt to tasks by range, so that each task numbers its own stretch;
    only the length of each stretch is added up over all.
    """
    checkpoint_dir(rows.sparkSession)
    # An id holds the number of the task above the lower 33 bits and that of the row in them.
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__id", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("__id", 33)
    lengths = dealt.groupBy(task.alias("__task")).agg(F.count(F.lit(1)).alias("__length"))
    before = F.sum("__length").over(Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1))
    starts = lengths.select("__task", F.coalesce(before, F.lit(0)).alias("__start"), F.sum("__length").over(Window.partitionBy()).alias("total"))
    return dealt.withColumn("__task", task).join(F.broadcast(starts), "__task").withColumn(
        "position", F.col("__start") + F.col("__id").bitwiseAND(F.lit((1 << 33) - 1))).drop("__task", "__id", "__start")


def race_positions(rows: DataFrame) -> DataFrame:
    """Distinct races of ``rows`` with their 1-based position in
    (year, round, series_id) order, and the number of races ``R``."""
    placed = in_order(rows.select(*RACE).distinct(), "year", "round", "series_id")
    return placed.select(*RACE, (F.col("position") + 1).alias("position"), F.col("total").alias("R"))


def race_time_folds(rows: DataFrame, k: int = 5) -> DataFrame:
    """Expanding folds of whole races: fold i trains on the first i x size
    races and tests on the next size, size = max(1, R // (k + 1)).  Folds
    with no test race are left out; races after the last test block are
    unused.  One row per fold and race with ``role`` train or test."""
    pos = race_positions(rows)
    size = F.greatest(F.lit(1), F.floor(F.col("R") / (k + 1)))
    block = F.ceil(F.col("position") / size)  # the first fold that trains on it
    last_fold = F.least(F.lit(k), F.ceil(F.col("R") / size) - 1)
    with_blocks = pos.withColumns({"__block": block, "__last": last_fold})
    folds_trained = F.when(
        F.col("__block") <= F.col("__last"),
        F.sequence(F.col("__block").cast("int"), F.col("__last").cast("int")),
    ).otherwise(F.array().cast("array<int>"))
    train = with_blocks.select(*RACE, F.explode(folds_trained).alias("fold")) \
        .withColumn("role", F.lit("train"))
    test = with_blocks.where((F.col("__block") - 1 >= 1) & (F.col("__block") - 1 <= F.col("__last"))) \
        .select(*RACE, (F.col("__block") - 1).cast("int").alias("fold"), F.lit("test").alias("role"))
    train = train.where(F.col("fold") >= 1)
    return train.unionByName(test).select(F.col("fold").cast("int"), *RACE, "role")


def tail_holdout(features: DataFrame, share: float = 0.8) -> DataFrame:
    """Rows at 0-based positions floor(share x n) and after, in the order
    year, round, series_id, team, driver_abbr.  It may split a race."""
    placed = in_order(features.select(*RACE, "driver_abbr", "team"), "year", "round", "series_id", F.col("team").asc_nulls_first(), "driver_abbr")
    return placed.where(F.col("position") >= F.floor(F.col("total") * share)).select(*RACE, "driver_abbr", "team")


def class_balance(features: DataFrame, label: str = "top3_finish") -> DataFrame:
    """Positives, negatives, positive rate and the negatives-to-positives
    ratio (2 decimals; 5.0 without positives)."""
    counts = features.agg(
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
        F.count(F.lit(1)).alias("rows"),
    )
    return counts.select(
        "positives",
        "negatives",
        F.when(F.col("rows") > 0, F.col("positives") / F.col("rows")).alias("positive_rate"),
        F.when(F.col("positives") > 0, round_half_even(F.col("negatives") / F.col("positives"), 2))
        .otherwise(F.lit(5.0)).alias("ratio"),
    )
