"""Structured Streaming jobs over landing folders.

Each job reads newly landed Parquet files with ``readStream`` and hands every
micro-batch to ``foreachBatch``.  Progress lives in the query's checkpoint;
a batch replayed after a failure writes to the same ``batch=<id>`` folder
with overwrite, so a restart neither loses nor doubles any output.  No
watermark is set: late rows are always accepted, and the stored tables, not
streaming state, hold what has been seen.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.landed import LandedResults
from paddock.sources.schemas import ENTRY_FEED, GRIDS, LAPS
from paddock.sources.store import Store

DRIVER_IN_RACE = ["series_id", "year", "round", "driver_number"]
LAP_ROWS = ("series_id long, driver_number string, lap_number int, lap_time_ms long, pit_out_ms long, "
            "year int, round int")


def _run(query_builder, checkpoint: str, available_now: bool = True, max_files: int | None = None):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def stream_rounds(spark: SparkSession, landing_dir: str, landed: LandedResults, checkpoint: str,
                  max_files_per_batch: int | None = None) -> DataFrame:
    """Store the races of each file as it lands; returns all versions stored.

    An intake is complete or not there at all, and a file is stored once, so a batch
    that is run again after a stop neither loses nor doubles anything.  The time of
    landing is stored with each race, so the order in which files are read is of no
    account to :func:`paddock.plans.intake.with_new_rounds`.
    """
    reader = spark.readStream.schema(ENTRY_FEED)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    feed = reader.option("latestFirst", False).parquet(landing_dir)
    _run(feed.writeStream.foreachBatch(lambda batch, batch_id: landed.take_in(batch)), checkpoint)
    return landed.versions()


def stream_lap_stats(spark: SparkSession, landing_dir: str, store: Store, checkpoint: str,
                     max_files_per_batch: int | None = None) -> DataFrame:
    """Per-driver race lap statistics kept current while laps arrive.

    Each batch folds its laps to one row per (race, driver, lap) and stores
    them under its batch id; the statistics of the drivers it touched are
    recomputed from all stored lap rows and written as that batch's update.
    Copies of a lap that arrive in different batches fold in that recompute.
    The stored laps are partitioned by season and round, so a batch opens only
    those it touched; the laps of a round share a file until they fill a task.
    """
    reader = spark.readStream.schema(LAPS)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    laps = reader.parquet(landing_dir)
    key = DRIVER_IN_RACE
    lap_rows = store.path("lap_rows")

    def apply(batch: DataFrame, batch_id: int) -> None:
        folded = batch.where(F.col("session") == "R").groupBy(*key, "lap_number").agg(
            F.min("lap_time_ms").alias("lap_time_ms"),
            F.max("pit_out_ms").alias("pit_out_ms"),
        )
        mine = os.path.join(lap_rows, f"batch={batch_id}")
        folded.hint("rebalance", "year", "round").write.mode("overwrite").partitionBy("year", "round").parquet(mine)
        touched = spark.read.schema(LAP_ROWS).parquet(mine).select(*key).distinct()
        rounds = [(F.col("year") == r["year"]) & (F.col("round") == r["round"])
                  for r in touched.select("year", "round").distinct().collect()]
        stored = (spark.read.schema(LAP_ROWS).parquet(lap_rows)
                  .where(reduce(or_, rounds, F.lit(False))).join(touched, key, "left_semi"))
        update = _stats_from_lap_rows(stored)
        update.write.mode("overwrite").parquet(store.path(f"lap_stat_updates/batch={batch_id}"))

    _run(laps.writeStream.foreachBatch(apply), checkpoint)
    return current_lap_stats(spark, store)


def _stats_from_lap_rows(rows: DataFrame) -> DataFrame:
    key = DRIVER_IN_RACE
    per_lap = rows.groupBy(*key, "lap_number").agg(
        F.min("lap_time_ms").alias("lap_ms"),
        F.max(F.col("pit_out_ms").isNotNull().cast("int")).alias("pit_out"),
    )
    return per_lap.groupBy(*key).agg(
        (F.min("lap_ms") / F.lit(1000.0)).alias("fastest_lap_s"),
        F.sum("pit_out").cast("int").alias("pit_stops"),
        F.count(F.lit(1)).cast("int").alias("laps"),
    )


def current_lap_stats(spark: SparkSession, store: Store) -> DataFrame:
    """The lap statistics as of the latest processed batch."""
    return _stats_from_lap_rows(spark.read.schema(LAP_ROWS).parquet(store.path("lap_rows")))


def stream_grid_scoring(spark: SparkSession, landing_dir: str, store: Store, checkpoint: str,
                        score_grids, max_files_per_batch: int | None = None) -> DataFrame:
    """Score grid submissions as they land, once each.

    ``score_grids(grids_batch)`` returns the prediction rows of a batch of
    submissions; rows are appended under the batch id.
    """
    reader = spark.readStream.schema(GRIDS)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    grids = reader.parquet(landing_dir)
    out = store.path("stream_predictions")

    def apply(batch: DataFrame, batch_id: int) -> None:
        scored = score_grids(batch)
        scored.write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))

    _run(grids.writeStream.foreachBatch(apply), checkpoint)
    if not store.exists("stream_predictions"):
        return None
    return spark.read.parquet(out).drop("batch")

