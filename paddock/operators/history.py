"""Every version of every stored result, and the results as they were known at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import round_half_even
from paddock.sources.schemas import ENTRY_COLUMNS

RACE = ["series_id", "year", "round"]
ENTRY = RACE + ["driver_number"]
SESSIONS = "sessions"
FROM_LAPS = ("fastest_lap_s", "pit_stop_count", "quali_best_lap_s", "gap_to_pole_s")


def session_states(entries: DataFrame, results: DataFrame, laps: DataFrame) -> DataFrame:
    """Each entry built from sessions, at every time ``at`` when a result or a lap came in.

    An entry exists from the landing of its race result.  Its lap figures are
    running minima and counts over the laps received so far; the pole lap is the
    race's, so a faster lap of anyone changes every driver's gap.
    """
    known = results.where("session = 'R'").groupBy(*ENTRY).agg(F.min("landed_at").alias("known_at"))
    per_lap = (laps.where(F.col("session").isin("R", "Q"))
               .select(*ENTRY, "session", "lap_number", "lap_time_ms", "pit_out_ms", "received_at").repartition(*ENTRY)
               .groupBy(*ENTRY, "session", "lap_number")
               .agg(F.min("lap_time_ms").alias("ms"), F.max(F.col("pit_out_ms").isNotNull().cast("int")).alias("pit"),
                    F.min("received_at").alias("at")))
    race, quali = F.col("session") == "R", F.col("session") == "Q"
    own = per_lap.groupBy(*ENTRY, "at").agg(
        F.min(F.when(race, F.col("ms"))).alias("race_ms"), F.sum(F.when(race, F.col("pit"))).alias("pits"),
        F.min(F.when(quali, F.col("ms"))).alias("quali_ms"))
    so_far = Window.partitionBy(*RACE).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    poles = (own.where("quali_ms is not null").groupBy(*RACE, "at").agg(F.min("quali_ms").alias("pole_ms"))
             .withColumn("before", F.min("pole_ms").over(so_far)).where("before is null or pole_ms < before").drop("before"))
    changes = (own.join(known, ENTRY)
               .unionByName(known.join(poles, RACE), allowMissingColumns=True)
               .unionByName(known.withColumn("at", F.col("known_at")), allowMissingColumns=True))
    figures = changes.groupBy(*ENTRY, F.greatest("at", "known_at").alias("at")).agg(
        F.min("race_ms").alias("race_ms"), F.sum("pits").alias("pits"), F.min("quali_ms").alias("quali_ms"), F.min("pole_ms").alias("pole_ms"))
    until = Window.partitionBy(*ENTRY).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    best = lambda c: F.min(c).over(until) / F.lit(1000.0)
    states = figures.select(
        *ENTRY, "at", best("race_ms").alias("fastest_lap_s"), F.coalesce(F.sum("pits").over(until), F.lit(0)).cast("int").alias("pit_stop_count"),
        best("quali_ms").alias("quali_best_lap_s"), round_half_even(best("quali_ms") - best("pole_ms"), 4).alias("gap_to_pole_s"))
    return entries.drop(*FROM_LAPS).join(states, ENTRY).select(*ENTRY_COLUMNS, "at", F.lit(SESSIONS).alias("source"))


def results_history(entries: DataFrame, results: DataFrame, laps: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per version of an entry, with ``source``, ``valid_from`` and ``valid_to``.

    A race holds what its sessions gave until a file of it lands, and then what the
    latest-landed file has.  A version lasts as long as the entry exists with equal
    values; the current one has no ``valid_to``.
    """
    files = versions.groupBy(*RACE, "landed_at").agg(F.max("file_name").alias("file_name"))
    landed = (versions.join(files, RACE + ["landed_at", "file_name"], "left_semi").dropDuplicates(ENTRY + ["landed_at"])
              .select(*ENTRY_COLUMNS, F.col("landed_at").alias("at"), F.col("file_name").alias("source")))
    first = files.groupBy(*RACE).agg(F.min("landed_at").alias("first_file"))
    built = (session_states(entries, results, laps).join(first, RACE, "left")
             .where(F.col("first_file").isNull() | (F.col("at") < F.col("first_file"))).drop("first_file"))
    there = built.unionByName(landed)
    # A driver whom a file of the race leaves out is gone from then on.
    gone = (there.select(*ENTRY).distinct().join(files.select(*RACE, F.col("landed_at").alias("at")), RACE)
            .join(landed.select(*ENTRY, "at"), ENTRY + ["at"], "left_anti"))
    states = there.withColumn("present", F.lit(True)).unionByName(gone.withColumn("present", F.lit(False)), allowMissingColumns=True)
    in_time = Window.partitionBy(*ENTRY).orderBy("at")
    state = F.struct("present", *[c for c in ENTRY_COLUMNS if c not in ENTRY])
    changes = states.withColumn("same", state.eqNullSafe(F.lag(state).over(in_time))).where("not same")
    return (changes.withColumn("valid_to", F.lead("at").over(in_time)).where("present")
            .select(*ENTRY_COLUMNS, "source", F.col("at").alias("valid_from"), "valid_to"))


def results_as_of(history: DataFrame, when) -> DataFrame:
    """The results as they were known at ``when`` (a timestamp column or value)."""
    when = when if isinstance(when, F.Column) else F.lit(when).cast("timestamp")
    return history.where((F.col("valid_from") <= when) & (F.col("valid_to").isNull() | (F.col("valid_to") > when))).select(*ENTRY_COLUMNS)
