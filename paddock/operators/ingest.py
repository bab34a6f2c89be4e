"""From landed sessions to the driver-race fact table.

The raw laps are the largest input.  They are scanned once, narrowed to the
columns used, and hash-partitioned by race and driver; both aggregation
levels (per lap, to fold re-sent copies, then per race and driver) and the
join to the session results then reuse that one partitioning, so the laps
cross the network once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.config import DEFAULT_RULES, Rules
from paddock.functions.columns import (
    dnf_flag,
    grid_slot,
    lenient_number,
    round_half_even,
)

RACE = ["series_id", "year", "round"]
DRIVER_IN_RACE = RACE + ["driver_number"]
SESSIONS = ("R", "Q", "S")


def lap_driver_stats(laps: DataFrame) -> DataFrame:
    """One row per race and driver with race (R) and qualifying (Q) lap
    figures, from a single scan and a single shuffle of the laps.

    ``r_best_ms``/``q_best_ms`` are the shortest timed laps; ``r_laps``,
    ``q_laps`` and ``r_pit_stops`` count distinct lap numbers (a re-sent copy
    of a lap counts once); ``repeated_rows`` counts copies beyond the first
    over all sessions.
    """
    per_lap = (
        laps.select(*DRIVER_IN_RACE, "session", "lap_number", "lap_time_ms", "pit_out_ms")
        .repartition(*DRIVER_IN_RACE)
        .groupBy(*DRIVER_IN_RACE, "session", "lap_number")
        .agg(
            F.min("lap_time_ms").alias("lap_ms"),
            F.max(F.col("pit_out_ms").isNotNull().cast("int")).alias("pit_out"),
            F.count(F.lit(1)).alias("copies"),
        )
    )
    race, quali = F.col("session") == "R", F.col("session") == "Q"
    return per_lap.groupBy(*DRIVER_IN_RACE).agg(
        F.min(F.when(race, F.col("lap_ms"))).alias("r_best_ms"),
        F.coalesce(F.sum(F.when(race, F.col("pit_out"))), F.lit(0)).cast("int").alias("r_pit_stops"),
        F.count_if(race).cast("int").alias("r_laps"),
        F.min(F.when(quali, F.col("lap_ms"))).alias("q_best_ms"),
        F.count_if(quali).cast("int").alias("q_laps"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
    )


def lap_stats(laps: DataFrame) -> DataFrame:
    """Fastest race lap, pit stops and laps per driver and race (session R)."""
    stats = lap_driver_stats(laps.where(F.col("session") == "R"))
    return stats.select(
        *DRIVER_IN_RACE,
        (F.col("r_best_ms") / F.lit(1000.0)).alias("fastest_lap_s"),
        F.col("r_pit_stops").alias("pit_stops"),
        F.col("r_laps").alias("laps"),
    )


def _gap_to_pole(best_s: F.Column) -> F.Column:
    pole = F.min(best_s).over(Window.partitionBy(*RACE))
    return round_half_even(best_s - pole, 4)


def quali_from_stats(stats: DataFrame) -> DataFrame:
    """Best qualifying lap per driver and its gap to the race's pole lap."""
    best = F.col("q_best_ms") / F.lit(1000.0)
    return (
        stats.where(F.col("q_laps") > 0)
        .select(*DRIVER_IN_RACE, best.alias("quali_best_lap_s"))
        .withColumn("gap_to_pole_s", _gap_to_pole(F.col("quali_best_lap_s")))
    )


def quali_gap(laps: DataFrame) -> DataFrame:
    """Best qualifying lap per driver and its gap to the pole lap, 4 decimals."""
    return quali_from_stats(lap_driver_stats(laps.where(F.col("session") == "Q")))


def unique_results(results: DataFrame) -> DataFrame:
    """Session results with re-sent copies folded: one row per race, session
    and driver, with ``copies`` holding how many times it landed."""
    values = [c for c in results.columns if c not in DRIVER_IN_RACE + ["session"]]
    return results.groupBy(*DRIVER_IN_RACE, "session").agg(
        *[F.any_value(c).alias(c) for c in values],
        F.count(F.lit(1)).alias("copies"),
    )


def unique_calendar(calendar: DataFrame) -> DataFrame:
    """One row per scheduled event (re-sent rows folded)."""
    return calendar.dropDuplicates(RACE)


def completed_events(calendar: DataFrame, as_of: str = DEFAULT_RULES.as_of) -> DataFrame:
    """Events that are not testing and were dated on or before the UTC
    midnight that starts ``as_of``'s day.  Undated events never qualify."""
    cutoff = F.date_trunc("day", F.to_timestamp(F.lit(as_of)))
    return (
        unique_calendar(calendar)
        .where((F.col("event_format") != "testing") & (F.col("event_date") <= cutoff))
        .select(*RACE, "event_name", "event_date", "event_format")
    )


def upcoming_events(calendar: DataFrame, as_of_date: str = "2026-07-01") -> DataFrame:
    """Each series-season's non-testing events dated on or after ``as_of_date``;
    a series-season with no dated event gives all its non-testing events."""
    season = Window.partitionBy("series_id", "year")
    events = (
        unique_calendar(calendar)
        .where(F.col("event_format") != "testing")
        .withColumn("dated", F.count("event_date").over(season))
    )
    on_or_after = F.to_date(F.col("event_date")) >= F.to_date(F.lit(as_of_date))
    return events.where(on_or_after | (F.col("dated") == 0)).select(
        *RACE, "event_name", "event_date", "event_format"
    )


def race_calendar(calendar: DataFrame, entries: DataFrame) -> DataFrame:
    """Each season's events without testing, and whether their results are stored.

    A season without a scheduled event lists its stored races, undated.
    """
    season = ["series_id", "year"]
    stored = entries.select(*RACE, "event_name").distinct()
    scheduled = (unique_calendar(calendar).where(F.col("event_format") != "testing")
                 .select(*RACE, "event_name", "event_date"))
    unscheduled = (stored.join(scheduled.select(*season).distinct(), season, "left_anti")
                   .withColumn("event_date", F.lit(None).cast("timestamp")))
    run = stored.select(*RACE).distinct().withColumn("completed", F.lit(True))
    return scheduled.unionByName(unscheduled).join(run, RACE, "left").select(
        *RACE, "event_name", "event_date", F.coalesce("completed", F.lit(False)).alias("completed"))


def conform_results(results: DataFrame, calendar: DataFrame,
                    rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """Typed session results and the quarantined rows.

    Rows whose session is not R, Q or S, or that lack a key column, go to the
    quarantine with a ``reason``; the rest become one typed row per race,
    session and driver.
    """
    key_cols = RACE + ["session", "driver_number", "driver_abbr"]
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in key_cols])
    reason = (
        F.when(missing != "", F.concat(F.lit("missing "), missing))
        .when(~F.col("session").isin(*SESSIONS), F.lit("unknown session"))
    )
    tagged = results.withColumn("reason", reason)
    quarantine = tagged.where(F.col("reason").isNotNull())
    good = unique_results(tagged.where(F.col("reason").isNull()).drop("reason"))
    names = unique_calendar(calendar).select(*RACE, "event_name")
    typed = good.join(names, RACE, "left").select(
        *RACE,
        "session",
        "driver_abbr",
        "driver_number",
        "team",
        "event_name",
        grid_slot("grid_position").alias("grid_position"),
        lenient_number("final_position").alias("final_position"),
        "points",
        "status",
        dnf_flag("status", rules.dnf_words).alias("is_dnf"),
        "landed_at",
    )
    return typed, quarantine


def entry_frame(results: DataFrame, laps: DataFrame, calendar: DataFrame,
                rules: Rules = DEFAULT_RULES, as_of: str | None = None) -> DataFrame:
    """Fact rows of all completed races, with the data-quality helper columns.

    Callers take :data:`paddock.sources.schemas.ENTRY_COLUMNS` for the fact
    table and :func:`data_quality` for the per-race counts.
    """
    as_of = as_of or rules.as_of
    events = completed_events(calendar, as_of).select(*RACE, "event_name")
    race = Window.partitionBy(*RACE)
    race_rows = (
        unique_results(results)
        .withColumns({
            "has_quali": F.max((F.col("session") == "Q").cast("int")).over(race),
            "result_copies": F.sum(F.col("copies") - 1).over(race),
        })
        .where(F.col("session") == "R").drop("session", "copies")
    )
    # A driver without qualifying laps has no best lap, so the pole is the same over all drivers.
    best_quali = F.col("q_best_ms") / F.lit(1000.0)
    lap_figures = lap_driver_stats(laps).select(
        *DRIVER_IN_RACE,
        (F.col("r_best_ms") / F.lit(1000.0)).alias("fastest_lap_s"),
        F.col("r_pit_stops").alias("race_pit_stops"),
        F.col("r_laps").alias("race_laps"),
        best_quali.alias("quali_best_lap_s"),
        _gap_to_pole(best_quali).alias("gap_to_pole_s"),
        F.sum("repeated_rows").over(race).alias("lap_copies"),
    )
    final = lenient_number("final_position")
    joined = (
        race_rows.join(events, RACE, "inner")
        .join(lap_figures, DRIVER_IN_RACE, "left")
    )
    return joined.select(
        *RACE,
        "driver_abbr",
        "driver_number",
        "team",
        "event_name",
        grid_slot("grid_position").alias("grid_position"),
        final.alias("final_position"),
        "points",
        dnf_flag("status", rules.dnf_words).alias("is_dnf"),
        "fastest_lap_s",
        F.coalesce("race_pit_stops", F.lit(0)).cast("int").alias("pit_stop_count"),
        "quali_best_lap_s",
        "gap_to_pole_s",
        F.when(final <= rules.podium_size, 1).otherwise(0).alias("top3"),
        F.when(F.col("year") == rules.reset_year, F.lit(rules.reset_year_weight))
        .otherwise(F.lit(rules.other_year_weight))
        .alias("sample_weight"),
        (lenient_number("grid_position") == 0).alias("_pit_lane_start"),
        F.coalesce("race_laps", F.lit(0)).alias("_race_laps"),
        F.coalesce("has_quali", F.lit(0)).alias("_has_quali"),
        (F.coalesce("result_copies", F.lit(0)) + F.coalesce("lap_copies", F.lit(0))).alias("_copies"),
    )


def data_quality(frame: DataFrame) -> DataFrame:
    """Per-race counts of input problems, from :func:`entry_frame`."""
    return frame.groupBy(*RACE).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.coalesce(F.col("_pit_lane_start"), F.lit(False))).alias("pit_lane_starts"),
        F.count_if((F.col("_race_laps") > 0) & F.col("fastest_lap_s").isNull()).alias("untimed_drivers"),
        F.count_if(F.col("_race_laps") == 0).alias("lapless_drivers"),
        (F.max("_has_quali") == 0).alias("no_quali"),
        F.count_if(F.col("quali_best_lap_s").isNull()).alias("no_quali_time"),
        F.count_if(F.col("final_position").isNull()).alias("unclassified"),
        F.max("_copies").cast("long").alias("repeated_rows"),
    )


def grid_from_qualifying(results: DataFrame, laps: DataFrame) -> DataFrame:
    """A starting grid per race from its qualifying results and laps."""
    quali_rows = unique_results(results).where(F.col("session") == "Q")
    quali = quali_gap(laps)
    return quali_rows.join(quali, DRIVER_IN_RACE, "left").select(
        *RACE,
        "driver_abbr",
        "driver_number",
        "team",
        grid_slot("grid_position").alias("grid_position"),
        round_half_even(
            F.when(F.col("gap_to_pole_s") < 0, F.lit(0.0)).otherwise(F.col("gap_to_pole_s")), 4
        ).alias("gap_to_pole_s"),
        lenient_number("final_position").alias("quali_position"),
    )


def race_weather(weather: DataFrame) -> DataFrame:
    """Per race: rain at any sample, mean air temperature and humidity."""
    samples = (
        weather.where(F.col("session") == "R")
        .groupBy(*RACE, "sample_ms")
        .agg(
            F.max(F.coalesce(F.col("rainfall").cast("int"), F.lit(0))).alias("rain"),
            F.any_value("air_temp").alias("air_temp"),
            F.any_value("humidity").alias("humidity"),
        )
    )
    return samples.groupBy(*RACE).agg(
        F.max("rain").cast("int").alias("is_wet_race"),
        F.avg("air_temp").alias("avg_air_temp"),
        F.avg("humidity").alias("avg_humidity"),
        F.count(F.lit(1)).alias("samples"),
    )
