"""Starting-grid files as users upload them: any column names, own feature values,
and a choice of the seasons that count as history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import grid_slot, lenient_number

RACE = ["series_id", "year", "round"]

# The header names under which a column may come.
NAMES = {
    "driver_abbr": ("driver_abbr", "abbreviation", "driver_code", "driver"),
    "team": ("team", "teamname", "team_name", "constructor"),
    "grid_position": ("grid_position", "starting_position", "start_pos", "position"),
    "gap_to_pole_s": ("gap_to_pole_s", "gap_to_pole", "gap_s", "qual_gap", "quali_gap"),
}
REQUIRED = ("driver_abbr", "team", "grid_position")
OWN_FEATURES = ("rolling_avg_finish_3", "rolling_dnf_rate_3", "constructor_rank", "circuit_type",
                "adaptation_score", "pit_stop_count")
COLUMNS = (*NAMES, *OWN_FEATURES)


def _is_name_of(column: str):
    """Per header name, whether it stands for ``column``."""
    return F.transform("header", lambda name: F.coalesce(name.isin(*NAMES.get(column, (column,))), F.lit(False)))


def read_uploads(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed lines of the usable files, and the other files with their reasons.

    A file is unusable as a whole when it has no lines, lacks a required column
    or names a column twice.  Header names are matched exactly.
    """
    places = {c: _is_name_of(c) for c in COLUMNS}
    times = {c: F.coalesce(F.size(F.filter(places[c], lambda hit: hit)), F.lit(0)) for c in COLUMNS}
    reasons = F.array_compact(F.array(
        F.when(F.coalesce(F.size("lines"), F.lit(0)) < 1, F.lit("no lines")),
        *[F.when(times[c] < 1, F.lit(f"missing column {c}")) for c in REQUIRED],
        *[F.when(times[c] > 1, F.lit(f"column {c} named twice")) for c in COLUMNS],
    ))
    checked = files.withColumn("reasons", reasons)
    rejects = checked.where(F.size("reasons") > 0).select("upload_id", *RACE, F.explode("reasons").alias("reason"))
    lines = checked.where(F.size("reasons") == 0).select(
        "upload_id", *RACE, *[(F.array_position(places[c], True) - 1).cast("int").alias(f"at_{c}") for c in COLUMNS],
        F.posexplode("lines").alias("place", "cells"))

    def cell(name: str):
        return F.get("cells", F.col(f"at_{name}"))

    return lines.select(
        "upload_id", (F.col("place") + 1).alias("line_no"), *RACE,
        cell("driver_abbr").alias("driver_abbr"), cell("team").alias("team"),
        grid_slot(cell("grid_position")).alias("grid_position"),
        *[lenient_number(cell(c)).alias(c) for c in ("gap_to_pole_s", *OWN_FEATURES)],
    ), rejects


def scoring_inputs(files: DataFrame, lines: DataFrame, events: DataFrame,
                   entries: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Lines, targets and history of the files, for the lookups as of a race.

    Files of one series may count different seasons as history.  The lookups
    keep series apart by ``series_id``, so here it names the series together
    with the chosen seasons, and each such choice has its own history.
    """
    choice = F.struct("series_id", F.sort_array(F.array_distinct("history_years")).alias("years"))
    asked = files.join(lines.select("upload_id").distinct(), "upload_id", "left_semi").join(events, RACE, "left")
    targets = asked.select(F.col("upload_id").alias("target_id"), choice.alias("series_id"), "year", "round", "event_name")
    chosen = targets.select(F.col("series_id").alias("choice")).distinct().withColumn("series_id", F.col("choice.series_id"))
    counts = F.col("choice.years").isNull() | F.array_contains("choice.years", F.col("year"))
    history = entries.join(chosen, "series_id").where(counts).drop("series_id").withColumnRenamed("choice", "series_id")
    return lines.withColumn("target_id", F.col("upload_id")), targets, history
