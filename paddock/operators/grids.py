"""Submitted starting grids: validation, race resolution and targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import grid_slot
from paddock.operators.ingest import unique_calendar

REQUIRED = ("driver_abbr", "team", "grid_position")


def conform_grids(grids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed grid lines of valid submissions, and one reject per missing column.

    A submission (one ``grid_id``) is rejected whole when a required column
    is null on every one of its lines, which is how an absent column lands.
    """
    submission = Window.partitionBy("grid_id")
    counted = grids.withColumns({f"__n_{c}": F.count(c).over(submission) for c in REQUIRED})
    missing = F.filter(
        F.array(*[F.when(F.col(f"__n_{c}") == 0, F.lit(c)) for c in REQUIRED]),
        lambda x: x.isNotNull(),
    )
    counted = counted.withColumn("__missing", missing)
    valid = counted.where(F.size("__missing") == 0).select(
        "grid_id",
        "line_no",
        "series_id",
        "year",
        "race_name",
        "round",
        "driver_abbr",
        "team",
        grid_slot("grid_position").alias("grid_position"),
        "gap_to_pole_s",
        F.col("line_no").alias("entry_order"),
    )
    rejects = (
        counted.where(F.size("__missing") > 0)
        .select("grid_id", F.explode("__missing").alias("missing_column"))
        .distinct()
        .withColumn("reason", F.concat(F.lit("missing column "), F.col("missing_column")))
    )
    return valid, rejects


def submissions(grids: DataFrame) -> DataFrame:
    """One row per submission with its race request."""
    return grids.groupBy("grid_id").agg(
        F.any_value("series_id").alias("series_id"),
        F.any_value("year").alias("year"),
        F.any_value("race_name").alias("race_name"),
        F.max("round").alias("round"),
        F.min("submitted_at").alias("submitted_at"),
    )


def resolve_round(grids: DataFrame, calendar: DataFrame) -> DataFrame:
    """The round each submission targets.

    A given round is used as is.  Otherwise the series-season's events
    (round >= 1) are searched: a case-insensitive exact name wins, else a
    literal case-insensitive substring; the lowest round breaks ties.
    """
    subs = submissions(grids)
    scheduled = unique_calendar(calendar).select("series_id", "year", F.col("round").alias("ev_round"), "event_name")
    events = scheduled.where(F.col("ev_round") >= 1)
    wanted = F.lower(F.col("race_name"))
    name = F.lower(F.col("event_name"))
    by_name = (
        subs.where(F.col("round").isNull())
        .join(events, ["series_id", "year"], "inner")
        .where(F.contains(name, wanted))
        .groupBy("grid_id")
        .agg(F.min_by(F.struct("ev_round", "event_name"),
                      F.struct((name != wanted).alias("partial"), F.col("ev_round"))).alias("hit"))
        .select("grid_id", F.col("hit.ev_round").alias("found_round"))
    )
    chosen = subs.join(by_name, "grid_id", "left").withColumn(
        "round", F.coalesce(F.col("round"), F.col("found_round"))
    )
    return (
        chosen.join(scheduled, (chosen["series_id"] == scheduled["series_id"])
                    & (chosen["year"] == scheduled["year"])
                    & (chosen["round"] == scheduled["ev_round"]), "left")
        .select(
            "grid_id",
            chosen["series_id"],
            chosen["year"],
            "race_name",
            chosen["round"].cast("int").alias("round"),
            "event_name",
            chosen["round"].isNotNull().alias("resolved"),
        )
    )


def next_round(grids: DataFrame, entries: DataFrame) -> DataFrame:
    """Per series-season asked about in the grids: highest stored round + 1, else 1."""
    seasons = grids.select("series_id", "year").distinct()
    latest = entries.groupBy("series_id", "year").agg(F.max("round").alias("latest"))
    return seasons.join(latest, ["series_id", "year"], "left").select(
        "series_id", "year", F.coalesce(F.col("latest") + 1, F.lit(1)).cast("int").alias("next_round")
    )


def scoring_targets(grids: DataFrame, calendar: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines of valid, resolved submissions and their targets.

    Returns ``(lines, targets)``: lines keyed by ``(grid_id, line_no)`` and
    targets ``(target_id, series_id, year, round, event_name)`` with
    ``target_id`` = ``grid_id``.
    """
    valid, _ = conform_grids(grids)
    resolved = resolve_round(grids, calendar).where("resolved")
    targets = resolved.select(
        F.col("grid_id").alias("target_id"), "series_id", "year", "round", "event_name"
    )
    lines = valid.drop("round").join(
        resolved.select("grid_id", "round", "event_name"), "grid_id", "inner"
    ).withColumn("target_id", F.col("grid_id"))
    return lines, targets


def next_events(calendar: DataFrame, results: DataFrame, year: int) -> DataFrame:
    """Each series' first event of the season, testing excluded, after its last race in ``results``."""
    last = results.where(F.col("year") == year).groupBy("series_id").agg(F.max("round").alias("last"))
    coming = unique_calendar(calendar).where((F.col("year") == year) & (F.col("event_format") != "testing")) \
        .join(last, "series_id", "left").where(F.col("round") > F.coalesce("last", F.lit(0)))
    return coming.groupBy("series_id", "year").agg(F.min(F.struct("round", "event_name")).alias("event")) \
        .select("series_id", "year", "event.*")


def best_known_grids(events: DataFrame, grids: DataFrame, calendar: DataFrame, qualifying: DataFrame,
                     results: DataFrame) -> DataFrame:
    """One starting grid for each of ``events`` (one per series): the latest valid submission for it,
    else the grid from its qualifying session, else the drivers and teams of the series' latest race.

    ``grid_source`` names which one it is.
    """
    race, line = ["series_id", "year", "round"], ["series_id", "grid_source", "line_no", "driver_abbr", "team", "grid_position", "gap_to_pole_s"]
    lines, _ = scoring_targets(grids, calendar)
    lines = lines.join(events.select(*race), race, "left_semi").join(submissions(grids).select("grid_id", "submitted_at"), "grid_id")
    latest = lines.groupBy("series_id").agg(F.max_by("grid_id", F.struct("submitted_at", "grid_id")).alias("grid_id"))
    by_number = F.row_number().over(Window.partitionBy("series_id").orderBy("driver_number"))
    last_race = results.groupBy("series_id").agg(F.max(F.struct("year", "round")).alias("last")).select("series_id", "last.*")
    sources = {
        "submitted": lines.join(latest, ["series_id", "grid_id"], "left_semi"),
        "qualifying": qualifying.join(events.select(*race), race, "left_semi").withColumn("line_no", by_number),
        "entrants": results.join(last_race, race, "left_semi").join(events.select("series_id"), "series_id", "left_semi").withColumns(
            {"line_no": by_number, "grid_position": F.lit(None).cast("double"), "gap_to_pole_s": F.lit(None).cast("double")}),
    }
    chosen = None
    for name, rows in sources.items():
        rows = rows.withColumn("grid_source", F.lit(name)).select(*line)
        chosen = rows if chosen is None else chosen.unionByName(rows.join(chosen.select("series_id").distinct(), "series_id", "left_anti"))
    return chosen
