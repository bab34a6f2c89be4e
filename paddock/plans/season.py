"""Jobs that follow a season as it runs: corrected results, forecasts from a model
refitted on all results, the season's outlook, and a check of the model's inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.config import DEFAULT_RULES, FEATURES, Rules
from paddock.operators import asof, grids, history, ingest, models, ranking, reports
from paddock.operators import features as feat
from paddock.plans import intake
from paddock.plans.queries import KEY, RACE, ensure_bundle, grid_inputs, race_targets, submission_forecasts
from paddock.plans.workspace import Workspace, preset_plan
from paddock.session import checkpoint_dir
from paddock.sources.schemas import REPORTS


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring stored results up to date with corrected files; returns what changed."""
    ws = Workspace(spark, data_dir)
    versions = ws.landed_versions()
    return ws.store.write_table("corrections", intake.correction_report(intake.with_new_rounds(ws.entries(), versions), versions))


def results_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each stored result, with the time from and to which it held."""
    ws = Workspace(spark, data_dir)
    return ws.store.write_table("results_history", history.results_history(
        ws.entries(), ws.raw.session_results, ws.raw.laps, ws.landed_versions()))


def forecast_after_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the races run since, refit the preset first member on all results
    and forecast every submitted grid with it.

    Probabilities are the model's own, uncalibrated; ``grid_position``,
    ``rolling_avg_finish_3`` and ``constructor_rank`` are the values scored."""
    ws = Workspace(spark, data_dir)
    entries = ws.results()
    rows = ws.store.write_table("after_race/features", feat.build_features(entries, ws.raw.circuits, None, FEATURES, ws.rules))
    model = models.fit_member(rows, "ratio_weighted", models.PRESET, preset_plan(spark))
    model.write().overwrite().save(ws.store.path("after_race/models/ratio_weighted"))
    last = entries.agg(F.max(F.struct("year", "round", "series_id")).alias("race")).first()["race"]
    ws.log_run("refresh", features=list(FEATURES), num_samples=rows.count(), last_race=last and last.asDict(),
               settings={"ratio_weighted": models.PRESET.as_map()})
    lines, targets, past = grid_inputs(ws, entries=entries)
    f = asof.scoring_features(lines, targets, past, ws.raw.circuits, rows.select(*KEY, "team", "adaptation_score"), ws.rules)
    scored = models.member_probability(model, f, "ratio_weighted", "podium_probability") \
        .withColumnRenamed("grid_position", "scored_position")
    out = submission_forecasts(lines, scored, "scored_position", "rolling_avg_finish_3", "constructor_rank")
    out = out.withColumn("grid_position", F.col("scored_position")).drop("scored_position")
    return ws.store.write_table("after_race/predictions", out)


def forecast_next_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next event of every series from all results known, corrections
    included, with the best starting grid there is."""
    ws = Workspace(spark, data_dir)
    bundle = ensure_bundle(ws)
    checkpoint_dir(spark)
    results = ws.results(corrected=True)
    events = grids.next_events(ws.raw.calendar, results, ws.rules.reset_year).checkpoint()
    qualifying = ingest.grid_from_qualifying(ws.raw.session_results, ws.raw.laps)
    lines = grids.best_known_grids(events, ws.raw.grids, ws.raw.calendar, qualifying, results) \
        .withColumn("target_id", F.col("series_id")).checkpoint()
    past = results.join(events.select("series_id"), "series_id", "left_semi")
    scores = feat.adaptation_score(feat.form_backfill(past, ws.rules), ws.rules).select(*KEY, "team", "adaptation_score")
    f = asof.scoring_features(lines, events.withColumn("target_id", F.col("series_id")), past, ws.raw.circuits, scores, ws.rules)
    ranked = ranking.round_probabilities(ranking.rank_field(bundle.score(f), ["target_id"]))
    return ws.store.write_table("next_races", ranked.withColumnRenamed("target_id", "series_id").join(events, "series_id")
                                .join(lines.select("series_id", "line_no", "grid_source"), ["series_id", "line_no"])
                                .select(*RACE, "event_name", "grid_source", "line_no", F.col("driver_abbr").alias("driver"), "team", "grid_position",
                                        "podium_probability", "win_probability", "predicted_position", "ci_lower", "ci_upper",
                                        "rolling_avg_finish_3", "constructor_rank", "driver_circuit_avg_pos"))


def predict_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every event of the current season and total the drivers' win shares.

    A race already run is forecast as of its start.  For an event still to come
    the drivers and teams of the series' latest race stand in for the grid."""
    ws = Workspace(spark, data_dir)
    bundle, entries = ensure_bundle(ws), ws.entries()
    this_season = F.col("year") == ws.rules.reset_year
    targets, lines = (t.where(this_season) for t in race_targets(entries))
    past = asof.scoring_features(lines, targets, entries, ws.raw.circuits,
                                 asof.point_in_time_adaptation(entries, ws.rules), ws.rules, point_in_time=True)

    target_id = F.struct(*RACE)
    coming = (ingest.unique_calendar(ws.raw.calendar).where(this_season & (F.col("event_format") != "testing"))
              .join(entries, RACE, "left_anti").select(*RACE, "event_name").withColumn("target_id", target_id))
    latest = entries.groupBy("series_id").agg(F.max(F.struct("year", "round")).alias("last")) \
        .select("series_id", "last.year", "last.round")
    field = entries.join(latest, RACE, "left_semi").select(
        "series_id", "driver_abbr", "team", F.lit(None).cast("double").alias("grid_position"),
        F.lit(None).cast("double").alias("gap_to_pole_s"),
        F.row_number().over(Window.partitionBy("series_id").orderBy("driver_abbr")).alias("line_no"))
    ahead = asof.scoring_features(coming.select("series_id", "target_id").join(field, "series_id"), coming, entries, ws.raw.circuits,
                                  ws.features().select(*KEY, "team", "adaptation_score"), ws.rules)

    rows = past.withColumn("stored", F.lit(True)).unionByName(ahead.withColumn("stored", F.lit(False)))
    forecasts = bundle.score(rows).select("target_id.*", "driver_abbr", "team", "stored", "podium_probability",
                                          ranking.win_share("podium_probability", ["target_id"]).alias("win_share"))
    forecasts = ws.store.write_table("season_forecast", forecasts)
    return reports.season_outlook(forecasts, reports.driver_standings(entries).where(this_season))


def inputs_at_start(targets: DataFrame, lines: DataFrame, entries: DataFrame, circuits: DataFrame,
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The model's inputs for races already run, had their grids been scored when only
    the series' earlier races were stored."""
    scored = asof.scoring_features(lines, targets, entries, circuits, asof.point_in_time_adaptation(entries, rules), rules,
                                   point_in_time=True)
    return scored.drop("adaptation_score").select("target_id.*", "*").drop("target_id") \
        .join(asof.adaptation_before_each_race(entries, rules), [*RACE, "team"], "left") \
        .fillna(0.0, ["adaptation_score"])


def feature_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the model's inputs differ between training and scoring, over all past entries.

    The scoring values are those each race's grid would have had when only the
    series' earlier races were stored."""
    ws = Workspace(spark, data_dir)
    entries = ws.entries()
    scored = inputs_at_start(*race_targets(entries), entries, ws.raw.circuits, ws.rules)
    return reports.feature_skew(ws.features(), scored, FEATURES)


def saved_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of all reports that jobs have saved, as JSON; a report not saved yet has none."""
    ws = Workspace(spark, data_dir)
    ws.entries()
    rows = [ws.store.read_report(name).select(F.lit(name).alias("report"), F.to_json(F.struct("*")).alias("values")) for name in REPORTS]
    return reduce(DataFrame.unionByName, rows)
